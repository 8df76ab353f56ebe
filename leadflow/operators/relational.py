"""General table operators with the null and order rules the CRM jobs rely on.

These are the building blocks the jobs compose, exposed for ad-hoc work on
the same dumps:

* value filters keep NULL when excluding and drop it when matching a
  pattern, as plain SQL would not by default;
* lookups and suppression are equi-joins (one anti join per key, never an
  ``OR`` of keys);
* pivots take a declared value list, so the output columns do not depend on
  the data, and absent cells are NULL rather than 0;
* every "first", "list" or "concatenation" takes an explicit ordering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.clean import is_blank
from leadflow.operators.core import null_if_zero


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Filters


def filter_values(df: DataFrame, col: str, values: Sequence, keep: bool = True) -> DataFrame:
    """Keep (or exclude) rows whose value is listed. Excluding keeps NULL values."""
    hit = F.col(col).isin(*values)
    return df.where(hit) if keep else df.where(~F.coalesce(hit, F.lit(False)))


def filter_regex(df: DataFrame, col: str, pattern: str, keep: bool = True) -> DataFrame:
    """Keep (or exclude) rows matching an unanchored, case-sensitive pattern. Both drop NULL."""
    hit = F.col(col).rlike(pattern)
    return df.where(hit) if keep else df.where(~hit)


def require_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL, empty or blank."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_blank(c)
    return df.where(cond)


def filter_period(df: DataFrame, col: str, lo, hi, statuses: Sequence[str] | None = None, status_col="status"):
    """Keep rows with ``lo < col < hi`` (both ends open), optionally with a listed status."""
    cond = (F.col(col) > F.lit(lo)) & (F.col(col) < F.lit(hi))
    if statuses is not None:
        cond = cond & F.col(status_col).isin(*statuses)
    return df.where(cond)


def missing_attribute(tables: Mapping[str, DataFrame], col: str) -> DataFrame:
    """Rows of any table lacking ``col``; a table without the column lacks it everywhere."""
    out = None
    for name, df in tables.items():
        part = df.withColumn("_table", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if col not in out.columns:
        return out
    return out.where(F.col(col).isNull())


# ---------------------------------------------------------------------------
# Joins


def lookup_left(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Attach dimension columns; rows without a match keep NULLs."""
    return df.join(dim, on, "left")


def lookup_inner(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(dim, on, "inner")


def semi_match(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``other``; never multiplies rows. NULL keys never match."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*keys), keys, "left_semi")


def suppress_any(df: DataFrame, other: DataFrame, key_pairs: Sequence[tuple[Column | str, Column | str]]) -> DataFrame:
    """Drop a row if any one of its keys equals the paired key of some ``other`` row.

    ``key_pairs`` is ``[(key in df, key in other), ...]``. Each pair is one
    anti join against the distinct non-NULL keys of ``other``; NULL never matches.
    """
    out = df
    for i, (mine, theirs) in enumerate(key_pairs):
        name = f"_suppress_{i}"
        keys = other.select(_c(theirs).alias(name)).where(F.col(name).isNotNull()).distinct()
        out = out.join(keys, _c(mine) == F.col(name), "left_anti")
    return out


def activity_count(deals: DataFrame, dispos: DataFrame, key: str = "dealid", item: str = "dispid") -> DataFrame:
    """Each deal with its number of distinct dispos; NULL when it has none.

    Pairs are deduplicated first (shuffled on the pair, so a deal with a
    huge log spreads over many tasks) and then counted with map-side
    partial aggregation.
    """
    counts = dispos.select(key, item).distinct().groupBy(key).agg(F.count("*").alias("dispo_count"))
    return deals.join(counts, key, "left")


# ---------------------------------------------------------------------------
# Aggregations


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, NULL included once when present."""
    return df.select(col).distinct()


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct count of each column, NULL counting as one value."""
    return df.agg(*[F.count_distinct(F.struct(F.col(c))).alias(c) for c in cols])


def count_pivot(df: DataFrame, key: str, col: str, values: Sequence[str], names: Sequence[str] | None = None):
    """Key x category counts for a declared category list; absent cells are NULL."""
    names = list(names or values)
    return df.groupBy(key).agg(
        *[null_if_zero(F.count_if(F.col(col) == v)).alias(n) for v, n in zip(values, names)]
    )


def sum_pivot(df: DataFrame, key: str, col: str, value: str, values: Sequence[str], names: Sequence[str] | None = None):
    """Key x category sums for a declared category list; absent cells are NULL."""
    names = list(names or values)
    return df.groupBy(key).agg(*[F.sum(F.when(F.col(col) == v, F.col(value))).alias(n) for v, n in zip(values, names)])


def merge_duplicates(df: DataFrame, key: str, rules: Mapping[str, str], order_by: str, sep: str = ", ") -> DataFrame:
    """One row per key; each column merged by its rule over rows in ``order_by`` order.

    Rules: ``first`` (first non-NULL value), ``any`` (logical or), ``concat``
    (values joined with ``sep``, repeats kept, NULLs skipped).
    """
    aggs = []
    for col, rule in rules.items():
        c = F.col(f"`{col}`")
        if rule == "first":
            aggs.append(F.min_by(c, F.when(c.isNotNull(), F.col(order_by))).alias(col))
        elif rule == "any":
            aggs.append(F.bool_or(c).alias(col))
        elif rule == "concat":
            aggs.append(F.expr(f"listagg(`{col}`, '{sep}') WITHIN GROUP (ORDER BY `{order_by}`)").alias(col))
        else:
            raise ValueError(f"unknown merge rule {rule!r} for {col}")
    return df.groupBy(key).agg(*aggs)


def collect_count(df: DataFrame, keys: Sequence[str], col: str, order_by: Sequence[str]) -> DataFrame:
    """Per group: row count and the ``col`` values in order (repeats kept, NULLs skipped)."""
    order_fields = []
    for i, o in enumerate(order_by):
        order_fields += [F.col(o).isNull().alias(f"_n{i}"), F.col(o).alias(f"_o{i}")]
    packed = F.struct(*order_fields, F.col(col).alias("_v"))
    seq = F.array_sort(F.collect_list(packed))
    values = F.filter(F.transform(seq, lambda x: x["_v"]), lambda v: v.isNotNull())
    return df.groupBy(*keys).agg(F.count("*").alias("count"), values.alias(f"{col}_list"))


# ---------------------------------------------------------------------------
# Unions and row arithmetic


def union_events(*feeds: DataFrame) -> DataFrame:
    """Bag union by column name, NULL-filling missing columns, with a ``feed_rank`` per input."""
    out = None
    for rank, df in enumerate(feeds):
        part = df.withColumn("feed_rank", F.lit(rank))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def row_total(cols: Sequence[str]) -> Column:
    """Sum across columns of a row, skipping NULLs (0 when all are NULL)."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total
