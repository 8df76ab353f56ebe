"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are scaled to a largest length of one and get one more component that
makes their length exactly one, which turns the largest inner product into the
smallest distance. Each of a few tables puts a vector into a bucket: its
projections on ``HASHES`` Gaussian directions, cut into cells of ``WIDTH``.

A query does not visit only its own bucket but others around it, the likeliest
to hold a neighbour first, until their estimated success reaches the recall
asked for. The estimate needs to know how near the neighbours of this query are.
So every query first visits a few buckets; the k-th best score found there is a
lower bound for its k-th neighbour, and decides how many further buckets it
visits. Queries in clusters need few, queries with far neighbours need most.
Candidates of all visits are merged and ranked by their exact inner product.

Equal vectors are searched once. Of each, only the smallest ids can be among
the nearest, so the others leave before the shuffle. Large buckets are
compared in blocks.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.sources.store import new_location, write_parquet

TABLES, HASHES, WIDTH = 2, 6, 3.0
RECALL = 0.96
BLOCK = 1024
#: How near neighbours are taken to be in the first visit, and the success it aims at.
FIRST_NEAR, FIRST_SUCCESS = 0.8, 0.3


def usable(column: str) -> Column:
    """Vectors that have a direction: not null, not zero, all components finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


class Tables:
    """The directions and cells of all hash tables, and the order in which a query visits buckets."""

    def __init__(self, dimensions: int, longest: float) -> None:
        random = np.random.default_rng(11)
        self.longest = longest
        self.directions = random.normal(size=(TABLES, dimensions + 1, HASHES))
        self.shifts = random.random((TABLES, HASHES)) * WIDTH

    def _codes(self, table: int, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) + 16) @ 32 ** np.arange(HASHES) + (table << 5 * HASHES)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket a table for every vector."""
        scaled = vectors / self.longest
        last = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        full = np.column_stack([scaled, last])
        return np.column_stack([
            self._codes(t, np.floor((full @ self.directions[t] + self.shifts[t]) / WIDTH)) for t in range(TABLES)
        ])

    def _likeliest(self, query: np.ndarray, near: float, wanted: float) -> np.ndarray:
        """Buckets by falling chance to hold a neighbour at cosine ``near``, up to the chance ``wanted`` in each table."""
        unit, spread, out = query / np.linalg.norm(query), np.sqrt(1 - near**2), []
        for table in range(TABLES):
            centre = near * (unit @ self.directions[table, :-1]) + self.shifts[table]
            chances, cells = np.ones(1), np.zeros((1, 0))
            for middle in centre:
                own = np.arange(np.floor((middle - 4 * spread) / WIDTH), np.floor((middle + 4 * spread) / WIDTH) + 1)
                edges = [0.5 * (1 + erf((x * WIDTH - middle) / spread / 2**0.5)) for x in [*own, own[-1] + 1]]
                chances = np.outer(chances, np.diff(edges)).ravel()
                cells = np.column_stack([np.repeat(cells, len(own), 0), np.tile(own, len(cells))])
            order = np.argsort(-chances)
            out.append(self._codes(table, cells[order[: np.searchsorted(np.cumsum(chances[order]), wanted) + 1]]))
        return np.concatenate(out)

    def first_visits(self, query: np.ndarray) -> np.ndarray:
        """A few buckets near the query, to learn how near its neighbours are."""
        return self._likeliest(query, FIRST_NEAR, FIRST_SUCCESS)

    def further_visits(self, query: np.ndarray, score: float) -> np.ndarray:
        """The buckets that the recall needs besides the first, if the k-th neighbour has at least this inner product."""
        near = float(np.clip(score / np.linalg.norm(query) / self.longest, 0.0, 0.999))
        needed = self._likeliest(query, near, 1 - (1 - RECALL) ** (1 / TABLES))
        return np.setdiff1d(needed, self.first_visits(query))


def _best(k: int):
    """Compare the queries and vectors of one block: the ``k`` best of each query."""
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(rows):
            asked, have = _matrix(queries["vector"]), _matrix(rows["vector"])
            ids, names, rough = rows["id"].to_numpy(), queries["query"].to_numpy(), asked @ have.T
            for i in range(len(asked)):
                row = rough[i]
                floor = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                some = np.flatnonzero(row >= floor - 1e-9 * (1 + abs(floor))) if len(row) > k else np.arange(len(row))
                # Sums in one fixed order, so that equal vectors score alike in every block.
                exact = (have[some] * asked[i]).sum(1)
                top = np.lexsort((ids[some], -exact))[:k]
                out.append((np.full(len(top), names[i]), ids[some][top], exact[top]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query", "id", "score"])

    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of largest inner product, itself left out.

    Both tables have ``vec_id`` (unique, not null) and ``embedding``; a query is
    left out of its own result by ``vec_id``. Ties go to the smaller id, and
    scores are double-precision products of the given vectors. Vectors that are
    null, zero or hold null or non-finite components take no part; all others
    must have one length. Fewer than ``k`` rows come back if there are fewer
    other vectors; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = new_location(spark, "neighbours")

    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable("embedding")).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))

    first = Window.partitionBy("vector").orderBy("id")
    rows = write_parquet(
        clean(vectors).withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("id", F.col("ids")[0]),
        f"{folder}/rows",
    )
    asked = write_parquet(clean(queries), f"{folder}/asked")
    single = write_parquet(asked.groupBy("vector").agg(F.min("id").alias("id")), f"{folder}/single")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, size = rows.agg(F.max(F.sqrt(squares)), F.max(F.size("vector"))).first()
    tables = Tables(size or 1, (longest or 1.0) * (1 + 1e-12))

    def place(name: str, find):
        """Repeat every row for each bucket that ``find`` names for its vector and further columns."""
        def run(batches):
            for batch in batches:
                if len(batch):
                    buckets = find(_matrix(batch.column(1)), *batch.columns[2:])
                    lengths = [len(x) for x in buckets]
                    taken = pa.array(np.repeat(np.arange(len(batch)), lengths))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(buckets)), batch.column(0).take(taken), batch.column(1).take(taken)],
                        ["bucket", name, "vector"],
                    )
        return run

    kind = dict(rows.dtypes)["vector"]
    stored = write_parquet(
        rows.select("id", "vector").mapInArrow(place("id", tables.buckets), f"bucket long, id long, vector {kind}"),
        f"{folder}/stored",
    )
    blocks = [F.ceil(F.count("*") / BLOCK).cast("int").alias(name) for name in ("high", "wide")]
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def visit(seekers: DataFrame, find, name: str) -> DataFrame:
        """``query, id, score``: the best vectors in the buckets that ``find`` names for each query."""
        visiting = write_parquet(
            seekers.mapInArrow(place("query", find), f"bucket long, query long, vector {kind}"), f"{folder}/{name}-visits"
        )
        grid = write_parquet(
            stored.groupBy("bucket").agg(blocks[0]).join(visiting.groupBy("bucket").agg(blocks[1]), "bucket"),
            f"{folder}/{name}-grid",
        )

        def spread(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
            """Each row goes to one block of its own side and meets all blocks of the other side."""
            return df.join(grid, "bucket").select(
                "*", F.pmod(F.xxhash64(key), own).cast("int").alias(f"{own}_block"),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"),
            ).drop("high", "wide")

        cell = ["bucket", "high_block", "wide_block"]
        found = (
            spread(visiting, "wide", "high", "query").groupBy(*cell)
            .cogroup(spread(stored, "high", "wide", "id").groupBy(*cell))
            .applyInArrow(_best(k + 1), "query long, id long, score double")
        )
        return found.groupBy("query", "id").agg(F.max("score").alias("score"))

    near = write_parquet(
        visit(single.select("id", "vector"), lambda x: [tables.first_visits(v) for v in x], "first")
        .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1),
        f"{folder}/near",
    )
    # One more than k, as a query may have found itself.
    reached = near.where(F.col("n") == k + 1).select(F.col("query").alias("id"), F.col("score").alias("reached"))
    further = visit(
        single.join(reached, "id", "left").select("id", "vector", F.coalesce("reached", F.lit(0.0)).alias("reached")),
        lambda x, scores: [tables.further_visits(v, score) for v, score in zip(x, scores.to_pylist(), strict=True)], "further",
    )
    top = (
        near.select("query", "id", "score").union(further).groupBy("query", "id").agg(F.max("score").alias("score"))
        .withColumn("n", F.row_number().over(best))
    )
    # Equal vectors come back as single ids before the last ranking.
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "id")))
    ranked = (
        top.where(F.col("n") <= k + 1).join(rows.select("id", "ids"), "id")
        .select("query", "score", F.explode("ids").alias("id")).groupBy("query").agg(F.slice(order, 1, k + 1).alias("near"))
    )
    named = asked.select(F.col("id").alias("query_id"), "vector").join(
        single.select("vector", F.col("id").alias("query")), "vector"
    ).select("query_id", "query")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return named.join(ranked, "query").select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.s")).alias("score")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
