"""Drop the lines that a site repeats on many of its pages: menus, notices, footers.

How often a line must repeat to be boilerplate depends on its site, so the
measure is the share of the site's pages that hold the line. Where a site has few
pages, a larger share is asked: all pages of a site of two to five. Lines are hashed
together with their site and counted once a page; Spark sums the counts before
the shuffle, so one large site or one very common line is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.store import new_location, write_parquet

RATIO, LEAST_PAGES = 0.05, 5


def _key(line: Column, site: str) -> Column:
    """Site and line in one hash; null for blank lines."""
    return F.when(F.trim(line) != "", F.xxhash64(F.col(site), F.trim(line)))


def boilerplate_lines(pages: DataFrame, site: str, ratio: float, least_pages: int) -> DataFrame:
    """``line``: the hash of each (site, line) on more than ``ratio`` of the site's pages.

    It must also stand on ``least_pages`` pages, or on all of a site with fewer; one page alone repeats nothing.
    """
    totals = pages.groupBy(site).agg(F.count("*").alias("pages"))
    keys = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: _key(line, site)))
    counts = (
        pages.select(site, F.explode(keys).alias("line")).where("line is not null")
        .groupBy(site, "line").agg(F.count("*").alias("holding")).where("holding > 1")
    )
    return counts.join(totals, site).where(
        (F.col("holding") > F.col("pages") * ratio) & (F.col("holding") >= F.least(F.lit(least_pages), "pages"))
    ).select("line")


def drop_boilerplate(
    pages: DataFrame, site: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """The pages without their sites' boilerplate lines, and ``dropped_lines``, how many each page lost.

    Needs ``doc_id`` (unique, not null), ``text`` and the ``site`` column; all
    columns are kept and ``text`` changes, but a column ``dropped_lines`` is
    replaced. White space around a line does not matter; blank lines stay. Pages
    without a site and null texts stay as they are, and an empty table stays
    empty. Very long texts are handled whole.
    """
    known = pages.select("doc_id", "text", site).where(F.col(site).isNotNull() & F.col("text").isNotNull())
    common = write_parquet(
        boilerplate_lines(known, site, ratio, least_pages), new_location(pages.sparkSession, "boilerplate")
    )
    keys = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: _key(line, site)))
    found = (
        known.select("doc_id", F.explode(keys).alias("line")).join(common, "line", "left_semi")
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    ).alias("found")
    drop, text = F.col("found.lines"), F.col("pages.text")
    lines = F.split(text, "\n")
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(drop, _key(line, f"pages.{site}")), F.lit(False)))
    return pages.alias("pages").join(found, "doc_id", "left").select(
        *[
            F.when(drop.isNotNull(), F.array_join(left, "\n")).otherwise(text).alias("text") if name == "text"
            else F.col("doc_id") if name == "doc_id" else F.col(f"pages.`{name}`")
            for name in pages.columns if name != "dropped_lines"
        ],
        F.when(drop.isNotNull(), F.size(lines) - F.size(left)).otherwise(0).cast("int").alias("dropped_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(spark.read.parquet(f"{base_dir}/documents.parquet"))
