"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked through hubs (the text or the long lines they share), so a
group of any size has as many links as members. Each document starts with those
that share its rarest hub; equal texts have equal hubs and so start together.
Every such group gets one shard with room for all of it: the large ones by size
on the Spark driver, the many small ones spread over the room that is left. Only
a group that fits nowhere fills several shards.

Small groups with several hubs then move in rounds towards the shard that holds
most of their neighbours; large groups stay, and others come to them. As many may
enter a shard as it has room for, and as many more as leave it for the shard they
come from, so full shards swap.

At the end each shard has its exact number of places. Documents over the quota,
single ones first, and those without links fill the places that are left. Only
counts per shard and the sizes of a bounded number of large groups reach the
Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.sources.store import new_location, write_parquet

SHARDS, MOST_ROUNDS = 16, 12
#: Groups with more than this fraction of all documents are placed one by one, so there are fewer than its inverse.
LARGE = 4096
#: Groups of so many documents are small in any table.
ALWAYS_SMALL = 8
#: Shorter lines, such as headings, stand in unrelated documents too.
LEAST_LINE = 30


def _at(values: list[float], index: str | Column) -> Column:
    """``values[index]`` for a short list known to the driver."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(index).cast("int") + 1 if isinstance(index, str) else index + 1)


def numbered(df: DataFrame, group: str, major: str, minor: str) -> DataFrame:
    """Add ``place``: rows of each ``group`` numbered from 0 without gaps, roughly by two hashes.

    Rows are numbered in slices of the hashes, and each slice starts where the
    one before ends. A slice stays small even if all rows share ``major``.
    """
    slices = F.shiftrightunsigned(major, 56) * 16 + F.shiftrightunsigned(minor, 60)
    df = df.withColumn("_slice", slices)
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, "_slice").agg(F.count("*").alias("_n")).select(
        group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    own = Window.partitionBy(group, "_slice").orderBy(major, minor, "id")
    return (
        df.withColumn("_own", F.row_number().over(own)).join(starts, [group, "_slice"])
        .withColumn("place", F.col("_start") + F.col("_own") - 1).drop("_slice", "_own", "_start")
    )


def _per_shard(df: DataFrame, column: str, shards: int) -> list[int]:
    counts = {row[0]: row[1] for row in df.groupBy(column).count().collect()}
    return [counts.get(shard, 0) for shard in range(shards)]


def _seat_large(sizes: list[tuple[int, int]], places: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """``(hub, n, low, high, shard)`` for each part of each group, and the places left; groups are split only if they fit nowhere."""
    free, parts = list(places), []
    for hub, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        low = 0
        while low < size:
            fitting = [shard for shard, room in enumerate(free) if room >= size - low]
            shard = min(fitting, key=free.__getitem__) if fitting else max(range(len(free)), key=free.__getitem__)
            high = min(size, low + free[shard])
            parts.append((hub, size, low, high, shard))
            free[shard] -= high - low
            low = high
    return parts, free


def _most_in_small(places: list[int]) -> int:
    return max(ALWAYS_SMALL, sum(places) // LARGE)


def seat_groups(links: DataFrame, places: list[int], folder: str) -> DataFrame:
    """``id, hub, unit, n, shard``: linked documents with their rarest hub, whole groups in one shard where they fit.

    ``n`` documents have this rarest hub. Small groups move as one ``unit``, the hub; in large ones it is the document.
    """
    spark, least = links.sparkSession, _most_in_small(places)
    held = links.groupBy("hub").agg(F.count("*").alias("held"))
    rarest = F.min(F.struct("held", "hub"))["hub"]
    start = write_parquet(links.join(held, "hub").groupBy("id").agg(rarest.alias("hub")), f"{folder}/start")
    sizes = write_parquet(start.groupBy("hub").agg(F.count("*").alias("n")), f"{folder}/sizes")
    parts, free = _seat_large([(row.hub, row.n) for row in sizes.where(F.col("n") > least).collect()], places)
    large = F.broadcast(spark.createDataFrame(parts, "hub long, n long, low long, high long, shard int"))
    member = F.pmod(F.xxhash64("id", F.lit(3)), F.col("n"))
    alone = start.join(large, "hub").where((member >= F.col("low")) & (member < F.col("high")))

    # Small groups follow each other by hub; each goes where its first member falls. All shards keep the same part of their room.
    small = sizes.where(F.col("n") <= least).withColumn("slice", F.shiftrightunsigned("hub", 52))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = small.groupBy("slice").agg(F.sum("n").alias("held")).select(
        "slice", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")
    )
    earlier = Window.partitionBy("slice").orderBy("hub").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("first") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    filled = (small.agg(F.sum("n")).first()[0] or 0) / max(1, sum(free))
    ends = [sum(free[: shard + 1]) * filled for shard in range(len(free))]
    shard = sum((F.when(F.col("place") >= end, 1).otherwise(0) for end in ends[:-1]), F.lit(0)).cast("int")
    seats = small.join(slices, "slice").withColumn("place", place).select("hub", "n", shard.alias("shard"))
    return write_parquet(
        alone.select("id", "hub", F.col("id").alias("unit"), "n", "shard")
        .union(start.join(seats, "hub").select("id", "hub", F.col("hub").alias("unit"), "n", "shard")),
        f"{folder}/round-0",
    )


def propagate(links: DataFrame, places: list[int], folder: str) -> DataFrame:
    """``id, hub, unit, n, shard`` of linked documents after moving towards their neighbours.

    ``links`` holds distinct ``(id, hub)``; a document may have several hubs and
    then comes back with the rarest.
    """
    shards, state, least = len(places), seat_groups(links, places, folder), _most_in_small(places)
    if links.count() == state.count():
        return state  # With one hub each, all neighbours are together already.
    idle = 0
    for number in range(1, MOST_ROUNDS + 1):
        room = [max(0, have - taken) for have, taken in zip(places, _per_shard(state, "shard", shards), strict=True)]
        tallies = write_parquet(
            links.join(state.select("id", "shard"), "id").groupBy("hub")
            .agg(*[F.count_if(F.col("shard") == shard).alias(f"n{shard}") for shard in range(shards)]),
            f"{folder}/tallies-{number}",
        )
        around = links.join(tallies, "hub").groupBy("id").agg(
            *[F.sum(f"n{shard}").alias(f"n{shard}") for shard in range(shards)]
        )
        # Ties go to the lower shard number, for all members alike, so that they never swap places.
        ranked = F.array(*[F.struct(F.col(f"n{x}").alias("near"), F.lit(-x).alias("order")) for x in range(shards)])
        # Every second round asks only for shards with room, for those whose first choice stays full.
        wanted = ranked if number % 2 else F.filter(ranked, lambda x: _at(room, -x["order"]) > 0)
        wishes = write_parquet(
            state.join(around, "id").withColumn("best", F.array_max(wanted))
            .select("id", "hub", "unit", "n", "shard", F.when(
                (F.col("n") <= least) & (F.col("best") > F.element_at(ranked, F.col("shard") + 1)), -F.col("best.order")
            ).cast("int").alias("wish")),
            f"{folder}/wishes-{number}",
        )
        flows = {(row.shard, row.wish): row["count"] for row in wishes.where("wish is not null").groupBy("shard", "wish").count().collect()}
        swaps = {(a, b): min(n, flows.get((b, a), 0)) for (a, b), n in flows.items()}
        waiting = [sum(n - swaps[pair] for pair, n in flows.items() if pair[1] == shard) for shard in range(shards)]
        share = [0] * shards**2
        for (a, b), n in flows.items():
            entering = swaps[a, b] + (n - swaps[a, b]) * min(1.0, room[b] / max(1, waiting[b]))
            share[a * shards + b] = int(entering / n * (1 << 20))
        idle = 0 if any(share) else idle + 1
        if idle == 2:
            break
        chance = F.pmod(F.xxhash64("unit", F.lit(number)), F.lit(1 << 20))
        moves = F.col("wish").isNotNull() & (chance < _at(share, F.col("shard") * shards + F.col("wish")))
        state = write_parquet(
            wishes.select("id", "hub", "unit", "n", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")),
            f"{folder}/round-{number}",
        )
    return state


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``id, shard, slot``: shards whose row counts differ by one at most, slots numbered from 0 in each.

    ``nodes`` has a unique, non-null ``id``; ``links`` has ``(id, hub)`` for
    documents that share a hub with another (rows with nulls and repeated rows
    do not count). With fewer documents than shards, some shards stay empty.
    """
    folder = new_location(nodes.sparkSession, "shards")
    total = nodes.count()
    places = [total // shards + (shard < total % shards) for shard in range(shards)]
    links = write_parquet(links.select("id", F.xxhash64("hub").alias("hub")).dropna().distinct(), f"{folder}/links")
    linked = propagate(links, places, folder)

    lot = F.xxhash64("id", F.lit(2))
    together = F.xxhash64("unit", F.lit(2))
    # Unsigned, groups of several documents come before single ones, which leave a full shard first.
    order = F.shiftrightunsigned("hub", 1).bitwiseOR(F.when(F.col("n") > 1, F.lit(0)).otherwise(F.lit(-(1 << 63))))
    linked = linked.withColumn("lot", together).withColumn("order", order)
    seated = write_parquet(numbered(linked, "shard", "order", "lot"), f"{folder}/seated")
    kept = seated.where(F.col("place") < _at(places, "shard"))
    over = seated.where(F.col("place") >= _at(places, "shard"))
    # Groups over the quota stay next to each other; single documents follow in any order.
    rest = over.select("id", "hub", "lot").union(
        nodes.select("id").join(linked.select("id"), "id", "left_anti").select("id", lot.alias("hub"), lot.alias("lot"))
    )
    taken = _per_shard(kept, "shard", shards)
    free = [have - used for have, used in zip(places, taken, strict=True)]
    ends = [sum(free[: shard + 1]) for shard in range(shards)]
    fill = numbered(rest.withColumn("all", F.lit(0)), "all", "hub", "lot")
    shard = sum((F.when(F.col("place") >= end, 1).otherwise(0) for end in ends[:-1]), F.lit(0)).cast("int")
    first = [end - size - used for end, size, used in zip(ends, free, taken, strict=True)]
    fill = fill.withColumn("shard", shard)
    return kept.select("id", "shard", F.col("place").alias("slot")).union(
        fill.select("id", "shard", (F.col("place") - _at(first, "shard")).alias("slot"))
    )


def document_links(docs: DataFrame) -> DataFrame:
    """``id, hub`` for each text and each long line that several documents share.

    ``docs`` has ``id``, the hash ``text_hash`` of the text and the distinct hashes ``lines`` of its long lines.
    """
    hubs = docs.select("id", F.explode(F.array_append("lines", F.xxhash64("text_hash"))).alias("hub"))
    shared = hubs.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").select("hub")
    return hubs.join(shared, "hub", "left_semi").select("id", "hub")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts; equal texts stay together, and texts with common lines meet where they can."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) >= LEAST_LINE)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"),
        F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))).alias("lines"),
    )
    docs = write_parquet(docs, new_location(spark, "document-digests"))
    same = F.struct("size", "text_crc32", "text_hash")
    links = document_links(docs.select("id", F.xxhash64(same).alias("text_hash"), "lines"))
    placed = balanced_shards(docs.select("id"), links)
    return docs.join(placed, "id").select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
