"""Packing documents into shards of near-equal bytes, copies staying together.

Equal texts form one indivisible group. Groups are sorted by size, and each goes into the
bin with the tightest remaining capacity that still holds it; the bins are kept in a
balanced order by what they have left. The smallest capacity at which the groups fit the
wanted number of shards is found by bisection.

Only groups that are large against a shard are packed one by one; there can be no more than
``FINE`` of them per shard. All smaller groups are first bundled by hash into ``FINE``
bundles per shard, so what is packed has a fixed size whatever the table holds. A group
larger than a whole shard can't stay together: its rows are dealt out over all bundles.
All others do, even if there are so many large ones that some shards must take two.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.staging import staged
from gridfit.tables import read_table

FINE = 1000
#: Rows that are numbered by one task.
BLOCK_ROWS = 100_000


def pack(sizes: list[int], capacity: int) -> list[int]:
    """Best-fit decreasing: the bin of each size; opens as many bins as it needs.

    A size above the capacity gets a bin of its own.
    """
    left: list[tuple[int, int]] = []
    out, bins = [0] * len(sizes), 0
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        at = bisect_left(left, (sizes[k], -1))
        if at < len(left):
            room, chosen = left.pop(at)
        else:
            room, chosen, bins = capacity, bins, bins + 1
        insort(left, (room - sizes[k], chosen))
        out[k] = chosen
    return out


def pack_evenly(sizes: list[int], bins: int) -> list[int]:
    """The packing into at most ``bins`` bins whose capacity is smallest."""
    low = max(-(-sum(sizes) // bins), max(sizes, default=0), 1)
    high = 2 * low
    while max(pack(sizes, high), default=0) >= bins:
        high *= 2
    while low < high:
        middle = (low + high) // 2
        if max(pack(sizes, middle), default=0) < bins:
            high = middle
        else:
            low = middle + 1
    return pack(sizes, high)


def assign_shards(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place in the shard for every row, with the row's size and text checksum.

    ``size`` is the text's UTF-8 bytes plus one; null texts count as empty. ``slot`` numbers
    the rows of a shard from 0 without gaps. Repeated rows are rows of their own.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = staged(documents.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("digest")), "sizes")
    group = ["digest", "text_crc32", "size"]
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    shard_bytes = -(-(total or 0) // shards)
    bundles = FINE * shards
    large = rows.groupBy(*group).agg(F.sum("size").alias("bytes")).where(F.col("bytes") * FINE > shard_bytes)
    split = large.select(*group, (F.col("bytes") > shard_bytes).alias("split"))
    bundle = F.pmod(F.when(F.col("split"), F.xxhash64("doc_id", "digest")).otherwise(F.col("digest")),
                    F.lit(bundles))
    placed = rows.join(F.broadcast(split), group, "left").withColumn(
        "item", F.when(F.col("split") == F.lit(False), F.concat_ws("-", *group))
        .otherwise(bundle.cast("string")))
    items = placed.groupBy("item").agg(F.sum("size").alias("bytes")).orderBy("item").collect()
    bins = pack_evenly([x["bytes"] for x in items], shards)
    table = documents.sparkSession.createDataFrame(
        [(x["item"], shard) for x, shard in zip(items, bins, strict=True)], "item string, shard int")
    placed = placed.join(F.broadcast(table), "item")
    return _numbered(placed, count, "shard").select(
        F.col("doc_id").alias(doc_id), "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame, count: int, shard: str) -> DataFrame:
    """Adds ``slot``: each row's place in its shard. Blocks of rows are numbered separately."""
    blocks = max(1, count // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks)).cast("int"))
    before = (rows.groupBy(shard, "block").agg(F.count("*").alias("n"))
              .withColumn("first", F.expr(f"sum(n) over (partition by {shard} order by block) - n")))
    place = F.expr(f"row_number() over (partition by {shard}, block order by doc_id, text_crc32) - 1")
    return (rows.withColumn("place", place).join(before.select(shard, "block", "first"), [shard, "block"])
            .withColumn("slot", (F.col("first") + F.col("place")).cast("long")))


def balanced_shards(spark, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts in the same shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
