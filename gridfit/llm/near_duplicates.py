"""Groups of documents that share most of their five-word shingles.

1. Each text becomes the set of its distinct shingles, ``SAMPLES`` MinHash values of the set
   and an *odd sketch*: one bit for each place that an odd number of the values falls on.
   Documents with equal sets form one class and are compared once.
2. The MinHash values are cut into bands; classes that agree in a whole band are candidates.
   Members of a band are first compared with its smallest id. Where a band still holds members
   of different groups, it is shuffled into small cells, and members meet one other group's
   member there. That takes as many pairs as there are members, and merges the groups of most
   near copies. Members whose groups are still apart are then all compared; no link is lost.
3. The number of differing sketch bits estimates how similar two sets are, closely so for
   high similarities, and drops most candidates. For members that stay apart, sketches of
   ``FINE_SAMPLES`` values tell near misses from links.
4. The others are confirmed on their full sets: a link needs an intersection of at least
   ``PERCENT`` percent of the union. Groups are the connected components of the links.

With 32 bands of 4 values, two sets of similarity 0.75 miss each other with odds of 5 in a
million, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfit.llm.components import connected_components
from gridfit.llm.staging import broadcast_if_small, staged
from gridfit.llm.words import NON_SPACE, mix, run_hashes, sliced, word_hashes
from gridfit.tables import read_table

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Members of a cell in which different groups meet.
CELL = 32
#: Sketches that differ in more bits than this belong to sets below the threshold: at a
#: similarity of 0.75, 57 bits differ on average, with a standard deviation of 9.
SKETCH_LIMIT = 105
#: The same for larger sketches: 453 bits on average, with a standard deviation of 25.
FINE_SAMPLES, FINE_BITS, FINE_LIMIT = 1024, 4096, 570


def _multipliers(count: int) -> np.ndarray:
    return (mix(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


_MULTIPLIERS, _FINE_MULTIPLIERS = _multipliers(SAMPLES), _multipliers(FINE_SAMPLES)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Per row: the sorted hashes of its distinct shingles.

    A text of fewer words has its whole word sequence as the only shingle.
    """
    hashes, bounds = word_hashes(column, NON_SPACE)
    runs = run_hashes(hashes, SHINGLE)
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        size = last - first
        if size >= SHINGLE:
            out.append(np.unique(runs[first:last - SHINGLE + 1]))
        else:
            out.append(run_hashes(hashes[first:last], size) if size else hashes[:0])
    return out


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray = _MULTIPLIERS) -> np.ndarray:
    """For each multiplier, the smallest product over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    step = (1 << 18) // len(multipliers)
    for at in range(0, len(values), step):
        np.minimum(lowest, (multipliers[:, None] * values[None, at:at + step]).min(1), out=lowest)
    return lowest


def odd_sketches(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity bitmaps of MinHash samples (sets x samples), as 64-bit words."""
    count = samples.shape[1]
    place = mix(samples.astype(np.uint64) * np.uint64(count) + np.arange(count, dtype=np.uint64))
    place = (place % np.uint64(bits)).astype(np.int64)
    place += np.arange(len(samples))[:, None] * bits
    odd = np.bincount(place.ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def _list(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width),
                                    pa.array(np.ascontiguousarray(values).ravel().view(np.int64)))


SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SIGNATURES.split(", ")]
    for batch in sliced(batches):
        sets = shingle_sets(batch.column(1))
        samples = np.stack([min_hashes(x) for x in sets])
        bands = np.arange(BANDS, dtype=np.uint64) * np.ones((len(sets), 1), np.uint64)
        for k in range(ROWS):
            bands = mix(bands + (samples[:, k::ROWS].astype(np.uint64) << np.uint64(20)))
        digest = np.array([[x.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(x))] for x in sets], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
             pa.array(digest[:, 0].copy().view(np.int64)), pa.array(digest[:, 1].copy().view(np.int64)),
             _list(bands), _list(odd_sketches(samples))], names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        sets = shingle_sets(batch.column(1))
        bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))], ["doc_id", "shingles"])


def _fine_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        samples = [min_hashes(x.values.to_numpy().view(np.uint64), _FINE_MULTIPLIERS) for x in batch.column(1)]
        if samples:
            yield pa.RecordBatch.from_arrays([batch.column(0), _list(odd_sketches(np.stack(samples), FINE_BITS))],
                                             ["b", "fine"])


def sketch_distance(a: str, b: str, bits: int = SKETCH_BITS) -> Column:
    """Number of bits in which two odd sketches differ."""
    if bits == SKETCH_BITS:
        return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(bits // 64)), F.lit(0))
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def _stored_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents with the given ids."""
    ids = staged(ids.distinct(), "candidate-ids")
    return staged(documents.join(broadcast_if_small(ids), "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "candidate-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    right = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "b").join(right, "a")
            .select("a", "b", shared.alias("both"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .where(F.lit(100) * F.col("both") >= F.lit(PERCENT) * (F.col("sizes") - F.col("both")))
            .select("a", "b"))


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    return (pairs.join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("of_b")), "b")
            .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("of_a")), "a")
            .where(sketch_distance("of_a", "of_b") <= SKETCH_LIMIT).select("a", "b"))


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """(band, b, root, n): members of bands that hold more than one group, and the bands' sizes."""
    roots = connected_components(links).withColumnRenamed("node", "b")
    grouped = members.join(roots, "b", "left").select("band", "b", F.coalesce("root", "b").alias("root"))
    mixed = (grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
             .where("high > low").select("band", "n"))
    return staged(grouped.join(mixed, "band"), "apart")


def _met(apart: DataFrame) -> DataFrame:
    """(a, b): each member with one member of another group, found in a small cell of its band."""
    cells = apart.withColumn("cell", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / CELL)))
    chosen = (cells.groupBy("band", "cell").agg(F.min(F.struct(F.xxhash64("b", F.lit(1)), "b", "root")).alias("one"))
              .select("band", "cell", F.col("one.b").alias("other"), F.col("one.root").alias("other_root")))
    return (cells.join(chosen, ["band", "cell"]).where("root != other_root")
            .select(F.least("b", "other").alias("a"), F.greatest("b", "other").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and whether it is ``kept``.

    ``component_id`` is the smallest id that a document is linked to over any number of
    links, its own included; that document is kept. Null and empty texts have no shingles
    and are linked with nothing. Rows that repeat an id are one document if their texts
    agree. A row without id joins the group of its text and is kept only if alone there.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signatures = staged(documents.mapInArrow(_signatures, SIGNATURES), "signatures")
    classes = (signatures.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("class_id")))
    leaders = staged(signatures.join(classes.withColumnRenamed("class_id", "doc_id"),
                                     ["set_a", "set_b", "doc_id"], "left_semi")
                     .select("doc_id", "bands", "sketch"), "classes")
    members = leaders.select(F.col("doc_id").alias("b"), F.explode("bands").alias("band"))
    lowest = members.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("most")).where("most > a")
    crowded = staged(members.join(lowest.select("band", "a"), "band"), "bands")

    tried = staged(_alike(crowded.where("b > a").select("a", "b").distinct(), leaders), "tried")
    links = staged(_confirmed(tried, _stored_sets(documents, tried.select(F.explode(F.array("a", "b")).alias("doc_id")))), "links")
    apart = _apart(crowded, links)
    sets = _stored_sets(documents, apart.select(F.col("b").alias("doc_id")))
    links = staged(links.union(_confirmed(_alike(_met(apart), leaders), sets)), "links")
    apart = _apart(apart.select("band", "b"), links)
    fine = sets.mapInArrow(_fine_sketches, "b long, fine array<long>")
    apart = staged(apart.join(leaders.withColumnRenamed("doc_id", "b"), "b").join(fine, "b"), "apart")
    first, second = apart.alias("x"), apart.alias("y")
    pairs = (first.join(second, (F.col("x.band") == F.col("y.band")) & (F.col("x.root") < F.col("y.root"))
                        & (sketch_distance("x.sketch", "y.sketch") <= SKETCH_LIMIT)
                        & (sketch_distance("x.fine", "y.fine", FINE_BITS) <= FINE_LIMIT)
                        # Of the bands that both are in, one tells.
                        & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")))
             .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")))
    roots = connected_components(links.union(_confirmed(staged(pairs, "pairs"), sets)))

    named = classes.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "set_a", "set_b", F.coalesce("root", "class_id").alias("component_id"))
    return (signatures.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select(F.col("doc_id").alias(doc_id), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id"))))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` with one row of each near-duplicate group.

    That is the one with the smallest id. Rows are told apart by a number of their own, so
    ids may repeat or be missing.
    """
    rows = staged(documents.select(F.struct(*documents.columns).alias("document"),
                                   F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_duplicate_groups(rows.select("row", "document.text"), "row")
    members = staged(groups.join(rows.select("row", "document.doc_id"), "row")
                     .select("row", "doc_id", "component_id"), "members")
    first = (members.groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("component_id", F.col("first.row").alias("first")))
    copies = (members.join(broadcast_if_small(staged(first, "first")), "component_id")
              .where("row != first").select("row"))
    return rows.join(broadcast_if_small(staged(copies, "copies")), "row", "left_anti").select("document.*")


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and which document of each group to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
