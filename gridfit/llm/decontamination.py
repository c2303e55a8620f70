"""Finding benchmark passages inside documents by winnowing.

Texts are compared by their words: runs of letters and digits, A-Z lower-cased. A *window*
is ``WINDOW`` consecutive words of a benchmark item; an item with fewer words is one
window. Every k-gram of words has a hash, and each window keeps its smallest one as
fingerprint. Equal windows have equal fingerprints, so joining the fingerprints of
documents and items finds every shared window; each match is then extended to the whole
window before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.words import ALPHANUMERIC, run_hashes, run_starts, word_hashes
from gridfit.tables import read_table

WINDOW = 10
GRAM = 5
#: Benchmark words whose index is sent to the tasks at once (about 40 bytes a word). A larger
#: benchmark is searched for in several such blocks, one after the other.
BLOCK_WORDS = 2_000_000


def window_fingerprints(hashes: np.ndarray, size: int, gram: int = GRAM) -> np.ndarray:
    """Per first word: the smallest k-gram hash of the ``size`` words from there on."""
    gram = min(gram, size)
    grams = run_hashes(hashes, gram)
    count = max(len(hashes) - size + 1, 0)
    lowest = grams[:count].copy()
    for k in range(1, size - gram + 1):
        np.minimum(lowest, grams[k:k + count], out=lowest)
    return lowest


class PassageIndex:
    """Windows of a block of benchmark items, by fingerprint and by their whole words."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.names = np.array([name for name, _ in items], dtype=object)
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for k, (_, words) in enumerate(items):
            size = min(window, len(words))
            if size:
                whole = run_hashes(words, size)
                found.setdefault(size, []).append(
                    (window_fingerprints(words, size), whole, np.full(len(whole), k)))
        self.by_size = {}
        for size, parts in sorted(found.items()):
            prints, whole, owner = map(np.concatenate, zip(*parts, strict=True))
            order = np.lexsort((owner, whole))
            self.by_size[size] = np.unique(prints), whole[order], owner[order]

    def hits(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(window size, first words of the windows found, item numbers of each first word)."""
        for size, (prints, whole, owner) in self.by_size.items():
            lowest = window_fingerprints(hashes, size)
            if not len(lowest):
                continue
            new = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
            known = _among(lowest[new], prints)
            runs = np.diff(np.append(new, len(lowest)))
            start = np.flatnonzero(np.repeat(known, runs) & run_starts(bounds, size, len(hashes))[:len(lowest)])
            if not len(start):
                continue
            # Extend: the whole window must be an item's, not just its fingerprint.
            spelled = _spelled(hashes, start, size)
            left, right = np.searchsorted(whole, spelled), np.searchsorted(whole, spelled, "right")
            real = right > left
            start, left, right = start[real], left[real], right[real]
            if len(start):
                repeats = right - left
                at = np.repeat(start, repeats)
                steps = np.arange(len(at)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                yield size, at, owner[np.repeat(left, repeats) + steps]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def _spelled(hashes: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """``run_hashes`` for the runs that begin at ``start`` only."""
    words = hashes[start[:, None] + np.arange(size)]
    return run_hashes(words.ravel(), size)[::size]


RESULT = "n_words long, spans array<struct<first: long, last: long>>, items array<string>"


def _mark(index, text: str):
    """Adds what the windows of one index find to the spans and items found before."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: PassageIndex = index.value
        for batch in batches:
            at = {name: k for k, name in enumerate(batch.schema.names)}
            hashes, bounds = word_hashes(batch.column(at[text]), ALPHANUMERIC)
            rows = batch.num_rows
            spans, items = batch.column(at["spans"]).to_pylist(), batch.column(at["items"]).to_pylist()
            starts, sizes, docs, owners = [], [], [], []
            for size, start, owner in passages.hits(hashes, bounds):
                starts.append(start)
                sizes.append(np.full(len(start), size))
                owners.append(owner)
                docs.append(np.searchsorted(bounds, start, "right") - 1)
            if starts:
                starts, sizes, docs, owners = map(np.concatenate, (starts, sizes, docs, owners))
                order = np.argsort(docs, kind="stable")
                edges = np.flatnonzero(np.diff(docs[order])) + 1
                for part in np.split(order, edges):
                    doc = int(docs[part[0]])
                    first = starts[part] - bounds[doc]
                    new = np.unique(np.stack([first, first + sizes[part]], 1), axis=0)
                    old = [(s["first"], s["last"]) for s in spans[doc]]
                    spans[doc] = [{"first": a, "last": b} for a, b in _merged(old + new.tolist())]
                    names = {str(x) for x in passages.names[np.unique(owners[part])]}
                    items[doc] = sorted(names | set(items[doc]))
            columns = list(batch.columns)
            columns[at["n_words"]] = pa.array(np.diff(bounds), pa.int64())
            columns[at["spans"]] = pa.array(spans, batch.schema.field("spans").type)
            columns[at["items"]] = pa.array(items, batch.schema.field("items").type)
            assert len(bounds) == rows + 1
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return find


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [tuple(x) for x in out]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = word_hashes(batch.column(1), ALPHANUMERIC)
        words = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), words], ["item", "words"])


def find_passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of each document that lie in a benchmark window, and the items they come from.

    Returns one row per document: its id, ``n_words``, ``spans`` (word positions from
    ``first`` up to but not including ``last``, merged and in order) and ``items`` (ids as
    sorted strings). Null and empty texts have no words and no spans; null and empty items
    are found nowhere. Equal items are all listed. Items without id are listed as "".
    """
    spark = documents.sparkSession
    words = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text"))
    words = words.mapInArrow(_item_words, "item string, words array<long>")
    total = words.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    found = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                             F.lit(0).cast("long").alias("n_words"),
                             F.expr("cast(array() as array<struct<first: long, last: long>>)").alias("spans"),
                             F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = words.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        index = PassageIndex([(row["item"], np.array(row["words"], np.int64).view(np.uint64))
                              for row in part.toLocalIterator()], window)
        found = found.mapInArrow(_mark(spark.sparkContext.broadcast(index), "text"), found.schema)
    return found.drop("text").withColumnRenamed("doc_id", doc_id)


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no window of a benchmark item."""
    rows = documents.select(F.struct(*documents.columns).alias("document"), "text")
    return find_passages(rows, benchmark, "document").where("size(spans) = 0").select("document.*")


def n_covered(spans: str = "spans"):
    """Number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def benchmark_hits(spark, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats benchmark items, and a digest of which ones."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", n_covered().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
