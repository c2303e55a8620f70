"""The best documents for each of many queries, ranked by shared terms.

Queries are the rows of an ``items`` table. Their terms are known before any document is read,
so a document matters only through how often it holds those terms, and through its length:

1. One pass over the texts restricts every document to the items' vocabulary: a *bag* of
   (term, occurrences), and its number of terms.
2. Documents with the same bag and the same length penalty form one class. They are brought
   together by a hash and compared in full. Copies and near copies fall into few classes.
3. Every class is scored once against all items. A task keeps an item's best classes only.
   The k best documents of an item lie in its k best classes, if ties go by smallest id.
4. The classes that remain are expanded into their members, by ascending id.

Terms are compared by 64-bit hashes. A large ``items`` table is worked through in blocks of
bounded size, each with a pass of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfit.llm.staging import staged
from gridfit.llm.words import ALPHANUMERIC, sliced_by_size, text_bytes, word_hashes
from gridfit.tables import read_table

TOP = 20
#: Terms of items, counted per item, that a pass over the documents takes.
BLOCK_TERMS = 4_000_000
#: Scores and products that a task works out at a time.
CHUNK = 1_000_000
#: Stands for a missing document id, which ranks first among equals.
_NO_ID = -1 << 63


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced_by_size(batches):
        terms, bounds = word_hashes(batch.column(1), ALPHANUMERIC)
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(terms.view(np.int64))],
                                         ["item_id", "term"])


def _bags(vocabulary):
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in sliced_by_size(batches):
            terms, bounds = word_hashes(batch.column(1), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            shared = np.flatnonzero(known[at] == terms)
            row = np.searchsorted(bounds, shared, "right") - 1
            keys, times = np.unique(row * len(known) + at[shared], return_counts=True)
            bag = np.stack([keys % len(known), times], 1).astype(np.uint32)
            ends = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(known)) * 8
            column = pa.Array.from_buffers(pa.binary(), batch.num_rows,
                                           [None, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(bag)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds)), column],
                                             ["doc_id", "n_terms", "bag"])

    return bags


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and occurrences of a column of bags, and where each row's terms begin."""
    data, bounds = text_bytes(column)
    pairs = data[bounds[0]:bounds[-1]].view(np.uint32).reshape(-1, 2).astype(np.int64)
    return pairs[:, 0], pairs[:, 1], (bounds - bounds[0]) // 8


def _frequencies(size: int):
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            terms, _, bounds = _unpacked(batch.column(0))
            np.add.at(total, terms, np.repeat(batch.column(1).to_numpy(), np.diff(bounds)))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    return frequencies


class _Best:
    """The best classes of every item so far: score, then smallest document, then class."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.rows, self.waiting = np.empty((0, 4), np.int64), []

    def add(self, scores: np.ndarray, first: np.ndarray, ids: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        self.waiting.append(np.stack([item, scores[row, item], first[row], ids[row]], 1))
        if sum(map(len, self.waiting)) > max(CHUNK // 4, 2 * len(self.rows)):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.waiting])
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows, self.waiting = rows[place < self.top], []
        full = rows[place == self.top - 1]
        self.least[full[:, 0]] = full[:, 1]
        return self.rows


def _scores(plan, top: int):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per term: its items begin at ``begins`` and take its weight, times its repeats there.
        begins, item, weight, items = plan.value
        best = _Best(items, top)
        for batch in batches:
            terms, times, bounds = _unpacked(batch.column(3))
            ids, first, penalty = (batch.column(k).to_numpy() for k in range(3))
            value = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(penalty, np.diff(bounds)))
            uses = begins[terms + 1] - begins[terms]
            work = np.concatenate([[0], np.cumsum(uses)])[bounds] + items * np.arange(len(bounds))
            at = 0
            while at < len(ids):
                stop = max(int(np.searchsorted(work, work[at] + CHUNK, "right")) - 1, at + 1)
                part = slice(bounds[at], bounds[stop])
                use = uses[part]
                entry = np.arange(use.sum()) + np.repeat(begins[terms[part]] - np.cumsum(use) + use, use)
                row = np.repeat(np.repeat(np.arange(stop - at), np.diff(bounds[at:stop + 1])), use)
                found = np.zeros((stop - at) * items, np.int64)
                np.add.at(found, row * items + item[entry], weight[entry] * np.repeat(value[part], use))
                best.add(found.reshape(-1, items), first[at:stop], ids[at:stop])
                at = stop
        rows = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, k].copy()) for k in range(4)],
                                         ["item", "score", "first", "class"])

    return scores


def _first(rows: DataFrame, count: int, keys: str, *order) -> DataFrame:
    """The first ``count`` rows of every key, numbered by ``rank`` from 1."""
    return (rows.withColumn("rank", F.row_number().over(Window.partitionBy(keys).orderBy(*order)))
            .where(F.col("rank") <= count))


def _ranked(documents: DataFrame, block: pa.Table, top: int) -> DataFrame:
    """``ranked_documents`` for one block of items, given as (item_id, term, times)."""
    spark = documents.sparkSession
    names = pc.unique(block["item_id"])
    item = pc.index_in(block["item_id"], names).to_numpy()
    vocabulary, term = np.unique(block["term"].to_numpy().view(np.uint64), return_inverse=True)

    bags = staged(documents.mapInArrow(_bags(spark.sparkContext.broadcast(vocabulary)),
                                       "doc_id long, n_terms long, bag binary").where("n_terms > 0"), "bags")
    n, total = bags.agg(F.count("*"), F.sum("n_terms")).first()
    penalty = F.expr(f"75 + (25 * n_terms * {n}) div {total or 1}")
    bags = bags.select("doc_id", "bag", penalty.alias("m")).withColumn("hash", F.xxhash64("bag", "m"))
    classes = staged(bags.where(F.length("bag") > 0).groupBy("hash", "m", "bag")
                     .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                     .withColumn("class", F.monotonically_increasing_id()), "classes")

    seen = classes.select("bag", "n").mapInArrow(_frequencies(len(vocabulary)), "term long, df long")
    df = np.zeros(len(vocabulary), np.int64)
    for row in seen.groupBy("term").agg(F.sum("df")).collect():
        df[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    order = np.argsort(term, kind="stable")
    plan = spark.sparkContext.broadcast((
        np.searchsorted(term[order], np.arange(len(vocabulary) + 1)), item[order],
        (weights[term] * block["times"].to_numpy())[order], len(names)))
    found = (classes.select("class", "first", "m", "bag")
             .mapInArrow(_scores(plan, top), "item long, score long, first long, class long"))
    winners = staged(_first(found, top, "item", F.desc("score"), "first", "class").drop("rank", "first"), "winners")

    chosen = classes.join(winners.select("class").distinct(), "class", "left_semi").select("class", "hash", "m", "bag")
    members = _first(bags.join(chosen, ["hash", "m", "bag"]).select("class", "doc_id"), top, "class", "doc_id")
    ranked = _first(winners.join(members.drop("rank"), "class"), top, "item", F.desc("score"), "doc_id")
    ids = spark.createDataFrame(list(enumerate(names.to_pylist())), "item long, item_id long")
    return ranked.join(ids, "item").select("item_id", "rank", F.expr(f"nullif(doc_id, {_NO_ID})").alias("doc_id"), "score")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores above 0.

    Both tables have an id and ``text``. Terms are runs of letters and digits, A-Z
    lower-cased; a rare term counts more, a further occurrence counts less, and so do terms of
    long documents. Equal scores rank by ascending id, a missing id first. Each row of
    ``documents`` is a document. Rows of ``items`` with one id form one item, exact repeats
    aside. Null texts have no terms; items without any get no rows.
    """
    spark = documents.sparkSession
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    terms = staged(items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
                   .mapInArrow(_item_terms, "item_id long, term long")
                   .groupBy("item_id", "term").agg(F.count("*").alias("times")), "item-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            found = _ranked(documents, part, top)
            out = found if blocks == 1 else out.union(staged(found, "ranked"))
    return out


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The documents closest to every benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
