"""Log probabilities of texts under a word-pair model kept in a log-frequency Bloom filter.

The filter holds how often every word and every pair of neighbouring words occurs in the
training texts. A gram seen ``c`` times is entered once for each level up to 1 + log2(c), and
once for each binary digit 1 of ``c`` below the highest. Asking for level 1, 2, ... until one
is missing gives the order of magnitude, and asking for the digits below it gives the count.

All counts that a probability needs are read from the filter, for frequent and rare words alike.
As the pairs that begin with a word are as many as the word, the chances of all words that may
follow it add up to 1. A false answer of the filter can only make a count too high.

The filter is cut into segments by gram hash. Their number follows the training tokens, so
that half a byte belongs to each token whatever the size of the corpus. A segment is built by
one task from pre-counted lists and stays a row of a stored table. To score texts, each slice
of them sends the grams it holds to their segments, and the answers are brought back to it:
no task or machine ever holds more than a few segments.

Words are runs of anything but ASCII white space, A-Z lower-cased. Every text ends with an
end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.staging import staged
from gridfit.llm.words import NON_SPACE, mix, sliced, word_hashes
from gridfit.tables import read_table

#: For the exact single-word score, counts of words seen in more than one of so many tokens are
#: sent to the workers; those of other words are joined. The results are the same.
FREQUENT = 1 << 19
SEGMENT_TOKENS, SEGMENT_BITS = 1 << 19, 1 << 21
#: Text bytes that are scored together, on average.
SLICE_BYTES = 1 << 22
PROBES, DIGITS = 3, 48
#: Share of the pair model in a token's probability; the rest is the single-word model.
PAIR_SHARE = 0.6

_END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0x9FB21C651E98DF25)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end token after each row's words, and where rows begin."""
    words, bounds = word_hashes(column, NON_SPACE)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def pairs(token: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every token: the hash of it and the one before; a row's first follows an end token."""
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[bounds[:-1][bounds[:-1] < len(token)]] = _END
    return mix(before * _PAIR + token)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words, counts = np.unique(tokens(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def _placed(grams: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment of each gram and the 32 bits that tell it from others there."""
    segment = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    return segment.astype(np.int64), (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _by_segment(grams: np.ndarray, segments: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Of sorted grams: the segments they are in, where the grams of each begin, and their other bits."""
    segment, rest = _placed(grams, segments)
    begins = np.flatnonzero(np.diff(segment, prepend=-1))
    return segment[begins], pa.array(np.append(begins, len(grams)), pa.int32()), rest


def _gram_lists(segments: int):
    """Counted grams of each slice, one list per segment."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            token, bounds = tokens(batch.column(0))
            grams, counts = np.unique(np.concatenate([token, pairs(token, bounds)]), return_counts=True)
            segment, offsets, rest = _by_segment(grams, segments)
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment), pa.ListArray.from_arrays(offsets, pa.array(rest.view(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))],
                ["segment", "grams", "counts"])

    return lists


def _places(grams: np.ndarray, entry: int) -> Iterator[np.ndarray]:
    """For each probe, the places in a segment that stand for an entry (level or digit) of the grams."""
    key = mix(grams.astype(np.uint64) * np.uint64(2 * DIGITS) + np.uint64(entry))
    for probe in range(PROBES):
        yield ((key >> np.uint64(21 * probe)) & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)


def _entered(bits: np.ndarray, grams: np.ndarray, entry: int) -> np.ndarray:
    """Which of the grams (by number) have the entry in a segment."""
    found = np.ones(len(grams), bool)
    for place in _places(grams, entry):
        found &= (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return np.flatnonzero(found)


def build_segment(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter bits of distinct grams with their counts."""
    top = np.frexp(counts.astype(float))[1]
    flags = np.zeros(SEGMENT_BITS, np.uint8)
    for level in range(1, int(top.max(initial=0)) + 1):
        below = (top > level) & (counts >> (level - 1) & 1 == 1)
        for entry, held in ((level, top >= level), (DIGITS + level, below)):
            for place in _places(grams[held], entry):
                flags[place] = 1
    return np.packbits(flags, bitorder="little").tobytes()


def read_counts(segment: bytes, grams: np.ndarray) -> np.ndarray:
    """The counts of grams by a segment's answers."""
    bits = np.frombuffer(segment, np.uint8)
    top, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for level in range(1, DIGITS):
        left = left[_entered(bits, grams[left], level)]
        if not len(left):
            break
        top[left] = level
    counts = np.where(top > 0, 1 << np.maximum(top - 1, 0), 0)
    for level in range(1, int(top.max(initial=0))):
        left = np.flatnonzero(top > level)
        counts[left[_entered(bits, grams[left], DIGITS + level)]] += 1 << (level - 1)
    return counts


def _segment(rows: pa.Table) -> pa.Table:
    """The filter segment of all lists of one segment."""
    grams = rows["grams"].combine_chunks().flatten().to_numpy().view(np.uint32)
    counts = rows["counts"].combine_chunks().flatten().to_numpy()
    order = np.argsort(grams, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(grams[order]) != 0]))
    grams, counts = grams[order][first], np.add.reduceat(counts[order].astype(np.int64), first)
    return pa.table({"segment": [rows["segment"][0].as_py()],
                     "bits": pa.array([build_segment(grams, counts)], pa.binary())})


@dataclass(frozen=True)
class Model:
    """The stored filter (segment, bits), exact counts of frequent words, and the training totals."""

    filter: DataFrame
    segments: int
    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def scale(self) -> float:
        return self.tokens + 0.1 * (self.distinct + 1)


def segments_for(total: int) -> int:
    """Number of filter segments for so many training tokens."""
    return max(1, -(-total // SEGMENT_TOKENS))


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """A model of the column ``text``, and the exact count of every word (word, count)."""
    texts = texts.select("text")
    counts = staged(texts.mapInArrow(_word_counts, "word long, count long")
                    .groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    known = counts.where(F.col("count") * FREQUENT > total).toArrow()
    words = known["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    segments = segments_for(total)
    built = (texts.mapInArrow(_gram_lists(segments), "segment long, grams array<int>, counts array<int>")
             .groupBy("segment").applyInArrow(_segment, "segment long, bits binary"))
    return Model(staged(built, "filter"), segments, words[order], known["count"].to_numpy()[order], total,
                 distinct), counts


def _questions(segments: int):
    """The distinct grams of a slice, one list per segment."""
    def lists(texts: pa.Table) -> pa.Table:
        token, bounds = tokens(texts["text"].combine_chunks())
        segment, offsets, rest = _by_segment(np.unique(np.concatenate([token, pairs(token, bounds)])), segments)
        return pa.table({"slice": pa.array(np.full(len(segment), texts["slice"][0].as_py())), "segment": segment,
                         "grams": pa.ListArray.from_arrays(offsets, pa.array(rest.view(np.int32)))})

    return lists


def _answers(asked: pa.Table, segment: pa.Table) -> pa.Table:
    """For each gram of the lists, its count in a byte; counts from 255 on follow in ``large``."""
    grams = [x.values.to_numpy().view(np.uint32) for x in asked["grams"]]
    rest = np.concatenate([np.empty(0, np.uint32), *grams])
    counts = read_counts(segment["bits"][0].as_py(), rest) if segment.num_rows else np.zeros(len(rest), np.int64)
    ends = np.cumsum([0, *map(len, grams)])
    lists = [counts[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return asked.select(["slice", "segment"]).append_column(
        "counts", pa.array([np.minimum(x, 255).astype(np.uint8).tobytes() for x in lists], pa.binary())).append_column(
        "large", pa.array([x[x >= 255] for x in lists], pa.list_(pa.int64())))


def _answered(grams: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The count of each gram of a slice."""
    answers = answers.sort_by("segment")
    counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.uint8).astype(float)
    counts[counts == 255] = answers["large"].combine_chunks().flatten().to_numpy()
    # The lists held the distinct grams in order.
    return counts[np.unique(grams, return_inverse=True)[1]]


def _exact(token: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Exact counts, 0 for words that are not frequent."""
    if not len(words):
        return np.zeros(len(token), np.int64)
    at = np.minimum(np.searchsorted(words, token), len(words) - 1)
    return np.where(words[at] == token, counts[at], 0)


def probability(count: np.ndarray, together: np.ndarray, before: np.ndarray, total: int, scale: float) -> np.ndarray:
    """Chance of a word seen ``count`` times after one seen ``before`` times, ``together`` in a row.

    After a word that the training texts don't hold, the single-word model decides alone.
    """
    single = (np.minimum(count, total) + 0.1) / scale
    together = np.minimum(together, np.minimum(before, count))
    return np.where(before > 0, PAIR_SHARE * together / np.maximum(before, 1) + (1 - PAIR_SHARE) * single, single)


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"


def _score(frequent, total: int, scale: float):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        token, bounds = tokens(texts["text"].combine_chunks())
        count, together = np.split(_answered(np.concatenate([token, pairs(token, bounds)]), answers), 2)
        before = np.empty_like(count)
        before[1:] = count[:-1]
        before[bounds[:-1]] = count[bounds[1:] - 1]
        chance = probability(count, together, before, total, scale)
        exact = _exact(token, *frequent.value)
        rare = exact == 0
        base = np.where(rare, 0, np.log10((exact + 0.1) / scale))
        sums = lambda values: pa.array(np.add.reduceat(values, bounds[:-1]))
        offsets = np.concatenate([[0], np.cumsum(rare)])[bounds]
        return pa.Table.from_arrays(
            [texts["doc_id"], pa.array(np.diff(bounds)), sums((~rare).astype(np.int64)), sums(base),
             sums(np.log10(chance)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(token[rare].view(np.int64)))],
            ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return score


def score_texts(documents: DataFrame, model: Model, counts: DataFrame, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Log10 probability of every text, and the exact single-word score beside it.

    Null and empty texts consist of their end token. ``n_known`` counts tokens that the
    training texts hold. Words too rare for the workers' table are looked up in ``counts``
    by a join; none of them can be frequent enough to unbalance it.
    """
    frequent = documents.sparkSession.sparkContext.broadcast((model.words, model.counts))
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # A slice is known by what its rows hold, so its texts needn't be stored to be met again.
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // SLICE_BYTES))).groupBy("slice")
    asked = texts.applyInArrow(_questions(model.segments), "slice long, segment long, grams array<int>")
    answers = asked.groupBy("segment").cogroup(model.filter.groupBy("segment")).applyInArrow(
        _answers, "slice long, segment long, counts binary, large array<long>")
    rows = texts.cogroup(answers.groupBy("slice")).applyInArrow(_score(frequent, model.tokens, model.scale), SCORES)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    count = F.coalesce("count", F.lit(0))
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10((count + 0.1) / F.lit(float(model.scale)))).alias("more"),
                 F.count_if(count > 0).alias("found")))
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("doc_id").alias(doc_id), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def held_out(doc_id: str = "doc_id"):
    """A tenth of the ids, whose texts the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of those that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model, counts = train(documents.where(~held_out()))
    return score_texts(documents, model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
