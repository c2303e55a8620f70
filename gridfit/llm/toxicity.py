"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

A text's features are its distinct character n-grams, hashed to ``BUCKETS`` places. Each is
scaled by the log ratio of how often it occurs in toxic and in other labelled texts; a
logistic regression over the scaled features gives the score. The ratios count all labelled
texts. The regression is fitted on at most ``FIT_ROWS`` of them, half of each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.staging import broadcast_if_small, staged
from gridfit.llm.words import character_grams
from gridfit.tables import read_table

GRAM = 5
BUCKETS = 1 << 18
#: Labelled texts that the regression sees; the nearest to zero of a hash of their ids.
FIT_ROWS = 6_000
#: Standard errors by which a ratio must differ from zero to count.
DEVIATIONS = 3
EPOCHS, BATCH, STEP, PENALTY = 12, 50, 0.1, 1e-4
THRESHOLD = 0.3


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    intercept: float


def features(column: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every distinct n-gram of each text, in order; only ``used`` buckets."""
    found, last = [np.empty(0, np.int64)], np.empty(0, np.int64)
    for row, grams in character_grams(column, GRAM):
        bucket = (grams >> np.uint64(46)).astype(np.int64)
        if used is not None:
            kept = np.flatnonzero(used[bucket])
            row, bucket = row[kept], bucket[kept]
        pairs = np.unique(row * BUCKETS + bucket)
        if not len(pairs):
            continue
        # A text that goes on from the piece before has given some of its buckets already.
        ahead = np.searchsorted(pairs, (last[-1] // BUCKETS + 1) * BUCKETS) if len(last) else 0
        pairs = np.concatenate([np.setdiff1d(pairs[:ahead], last, assume_unique=True), pairs[ahead:]])
        found.append(pairs)
        if len(pairs):
            same = pairs[pairs // BUCKETS == pairs[-1] // BUCKETS]
            last = np.concatenate([last, same]) if len(last) and last[-1] // BUCKETS == same[-1] // BUCKETS else same
    pairs = np.concatenate(found)
    return pairs // BUCKETS, pairs % BUCKETS


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a bucket, summed over the task's rows."""
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        row, bucket = features(batch.column(0))
        for label in (0, 1):
            total[label] += np.bincount(bucket[toxic[row] == label], minlength=BUCKETS)
    seen = np.flatnonzero(total.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])],
                                     ["bucket", "clean", "toxic"])


def _fit_rows(used: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bucket = features(batch.column(0), used)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(bounds), pa.array(bucket.astype(np.int32)))],
                ["toxic", "buckets"])

    return rows


def _regression(rows: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the scaled features by adaptive gradient steps over small batches."""
    weights, intercept = np.zeros(BUCKETS), 0.0
    seen, seen_all = np.full(BUCKETS, 1e-6), 1e-6
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        shuffled = order.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            part = shuffled[at:at + BATCH]
            bucket = np.concatenate([rows[k] for k in part])
            row = np.repeat(np.arange(len(part)), [len(rows[k]) for k in part])
            scaled = ratios[bucket]
            margin = np.bincount(row, weights[bucket] * scaled, len(part)) + intercept
            miss = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[part]
            slope = np.bincount(bucket, miss[row] * scaled, BUCKETS) / len(part)
            touched = np.flatnonzero(slope)
            slope = slope[touched] + PENALTY * weights[touched]
            seen[touched] += slope ** 2
            weights[touched] -= STEP * slope / np.sqrt(seen[touched])
            seen_all += miss.mean() ** 2
            intercept -= STEP * miss.mean() / np.sqrt(seen_all)
    return weights * ratios, intercept


def log_ratios(counts: np.ndarray, texts: list[int]) -> np.ndarray:
    """Log ratio of each bucket's share of toxic texts to its share of others.

    ``counts`` has the texts of either label that hold a bucket. Ratios are drawn towards
    zero by ``DEVIATIONS`` standard errors, so that chance differences carry no weight.
    """
    share = (counts + 0.5) / (np.array(texts)[:, None] + 1)
    ratio = np.log(share[1] / share[0])
    error = np.sqrt((1 / (counts + 0.5)).sum(0))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - DEVIATIONS * error, 0)


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows without label or id are not learnt from; of several labels the highest counts.
    With texts of one label only, every text gets the same score.
    """
    known = staged(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
                   .agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "labels")
    share = dict.fromkeys((0, 1), 0) | {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    texts = documents.select("doc_id", "text")
    counts = (texts.join(broadcast_if_small(known), "doc_id").select("text", "toxic")
              .mapInArrow(_counts, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean"), F.sum("toxic")).toPandas().to_numpy())
    total = np.zeros((2, BUCKETS))
    if len(counts):
        total[:, counts[:, 0]] = counts[:, 1:].T
    ratios = log_ratios(total, [share[0], share[1]])
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS // 2)
              for label in (0, 1)]
    rows = (texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")
            .mapInArrow(_fit_rows(ratios != 0), "toxic int, buckets array<int>").toArrow())
    toxic = rows["toxic"].to_numpy().astype(float)
    lists = rows["buckets"].combine_chunks()
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    weights, intercept = _regression([values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], toxic, ratios)
    seen = toxic.sum(), len(toxic) - toxic.sum()
    if all(seen) and all(share.values()):
        # The sample has equal parts; shift to the labels' real shares.
        intercept += np.log(share[1] / share[0]) - np.log(seen[0] / seen[1])
    return Model(weights, float(intercept))


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = model.value.weights, model.value.intercept
        used = weights != 0
        for batch in batches:
            row, bucket = features(batch.column(1), used)
            margin = np.bincount(row, weights[bucket], batch.num_rows) + intercept
            score = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return score


def score_texts(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row; null and empty texts get the score of no features."""
    table = documents.sparkSession.sparkContext.broadcast(model)
    return (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_score(table), "doc_id long, score double").withColumnRenamed("doc_id", doc_id))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the ids, whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of those that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_texts(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
