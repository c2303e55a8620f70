"""Packing tokenised documents into training sequences of a fixed length.

1. Every document becomes token ids and an end token. Documents longer than a sequence are
   cut into pieces of full length; the first piece takes what is left over.
2. Only the histogram of piece lengths, one number per length, goes to the driver. There,
   patterns of two or three lengths that fill a sequence exactly are given repeat counts by
   non-negative least squares, so that together they use up the histogram. Counts are
   rounded down, and best-fit-decreasing packing of whole groups of equal pieces takes the rest.
3. The plan says where the n-th piece of a length goes. Pieces are numbered within their
   length by adding up counts per partition, and look up their place. No text is moved.

The plan's size depends on the sequence length alone, never on the number of documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfit.llm.byte_pairs import default_rank_file, read_ranks
from gridfit.llm.staging import staged
from gridfit.llm.words import UNICODE_SPACE, sliced_by_size
from gridfit.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Rounds of the least-squares fit. More of them leave fewer pieces to the packing of the rest.
FIT_ROUNDS = 300

#: The vocabulary's split pattern.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space too long for the pattern's look-ahead. Each is one token piece.
_LONG_SPACE = re.compile(f"([{UNICODE_SPACE}]{{1000,}}(?![^{UNICODE_SPACE}]))")

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class TextEncoder:
    """Token ids of whole texts, of any length."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken
        self._texts, self._runs = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                   for pattern in (PATTERN, r"\s+"))

    def ids(self, text: str) -> np.ndarray:
        parts = _LONG_SPACE.split(text)
        found = [np.array((self._runs if k % 2 else self._texts).encode_ordinary(part), np.uint32)
                 for k, part in enumerate(parts)]
        return found[0] if len(found) == 1 else np.concatenate(found)


def _cut(ranks, size: int, end_token: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = None, np.array([end_token], np.uint32)
        for batch in sliced_by_size(batches):
            encoder = encoder or TextEncoder(ranks.value)
            ids = [part for text in batch.column(1) for part in (encoder.ids(text.as_py() or ""), end)]
            totals = np.array([len(x) for x in ids], np.int64).reshape(-1, 2).sum(1)
            pieces = -(-totals // size)
            row = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = totals[row] - (pieces[row] - number - 1) * size
            start = np.maximum(stop - size, 0)
            data = np.concatenate([np.empty(0, np.uint32), *ids])
            bounds = np.concatenate([[0], np.cumsum(stop - start)]) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start),
                 pa.array(stop - start),
                 pa.Array.from_buffers(pa.binary(), len(row), [None, pa.array(bounds, pa.int32()).buffers()[1],
                                                               pa.py_buffer(data)])],
                ["doc_id", "piece", "start", "length", "ids"])

    return cut


def token_pieces(documents: DataFrame, ranks: dict[bytes, int], size: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN) -> DataFrame:
    """Every document's token ids and an end token, in pieces of at most ``size`` tokens.

    Columns: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). Null and empty texts have
    the end token alone. Strings that look like special tokens are ordinary text. Rows are
    taken one by one, so repeated or missing ids do no harm.
    """
    table = documents.sparkSession.sparkContext.broadcast(ranks)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_cut(table, size, end_token), PIECES))


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence with two or three lengths that occur; 0 stands for none.

    ``counts`` has the number of pieces of every length from 0 to the sequence length.
    """
    size = len(counts) - 1
    lengths = np.flatnonzero(counts[:size])
    lengths = lengths[lengths > 0]
    first, second = np.nonzero((lengths[:, None] >= lengths) & (lengths[:, None] + lengths <= size))
    first, second = lengths[first], lengths[second]
    third = size - first - second
    fits = (third <= second) & ((third == 0) | (counts[third] > 0))
    return np.stack([first, second, third], 1)[fits]


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """How often to use each pattern: the non-negative least-squares fit to ``counts``.

    Works by projected gradient steps with momentum. Each pattern touches three lengths only,
    so a step takes one pass over the patterns.
    """
    def used(repeats):
        total = sum(np.bincount(patterns[:, k], repeats, len(counts)) for k in range(3))
        total[0] = 0
        return total

    wanted = counts.astype(float)
    wanted[[0, -1]] = 0
    steepest, scale = np.ones(len(patterns)), 1.0
    for _ in range(20):
        steepest = used(steepest)[patterns].sum(1)
        scale = np.linalg.norm(steepest)
        steepest /= scale
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(ahead - (used(ahead) - wanted)[patterns].sum(1) / (1.01 * scale), 0)
        faster = 1.0 if (new - repeats) @ (ahead - new) > 0 else (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / faster * (new - repeats)
        repeats, pace = new, faster
    return repeats


class Plan:
    """Where the pieces of each length go: runs of equal pieces over consecutive sequences."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.next = np.zeros(len(counts), np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next ``count`` pieces of a length go to one sequence each, at the same offset."""
        self.runs.append((length, int(self.next[length]), sequence, offset))
        self.next[length] += count
        self.left[length] -= count

    def repeat(self, lengths: list[int], wanted: int) -> None:
        """Fill up to ``wanted`` new sequences with pieces of the given lengths."""
        count = min(wanted, *(int(self.left[x]) // lengths.count(x) for x in lengths))
        if count > 0:
            offset = 0
            for length in lengths:
                self.put(length, count, self.sequences, offset)
                offset += length
            self.sequences += count

    def pack_rest(self) -> None:
        """Longest first, every piece left goes where the least room remains."""
        room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in range(self.size, 0, -1):
            tightest = length
            while self.left[length]:
                while tightest < self.size and not room[tightest]:
                    tightest += 1
                if tightest < self.size:
                    first, count = room[tightest].pop()
                else:
                    count = max(int(self.left[length]) // (self.size // length), 1)
                    first, self.sequences = self.sequences, self.sequences + count
                each = min(tightest // length, int(self.left[length]))
                full = min(count, int(self.left[length]) // each)
                for k in range(each):
                    self.put(length, full, first, self.size - tightest + k * length)
                room[tightest - each * length].append((first, full))
                if full < count:
                    room[tightest].append((first + full, count - full))


def packing_plan(counts: np.ndarray) -> Plan:
    """A plan for ``counts[n]`` pieces of every length ``n`` up to the sequence length."""
    plan = Plan(counts)
    patterns = full_patterns(counts)
    if len(patterns):
        repeats = np.floor(fitted_repeats(patterns, counts) + 1e-6).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            plan.repeat([int(x) for x in patterns[at] if x], int(repeats[at]))
    plan.pack_rest()
    return plan


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``.

    Every sequence is filled from 0 without gaps, and as few are used as the plan can reach.
    """
    spark = pieces.sparkSession
    rows = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces").withColumn(
        "_part", F.shiftright("_row", 33))
    tally = staged(rows.groupBy("length", "_part").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(size + 1, np.int64)
    for length, n in tally.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    runs = np.array(sorted(packing_plan(counts).runs), np.int64).reshape(-1, 4)
    plan = spark.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = plan.value
        # Lengths take the upper bits, so that one search finds length and number.
        keys = (run[:, 0] << 50) + run[:, 1]
        at = np.searchsorted(keys, (length.to_numpy() << 50) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": run[at, 2] + number.to_numpy() - run[at, 1], "offset": run[at, 3]})

    before = tally.select("length", "_part", (
        F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")).alias("_before"))
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    return (rows.withColumn("_number", in_part).join(before, ["length", "_part"])
            .withColumn("_place", place("length", F.col("_number") - 1 + F.col("_before")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence of packed pieces: its token ids and the pieces in it, in order."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(inside.alias("inside"))
            .select("sequence_id", F.expr("aggregate(inside, X'', (a, x) -> a || x.ids)").alias("ids"),
                    F.transform("inside", lambda x: x.dropFields("ids")).alias("pieces")))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids."""
    ranks = read_ranks(spark, default_rank_file())
    pieces = token_pieces(read_table(spark, data_dir, "documents"), ranks)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
