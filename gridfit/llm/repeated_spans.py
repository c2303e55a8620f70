"""Removing long byte strings that occur more than once, found by hashing sampled positions.

A suffix array would have an entry for every byte. None is built here: positions are sampled
by content, and the text that begins there is compared by hashes, only as far as it matters:

1. *Sample.* Of every ``REACH`` neighbouring positions, the one with the lowest hash of its
   first bytes is sampled. Two equal strings of ``LENGTH`` bytes are sampled at the same
   offset, so comparing samples misses nothing.
2. *Name.* Sampled suffixes are brought together by a name for their first bytes, which
   every string that belongs to the sample contains. Most names occur once; those suffixes
   and all strings around them are unique and drop out.
3. *Compare.* Samples with equal names are told apart by the whole stretch of text around
   them. Where a stretch occurs again, every string in it is repeated.
4. *Merge the rest.* Only where stretches differ, near the ends of a repeat, are their bytes
   brought together by the same name, and the strings between samples compared one by one.

Names are 64-bit hashes; equal ones lie together after a shuffle, which is all that an
order is needed for here. Samples are shuffled once, and so are the texts: the search for
differing stretches and the final cut read the same shuffled texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfit.llm.staging import staged
from gridfit.llm.words import PIECE, RollingHash, sliced_by_size, text_bytes
from gridfit.tables import read_table

LENGTH = 200
REACH = 128
GRAM = 8
#: Bytes behind a sample that all strings belonging to it contain.
CORE = LENGTH - REACH + 1
#: Up to this many samples with one name are compared in one task; the strings of more are dealt out singly.
TOGETHER = 100_000

KEYS = ["key_a", "key_b"]
SAMPLES = "key_a long, key_b long, first long, last long, name long, stretch long"
STRETCHES = "key_a long, key_b long, first long, name long, bytes binary"
SPANS = "key_a long, key_b long, first long, last long"


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sample: the strings that belong to it start at ``first`` to ``last``.

    Where a text goes on repeating itself, the second of the equal samples stands for all that follow.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        keys = [batch.column(k).to_numpy() for k in KEYS]
        end = int(offsets[-1])
        for at in range(int(offsets[0]), end, PIECE):
            piece = data[at:min(at + PIECE + LENGTH, end)]
            if len(piece) < LENGTH:
                continue
            rolling = RollingHash(piece)
            place = np.arange(len(piece) - GRAM + 1)
            lowest = (rolling.spans(place, place + GRAM) >> np.uint64(24) << np.uint64(24)) + place.astype(np.uint64)
            width = 1
            while width < REACH:
                lowest = np.minimum(lowest[:-width], lowest[width:])
                width *= 2
            start = np.arange(min(PIECE, len(piece) - LENGTH + 1))
            sample = (lowest[:len(start)] & np.uint64(0xFFFFFF)).astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(np.clip(offsets - at, 0, len(start))))
            fits = np.flatnonzero(start + at + LENGTH <= offsets[row + 1])
            if not len(fits):
                continue
            sample, row = sample[fits], row[fits]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(sample) != 0) | (np.diff(row) != 0)]))
            first, last = fits[new], fits[np.append(new[1:], len(fits)) - 1]
            sample, row = sample[new], row[new]
            name = rolling.spans(sample, sample + CORE)
            # The sample's place within the stretch follows from the stretch's own bytes.
            stretch = rolling.spans(first, last + LENGTH) + (last - first).astype(np.uint64)
            same = (np.diff(name) == 0) & (np.diff(stretch) == 0) & (np.diff(row) == 0)
            kept = np.flatnonzero(np.append(True, ~(same & np.append(False, same)[:-1])))
            last = last[np.append(kept[1:], len(last)) - 1]
            row, first, name, stretch = row[kept], first[kept], name[kept], stretch[kept]
            from_text = at - offsets[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0][row]), pa.array(keys[1][row]), pa.array(first + from_text),
                 pa.array(last + from_text), pa.array(name.view(np.int64)), pa.array(stretch.view(np.int64))],
                _names(SAMPLES))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches; strings to be dealt out singly have their own names instead."""
    seen = set()
    for batch in sliced_by_size(batches):
        rows = []
        for *key, text, wanted in zip(*(batch.column(x) for x in (*KEYS, "text", "wanted")), strict=True):
            key = [x.as_py() for x in key]
            # One copy of a text is enough.
            if tuple(key) in seen:
                continue
            seen.add(tuple(key))
            data = text.as_py().encode()
            for first, last, name, single in zip(*(x.to_pylist() for x in wanted.values.flatten()), strict=True):
                if single:
                    start = np.arange(last - first + 1)
                    strings = RollingHash(np.frombuffer(data, np.uint8)[first:last + LENGTH]).spans(start, start + LENGTH)
                    rows += [(*key, first + k, x, None) for k, x in enumerate(strings.view(np.int64).tolist())]
                else:
                    rows.append((*key, first, name, data[first:last + LENGTH]))
        if rows:
            columns = [pa.array(x, pa.int64() if k < 4 else pa.binary()) for k, x in enumerate(zip(*rows, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, _names(STRETCHES))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges of strings that occur more than once, from stretches in the order of their names."""
    waiting: list[pa.RecordBatch] = []
    name = None
    for batch in filter(len, batches):
        names = batch.column("name").to_numpy()
        if names[-1] != name:
            # The next batch may go on with the last name.
            cut = int(np.searchsorted(names, names[-1]))
            yield _repeated([*waiting, batch.slice(0, cut)])
            waiting, name, batch = [], names[-1], batch.slice(cut)
        elif not batch.column("bytes")[-1].is_valid:
            # A string dealt out singly: one row is enough to tell that all that follow are repeated.
            yield _repeated([*waiting, batch])
            waiting, batch = [], batch.slice(len(batch) - 1)
        waiting.append(batch)
    if waiting:
        yield _repeated(waiting)


def _repeated(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    counts, strings = [], []
    for part in parts:
        data, offsets = text_bytes(part.column("bytes"))
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        count = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        start = np.arange(count.sum()) + np.repeat(offsets[:-1] - np.cumsum(count) + count, count)
        single = count == 0
        count[single] = 1
        string = np.repeat(part.column("name").to_numpy(), count)
        string[~np.repeat(single, count)] = RollingHash(data).spans(start, start + LENGTH).view(np.int64)
        counts.append(count)
        strings.append(string)
    count = np.concatenate(counts)
    _, which, times = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(count)), count)
    again = np.flatnonzero(times[which] > 1)
    new = np.flatnonzero(np.append(True, (np.diff(again) > 1) | (np.diff(row[again]) > 0))[:len(again)])
    begin, end = again[new], again[np.append(new[1:], len(again))[:len(new)] - 1]
    *keys, first = (np.concatenate([part.column(x).to_numpy() for part in parts]) for x in (*KEYS, "first"))
    place = np.arange(len(row)) + np.repeat(first - np.cumsum(count) + count, count)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (keys[0][row[begin]], keys[1][row[begin]], place[begin], place[end] + LENGTH)], _names(SPANS))


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"first": a, "last": b} for a, b in _merged(x)] for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(spans, batch.schema.field("spans").type)],
                                         schema=batch.schema)


def _merged(spans: pa.Scalar) -> list[list[int]]:
    """The removed ranges of one text in order, those that touch joined."""
    out: list[list[int]] = []
    if spans.is_valid:
        for first, last in sorted(zip(*(spans.values.field(x).to_pylist() for x in ("first", "last")), strict=True)):
            if out and first <= out[-1][1]:
                out[-1][1] = max(out[-1][1], last)
            else:
                out.append([first, last])
    return out


def _rest(data: bytes, spans: list[list[int]]) -> bytes:
    bounds = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, found in zip(*(batch.column(k) for k in range(3)), strict=True):
            data, spans = text.as_py().encode(), _merged(found)
            rows.append({"doc_id": doc_id.as_py(), "n_bytes": len(data), "kept": _rest(data, spans),
                         "spans": [{"first": a, "last": b} for a, b in spans]})
        yield pa.RecordBatch.from_pylist(rows, _CUT)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_rest(text.as_py().encode(), _merged(found)).decode(errors="ignore") if found.is_valid else text.as_py()
                 for text, found in zip(batch.column(1), batch.column(2), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


_CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                  ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(key_a, key_b, spans): the repeated byte ranges of each text that has any.

    ``texts`` has ``key_a``, ``key_b``, which tell texts apart, and ``text``. Its other columns
    are not needed, but a later join of the same ``texts`` by their keys can reuse the shuffle made here.
    """
    alike = Window.partitionBy("name").orderBy("stretch")
    whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    samples = texts.select(*KEYS, "text").mapInArrow(_samples, SAMPLES).repartition("name")
    shared = staged(samples.select(
        "*", F.lag("stretch").over(alike).alias("before"), F.lead("stretch").over(alike).alias("after"),
        F.min("stretch").over(whole).alias("low"), F.max("stretch").over(whole).alias("high"),
        F.count("*").over(whole).alias("n")).where("n > 1").select(
            *KEYS, "first", "last", F.expr("before <=> stretch or after <=> stretch").alias("copied"),
            # One of each of the stretches that differ is compared with the others.
            F.expr("if(low != high and not before <=> stretch, name, null)").alias("name"),
            (F.col("n") > TOGETHER).alias("single")), "shared-samples")

    wanted = shared.where("name is not null").groupBy(*KEYS).agg(F.collect_list(F.struct(
        "first", F.least("last", F.col("first") + REACH - 1).alias("last"), "name", "single")).alias("wanted"))
    compared = (texts.join(wanted.hint("shuffle_hash"), KEYS).mapInArrow(_stretches, STRETCHES)
                .repartition("name").sortWithinPartitions("name").mapInArrow(_compare, SPANS))
    found = (shared.where("copied").select(*KEYS, "first", (F.col("last") + LENGTH).alias("last")).union(compared)
             .groupBy(*KEYS).agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return found.mapInArrow(_join_spans, found.schema)


def _with_spans(documents: DataFrame, kept: Column, text: str) -> DataFrame:
    """``kept``, the text and its repeated ranges, for every row."""
    data = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(kept, data.alias("text"), F.xxhash64(data).alias("key_a"),
                             F.xxhash64(F.lit(1), data).alias("key_b"))
    return texts.join(repeated_spans(texts).hint("shuffle_hash"), KEYS, "left").drop(*KEYS)


def without_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the bytes of strings of ``LENGTH`` bytes that also start elsewhere.

    Elsewhere is any other place in any text, overlapping ones included; all occurrences go.
    Returns ``n_bytes`` (before), ``kept`` (the remaining bytes, which may cut characters)
    and ``spans`` (the byte ranges removed). Null texts are empty; repeated rows are copies
    of each other like any equal texts.
    """
    rows = _with_spans(documents, F.col(doc_id).cast("long").alias("doc_id"), text)
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, spans array<struct<first: long, last: long>>"
                           ).withColumnRenamed("doc_id", doc_id)


def shortened_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with their repeated strings cut out of ``text``.

    A character that a cut runs through goes as a whole. All rows and other columns stay.
    """
    # The row goes without its text, which lies beside it.
    row = F.struct(*[F.lit("").alias(x) if x == "text" else F.col(x) for x in documents.columns])
    rows = _with_spans(documents, row.alias("row"), "text").select("row", "text", "spans")
    schema = rows.select("row", "text").schema
    rows = rows.mapInArrow(_shorten, schema)
    return rows.select(*[F.col("text") if x == "text" else F.col("row")[x].alias(x) for x in documents.columns])


def unrepeated_documents(spark, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    rows = without_repeats(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
