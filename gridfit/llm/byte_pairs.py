"""Byte-level BPE encoding and decoding, with the merges done in SQL.

Spark splits the texts into pieces by the tokenizer's pattern. A task encodes every different
piece once, in an in-process DuckDB database: a recursive query joins neighbouring tokens with
the merge table and contracts the leftmost pair of lowest rank in each piece, until none is
left. Decoding joins the ids with the vocabulary and aggregates their bytes in order. What a
task has worked out is kept for its later pieces, up to a bounded size.

The query keeps every step, so pieces of more than ``LONG`` bytes take another way: all
occurrences of the lowest pair are contracted at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.chat import gathered
from gridfit.llm.words import UNICODE_SPACE, mix, sliced_by_size, text_bytes
from gridfit.tables import read_table

#: The vocabulary's split pattern, with the most common pieces first.
PATTERN = (rf" ?\p{{L}}++| ?\p{{N}}++|'s|'t|'re|'ve|'m|'ll|'d| ?[^{UNICODE_SPACE}\p{{L}}\p{{N}}]++"
           rf"|[{UNICODE_SPACE}]+(?![^{UNICODE_SPACE}])|[{UNICODE_SPACE}]+")
#: Pieces that one recursive query works on; bounds its memory.
QUERY_PIECES = 20_000
#: Longer pieces are not merged by the query.
LONG = 200
#: Pieces and bytes that a task keeps at most.
KEPT_PIECES, KEPT_BYTES = 500_000, 1 << 25

# A token is known by its first byte's place. Each row also carries the token behind it.
_MERGE = """
WITH RECURSIVE step(piece, place, id, next_place, next_id, done) AS (
    SELECT piece, place, id, next_place, next_id, false FROM tokens
    UNION ALL
    SELECT * FROM (
        WITH open AS (SELECT * FROM step WHERE NOT done),
        lowest AS (
            SELECT piece, min((merged::BIGINT << 32) | place) AS pair,
                   arg_min(next_place, (merged::BIGINT << 32) | place) AS gone
            FROM open JOIN merges ON merges.pair = (open.id::BIGINT << 20) | open.next_id
            GROUP BY piece),
        contracted AS (
            SELECT piece, (pair & 4294967295)::INT AS place, (pair >> 32)::INT AS id, gone,
                   open.next_place, open.next_id
            FROM lowest JOIN open USING (piece) WHERE open.place = gone)
        SELECT o.piece, o.place,
               CASE WHEN o.place = c.place THEN c.id ELSE o.id END,
               CASE WHEN o.place = c.place THEN c.next_place ELSE o.next_place END,
               CASE WHEN o.place = c.place THEN c.next_id WHEN o.next_place = c.place THEN c.id ELSE o.next_id END,
               c.gone IS NULL
        FROM open o LEFT JOIN contracted c USING (piece)
        WHERE c.gone IS NULL OR o.place <> c.gone)
)
SELECT place, id FROM step WHERE done ORDER BY place
"""

_DECODE = """
SELECT from_hex(string_agg(hex, '' ORDER BY place)) AS data
FROM runs JOIN vocabulary USING (id) GROUP BY run ORDER BY run
"""


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` rank file: token bytes and their ids."""
    rows = spark.read.text(path).where("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in rows)}


class Database:
    """The vocabulary and its merge table in an in-process database of one thread."""

    def __init__(self, ranks: dict[bytes, int]):
        self.run = duckdb.connect()
        self.run.sql("SET threads = 1")
        self.run.sql("SET memory_limit = '300MB'")
        # Queries are small enough to need no disk.
        self.run.sql("SET temp_directory = ''")
        self.singles = np.array([ranks[bytes([k])] for k in range(256)], np.int32)
        # Two neighbours merge when their bytes together are a token; its id is the rank.
        merges = [((ranks[token[:k]] << 20) | ranks[token[k:]], rank) for token, rank in ranks.items()
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.pairs = np.array(sorted(merges), np.int64)
        self._load("merges", pair=[x[0] for x in merges], merged=np.array([x[1] for x in merges], np.int32))
        self._load("vocabulary", id=np.array(list(ranks.values()), np.int32), hex=[x.hex() for x in ranks])
        spaced = np.zeros(max(ranks.values()) + 1, bool)
        spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.spaced = spaced

    def _load(self, name: str, **columns) -> None:
        self.run.register("given", pa.table(columns))
        self.run.sql(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.run.unregister("given")

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of neighbours makes; a large number for none."""
        pair = (left.astype(np.int64) << 20) | right
        at = np.minimum(np.searchsorted(self.pairs[:, 0], pair), len(self.pairs) - 1)
        return np.where(self.pairs[at, 0] == pair, self.pairs[at, 1], 1 << 30)

    def _long_piece(self, ids: np.ndarray) -> np.ndarray:
        """The tokens of one long piece, given as single bytes."""
        merged = self._merged(ids[:-1], ids[1:])
        while len(merged) and (lowest := merged.min()) < 1 << 30:
            at = np.flatnonzero(merged == lowest)
            # In a row of equal tokens, every other pair counts, from the left.
            place = np.arange(len(at))
            begins = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
            at = at[(place - begins) % 2 == 0]
            ids[at] = lowest
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, merged = ids[stay], np.append(merged, 1 << 30)[stay][:-1]
            at -= np.arange(len(at))
            changed = np.concatenate([at[at > 0] - 1, at[at < len(merged)]])
            merged[changed] = self._merged(ids[changed], ids[changed + 1])
        return ids

    def encoded(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and how many each piece has."""
        data, bounds = text_bytes(pieces)
        size = np.diff(bounds)
        sizes, ids = np.zeros(len(pieces), np.int64), [None] * len(pieces)
        for k in np.flatnonzero(size > LONG):
            ids[k] = self._long_piece(self.singles[data[bounds[k]:bounds[k + 1]]])
            sizes[k] = len(ids[k])
        short = np.flatnonzero(size <= LONG)
        parts = []
        for first in range(0, len(short), QUERY_PIECES):
            part = short[first:first + QUERY_PIECES]
            piece = np.repeat(np.arange(len(part), dtype=np.int32), size[part])
            place = np.arange(len(piece), dtype=np.int32)
            begins = np.cumsum(size[part]) - size[part]
            ids_here = self.singles[data[place + (bounds[part] - begins)[piece]]]
            last = np.diff(piece, append=-1) != 0
            self._load("tokens", piece=piece, place=place, id=ids_here, next_place=pa.array(place + 1, mask=last),
                       next_id=pa.array(np.roll(ids_here, -1), mask=last))
            found = self.run.sql(_MERGE).to_arrow_table()
            parts.append(found["id"].to_numpy())
            sizes[part] = np.bincount(piece[found["place"].to_numpy()], minlength=len(part))
        if len(short) == len(pieces):
            return np.concatenate([np.empty(0, np.int32), *parts]), sizes
        ends = np.cumsum(sizes[short])
        flat = np.concatenate([np.empty(0, np.int32), *parts])
        for k, end in zip(short.tolist(), ends.tolist(), strict=True):
            ids[k] = flat[end - sizes[k]:end]
        return np.concatenate([np.empty(0, np.int32), *ids]), sizes

    def decoded(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
        """The bytes of all rows, and where each row's bytes begin. ``bounds`` are the rows' ids."""
        if not len(ids):
            return pa.py_buffer(b""), np.zeros(len(bounds), np.int64)
        new = self.spaced[ids]
        new[bounds[:-1][bounds[:-1] < len(ids)]] = True
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(ids)))
        inner = np.arange(len(ids), dtype=np.uint64) - np.repeat(begins, sizes).astype(np.uint64)
        keys = np.add.reduceat(mix((inner << np.uint64(32)) + ids.astype(np.uint64) + np.uint64(1)), begins)
        _, first, run = np.unique(keys, return_index=True, return_inverse=True)
        count = sizes[first]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self._load("runs", run=np.repeat(np.arange(len(first)), count), place=place,
                   id=ids[np.repeat(begins[first], count) + place])
        data, at = text_bytes(self.run.sql(_DECODE).to_arrow_table()["data"].combine_chunks())
        lengths = np.diff(at)[run]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gathered(data, at[:-1][run], lengths), ends[np.searchsorted(begins, bounds)]


class KnownPieces:
    """Ids of the pieces that a task has met, and the bytes that these ids stand for."""

    def __init__(self, database: Database, decode: bool):
        self.database, self.decode = database, decode
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.values = [np.empty(0, np.int32), np.empty(0, np.uint8)]
        self.begins = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def _learn(self, pieces: list[str]) -> None:
        ids, sizes = self.database.encoded(pa.array(pieces, pa.large_string()))
        found = [(ids, np.cumsum(sizes))]
        if self.decode:
            data, ends = self.database.decoded(ids, np.concatenate([[0], found[0][1]]))
            found.append((np.frombuffer(data, np.uint8), ends[1:]))
        for k, (values, ends) in enumerate(found):
            self.begins[k] = np.concatenate([self.begins[k], ends + len(self.values[k])])
            self.values[k] = np.concatenate([self.values[k], values])
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces)), strict=True))

    def rows(self, pieces: pa.ListArray) -> list[tuple[pa.Buffer, np.ndarray]]:
        """The ids of every row, and the bytes if wanted: all values, and where each row's begin."""
        if len(self.number) > KEPT_PIECES or self.values[0].nbytes + self.values[1].nbytes > KEPT_BYTES:
            self.forget()
        known = pieces.flatten().dictionary_encode()
        words = known.dictionary.to_pylist()
        if new := [x for x in words if x not in self.number]:
            self._learn(new)
        piece = np.array([self.number[x] for x in words], np.int64)[known.indices.to_numpy()]
        rows = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        out = []
        for values, begins in list(zip(self.values, self.begins, strict=True))[:1 + self.decode]:
            lengths = np.diff(begins)[piece] if len(piece) else piece
            ends = np.concatenate([[0], np.cumsum(lengths)])
            out.append((gathered(values, begins[piece], lengths), ends[rows]))
        return out


def _encode(ranks, decode: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for part in sliced_by_size(batches):
            known = known or KnownPieces(Database(ranks.value), decode)
            (ids, rows), *data = known.rows(part.column(1))
            values = pa.Array.from_buffers(pa.int32(), int(rows[-1]), [None, ids])
            columns = [part.column(0), pa.ListArray.from_arrays(pa.array(rows, pa.int32()), values)]
            for buffer, ends in data:
                columns.append(pa.Array.from_buffers(pa.binary(), len(part),
                                                     [None, pa.array(ends, pa.int32()).buffers()[1], buffer]))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "data"][:len(columns)])

    return encode


def _decode(ranks):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        database = None
        for part in sliced_by_size(batches):
            database = database or Database(ranks.value)
            ids = part.column(1)
            bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            data, ends = database.decoded(ids.flatten().to_numpy(), bounds)
            out = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.array(ends, pa.int32()).buffers()[1], data])
            yield pa.RecordBatch.from_arrays([part.column(0), ids, out], ["doc_id", "ids", "data"])

    return decode


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text",
                 pattern: str = PATTERN, decode: bool = False) -> DataFrame:
    """(doc_id, ids) for every row. Null and empty texts have no ids.

    Special tokens in a text are ordinary text. With ``decode``, a third column ``data`` has
    the bytes that the ids stand for: the ids of each different piece are decoded once.
    """
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(pattern), F.lit(0))
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), pieces.alias("pieces"))
    table = documents.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, ids array<int>" + (", data binary" if decode else "")
    return rows.mapInArrow(_encode(table, decode), schema).withColumnRenamed("doc_id", doc_id)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(doc_id, ids, data) for every row: the bytes that the ids stand for. Null ids give none."""
    rows = encoded.select(F.col(doc_id).cast("long").alias("doc_id"),
                          F.coalesce(F.col(ids), F.expr("cast(array() as array<int>)")).alias("ids"))
    table = encoded.sparkSession.sparkContext.broadcast(ranks)
    return (rows.mapInArrow(_decode(table), "doc_id long, ids array<int>, data binary")
            .withColumnRenamed("doc_id", doc_id))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encodes every text, decodes the ids again and returns digests of both."""
    ranks = read_ranks(documents.sparkSession, rank_file)
    rows = encode_texts(documents, ranks, decode=True)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("data", 256).alias("decoded_sha256"))


def default_rank_file() -> str:
    """The English vocabulary of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_table(spark, data_dir, "documents"), default_rank_file())
