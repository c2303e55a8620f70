"""Packed sequences against the tokenizer library, and the packing plan on invented lengths."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridfit.llm import sequence_packing as packing
from gridfit.llm.byte_pairs import default_rank_file, read_ranks


@pytest.fixture(scope="module")
def tokenizer():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return library


def test_sequences_hold_every_token_once(spark, tokenizer):
    # Invented texts with odd rows: null, empty, repeated, long runs, special strings.
    pick = random.Random(3)
    texts = ["".join(pick.choices("ab cdé\n  ßx.,1", k=pick.randint(1, 6000))) for _ in range(60)]
    texts += [None, "", texts[0], texts[0], " " * 30_000 + "x", "　 \n" * 5000, "a" * 40_000, "<|endoftext|>'s  ",
              "one\x1c\x1c two"]
    rows = [(k if k % 7 else None, text, k) for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    pieces = packing.packed(packing.token_pieces(frame, read_ranks(spark, default_rank_file())))
    expected = defaultdict(int)
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 1024 + 1
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 1024)], range(first, len(ids) + 1, 1024),
                                           strict=True)):
            expected[doc_id, piece, a, b - a, np.array(ids[a:b], "<u4").tobytes()] += 1
    found, places = defaultdict(int), defaultdict(list)
    for row in pieces.collect():
        found[row.doc_id, row.piece, row.start, row.length, bytes(row.ids)] += 1
        places[row.sequence_id].append((row.offset, row.length))
    assert found == expected
    for inside in places.values():
        ends = np.cumsum([length for _, length in sorted(inside)])
        assert [offset for offset, _ in sorted(inside)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(places) <= 1.05 * sum(k[3] for k in expected) / 1024 + 1

    whole = packing.sequences(pieces).collect()
    assert sorted(len(row.ids) // 4 for row in whole) == sorted(sum(x for _, x in v) for v in places.values())
    assert all(row.pieces[0].offset == 0 for row in whole)


def test_checksums_follow_the_ids(spark, sf0001, tokenizer):
    text = {row.doc_id: row.text for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = packing.packed_documents(spark, sf0001).collect()
    assert {row.doc_id for row in rows} == set(text)
    for row in rows[:200]:
        ids = [*tokenizer.encode(text[row.doc_id] or "", add_special_tokens=False).ids, 2]
        part = np.array(ids[row.start:row.start + row.length], "<u4")
        assert row.ids_crc32 == zlib.crc32(part.tobytes())


@pytest.mark.parametrize("draw", ["mixed", "short", "equal", "halves", "few"])
def test_plan_places_every_piece_in_few_sequences(draw):
    pick = np.random.default_rng(5)
    lengths = {"mixed": pick.integers(1, 1025, 30_000), "short": pick.integers(1, 60, 30_000),
               "equal": np.full(1001, 300), "halves": np.full(1000, 513), "few": np.array([1024, 7, 1017])}[draw]
    counts = np.bincount(lengths, minlength=1025)
    plan = packing.packing_plan(counts)
    assert not plan.left.any() and (plan.next == counts).all()
    starts = sorted(plan.runs)
    ends = [b[1] if b[0] == a[0] else counts[a[0]] for a, b in zip(starts, [*starts[1:], (0, 0, 0, 0)], strict=True)]
    filled = np.zeros(plan.sequences, np.int64)
    reach = np.zeros(plan.sequences, np.int64)
    for (length, first, sequence, offset), end in zip(starts, ends, strict=True):
        filled[sequence:sequence + end - first] += length
        np.maximum.at(reach, np.arange(sequence, sequence + end - first), offset + length)
    assert (filled == reach).all() and filled.max() <= 1024 and filled.min() > 0
    least = {"equal": 334, "halves": 1000}.get(draw, -(-int(lengths.sum()) // 1024))
    assert plan.sequences <= least * 1.02 + 1


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(packing.token_pieces(empty, read_ranks(spark, default_rank_file()))).collect() == []
