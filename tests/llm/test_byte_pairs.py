"""BPE ids against a tokenizer library with the same ranks."""

import random

import pytest
import tiktoken

from gridfit.llm import byte_pairs
from gridfit.llm.sequence_packing import PATTERN


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_pairs.read_ranks(spark, byte_pairs.default_rank_file())


def test_long_and_odd_texts_equal_the_library(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_PIECES", 50)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Invented texts: random letters of many lengths, words made of common tokens, runs of one letter.
    pick = random.Random(4)
    common = [x.decode() for x in sorted(ranks, key=ranks.get)[300:3000] if x.isalpha()]
    texts = ["".join(pick.choices("etaoinshr", k=n)) for n in (1, 199, 200, 201, 5000, 100_000)]
    texts += ["".join(pick.choices(common, k=n)) for n in (60, 3000, 20_000)]
    texts += ["a" * n for n in (201, 4001, 50_000)] + ["é" * 301, "ab" * 999, "=" * 1000, "one two", "", None, " ", "x　 y"]
    rows = spark.createDataFrame([(k, x, k) for k, x in enumerate(texts)], "doc_id long, text string, ids int").repartition(2)
    found = byte_pairs.encode_texts(rows, ranks, decode=True).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.data).decode() == text


def test_no_texts(spark, ranks):
    assert byte_pairs.encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks, decode=True).collect() == []
