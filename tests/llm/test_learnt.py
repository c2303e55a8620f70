"""Tokenizing by a public vocabulary, and the toxicity classifier on held-out texts."""

import os
import random

import pytest

from gridfit.llm import byte_pairs, toxicity


def test_encoding_equals_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import tiktoken

    ranks = byte_pairs.read_ranks(spark, byte_pairs.default_rank_file())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ["It's 12 o'clock,   naïve  \n\n words… 你好 🎉", "", None, "=" * 90, "\x1c\x85 a", "<|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(rows, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.data) == text.encode()


def test_classifier_separates_held_out_texts(spark):
    # Invented texts; one made-up word marks the bad ones.
    pick = random.Random(3)
    rows = []
    for k in range(400):
        words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(40)]
        if k % 4 == 0:
            words[pick.randrange(40)] = "Zorkwit"
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.where("doc_id < 300").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(frame.select("doc_id", "text").union(odd), model).collect()}
    wrong = sum((scores[k] >= toxicity.THRESHOLD) != (k % 4 == 0) for k in range(300, 400))
    assert wrong <= 2 and scores[1000] == scores[1001] < 0.5
