"""Spelling variants against comparing all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from gridfit.llm import spelling_variants as variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    around = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(around[word]), counts.get(form[word])))
    return out


@pytest.mark.parametrize("block", [1024, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK", block)
    monkeypatch.setattr(variants, "PAIRS", 1000)
    # Invented words: few letters, so that many are near; repeats of a letter; very short and long ones.
    pick = random.Random(block)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 7))) for _ in range(400)}
    words |= {"a" * k for k in range(1, 12)} | {"x" * 3000, "x" * 3001, "common" + "q" * 40}
    words |= {"common" + "".join(pick.choices("xyz", k=5)) for _ in range(80)}
    counts = {word: pick.choice([3, 5, 8, 20, 41, 100]) for word in words}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in variants.spelling_variants(frame).collect()} == expected(counts)


def test_words_of_documents(spark):
    # Invented texts; the last columns have names that the operator uses itself.
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["House", "housé", "ÉTUDE", "Étude", "a", "x1y", "straße", "letters"], k=90)) for _ in range(60)]
    rows = [*((k, text, 0, "w") for k, text in enumerate(texts)), (None, "House house", 1, "w"), (7, None, 1, ""), (8, "", 1, "")]
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = code % len(run)
            counts[run[:at] + run[at + 1:] if code % 5 == 0 else run] += 1
    frame = spark.createDataFrame(rows, "doc_id long, text string, n int, word string")
    found = variants.word_counts(variants.document_words(frame, 5)).collect()
    assert dict(map(tuple, found)) == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert variants.spelling_variants(empty).collect() == []
