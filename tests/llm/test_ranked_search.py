"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from gridfit.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(documents, items, top):
    bags = [(doc_id, terms(text)) for doc_id, text in documents]
    bags = [(doc_id, Counter(found), len(found)) for doc_id, found in bags if found]
    n, total = len(bags), sum(size for *_, size in bags)
    df = Counter(term for _, bag, _ in bags for term in bag)
    out = set()
    for item_id in {x for x, _ in items}:
        wanted = Counter(t for text in {text for x, text in items if x == item_id} for t in terms(text))
        scores = []
        for doc_id, bag, size in bags:
            m = 75 + 25 * size * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t, k in wanted.items() if t in bag)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        out |= {(item_id, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scores)[:top])}
    return out


@pytest.mark.parametrize("block_terms", [4_000_000, 100])
def test_ranking_equals_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "CHUNK", 500)
    # Invented texts: many copies, ties, odd rows and one very long text.
    pick = random.Random(11)
    words = [f"W{k}é" if k % 9 == 0 else f"w{k}" for k in range(300)]
    texts = [" ".join(pick.choices(words, [1 / (k + 1) for k in range(300)], k=pick.randint(1, 60))) for _ in range(120)]
    texts += [texts[0]] * 40 + [texts[1] + "."] * 30 + [None, "", "--", "W1é,w1", "w7 " * 5000]
    documents = [*enumerate(texts), (None, texts[0]), (5, texts[5])]
    items = [(k, " ".join(pick.choices(words, k=12))) for k in range(25)]
    items += [(30, texts[0]), (31, None), (32, ""), (33, "never said"), (34, "w1 w1 w2"), (34, "w1 w1 w2"), (34, "w3")]
    frame = spark.createDataFrame([(a, b, 0, "x") for a, b in documents],
                                  "doc_id long, text string, score int, item_id string").repartition(5)
    found = ranked_search.ranked_documents(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(row) for row in found.collect()} == expected(documents, items, 20)


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert ranked_search.ranked_documents(empty, items).collect() == []
    some = items.withColumnRenamed("item_id", "doc_id")
    assert ranked_search.ranked_documents(some, empty.withColumnRenamed("doc_id", "item_id")).collect() == []
