"""Large groups of near copies, compared with all pairs of texts."""

import random
from itertools import combinations

from gridfit.llm import near_duplicates


def test_near_copies_without_a_centre(spark):
    # Invented texts: copies of two lost originals with a few words changed in each, so that many
    # pairs just miss a link.
    pick = random.Random(9)
    words = [f"w{k}" for k in range(500)]
    texts = []
    for changed in (3, 5):
        original = pick.choices(words, k=150)
        for _ in range(90):
            copy = list(original)
            for at in pick.sample(range(150), changed):
                copy[at] = pick.choice(words)
            texts.append(copy)
    pick.shuffle(texts)
    sets = [{tuple(x[k:k + 5]) for k in range(146)} for x in texts]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    frame = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicate_groups(frame).collect()}
    assert found == {k: find(k) for k in range(len(sets))}
    assert 5 < len(set(found.values())) < len(sets)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(empty).collect() == []
