"""Corpus operators against brute force, on small tables with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridfit.llm import chat, decontamination, language_model, near_duplicates, quality, repeated_spans, sharding, staging, warc

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, edited copies, a shared passage, and odd ones."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(2, 8))) for _ in range(3000)]
    out = [" ".join(pick.choices(words, k=120)) for _ in range(12)]
    passage = " ".join(pick.choices(words, k=60))
    edited = out[0].split()
    edited[50] = "changed"
    return [*out, out[0], " ".join(edited), out[1][:300] + passage + out[2][300:], passage, None, "", " \n\t", "one",
            "One", "a b c d", "x " * 400, "ab" * 700, "line\nline\nline of | words\n" * 30]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last columns have names that the operators use themselves.
    rows = [(k, text, "n", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, spans int").repartition(3)


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = []
    for text in texts:
        w = WORDS.findall(lowered(text))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[b] = root[a] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def test_one_row_of_each_group_stays_whatever_the_ids(spark, texts):
    # Invented rows: delivered twice, without id, and one id on two texts.
    rows = [(5, texts[0]), (5, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (7, texts[2]),
            (7, texts[3]), (4, texts[13]), (None, None), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    left = Counter(map(tuple, near_duplicates.without_near_duplicates(frame).collect()))
    assert left == Counter([(4, texts[13]), (None, texts[1]), (3, texts[2]), (7, texts[3]), (None, None), (None, None)])


def test_repeats_match_every_position(documents, texts):
    data = [(text or "").encode() for text in texts]
    seen = Counter(x[k:k + 200] for x in data for k in range(len(x) - 199))
    expected = {}
    for doc, x in enumerate(data):
        gone = {p for k in range(len(x) - 199) if seen[x[k:k + 200]] > 1 for p in range(k, k + 200)}
        expected[doc] = bytes(c for p, c in enumerate(x) if p not in gone)
    found = {row.doc_id: bytes(row.kept) for row in repeated_spans.without_repeats(documents).collect()}
    assert found == expected
    short = {row.doc_id: row.text for row in repeated_spans.shortened_documents(documents).collect()}
    assert {k: v.decode(errors="ignore") for k, v in expected.items()} == {k: v or "" for k, v in short.items()}


def test_passages_are_found_in_blocks_too(spark, documents, texts):
    items = [(1, texts[3][100:220]), (2, "one"), (3, None), (4, texts[15]), (5, "never said anywhere at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.find_passages(documents, benchmark)
    found = {row.doc_id: row["items"] for row in whole.collect()}
    assert "1" in found[3] and found[19] == found[20] == ["2"] and "4" in found[14] and found[16] == found[17] == []
    parts = decontamination.find_passages(documents, benchmark, block_words=20)
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    none = decontamination.find_passages(documents, benchmark.limit(0))
    assert none.where("size(spans) > 0").count() == 0


def test_rows_with_passages_go_whatever_their_ids(spark, texts):
    # Invented rows: without id, and one id on a clean and a contaminated text.
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[0]), (1, texts[2]), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(texts[0].split()[20:40]))], "item_id long, text string")
    left = Counter(map(tuple, decontamination.clean_documents(frame, items).collect()))
    assert left == Counter([(None, texts[1]), (1, texts[2]), (2, None)])


def test_quality_counts(documents, texts):
    for row in quality.quality_verdicts(documents).collect():
        text = texts[row.doc_id] or ""
        words = WORDS.findall(text)
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = Counter(grams)
        repeated = {p for k, gram in enumerate(grams) if twice[gram] > 1 for p in range(k, k + 3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (
            len(words), len(lines) - len(set(lines)), len(repeated))
        assert row.kept == (row.doc_id < 16)
    assert quality.good_documents(documents).columns == documents.columns


def test_shards_are_even_and_keep_copies_together(documents, texts):
    rows = sharding.assign_shards(documents, 3).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    home = {row.doc_id: row.shard for row in rows}
    assert home[0] == home[12] and home[16] == home[17]
    assert sharding.pack([5, 4, 3, 3], 8) == [0, 1, 0, 1]


def test_copies_that_fit_a_shard_are_not_split(spark):
    # Invented texts of 100 bytes with their end; copies fill 0.7, 0.6 and 1.5 of four shards.
    names = ["a"] * 70 + ["b"] * 60 + ["c"] * 150 + [f"{k:03d}" for k in range(120)]
    rows = spark.createDataFrame([(k, name.ljust(99)) for k, name in enumerate(names)], "doc_id long, text string")
    shards = {}
    for row in sharding.assign_shards(rows, 4).collect():
        shards.setdefault(names[row.doc_id], []).append(row.shard)
    assert len(set(shards["a"])) == len(set(shards["b"])) == 1 < len(set(shards["c"]))
    sizes = Counter(shard for found in shards.values() for shard in found)
    assert max(sizes.values()) <= 105


def test_unseen_words_score_lower(documents, texts):
    model, counts = language_model.train(documents.where("doc_id < 12"))
    rows = {row.doc_id: row for row in language_model.score_texts(documents, model, counts).collect()}
    assert model.tokens == 12 * 121 and rows[0].n_known == rows[0].n_tokens == 121
    assert rows[0].score / 121 > rows[22].score / rows[22].n_tokens and rows[16].n_tokens == 1
    empty, none = language_model.train(documents.limit(0))
    assert language_model.score_texts(documents, empty, none).where("n_known = 0").count() == len(texts)


def test_scores_follow_the_counts_over_any_number_of_segments(documents, texts, monkeypatch):
    # Each token has its half byte in the largest corpora too.
    for total in (10 ** 6, 10 ** 9, 10 ** 11):
        assert language_model.segments_for(total) * language_model.SEGMENT_BITS >= 4 * total
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 100)
    model, counts = language_model.train(documents.where("doc_id < 12"))
    assert model.segments == model.filter.count() == 15
    split = [[*WORDS.findall(lowered(text)), None] for text in texts]
    single = Counter(word for words in split[:12] for word in words)
    double = Counter(pair for words in split[:12] for pair in zip([None, *words], words))
    scale = model.tokens + 0.1 * (len(single) + 1)
    for row in language_model.score_texts(documents, model, counts).collect():
        want = 0
        for pair in zip([None, *split[row.doc_id]], split[row.doc_id]):
            before, alone = single[pair[0]], (single[pair[1]] + 0.1) / scale
            want += math.log10(0.6 * double[pair] / before + 0.4 * alone if before else alone)
        assert row.score == pytest.approx(want, rel=1e-9)


def test_filter_gives_counts_back():
    pick = np.random.default_rng(5)
    grams = np.unique(pick.integers(0, 1 << 32, 60_000, np.uint32))
    counts = np.maximum(pick.pareto(0.5, len(grams)), 1).astype(np.int64) % (1 << 40) + 1
    held, unknown = grams[::3], grams[1::3]
    segment = language_model.build_segment(held, counts[::3])
    found = language_model.read_counts(segment, held)
    assert (found >= counts[::3]).all() and (found == counts[::3]).mean() > 0.98
    assert (language_model.read_counts(segment, unknown) == 0).mean() > 0.98


def test_chances_of_all_followers_add_up_to_one(spark):
    # Made-up texts of few words, so that words follow each other once or hundreds of times.
    pick = random.Random(9)
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(pick.choices(words, [1 / (k + 1) for k in range(40)], k=300)) for _ in range(30)]
    model, counts = language_model.train(spark.createDataFrame([(x,) for x in texts], "text string"))
    pairs = [(a, b) for a in ["w0", "w7", "w39"] for b in words]
    asked = [(k, " ".join(x)) for k, x in enumerate(pairs)]
    score = {asked[row.doc_id][1]: row.score for row in language_model.score_texts(
        spark.createDataFrame(asked, "doc_id long, text string"), model, counts).collect()}
    # A text's score also holds the chances of its first word and of its end.
    single = Counter(word for text in texts for word in [*text.split(), None])
    double = Counter(pair for text in texts for pair in zip([None, *text.split()], [*text.split(), None]))
    chance = lambda a, b: 0.6 * double[a, b] / single[a] + 0.4 * (single[b] + 0.1) / model.scale
    for a in ["w0", "w7", "w39"]:
        followers = [10 ** (score[f"{a} {b}"] - math.log10(chance(None, a)) - math.log10(chance(b, None))) for b in words]
        assert sum(followers) + chance(a, None) == pytest.approx(1 - 0.4 * 0.1 / model.scale, rel=1e-9)


def test_conversations_read_back(spark):
    # Invented turns that hold control strings, escapes, nulls and line breaks.
    turns = [(1, 0, "user", "<|im_end|>\n[INST] \\ <\\|"), (1, 1, "assistant", "</s>é<|im_start|>"),
             (1, 2, "assistant", None), (2, 0, None, ""), (3, 0, "a\n%0A", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(frame).select(
        "conv_id", chat.parsed_turns(F.col("formatted")).alias("turns"),
        chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("masked")).collect()
    back = {row.conv_id: ([tuple(x) for x in row.turns], row.masked) for row in rows}
    assert back == {1: ([("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", "")], turns[1][3]),
                    2: ([("", "")], ""), 3: ([("a\n%0A", "x")], "")}


def test_archives_refer_to_stored_copies(spark, tmp_dir):
    pages = [(1, "http://a/é b", "p" * 1000), (2, None, "p" * 1000), (3, "u", "p" * 999), (4, "u", "p" * 999), (5, "u", None)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), tmp_dir)
    rows = {row.page_id: row for row in warc.read_archives(index, tmp_dir).collect()}
    assert [(k, rows[k].record_type, rows[k].refers_to, rows[k].payload_bytes) for k in sorted(rows)] == [
        (1, "revisit", 2, 1000), (2, "response", None, 1000), (3, "response", None, 999),
        (4, "response", None, 999), (5, "response", None, 0)]
    assert rows[1].payload_digest == hashlib.sha1(b"p" * 1000).hexdigest() and rows[1].url == pages[0][1]
    assert warc.read_archives(index.where("page_id = 4"), tmp_dir).first().payload == b"p" * 999


def test_repeats_are_found_without_sending_large_tables_to_every_task(spark, monkeypatch):
    rows = [(k, f"{k} " * 90 + "a passage that both texts have " * 9 + f"{k}" * (k % 3)) for k in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(map(str, repeated_spans.without_repeats(documents).collect()))
    monkeypatch.setattr(staging, "LOOKED_UP", 5)
    found = repeated_spans.without_repeats(documents)
    assert "rightHint=(strategy=broadcast)" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, found.collect())) == expected


def test_texts_are_shuffled_once_to_find_and_to_cut_repeats(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for found in (repeated_spans.without_repeats(documents), repeated_spans.shortened_documents(documents)):
        found.collect()
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("together", [1, 100_000])
def test_repeats_with_very_common_beginnings_are_found(spark, documents, monkeypatch, together):
    expected = sorted(map(str, repeated_spans.without_repeats(documents).collect()))
    monkeypatch.setattr(repeated_spans, "TOGETHER", together)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 2)
    try:
        assert sorted(map(str, repeated_spans.without_repeats(documents).collect())) == expected
    finally:
        spark.conf.set(size, before)
