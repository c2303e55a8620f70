"""Grouping the words of a corpus whose spellings differ by a single edit.

Two words are near if one inserted, deleted or replaced character turns one into the other.
That is so exactly if their common beginning and common ending together reach the longer
word's length minus one. Words are compared in dense tiles:

1. Of two near words, the shorter with s characters, either the first or the last s div 2
   characters agree. Words are dealt out by both halves, as the shorter and as the longer word
   of a pair, so near words always meet.
2. A half that more than ``BLOCK`` words share is cut into blocks, and every pair of blocks
   is a tile of its own. Tiles are spread over all tasks, however common a half is.
3. A task turns a batch of tiles into padded matrices of code points, aligned once by their
   beginnings and once by their endings, and measures what each pair of a tile has in common.

Only near pairs leave a task. The rest is joins and aggregates over the table of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.staging import staged
from gridfit.llm.words import sliced_by_size
from gridfit.tables import read_table

#: Words are runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST = 5
LEAST_TIMES = 3
#: About one in so many words loses a character in ``document_variants``.
SLIP_EVERY = 97
#: Words along a tile's side; fewer of them if they have more than ``LONG`` characters.
BLOCK, LONG = 1024, 64
#: Pairs that a task compares at a time.
PAIRS = 1 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(documents: DataFrame, slip_every: int = 0) -> DataFrame:
    """One row per run of Latin letters: ``word``, with A-Z lower-cased. Null texts have none.

    With ``slip_every``, about one in so many runs loses a character. Which one follows from
    the document's id and the run, so the same slips come back every time. These are
    misspellings of known origin, to see how well variants are grouped.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    words = documents.select(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("_doc"),
                             F.explode(runs).alias("word"))
    if not slip_every:
        return words.select("word")
    code = F.crc32(F.concat("_doc", "word"))
    at = (F.col("_code") % F.length("word")).cast("int")
    slipped = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.select("word", code.alias("_code")).select(
        F.when(F.col("_code") % slip_every == 0, slipped).otherwise(F.col("word")).alias("word"))


def word_counts(words: DataFrame, shortest: int = SHORTEST, least_times: int = LEAST_TIMES) -> DataFrame:
    """(word, n) of all words with enough characters that occur often enough."""
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_times))


class _Letters:
    """Words as rows of code points, set left and set right; zeros fill the rest."""

    def __init__(self, words: pa.Array, width: int):
        texts = np.array(words.to_pylist(), dtype=f"U{width}")
        self.sizes = np.char.str_len(texts).astype(np.int64)
        begins = texts.view(np.uint32).reshape(len(texts), width)
        ends = np.zeros_like(begins)
        row, at = np.nonzero(np.arange(width) < self.sizes[:, None])
        ends[row, self.sizes[row] - 1 - at] = begins[row, at]
        self.begins, self.ends, self.width = begins.ravel(), ends.ravel(), width


def _common(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, width: int, known: np.ndarray) -> np.ndarray:
    """For rows ``i`` of ``a`` and ``j`` of ``b``: how many leading characters agree, ``known`` at least."""
    shared = known.copy()
    going = np.arange(len(i))
    while len(going):
        at = shared[going]
        left = a[i[going] * width + at]
        going = going[(left == b[j[going] * width + at]) & (left > 0)]
        shared[going] += 1
    return shared


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced_by_size(batches):
        # Words of a similar length go together, so that one long word doesn't widen all rows.
        scale = np.frexp(batch.column(3).to_numpy())[1]
        for k in np.unique(scale):
            yield from _near(batch.take(pa.array(np.flatnonzero(scale == k))))


def _near(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The near pairs of a batch of tiles."""
    ending = batch.column(0).to_numpy(zero_copy_only=False)
    n_short, n_long = (np.diff(batch.column(k).offsets.to_numpy()) for k in (1, 2))
    short, long = batch.column(1).flatten(), batch.column(2).flatten()
    # One column more than the longest word has, so that every row ends in a zero.
    width = max(pc.max(pc.utf8_length(long)).as_py(), 1) + 2
    a, b = _Letters(short, width), _Letters(long, width)
    before = np.concatenate([[0], np.cumsum(n_short * n_long)])
    first_short, first_long = np.cumsum(n_short) - n_short, np.cumsum(n_long) - n_long
    for at in range(0, int(before[-1]), PAIRS):
        pair = np.arange(at, min(at + PAIRS, before[-1]))
        tile = np.searchsorted(before, pair, "right") - 1
        i, j = np.divmod(pair - before[tile], n_long[tile])
        i, j, last = i + first_short[tile], j + first_long[tile], ending[tile]
        half = a.sizes[i] // 2
        begin = _common(a.begins, b.begins, i, j, width, np.where(last, 0, half))
        end = _common(a.ends, b.ends, i, j, width, np.where(last, half, 0))
        near = (begin + end >= b.sizes[j] - 1) & (begin < b.sizes[j])
        # Pairs that agree in both halves are counted where they share the first.
        near &= ~last | (begin < half)
        x, y = short.take(pa.array(i[near])), long.take(pa.array(j[near]))
        once = pc.or_(pc.less(x, y), pa.array(a.sizes[i[near]] < b.sizes[j[near]]))
        yield pa.RecordBatch.from_arrays([x.filter(once), y.filter(once)], ["a", "b"])


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b): every pair of near words of a table of distinct ``word``, once."""
    size = F.length("word")
    roles = F.array(*(F.struct((size - longer).alias("s"), F.lit(longer > 0).alias("long")) for longer in (0, 1)))
    dealt = (words.select("word", F.explode(roles).alias("r")).select("word", "r.*").where("s >= 0")
             .select("word", "s", "long", F.explode(F.array(F.lit(False), F.lit(True))).alias("ending"))
             .withColumn("half", F.expr("if(ending, right(word, s div 2), left(word, s div 2))")))
    keys = ["s", "ending", "half"]
    crowded = (dealt.groupBy(*keys).agg(F.ceil(F.count("*") * (1 + F.col("s") / LONG) / BLOCK).cast("int").alias("blocks"))
               .where("blocks > 1"))
    dealt = dealt.join(crowded, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # As the shorter word, a word fills its row of tiles; as the longer one, its column. Words
    # of equal length are both.
    sides = F.flatten(F.array(
        F.when(~F.col("long"), F.transform(every, lambda k: F.struct(own.alias("x"), k.alias("y"), F.lit(True).alias("is_short"))))
        .otherwise(F.array().cast("array<struct<x:int,y:int,is_short:boolean>>")),
        F.transform(every, lambda k: F.struct(k.alias("x"), own.alias("y"), F.lit(False).alias("is_short")))))
    tiles = (dealt.select(*keys, "word", F.explode(sides).alias("side")).groupBy(*keys, "side.x", "side.y")
             .agg(F.collect_list(F.when(F.col("side.is_short"), F.col("word"))).alias("short"),
                  F.collect_list(F.when(~F.col("side.is_short"), F.col("word"))).alias("long"))
             .where((F.size("short") > 0) & (F.size("long") > 0) & ((F.size("long") > 1) | (F.col("x") != F.col("y")))))
    return tiles.select("ending", "short", "long", "s").mapInArrow(_compare, "a string, b string")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that a chain of forms leads to. Chains have no circles."""
    links = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Per row of ``counts`` (word, n): its near words, its usual form and the root of its group.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (ties: the first
    in code-point order) if it occurs at least twice as often as the word, and ``form_n`` its
    count. ``root`` is where following forms ends, which is the word itself if it has none.
    """
    counts = staged(counts.select("word", "n"), "words")
    pairs = staged(near_pairs(counts.select("word")), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    usual = (both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
             .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    is_form = -F.col("best.col1") >= 2 * F.col("n")
    found = staged(counts.join(usual, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")), "forms")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_variants(spark, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of them misspelt on purpose."""
    return spelling_variants(word_counts(document_words(read_table(spark, data_dir, "documents"), SLIP_EVERY)))
