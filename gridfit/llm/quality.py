"""Quality rules as a cascade of column expressions, cheapest rejections first.

Each rule is a condition that a bad text meets. The cascade measures on a small sample how
long every rule takes and how many texts it rejects, and tries the rules in the order of
rejections per second. A text that one rule rejects is not shown to the later ones. The
order changes the time only: a text is kept if no rule rejects it, in whatever order.

Words are runs of anything but ASCII white space; a null text has none.
"""

from __future__ import annotations

from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfit.llm.staging import staged
from gridfit.tables import read_table

SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """``rejects``: SQL condition over the columns of ``text_statistics``."""

    name: str
    rejects: str


def _letters(kind: str) -> str:
    return f"length(regexp_replace(text, '[^\\\\p{{{kind}}}]+', ''))"


#: What ordinary prose stays far away from: tables and markup, shouting, pages made of
#: repeated lines, strings without spaces, and text that is mostly digits and punctuation.
RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars > 15 * n_words or word_chars < 2 * n_words"),
    Rule("capitals", f"3 * {_letters('Lu')} > word_chars"),
    Rule("few_letters", f"5 * {_letters('L')} < 2 * word_chars"),
)


def _repeated_words(grams: str) -> Column:
    """Words inside three-word windows that occur more than once; ``grams`` hashes the windows."""
    placed = F.sort_array(F.transform(grams, lambda gram, k: F.struct(gram.alias("gram"), k.alias("k"))))

    def starts(windows: Column) -> Column:
        same = lambda x, k: (F.get(windows, k - 1)["gram"] == x["gram"]) | (F.get(windows, k + 1)["gram"] == x["gram"])
        return F.sort_array(F.transform(F.filter(windows, lambda x, k: F.coalesce(same(x, k), F.lit(False))),
                                        lambda x: x["k"]))

    def covered(at: Column) -> Column:
        gap = lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3)))
        return F.aggregate(F.transform(at, gap), F.lit(0), lambda total, x: total + x)

    # The one-element arrays name a value, so that it is worked out once for all its uses.
    at = F.transform(F.array(placed), starts)
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.transform(at, covered)[0]).otherwise(0)


def text_statistics(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """Word, symbol and repetition counts per document, beside ``doc_id`` and ``text``.

    ``carried`` columns are packed unchanged into the struct ``row``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words``
    the words in three-word windows that the text holds twice or more.
    """
    row = ["row"] if carried else []
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            *[F.struct(*carried).alias(x) for x in row])
    rows = _settled(rows, [*row, "doc_id", "text"], words=F.array_remove(F.split("text", "[ \\t-\\r]+"), ""),
                    lines=F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")))
    triple = lambda k: F.xxhash64(F.get("words", k), F.get("words", k + 1), F.get("words", k + 2))
    rows = _settled(
        rows, [*row, "doc_id", "text"], n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"), n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        grams=F.when(F.size("words") > 2, F.transform(F.sequence(F.lit(0), F.size("words") - 3), triple))
        .otherwise(F.expr("cast(array() as array<long>)")))
    return _settled(
        rows, [*row, "doc_id", "text", "n_words", "word_chars", "n_lines", "n_dup_lines"],
        n_symbols=F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long"),
        n_repeat_words=_repeated_words("grams").cast("long"))


def _settled(rows: DataFrame, kept: list[str], **columns: Column) -> DataFrame:
    """Adds columns that are worked out once per row, whatever is later done with them.

    The optimizer copies a plain column's expression into every later filter and condition
    that uses it. It doesn't do so with a generator's output.
    """
    return rows.select(*kept, F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def cascade_order(statistics: DataFrame, rules: tuple[Rule, ...] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, as measured on up to ``sample_rows`` texts."""
    sample = staged(statistics.limit(sample_rows), "quality-sample")

    def worth(rule: Rule) -> float:
        trial = sample.agg(F.count_if(F.expr(rule.rejects)))
        trial.first()  # compiles the expression
        began = perf_counter()
        return trial.first()[0] / (perf_counter() - began)

    return sorted(rules, key=worth, reverse=True)


def judged(statistics: DataFrame, rules: list[Rule] | tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``rejected_by``: the first of the rules that rejects the text, or null."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(first)
    return statistics.withColumn("rejected_by", first)


def base_failed() -> Column:
    """Too short, or more than half of the words repeat three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics of every document, ``base_failed``, and ``kept``: no rule rejects it.

    One row per input row. Null and empty texts fail the base rules.
    """
    statistics = text_statistics(documents, doc_id, text)
    rules = cascade_order(statistics)
    base = statistics.withColumn("base_failed", base_failed())
    kept = judged(base, [Rule("base", "base_failed"), *rules])
    return kept.select(F.col("doc_id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "base_failed", F.col("rejected_by").isNull().alias("kept"))


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text and any others) that no rule rejects."""
    statistics = text_statistics(documents, carried=tuple(documents.columns))
    rules = cascade_order(text_statistics(documents))
    base = Rule("base", "n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged(statistics, [base, *rules]).where("rejected_by is null").select("row.*")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality statistics and verdict for all documents."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
