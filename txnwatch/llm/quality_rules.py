"""Quality rules whose thresholds follow the data instead of fixed cut-offs.

Every text is measured once.  Mergeable quantile sketches of each measure are built per language and
source, merged into sketches per language and over everything, and turned into fences: the upper
quartile plus a multiple of the distance between the quartiles, and the same below the lower one.
A document is kept when all its measures lie inside the fences of its group.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.text import spread_join, words
from txnwatch.session import read_table, run_folder

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

# Each measure with the least distance a fence keeps from its quartile: texts of a uniform group would
# otherwise fail over tiny differences.
MEASURES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.2),
    "marks_per_word": ("try_divide(n_marks, n_words)", 0.5),
    "capitals_share": ("try_divide(n_capitals, word_chars)", 0.15),
    "word_length": ("try_divide(word_chars, n_words)", 4.0),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.4),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.2),
}


def repeated_words(tokens: list) -> int:
    """Words covered by windows of five words that occur twice or more, the first occurrence included."""
    windows = list(zip(*(tokens[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; a null text counts as empty."""
    text = text or ""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    plain = sum(map(str.isalnum, text))
    return (len(tokens), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(tokens), len(lines), sum(map(str.isupper, text)), len(text) - blanks - plain)


def measured(text: Column) -> Column:
    """The values of COUNTS for a text column, as a struct."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(text_counts(x.as_py()) for x in texts))) or [[] for _ in COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)

    return measure(text)


def fences(measures: DataFrame, keys: list[str], *, reach: float = 3.0, min_documents: int = 200) -> DataFrame:
    """One row per group of ``keys`` with a struct ``fence`` of the lowest and highest value kept per measure.

    Sketches are built once per group and merged upwards.  A group with fewer than
    ``min_documents`` measured documents takes the fences of all groups that share its first keys,
    or, if these are too few as well, those over all documents.  Null keys form groups of their own.
    """
    sketches = measures.groupBy(*keys).agg(*(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES))
    merged = sketches.rollup(*keys).agg(F.grouping_id().alias("level"), *(
        F.kll_merge_agg_double(name).alias(name) for name in MEASURES))
    limits = []
    for name, (_, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        slack = F.greatest(reach * (high - low), F.lit(least))
        limits += [(low - slack).alias(f"{name}_low"), (high + slack).alias(f"{name}_high")]
    levels = merged.select("level", *(F.col(k).alias(f"_{k}") for k in keys), F.kll_sketch_get_n_double(
        next(iter(MEASURES))).alias("n"), F.struct(*limits).alias("fence"))
    # Level 0 has all keys, 1 all but the last, 3 all but the last two, and so on.
    own = sketches.select(*keys, F.explode(F.array(*(F.lit((1 << i) - 1) for i in range(len(keys) + 1)))).alias("at"))
    same = [F.when(F.col("at") < F.lit(1 << (len(keys) - 1 - i)), F.col(k)).eqNullSafe(F.col(f"_{k}"))
            for i, k in enumerate(keys)]
    usable = (F.col("n") >= min_documents) | (F.col("level") == (1 << len(keys)) - 1)
    return (own.join(levels, [F.col("at") == F.col("level"), *same]).where(usable)
            .groupBy(*keys).agg(F.min_by("fence", "level").alias("fence")))


def judge(docs: DataFrame, keys: tuple[str, ...] = ("lang", "source"), *, reach: float = 3.0,
          min_documents: int = 200) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document, one row per row of ``docs``.

    ``base_failed`` marks texts of fewer than ten words and texts whose repeated five-word windows
    hold more than a fifth of the words; null and empty texts are among them.  ``kept`` is true for
    the others when every measure lies inside the fences of their group.  The counts are written to
    the shared folder once, since the sketches and the verdicts both need them.
    """
    spark = docs.sparkSession
    stored = run_folder(spark, "text-counts")
    (docs.select("doc_id", F.struct(*(F.col(k).alias(k) for k in keys)).alias("_group"), measured(F.col("text")).alias("_c"))
     .select("doc_id", "_group", "_c.*").write.parquet(stored))
    counts = spark.read.parquet(stored).withColumns({name: F.expr(rule) for name, (rule, _) in MEASURES.items()})
    groups = fences(counts.where("n_words > 0").select("*", "_group.*"), list(keys), reach=reach, min_documents=min_documents)
    limits = groups.select(F.struct(*keys).alias("_group"), "fence")
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.col(name).between(F.col(f"fence.{name}_low"), F.col(f"fence.{name}_high"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return spread_join(counts, limits, "_group", "doc_id").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the rules of its language and source."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
