"""Quality rules on a document's words and lines, and on lines that a host repeats across documents.

All of it is DataFrame expressions.  A host's frequent lines (menus, notices,
templates) are found by counting, for each hashed normalised line, the distinct
texts of the host that hold it.  Such lines don't count towards a document, and
a document of which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.frames import documents

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(BLANKS))


def _lines(text: str) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda l: _trimmed(l) != "")


def _line_hash(line: Column) -> Column:
    """Hash of a line, lower-cased and with single spaces."""
    return F.xxhash64(F.regexp_replace(F.lower(_trimmed(line)), BLANK_RUN, " "))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in five-word windows that the text holds twice or more.

    Only texts with a repeated window sort their windows, by hash and place;
    a window is repeated if a neighbour has its hash.
    """
    window = "xxhash64(w, get(words, i + 1), get(words, i + 2), get(words, i + 3), get(words, i + 4))"
    docs = docs.withColumn("windows", F.expr(f"slice(transform(words, (w, i) -> {window}), 1, greatest(size(words) - 4, 0))"))
    docs = docs.withColumn("again", F.expr("size(windows) > size(array_distinct(windows))"))
    docs = docs.withColumn("sorted", F.expr("if(again, sort_array(transform(windows, (h, i) -> struct(h, i))), null)"))
    same = "if(x.h = get(sorted, i - 1).h or x.h = get(sorted, i + 1).h, x.i, null)"
    docs = docs.withColumn("places", F.expr(f"sort_array(array_compact(transform(sorted, (x, i) -> {same})))"))
    covered = F.expr("aggregate(transform(places, (p, i) -> least(5, coalesce(get(places, i + 1) - p, 5))), 0L, (n, x) -> n + x)")
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("windows", "again", "sorted", "places")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of single texts, and ``words`` and ``lines`` (those that hold a word)."""
    length = lambda c: F.length(c).cast("long")
    docs = docs.withColumn("trimmed", _trimmed(F.col("text")))
    docs = docs.withColumn("words", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", BLANK_RUN)))
    docs = docs.withColumn("lines", _lines("text"))
    return _repeated_words(docs).select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        length(F.translate("text", BLANKS, "")).alias("word_chars"),
        (length("text") - length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    ).drop("trimmed")


def judge_lines(docs: DataFrame, host: str, share: float = 0.05, least: int = 10, many: int = 1000, remaining: float = 0.3) -> DataFrame:
    """Documents with their measures, the part of them that is the host's frequent lines, and a verdict.

    A line is frequent if more than ``share`` of the host's distinct texts and
    at least ``least`` of them hold it, or if ``many`` do, whatever the host's
    size; copies of a text count once.  Lines are
    compared lower-cased, with runs of white space as one space.  ``kept`` is
    false for documents that fail the base rules (fewer than 10 words, or more
    than a fifth of them in repeated windows), and for those of which frequent
    lines leave less than ``remaining``.  Texts that are null or empty have no
    words and fail; rows without a host count as one host.  Every row is judged
    by itself, whether its doc_id is null, repeated or neither.  ``rest`` is the
    text without its frequent lines.
    """
    docs = documents(docs, F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")).withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("text_id", F.xxhash64("text"))
    held = docs.select("host", "text_id", F.explode(F.array_distinct(F.transform(_lines("text"), _line_hash))).alias("line")).distinct()
    texts = docs.groupBy("host").agg(F.count_distinct("text_id").alias("texts"))
    common = (
        held.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least)
        .join(texts, "host").where((F.col("n") > share * F.col("texts")) | (F.col("n") >= many))
    )
    # Each text gets its own frequent lines, so no list grows with the host.
    frequent = held.join(common.select("host", "line"), ["host", "line"]).groupBy("host", "text_id").agg(F.collect_list("line").alias("frequent"))
    letters = lambda l: F.length(F.translate(l, BLANKS, "")).cast("long")
    removed = F.filter("lines", lambda l: F.array_contains("frequent", _line_hash(l)))
    judged = (
        text_measures(docs).join(frequent, ["host", "text_id"], "left")
        .withColumn("frequent_chars", F.when(F.col("frequent").isNull(), F.lit(0).cast("long")).otherwise(F.aggregate(removed, F.lit(0).cast("long"), lambda n, l: n + letters(l))))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("word_chars") - F.col("frequent_chars") >= remaining * F.col("word_chars")))
    )
    others = F.filter(F.split("text", "\n", -1), lambda l: ~F.array_contains("frequent", _line_hash(l)))
    judged = judged.withColumn("rest", F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(others, "\n")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "frequent_chars", "base_failed", "kept", "rest")


def apply_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document, with its source as the host."""
    return judge_lines(spark.read.parquet(f"{data_dir}/documents.parquet"), host="source").drop("rest")
