"""Rule-based quality filter for web text, as one native Spark projection.

``RULES`` is a table of thresholds over ratios of words, symbols, stop words and lines.
``quality_report`` measures every text with built-in expressions and compiles the table
into the ``failed_rules`` column; no row leaves the JVM.

Stop words count in any case, and their rule holds for texts in Latin script, whose languages
the list covers. Word length says nothing about scripts without spaces between words.

Null and blank texts have no words: every count is 0 and they fail the length rule.
Repeated rows are measured one by one. Columns of the input never clash with the measures,
because the input row is carried as one struct.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.text import words

# Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch,
# Polish and Swedish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be at by this are from or an "
    "la le de et les des un une en que qui est dans du pour sur par pas plus avec "
    "der die und das den von zu mit ist im ein eine sich auf nicht dem "
    "el los las y por con no se su lo al del "
    "il di che non per una sono della è "
    "o os as do da em um uma não para com "
    "het een van voor niet dat zijn met "
    "i w z na się nie do jest to że "
    "och att det som är inte på av för"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; a missing bound is not checked, nor is a
    measure that is null, because it says nothing about the text."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        value, tests = F.col(self.measure), F.lit(False)
        if self.low is not None:
            tests = tests | (value < self.low)
        if self.high is not None:
            tests = tests | (value > self.high)
        return F.coalesce(tests, F.lit(False))


MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
LATIN = r"[A-Za-z]+"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
RULES = (
    Rule("word_length", "mean_word_chars", 2.5, 12.0),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.05),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``row`` (the input row as a struct), the counts and ratios,
    ``base_failed`` (too short, or mostly repeated passages), ``failed_rules`` and ``kept``.

    * ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``.
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words covered by a three-word window found at least twice in the
      text. The window hashes are sorted with their positions, so a repeated window stands
      next to its twin and no window is compared with all others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row", words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(LATIN)).alias("n_latin"),
        F.regexp_count("text", F.lit(UNSPACED)).alias("n_unspaced"))
    word = lambda i: F.get("words", i)
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, word(i + 1), word(i + 2)).alias("h"), i.alias("i")))
    counted = split.select(
        "row", "n_symbols", "n_latin", "n_unspaced", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.sort_array(windows).alias("windows"))
    near = lambda i: F.get("windows", i)["h"]
    twins = counted.withColumn("repeated", F.transform(
        F.filter("windows", lambda x, j: (x["h"] == near(j - 1)) | (x["h"] == near(j + 1))),
        lambda x: x["i"]))
    shifted = lambda by: F.transform("repeated", lambda i: i + by)
    covered = F.size(F.array_union(F.array_union("repeated", shifted(1)), shifted(2)))
    measured = twins.withColumn("n_repeat_words", covered.cast("long")).drop("windows", "repeated")
    n = F.greatest(F.col("n_words"), F.lit(1))
    measured = measured.select(
        "*", F.when(F.col("n_unspaced") * 2 <= F.col("word_chars"), F.col("word_chars") / n).alias("mean_word_chars"),
        (F.col("n_symbols") / n).alias("symbol_ratio"),
        F.when(F.col("n_latin") * 2 >= F.col("n_words"), F.col("n_stop_words") / n).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_ratio"),
        ((F.col("n_words") < MIN_WORDS)
         | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))).alias("base_failed"))
    broken = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))
    return (measured.withColumn("failed_rules", broken)
                    .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The input rows, unchanged, whose text passes the base checks and every rule.

    Spark would push the filter below the steps that measure the text and write their
    expressions into each other, which takes quadratic time. A column that depends on the row
    number is not moved.
    """
    verdict = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return quality_report(docs, rules).select("row", verdict.alias("good")).where("good").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, verdict and broken rules of every document of the table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_report(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")
