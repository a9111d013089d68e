"""Quality rules that clean a text line by line and then judge what is left, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.llm.tables import documents

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated.
WINDOW = 5

#: Phrases of page furniture; a line of at most 30 words with one of them is boilerplate.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies"
    r"|enable javascript|sign up for|log ?in to|subscribe to our|follow us on|share this|click here)\b")


def word_list(text: Column) -> Column:
    """The words of a text: runs of characters other than space and tab to carriage return."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))

#: A sentence's end in any script, or a letter of a script that writes none (Thai, Lao).
ENDED = r"[.!?…。！？｡।॥؟۔։።፧។။༎།\p{IsThai}\p{IsLao}]"


def _count(text: Column, characters: str) -> Column:
    """How many of the given characters a text has."""
    return F.size(F.split(text, f"[{characters}]", -1)) - 1


def _line_fails(line: Column, words: Column, next_line: Column) -> Column:
    """Whether a line with so many words is something other than running text. Blank lines pass.

    A sentence may go on in the next line, which then begins with a small letter.
    """
    unended = ~line.rlike(ENDED) & ~F.coalesce(next_line.rlike(r"^\p{Ll}"), F.lit(False))
    symbols = 5 * _count(line, SYMBOLS) > words
    navigation = 4 * _count(line, "|»›•·") > words
    stutter = 4 * F.regexp_count(line, F.lit(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]+\1(?![^\x20\x09-\x0D])")) > words
    return (words > 0) & (unended | symbols | navigation | stutter | ((words <= 30) & line.rlike(BOILERPLATE)))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside windows whose 64-bit hash occurs twice or more in the text."""
    n, h = F.size("words"), F.col("hashes")
    docs = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    docs = docs.withColumn("windows", F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>")))
    # only texts with a repeated window pay for sorting
    docs = docs.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    s = F.col("sorted")
    twice = F.filter(s, lambda e, i: (F.get(s, i - 1)["x"] == e["x"]) | (F.get(s, i + 1)["x"] == e["x"]))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda e: F.sequence(e["i"], e["i"] + WINDOW - 1))))
    return docs.withColumn("n_repeat_words", F.when(s.isNull(), 0).otherwise(F.size(covered)).cast("long")).drop("hashes", "windows", "sorted")


def judge_lines(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Drop lines that aren't running text, and reject documents that lose more than `most_lost` of their words' characters.

    Returns doc_id, text and one row for each input row, with the measures n_words, word_chars,
    n_symbols, n_dup_lines (repeats of earlier lines that have a word) and n_repeat_words,
    `clean_text` (the lines that pass, in order), `base_failed` (under 10 words, or over a
    fifth of them in repeated windows) and `kept`. A null text counts as empty and fails.
    Other columns are ignored. A line fails without any sentence end unless the next one goes on in small letters, with many symbols or
    navigation marks, with words that stutter, or with a phrase of page furniture.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = _repeated_words(docs.withColumn("words", word_list(F.col("text"))))
    docs = (docs.withColumn("n_words", F.size("words").cast("long")).withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
            .drop("words").withColumn("lines", F.split("text", "\n")))
    inked = F.filter("lines", lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    # a line's words are counted once and then used by several rules
    counted = F.transform("lines", lambda x: F.struct(x.alias("line"), F.size(word_list(x)).alias("words")))
    passed = F.filter(counted, lambda x, i: ~_line_fails(x["line"], x["words"], F.get("lines", i + 1)))
    docs = (docs.withColumn("inked", inked)
            .withColumn("n_dup_lines", (F.size("inked") - F.size(F.array_distinct("inked"))).cast("long"))
            .withColumn("n_symbols", _count(F.col("text"), SYMBOLS).cast("long"))
            .withColumn("clean_text", F.array_join(F.transform(passed, lambda x: x["line"]), "\n"))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    clean_chars = F.when(F.col("clean_text") == F.col("text"), F.col("word_chars")).otherwise(F.char_length(F.translate("clean_text", BLANKS, "")))
    kept = ~F.col("base_failed") & (clean_chars >= (1 - most_lost) * F.col("word_chars"))
    return docs.withColumn("kept", kept).drop("lines", "inked")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return judge_lines(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
