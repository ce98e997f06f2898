"""Line-first cleaning of documents, and counts that describe their text.

Each line is judged first, by its punctuation, by marks of a navigation bar and by boilerplate
phrases. Lines that fail are removed, and a document is rejected if too much of its text went
with them or if its text as a whole is too short or too repetitive. Everything is computed
within a document's own row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Phrases of consent banners, script warnings and page furniture, in lower case.
BOILERPLATE = ["cookie policy", "privacy policy", "terms of use", "terms of service",
               "all rights reserved", "enable javascript", "javascript is disabled",
               "sign up for our newsletter", "subscribe to our newsletter", "lorem ipsum"]


def words(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that the text has twice or more."""

    def covered(ws: Column) -> Column:
        n = F.size(ws) - (width - 1)
        hashes = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
            F.xxhash64(*[F.get(ws, i + k) for k in range(width)]).alias("h"), i.alias("i")))
        return F.when(n > 1, bound(F.array_sort(hashes), repeats)).otherwise(F.lit(0))

    def repeats(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, k: (w.h == F.get(windows, k - 1).h)
                         | (w.h == F.get(windows, k + 1).h))
        starts = F.array_sort(F.transform(twice, lambda w: w.i))
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, start, lambda a, i: F.struct(
            i.alias("last"), (a.n + F.least(F.lit(width), i - a["last"])).alias("n")),
            lambda a: a.n)

    return bound(words, covered)


def failing_line(line: Column) -> Column:
    """Whether a line is not running text.

    It fails if over a third of its words end in or consist of symbols, if it parts three or
    more items by bars as a navigation bar does, or if it has a boilerplate phrase.
    """
    n_words = F.size(F.split(F.trim(line), " +"))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    phrases = F.lower(line).rlike("|".join(BOILERPLATE))
    return (symbols * 3 > n_words) | (bars >= 3) | phrases


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost: float = 0.5,
                min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Adds the cleaned text and the verdict on every document.

    New columns, which replace columns of the same names: ``clean_text`` (the lines that pass,
    null for a null text), ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in three-word windows found twice or more), ``base_failed``
    (fewer than ``min_words`` words, or a larger share than ``max_repeated`` in repeated
    windows) and ``kept`` (not failed, and at most ``max_lost`` of the characters removed).
    Null, empty and blank texts have no words, so they fail.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    bare = F.translate(text, SPACES, "")
    filled = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bound(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words(text)).cast("long"),
        "clean_text": F.when(F.col(text_col).isNotNull(), F.array_join(
            F.filter(lines, lambda x: ~failing_line(x)), "\n")),
    })
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    lost = F.length(text) - F.length(F.coalesce("clean_text", F.lit("")))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (lost <= max_lost * F.length(text)))
