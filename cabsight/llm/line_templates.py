"""Removal of lines that many documents have in common, up to variable fields.

Lines are placed in a tree of templates as log parsers do: first by their number of words, then
by their leading words, with every run of digits taken as a variable field. A path fixes at
least four words and three quarters of the line, so lines in one leaf differ only in numbers
and in some of their last words. A leaf that enough documents reach is a recurring template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEADING_WORDS = 4
LEADING_SHARE = 0.75


def templates(text: Column) -> Column:
    """Hash of every line's path in the template tree; null for lines without words."""

    def path(tidy: Column) -> Column:
        n_words = F.length(tidy) - F.length(F.replace(tidy, F.lit(" "), F.lit(""))) + 1
        fixed = F.greatest(F.lit(LEADING_WORDS), F.ceil(n_words * LEADING_SHARE)).cast("int")
        return F.when(tidy != "", F.xxhash64(n_words, F.call_function(
            "substring_index", tidy, F.lit(" "), fixed)))

    # Whole texts are tidied before they are split, which is faster than line by line.
    spaced = F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")
    lines = F.split(F.regexp_replace(spaced, "[0-9]+", "0"), "\n")
    return F.transform(F.transform(lines, lambda line: F.trim(line)), path)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_docs: int = 10) -> DataFrame:
    """Documents without lines whose template occurs in ``min_docs`` or more documents.

    The document with the smallest id keeps its lines of a template, so nothing is lost from
    the corpus, not even where whole documents are copies. All rows and columns stay, in their
    order; a text that loses all its lines becomes empty, and null texts stay null. Lines
    without words are never dropped. Rows without an id count as no document and stay as they
    are. Numbers of documents are counted before shuffling, so common templates are no burden.
    """
    text, key = F.col(text_col), F.col(id_col)
    known = docs.where(key.isNotNull()).select(
        key.alias("id"), F.xxhash64(text).alias("hash"), templates(text).alias("paths"))
    # The outer form spares a filter that would work out all paths a second time.
    recurring = (known.select("id", F.explode_outer(F.array_distinct("paths")).alias("path"))
                 .where("path is not null").groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("first"))
                 .where(F.col("n") >= min_docs).select("path", "first"))
    # Rows with one id are told apart by their text, since lines are dropped by their place.
    drops = (known.select("id", "hash", F.posexplode_outer("paths").alias("at", "path")).join(recurring, "path")
             .where("id <> first").groupBy("id", "hash").agg(F.array_sort(F.collect_set("at")).alias("at")))
    between = F.arrays_zip(F.concat(F.array(F.lit(-1)), "at").alias("after"),
                           F.concat("at", F.array(F.size(F.split(F.col(f"doc.{text_col}"), "\n")))).alias("before"))
    kept = F.array_join(F.flatten(F.transform(between, lambda b: F.slice(
        F.split(F.col(f"doc.{text_col}"), "\n"), b.after + 2, b.before - b.after - 1))), "\n")
    whole = docs.select(F.struct("*").alias("doc"))
    same = (F.col(f"doc.{id_col}") == F.col("id")) & (F.xxhash64(f"doc.{text_col}") == F.col("hash"))
    return whole.join(drops, same, "left").select(*[
        F.when(F.col("at").isNull(), F.col(f"doc.{c}")).otherwise(kept).alias(c) if c == text_col
        else F.col(f"doc.{c}") for c in docs.columns])
