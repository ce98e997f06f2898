"""Prepares a corpus for training: raw documents in, token ids out.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and reads it again, so a lost executor costs one stage
at most. Document ids may be missing or repeated, so rows are told apart by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.llm import bpe, language, line_templates, phrase_index, simhash
from cabsight.llm.queries import tokenizer_path
from cabsight.session import run_dir
from cabsight.sources.tables import read_table

ROW = "_row"


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key for every row: the one it has, or a new one, written out so
    that reading the rows again cannot change it."""
    if ROW in docs.columns:
        return docs
    path = run_dir(spark, "corpus_rows")
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter in their text; a missing language label is filled in.

    Prototypes are learned from the labelled documents. If there are none, missing labels stay
    null. Texts that are null or have no letter have no language and go. The rows that are left
    get the key that later stages tell them apart by, in place of a column of its name.
    """
    found = language.identify(F.col("text"), language.learn(docs))
    told = F.coalesce("doc.lang", F.nullif(F.col("found.lang"), F.lit(language.UNKNOWN)))
    return (docs.select(F.struct("*").alias("doc"), found.alias("found")).where("found.has_letters")
            .select(*[told.alias(c) if c == "lang" else f"doc.{c}" for c in docs.columns if c != ROW],
                    F.monotonically_increasing_id().alias(ROW)))


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that ten or more of them have in common."""
    cleaned = line_templates.drop_recurring_lines(keyed(spark, docs), ROW).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the first of those with the smallest id, or of
    those without an id if the group has no other."""
    rows = keyed(spark, docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    groups = simhash.simhash_groups(spark, rows.select(order.alias("place"), "text"), "place")
    repeats = groups.where("place <> component_id").select(f"place.{ROW}")
    return rows.join(repeats, ROW, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have no ten-word passage of a benchmark item."""
    rows = keyed(spark, docs)
    found = phrase_index.search(phrase_index.build_index(rows, ROW),
                                read_table(spark, folder, "benchmark"), window=10)
    leaks = found.where("n_hit > 0").select(F.col("id").alias(ROW))
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    both = bpe.tokenize(docs.select("doc_id", "lang", "source", "text"), tokenizer_path())
    return both.select("doc_id", "lang", "source", "token_ids",
                       F.size("token_ids").cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("language ID", identified_languages),
    ("line dedup", distinct_lines),
    ("near dedup", distinct_documents),
    ("decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    base = run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{base}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{base}/{k}")
    return docs
