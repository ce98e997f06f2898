"""Corpus queries over a folder of tables: each applies one operator to a whole table and
returns one row per document or page, with digests in place of long texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.llm import (bpe, collocations, language, line_templates, passages, phrase_index, quality,
                          secret_scan, simhash, warc)
from cabsight.session import run_dir
from cabsight.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(spark, read_table(spark, folder, "documents"), shingle_words=3)


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.tokenize(docs, tokenizer_path()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known formats, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = secret_scan.train_models(secret_scan.labelled_strings(docs))
    found = secret_scan.scan_secrets(docs, model).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in secret_scan.FORMATS],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether line-first cleaning keeps it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    prototypes = language.learn(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), prototypes).alias("best"))
            .select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items."""
    index = phrase_index.build_index(read_table(spark, folder, "documents"))
    found = phrase_index.search(index, read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have in common."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from new archives: its payload's size and digest, and for
    repeated payloads the page that has the full record."""
    path = run_dir(spark, "page_archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    kind = dict(read_table(spark, folder, "pages").dtypes)["page_id"]

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], r"<urn:page:(.*)>", 1).cast(kind)

    return warc.read_archives(spark, path).where("problem is null").select(
        page("warc-record-id").alias("page_id"),
        F.col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    left = passages.drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the corpus."""
    return collocations.collocations(spark, read_table(spark, folder, "documents"))
