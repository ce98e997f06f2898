"""Positional inverted index of a corpus, and phrase and proximity search in it.

The index is split by document: each shard is one row that holds the postings of some whole
documents, so it can be stored, and searched again for other phrases, without a shuffle. A
phrase is looked up from its rarest word: phrases are joined with the postings of that word,
and the phrase's other words are then compared with the words at the positions around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.llm.components import saved
from cabsight.session import run_dir

# Words in a shard, unless one document alone has more.
SHARD_WORDS = 1_000_000
# Free places between the documents of a shard; the largest slop.
GAP = 64
# Bits of the filter that tells every task which words are looked for, and of one of its parts.
FILTER_BITS, PART_BITS = 1 << 24, 1 << 15
# Postings that a task hands on at a time.
POSTINGS = 4096
# Letters A-Z become lower case, all other ASCII characters but digits and a-z part words.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX = "ids array<{id}>, starts binary, sizes binary, terms binary, offsets binary, positions binary"


def fold_words(text: bytes | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(FOLD).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of all words of whole texts, one row per shard.

    Documents without words, null texts among them, are listed with size zero. Columns:
    ``ids``, ``starts`` and ``sizes`` (the documents, their first positions and word counts),
    ``terms`` (distinct words joined by spaces), ``offsets`` and ``positions`` (each term's
    ascending positions). All but the ids are packed as 32-bit integers.
    """
    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, parts, terms, held = [], [], [], {}, 0

        def shard() -> pa.RecordBatch:
            n = np.array(sizes, np.int64)
            starts = np.cumsum(n + GAP) - n
            words = np.concatenate([*parts, []]).astype(np.int32)
            at = np.arange(len(words)) + np.repeat(starts - (np.cumsum(n) - n), n)
            order = np.argsort(words, kind="stable")
            offsets = np.cumsum(np.bincount(words, minlength=len(terms)))
            row = [starts, n, None, np.append(0, offsets), at[order]]
            row = [b" ".join(terms) if x is None else x.astype(np.int32).tobytes() for x in row]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(id_type)),
                 *[pa.array([x], pa.binary()) for x in row]],
                ["ids", "starts", "sizes", "terms", "offsets", "positions"])

        for batch in batches:
            id_type = batch.column(0).type
            texts = batch.column(1).cast(pa.large_binary())
            for key, text in zip(batch.column(0).to_pylist(), texts):
                words = fold_words(text.as_py())
                for w in set(words).difference(terms):
                    terms[w] = len(terms)
                ids.append(key)
                sizes.append(len(words))
                parts.append(np.fromiter(map(terms.__getitem__, words), np.int32, len(words)))
                held += len(words) + GAP
                if held >= SHARD_WORDS:
                    yield shard()
                    ids, sizes, parts, terms, held = [], [], [], {}, 0
        if ids:
            yield shard()

    return docs.select(id_col, text_col).mapInArrow(shards, INDEX.format(id=kind))


def search(index: DataFrame, phrases: DataFrame, window: int, slop: int = 0) -> DataFrame:
    """Occurrences of passages in every indexed document.

    ``phrases`` has ``item_id`` (a null one is listed as an empty string) and ``text``. A passage is looked for by each of its windows
    of ``window`` consecutive words, or whole if it is shorter; passages without words are
    never found. With a ``slop`` every word may stand that many places from its place beside
    the phrase's rarest word, at most :data:`GAP` - 1. Returns one row per indexed document:
    ``id``, ``n_words``, ``n_hit`` (words inside occurrences) and ``items`` (ids of the
    passages found, as sorted strings).

    The index is stored once for the search. Passages stay in Spark tables: only a filter of
    fixed size goes through the driver, so memory does not grow with their number.
    """
    if not 0 <= slop < GAP:
        raise ValueError(f"slop must be from 0 to {GAP - 1}")
    spark = index.sparkSession
    path = run_dir(spark, "phrase_search")
    shards = index.withColumn("shard", F.monotonically_increasing_id())
    shards.write.option("parquet.block.size", 16 << 20).parquet(path)
    shards = spark.read.schema(shards.schema).parquet(path)

    passages = phrases.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    words = saved(spark, passages.withColumn("passage", F.monotonically_increasing_id()).mapInArrow(
        _passage_words, "item string, passage long, size int, at int, word binary"))
    counts = shards.select("terms", "offsets").mapInArrow(
        _counter(_word_filter(words)), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = words.join(counts, "word").groupBy("item", "passage", "size").agg(
        F.collect_list(F.struct("at", "n", "word")).alias("known"))
    windows = saved(spark, known.select("item", "size", "known").mapInArrow(
        _windower(window), "item string, word binary, place int, words array<binary>").distinct())

    reach = window - 1 + slop
    postings = shards.select("shard", "starts", "sizes", "terms", "offsets", "positions").mapInArrow(
        _poster(_word_filter(windows), reach),
        "word binary, shard long, doc int, at int, n_words int, around array<binary>")
    first, length = F.col("at") - F.col("place"), F.size("words")
    spans = postings.join(windows, "word").where(_matches(reach, slop)).select(
        "shard", "doc", "item", F.struct(F.greatest(first, F.lit(0)).alias("a"),
                                         F.least(first + length, F.col("n_words")).alias("b")).alias("span"))
    hits = spans.groupBy("shard", "doc").agg(
        _covered(F.array_sort(F.collect_set("span"))).alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"))
    kind = dict(index.dtypes)["ids"].removeprefix("array<").removesuffix(">")
    docs = shards.select("shard", "ids", "sizes").mapInArrow(
        _documents, f"shard long, doc int, id {kind}, n_words long")
    return docs.join(hits, ["shard", "doc"], "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _matches(reach: int, slop: int) -> Column:
    """Whether a phrase's words stand around a posting of its rarest word."""
    if not slop:
        return F.slice("around", reach + 1 - F.col("place"), F.size("words")) == F.col("words")
    return F.forall(F.sequence(F.lit(0), F.size("words") - 1), lambda k: F.array_contains(
        F.slice("around", reach + 1 - slop - F.col("place") + k, F.lit(2 * slop + 1)), F.get("words", k)))


def _covered(spans: Column) -> Column:
    """Number of places inside any of some sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda x, s: F.struct(
        F.greatest(x.end, s.b).alias("end"),
        (x.n + F.greatest(F.lit(0), s.b - F.greatest(x.end, s.a))).alias("n")), lambda x: x.n)


def _slots(words: list[bytes]) -> np.ndarray:
    """The bit of the filter that stands for each word."""
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) % FILTER_BITS for w in words), np.int64, len(words))


def _word_filter(df: DataFrame) -> np.ndarray:
    """Packed bits in which those of all values of ``word`` are set."""
    slot = F.pmod(F.xxhash64("word"), F.lit(FILTER_BITS))
    parts = df.select(F.floor(slot / PART_BITS).alias("part"), (slot % PART_BITS).alias("bit")).groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for r in parts:
        bits[r.part] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


def _wanted(terms: list[bytes], bits: np.ndarray) -> np.ndarray:
    """Numbers of the terms that the filter lets through: all that it has, and few others."""
    slots = _slots(terms)
    return np.flatnonzero(bits[slots >> 3] >> (slots & 7) & 1)


def _passage_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text, passage in zip(*(c.to_pylist() for c in batch.columns)):
            words = fold_words((text or "").encode())
            n = len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * n, pa.string()), pa.array([passage] * n, pa.int64()), pa.array([n] * n, pa.int32()),
                 pa.array(range(n), pa.int32()), pa.array(words, pa.binary())], ["item", "passage", "size", "at", "word"])


def _windower(window: int):
    """Makes the windows of passages, and finds the rarest word of each. A window with a word
    that the index does not have is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                item, size, known = (c[0].as_py() for c in batch.slice(k, 1).columns)
                at = {x["at"]: (x["n"], x["word"]) for x in known}
                rows = []
                for start in range(max(1, size - window + 1)):
                    found = [at.get(j) for j in range(start, min(start + window, size))]
                    if None not in found:
                        place = found.index(min(found))
                        rows.append((item, found[place][1], place, [w for _, w in found]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[j] for r in rows], t) for j, t in enumerate(
                        (pa.string(), pa.binary(), pa.int32(), pa.list_(pa.binary())))],
                    ["item", "word", "place", "words"])

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Shards one by one, their packed integers as arrays."""
    for batch in batches:
        for k in range(len(batch)):
            row = {n: batch.column(n)[k] for n in batch.schema.names}
            yield {n: np.frombuffer(v.as_buffer(), np.int32) if n in ("starts", "sizes", "offsets", "positions")
                   else v for n, v in row.items()}


def _counter(bits: np.ndarray):
    """Lists how often a shard has each word that is looked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            terms = row["terms"].as_py().split()
            wanted = _wanted(terms, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([terms[k] for k in wanted], pa.binary()),
                 pa.array(np.diff(row["offsets"])[wanted], pa.int64())], ["word", "n"])

    return run


def _poster(bits: np.ndarray, reach: int):
    """Lists the postings of words that are looked for, each with the words up to ``reach``
    places away in the same document; places outside the document are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            terms = row["terms"].as_py().split()
            starts, sizes, offsets, positions = (row[c] for c in ("starts", "sizes", "offsets", "positions"))
            labels, counts = pa.array(terms, pa.binary()), np.diff(offsets)
            at_place = np.zeros(int(starts[-1]) + int(sizes[-1]) + 1, np.int32)
            at_place[positions] = np.repeat(np.arange(len(terms), dtype=np.int32), counts)
            wanted = np.zeros(len(terms), bool)
            wanted[_wanted(terms, bits)] = True
            chosen = positions[np.repeat(wanted, counts)]
            for k in range(0, len(chosen), POSTINGS):
                at = chosen[k:k + POSTINGS]
                doc = np.searchsorted(starts, at, "right") - 1
                near = at[:, None] + np.arange(-reach, reach + 1)
                outside = (near < starts[doc][:, None]) | (near >= (starts + sizes)[doc][:, None])
                near[outside] = 0
                around = labels.take(pa.array(at_place[near].ravel(), mask=outside.ravel()))
                ends = np.arange(len(at) + 1, dtype=np.int32) * (2 * reach + 1)
                yield pa.RecordBatch.from_arrays(
                    [labels.take(pa.array(at_place[at])), pa.array([row["shard"].as_py()] * len(at), pa.int64()),
                     pa.array(doc, pa.int32()), pa.array(at - starts[doc], pa.int32()), pa.array(sizes[doc], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends), around)],
                    ["word", "shard", "doc", "at", "n_words", "around"])

    return run


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        n = len(row["sizes"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["shard"].as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()),
             row["ids"].values, pa.array(row["sizes"], pa.int64())], ["shard", "doc", "id", "n_words"])
