"""Removal of passages that occur more than once in a corpus.

Documents are factored against reference blocks, as relative Lempel-Ziv parsing does. Every
text is cut into overlapping blocks at places that depend only on the words nearby, so copies
of a passage are cut alike wherever they stand. A block whose words are indexed elsewhere too is
a factor as a whole. At the ends of a factor, where a block holds more than the passage, the
windows of the block are compared one by one. Only hashes are shuffled for this, about one for
every ten words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabsight.llm.components import saved

# Words whose hash decides where a block is cut.
ANCHOR_WORDS = 10
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    out[1:] = base
    return np.cumprod(out)


class Rolling:
    """Hashes of any run of a text's words, from running sums of the words' hashes."""

    def __init__(self, text: bytes | None):
        words = (text or b"").split()
        self.n = len(words)
        bits = max(16, self.n.bit_length())
        self.inverse = _powers(pow(BASE, -1, 1 << 64), bits)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(BASE, bits)[:self.n]))

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def cut_blocks(text: bytes | None, window: int) -> tuple[np.ndarray, ...]:
    """Blocks of a text: first window, number of windows, hash of the anchor, hash of the words.

    All windows of a block have the same anchor, the run of words with the least hash in them.
    """
    rolling = Rolling(text)
    n = rolling.n - window + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 4
    width = min(ANCHOR_WORDS, window)
    at = np.arange(rolling.n - width + 1)
    anchors = rolling.runs(at, at + width)
    least = np.lib.stride_tricks.sliding_window_view(anchors, window - width + 1).argmin(1) + np.arange(n)
    starts = np.append(0, np.flatnonzero(np.diff(least)) + 1)
    ends = np.append(starts[1:], n)
    return (starts, ends - starts, anchors[least[starts]].view(np.int64),
            rolling.runs(starts, ends + window - 1).view(np.int64))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``row`` and ``spans`` (first window and number of windows) of repeated windows.

    ``docs`` has ``row``, a long that tells texts apart, and ``text``; other columns do not
    matter. A window is repeated if
    its words start anywhere else too, in the same text or in another row.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                cuts = [cut_blocks(t, window) for t in part.column(1).cast(pa.large_binary()).to_pylist()]
                rows = np.repeat(part.column(0).to_numpy(), [len(c[0]) for c in cuts])
                columns = [pa.array(rows), *(pa.array(np.concatenate(c)) for c in zip(*cuts))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "start", "n", "anchor", "content"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                key, text, edges = (batch.column(c)[row].as_py() for c in ("row", "text", "edges"))
                first, n, copies = (np.array([e[c] for e in edges]) for c in ("start", "n", "copies"))
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                hashes = Rolling(text.encode()).runs(at, at + window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key)), pa.array(at), pa.array(np.repeat(copies, n)), pa.array(hashes)],
                    ["row", "start", "copies", "words"])

    cut = docs.select("row", "text").mapInArrow(blocks, "row long, start long, n long, anchor long, content long")
    # One row for each distinct block, with its number of copies and one place where it stands.
    index = cut.groupBy("content").agg(
        F.count("*").alias("copies"), F.max("anchor").alias("anchor"),
        F.min(F.struct("row", "start", "n")).alias("place"))
    # Blocks that share an anchor but not all words may still share some windows. They matter
    # where one of them has no copy as a whole.
    same = Window.partitionBy("anchor")
    edge = (F.count("*").over(same) > 1) & (F.min("copies").over(same) == 1)
    index = saved(docs.sparkSession, index.withColumn("edge", edge).where("copies > 1 or edge")
                  .select("content", "copies", "place.*", "edge"))
    whole = cut.join(index.where("copies > 1").select("content"), "content").select("row", "start", "n")
    edges = index.where("edge").groupBy("row").agg(F.collect_list(F.struct("start", "n", "copies")).alias("edges"))
    # The whole documents are passed on, so that Spark can use their shuffle again.
    checked = docs.join(edges, "row").select(*docs.columns, "edges").mapInArrow(
        windows, "row long, start long, copies long, words long")
    total = F.sum("copies").over(Window.partitionBy("words"))
    single = (checked.withColumn("total", total).where("copies = 1 and total > 1")
              .select("row", "start", F.lit(1).cast("long").alias("n")))
    return whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 35) -> DataFrame:
    """Removes every word covered by a window of ``window`` words that occurs more than once.

    Words are parted by ASCII white space and compared unchanged. Returns ``id_col``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one space, for every
    row. Null and blank texts have no words. Repeated rows count as copies of each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            words = text.as_py().encode().split()
            marks = np.zeros(len(words) + 1, np.int64)
            for s in found.as_py() or ():
                marks[s["start"]] += 1
                marks[s["start"] + s["n"] + window - 1] -= 1
            left = np.flatnonzero(np.cumsum(marks)[:-1] == 0).tolist()
            out.append((len(words), len(words) - len(left), b" ".join([words[k] for k in left]).decode()))
        n_words, removed, texts = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            ["n_words", "n_removed", "kept_text"])

    spans = repeated_windows(rows, window)
    return (rows.join(spans, "row", "left").select("id", kept("text", "spans").alias("kept"))
            .select(F.col("id").alias(id_col), "kept.*"))
