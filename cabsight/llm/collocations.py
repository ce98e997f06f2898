"""Phrases whose words belong together, mined from a weighted de Bruijn graph.

The nodes of the graph are runs of three words, and an edge leads from each run to the one that
starts a word later. Every place of a text is the start of one edge, weighted by how often its
four words occur; near the end of a piece of text, where fewer words are left, it is the start
of a shorter one. So the graph holds the counts of all phrases up to four words: the flow
through a node, edges that leave it and pieces that end there, is how often its words occur,
and the flows of all nodes with the same two first words add up to the count of these.

Each task counts the edges of some texts at a time. Edges with the same two first words then
meet in one task, which adds up the flows and joins unary paths: where all of the flow goes on
over one edge, the shorter phrase is stored with the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabsight.llm.components import saved

# Words of an edge.
EDGE = 4
# Words whose edges a task counts at a time.
GRAPH_WORDS = 1_000_000
# Parts of the graph for each shuffle partition; a task holds one part at a time.
PARTS = 16
# Letters A-Z become lower case, and the characters that part pieces a line feed.
FOLD = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()
# Stands for the end of a piece. No UTF-8 text has this byte.
END = b"\xff"


class _Numbers(dict):
    """Numbers words as they come; the end of a piece is 0."""

    def __init__(self) -> None:
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _edges(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct edges of some numbered words, one row of four words each, and their weights. A
    row for each single word and one of zeros for all words follow."""
    ahead = np.append(words, np.zeros(EDGE, np.int64))
    columns, run = [words], words
    for k in range(1, EDGE):
        columns.append(np.where(columns[-1] > 0, ahead[k:len(words) + k], 0))
        _, first, run, weights = np.unique(run << 32 | columns[-1], return_index=True, return_inverse=True,
                                           return_counts=True)
    rows = np.stack([c[first] for c in columns], 1)
    edges = rows[:, 1] > 0
    flow = np.bincount(words)
    flow[0] = len(words) - flow[0]
    single = np.flatnonzero(flow)
    alone = np.zeros((len(single), EDGE), np.int64)
    alone[:, 0] = single
    return np.concatenate([rows[edges], alone]), np.concatenate([weights[edges], flow[single]])


def _graph(n_parts: int):
    """Lists the edges of texts by part. A part has all edges that begin with the same two words,
    those of each language side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        numbers, size = _Numbers(), 0

        def rows() -> Iterator[pa.RecordBatch]:
            labels = pa.array(list(numbers), pa.binary())
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            names = list(held)
            counted = [_edges(np.concatenate(held[lang])) for lang in names]
            langs = np.repeat(np.arange(len(names)), [len(w) for _, w in counted])
            edges, weights = (np.concatenate(x) for x in zip(*counted))
            part = (hashes[edges[:, 0]] * np.uint64(31) + hashes[edges[:, 1]]) % np.uint64(n_parts)
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            ends = np.append(starts, len(order))[1:]
            sizes = [np.unique(langs[order[a:b]], return_counts=True) for a, b in zip(starts, ends)]
            words = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)) * EDGE, pa.int32()),
                                             labels.take(pa.array(edges[order].ravel())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.astype(np.int32)), pa.array([[names[k] for k in own] for own, _ in sizes], pa.list_(pa.string())),
                 pa.array([n.astype(np.int32) for _, n in sizes], pa.list_(pa.int32())), pc.binary_join(words, b" "),
                 pa.array([weights[order[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["part", "langs", "sizes", "edges", "weights"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                words = (text.as_py() or b"").translate(FOLD).replace(b"\n", b" \xff ").split()
                held.setdefault(lang, []).append(numbers.of([*words, END]))
                size += len(words) + 1
                if size >= GRAPH_WORDS:
                    yield from rows()
                    held, numbers, size = {}, _Numbers(), 0
        if held:
            yield from rows()

    return run


def _flows(edges: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of one part of the graph that occur ``least`` times or more, as rows of words, with
    their counts and the size of the shortest phrase on the same unary path."""
    words, place = np.unique(edges[:, 0] << 32 | edges[:, 1], return_inverse=True)
    levels = []
    for size in range(2, EDGE + 1):
        flow = np.bincount(place, weights, len(words)).astype(np.int64)
        first = np.zeros(len(words), np.int64)
        first[place] = np.arange(len(place))
        # Whatever begins rarely goes on rarely. Totals of single words and of all words stay.
        often = flow >= (least if size > 2 else np.where(edges[first, 0] > 0, least, 0))
        if size > 2:
            often &= edges[first, size - 1] > 0
            # The phrase without the last word, and whether all of its flow comes here.
            before = parent[first]
            unary = often & (flow == levels[-1][1][before])
            shortest = np.where(unary, levels[-1][2][before], size)
            levels[-1][3][before[unary]] = False
        else:
            shortest = np.where(edges[first, 1] > 0, 2, np.minimum(edges[first, 0], 1))
        levels.append((edges[first], flow, shortest, often.copy()))
        if size < EDGE:
            on = often[place]
            edges, weights, parent = edges[on], weights[on], place[on]
            words, place = np.unique(parent << 32 | edges[:, size], return_inverse=True)
    for size, (rows, flow, shortest, own) in enumerate(levels, 2):
        rows = rows[own].copy()
        rows[:, size:] = 0
        yield rows, flow[own], shortest[own]


def _counter(least: int):
    """Adds up the parts of the graph, which come sorted."""

    def counted(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for row in rows:
            edges = numbers.of(row["edges"].split(b" ")).reshape(-1, EDGE)
            weights, at = np.frombuffer(row["weights"], np.int64), 0
            for lang, n in zip(row["langs"], row["sizes"]):
                held.setdefault(lang, []).append((edges[at:at + n], weights[at:at + n]))
                at += n
        labels = list(numbers)
        for lang, parts in held.items():
            out = []
            for found, flow, shortest in _flows(*map(np.concatenate, zip(*parts)), least):
                out += [(b" ".join(labels[w] for w in row if w).decode(), sum(w > 0 for w in row), low, n)
                        for row, n, low in zip(found.tolist(), flow.tolist(), shortest.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(out), pa.string()), *[pa.array([r[j] for r in out], t) for j, t in enumerate(
                    (pa.string(), pa.int32(), pa.int32(), pa.int64()))]], ["lang", "phrase", "size", "shortest", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                if rows and row["part"] != rows[0]["part"]:
                    yield from counted(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield from counted(rows)

    return run


def phrase_counts(docs: DataFrame, min_count: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Counts of the phrases of one to four words that occur ``min_count`` times or more.

    Columns: ``lang`` (null is ``und``), ``phrase``, ``size`` (its words), ``shortest`` and ``n``.
    The first words of a phrase, ``shortest`` of them or more, occur ``n`` times too and have no
    row of their own. The empty phrase, of size 0, stands at every word, so its count is the
    number of words; single words are always there with their count. Texts are parted into
    pieces at ``. , ; : ! ?`` and line ends, and phrases do not cross them. Letters A-Z count as
    lower case. Null and empty texts have no words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * PARTS
    edges = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), text_col).mapInArrow(
        _graph(parts), "part int, langs array<string>, sizes array<int>, edges binary, weights binary")
    return edges.repartition("part").sortWithinPartitions("part").mapInArrow(
        _counter(min_count), "lang string, phrase string, size int, shortest int, n long")


def collocations(spark: SparkSession, docs: DataFrame, min_count: int = 30, most: int = 2000,
                 inside_pct: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` strongest phrases of two to four words of every language.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of the
    parts of its weakest cut), ``n`` (words of the language) and ``score``, which is
    ``2000000 * a / (l + r)`` rounded down: a million if the parts only occur together. A phrase
    is left out if a longer one has ``inside_pct`` percent of its occurrences or more. Ties go
    to the more frequent phrase, then to the first in byte order.
    """
    counts = saved(spark, phrase_counts(docs, min_count, lang_col, text_col))
    known = counts.select("lang", F.explode(F.transform(
        F.sequence("shortest", "size"), lambda k: F.call_function("substring_index", "phrase", F.lit(" "), k)))
        .alias("phrase"), "n")
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "size", "k", F.call_function("substring_index", "phrase", F.lit(" "), F.col("k")).alias("left"),
        F.call_function("substring_index", "phrase", F.lit(" "), F.col("k") - F.col("size")).alias("right"))
    parts = (cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
             .join(known.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = parts.groupBy("lang", "phrase", "size", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), "size", words.alias("words"),
                                            F.explode(F.expr("sequence(2, size - 1)")).alias("k"))
    inner = inner.select("lang", "longer", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("size") - F.col("k") + 1),
        lambda i: F.array_join(F.slice("words", i, F.col("k")), " "))).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(
        f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside_pct}")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = counts.where("size = 0").select("lang", "n")
    return top.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
