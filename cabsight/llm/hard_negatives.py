"""Hard negatives for contrastive training, by exact integer inner products.

For an anchor and a positive of its own label, a hard negative is a row of another label that
scores nearly as high, but not so high that it may be a positive in disguise.

Scores are computed by Kronecker packing. The candidates of a block lie side by side in wide
integers, one for each component: every candidate has a field of its own, and a bias keeps all
fields at zero or more. Multiplying the wide integer of a component by the anchor's component
does so for all candidates at once, and the sum over the components holds all inner products,
which are exact because no field can overflow into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabsight.llm.components import saved

# Candidates and anchors that are compared in one step.
BLOCK_ROWS, GROUP_ANCHORS = 4096, 256


class PackedRows:
    """Vectors of whole numbers, packed for inner products with others."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` is the largest absolute component of these and of all other vectors."""
        self.rows, dims = vectors.shape
        self.bias = largest
        # Bytes of a field, which has room for the largest sum.
        self.width = (dims * (2 * largest) ** 2).bit_length() // 8 + 1
        fields = np.zeros((dims, self.rows, max(8, self.width)), np.uint8)
        fields[:, :, :8] = (vectors.T + largest).astype("<i8")[:, :, None].view(np.uint8)
        self.packed = [int.from_bytes(f[:, :self.width].tobytes(), "little") for f in fields]
        # What the candidates' own part of the bias adds to their sums, modulo 2 ** 64.
        self.added = vectors.sum(1).astype(np.uint64) * np.uint64(largest)

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Inner product of every row with ``anchor``; it must fit a long."""
        biased = [x + self.bias for x in anchor.tolist()]
        total = sum(map(mul, self.packed, biased)).to_bytes(self.rows * self.width, "little")
        fields = np.zeros((self.rows, max(8, self.width)), np.uint8)
        fields[:, :self.width] = np.frombuffer(total, np.uint8).reshape(self.rows, self.width)
        sums = np.ascontiguousarray(fields[:, :8]).view("<u8")[:, 0]
        return (sums - self.added - np.uint64(self.bias * sum(biased) % 2 ** 64)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), BLOCK_ROWS):
            ids, labels, vectors = batch.slice(k, BLOCK_ROWS).columns
            values = np.asarray(vectors.flatten(), np.int32).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.to_pylist()], pa.list_(ids.type)), pa.array([labels.to_pylist()], pa.list_(pa.string())),
                 pa.array([values], pa.binary())], ["ids", "labels", "vectors"])


def _best(scores: np.ndarray, at: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """The places among ``at`` with the highest scores, ties by ``order``."""
    if len(at) > most:
        least = np.partition(scores[at], -most)[-most]
        at = at[scores[at] >= least]
    return at[np.lexsort((order[at], -scores[at]))][:most]


def _compare(largest: int, dims: int, same_label: bool, most: int):
    """Answers the anchors' requests from one block at a time: the rows of the anchor's label, or
    of all others, whose score is within the request's bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                if row["block"] != last:
                    last, kind = row["block"], row["ids"].values.type
                    ids = row["ids"].values.to_numpy(zero_copy_only=False)
                    order = np.argsort(np.argsort(ids))
                    names, codes = np.unique(np.array(row["labels"].as_py(), object), return_inverse=True)
                    codes_of = {name: code for code, name in enumerate(names)}
                    packed = PackedRows(np.frombuffer(row["vectors"].as_buffer(), np.int32)
                                        .reshape(len(ids), dims).astype(np.int64), largest)
                found = []
                for anchor in row["anchors"].as_py():
                    usable = codes == codes_of.get(anchor["label"], -1)
                    usable = usable & (ids != anchor["id"]) if same_label else ~usable
                    if not usable.any():
                        continue
                    scores = packed.scores(np.array(anchor["x"], np.int64))
                    for r in anchor["requests"]:
                        at = np.flatnonzero(usable & (scores >= r["low"]) & (scores <= r["high"]))
                        found += [(anchor["id"], r["place"], ids[j], scores[j]) for j in _best(scores, at, order, most)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[j] for f in found], t) for j, t in enumerate((kind, pa.int32(), kind, pa.int64()))],
                    ["anchor", "place", "id", "score"])

    return run


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding", scale: int = 256,
                   positives: int = 5, negatives: int = 3, least_pct: int = 50, most_pct: int = 95) -> DataFrame:
    """Hard negatives of every anchor for each of its positives.

    Components count as ``floor(scale * x)``. An anchor's positives are the ``positives`` other
    rows of its label with the highest inner products. For each of them come the ``negatives``
    highest-scoring rows of other labels whose score is from ``least_pct`` to ``most_pct``
    percent of the positive's. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or a label take no part, nor do vectors that are null, have a null or
    non-finite component, or are so long that scores would not fit a long. Shorter vectors are
    filled up with zeros. Of rows with one id the least by label and vector counts.

    Every anchor is compared with all rows: groups of anchors are sent to blocks of rows, so no
    task, and never the driver, holds more than a block and a group.
    """
    vector, scaled = F.col(vector_col), lambda v: v.cast("double") * F.lit(float(scale))
    length = F.aggregate(vector, F.lit(0.0), lambda total, v: total + scaled(v) * scaled(v))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (length < 2.0 ** 61))
    one = F.struct(F.col(label_col).cast("string").alias("label"),
                   F.transform(vector, lambda v: F.floor(scaled(v))).alias("x"),
                   F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    known = saved(spark, usable.select(F.col(id_col).alias("id"), one.alias("row"))
                  .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    bounds = known.agg(F.max(F.array_max(F.transform("x", F.abs))), F.max(F.size("x")), F.count_if("is_anchor")).first()
    largest, dims, n_anchors = (x or 0 for x in bounds)
    known = known.withColumn("x", F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), dims)), 1, dims))

    # Rows are sorted by label, so that few blocks hold an anchor's own.
    kind = dict(known.dtypes)["id"]
    blocks = saved(spark, known.orderBy("label", "id").select("id", "label", "x").mapInArrow(
        _blocks, f"ids array<{kind}>, labels array<string>, vectors binary")
        .withColumn("block", F.monotonically_increasing_id()))
    n_groups = n_anchors // GROUP_ANCHORS + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        groups = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_groups)).alias("group")).agg(
            F.collect_list(F.struct("id", "label", "x", "requests")).alias("anchors"))
        everywhere = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"))
        # The work is in comparing, not in the rows' size, so blocks are dealt to all tasks.
        sent = everywhere.join(groups, "group").repartition(tasks, "block")
        found = sent.join(blocks.repartition(tasks, "block"), "block").mapInArrow(
            _compare(largest, dims, same_label, most), f"anchor {kind}, place int, id {kind}, score long")
        best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

    def request(place: Column, low: Column, high: Column) -> Column:
        return F.struct(place.alias("place"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = known.where("is_anchor").drop("is_anchor")
    anything = F.array(request(F.lit(0), F.lit(-2 ** 62), F.lit(2 ** 62)))
    near = saved(spark, search(anchors.withColumn("requests", anything), True, positives)
                 .select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score")))
    share = F.col("positive_score").cast("decimal(20,0)") / 100
    requests = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(request(
        F.col("place"), F.ceil(share * least_pct), F.floor(share * most_pct))).alias("requests"))
    hard = search(anchors.join(requests, "id"), False, negatives)
    return hard.join(near, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
