"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in few bits have nearly the same number of set bits in every small
segment: the Manhattan distance between two rows of segment counts is never more than the
number of differing bits. So fingerprints are first placed on the grid of their segment counts
and joined with the cells in reach. Those that share a cell are then compared exactly, by the
fingerprints one flipped bit away that both of them reach. Neither step compares the members
of a group in pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.llm.components import connected_components, saved

SEED = 42
# Segments of two bits: a count from 0 to 2 fits the bits it replaces.
SEGMENTS = range(0, 64, 2)


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text's word shingles; zero if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[:n].tolist()
    ends = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(8192, n, 8192)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a whole text, as a signed long holding the 64 bits.

    Letters A-Z are lower-cased and words are parted by ASCII white space. A bit is set if it
    is set in over half of the shingles' XXH64 hashes, repeats included. A text shorter than a
    shingle is one shingle; null, empty and blank texts give zero.
    """

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in raw], pa.int64())

    return bits(text)


def segment_counts(fp: str) -> Column:
    """Number of set bits in each two-bit segment, in the place of that segment."""
    low, high = F.lit(0x5555555555555555), F.shiftrightunsigned(fp, 1)
    both = F.col(fp).bitwiseAND(high).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(F.col(fp).bitwiseXOR(high).bitwiseAND(low))


def near_pairs(spark: SparkSession, fingerprints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints two or fewer bits apart.

    ``fingerprints`` has one column of distinct longs. Every returned pair (``a``, ``b``)
    differs in at most two bits, and two such fingerprints are linked directly or over a third
    that is as near to both.
    """
    placed = fingerprints.select(F.col(fingerprints.columns[0]).alias("fp"))
    # Each fingerprint becomes 65 rows, so they are spread over many tasks first.
    placed = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = placed.withColumn("counts", segment_counts("fp"))
    # Two rows of counts at most two apart meet in a cell at most one step from both.
    # One step turns a count of 0 into 1 or back by its low bit, and 1 into 2 or back by both.
    steps = [F.col("counts")]
    for at in SEGMENTS:
        count = F.shiftrightunsigned("counts", at).bitwiseAND(F.lit(3))
        for change, possible in ((1, count < 2), (3, count > 0)):
            steps.append(F.when(possible, F.col("counts").bitwiseXOR(F.shiftleft(F.lit(change).cast("long"), at))))
    cells = placed.select("fp", F.explode(F.array_compact(F.array(*steps))).alias("cell"))
    shared = (cells.groupBy("cell").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi"))
              .where("lo <> hi").select("cell"))
    near = cells.join(shared, "cell", "left_semi").select("fp").distinct()
    # The exact check: two fingerprints differ in at most two bits if and only if both reach
    # some value by flipping at most one bit. At most 65 fingerprints reach the same value.
    reached = near.select("fp", F.explode(F.expr(
        "concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)))")).alias("at"))
    groups = reached.groupBy("at").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return (groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b"))
            .where("a <> b").distinct())


def simhash_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Near-duplicate group of every document.

    Returns ``id_col``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest id that can be reached over fingerprints two or fewer bits apart, itself included.
    Texts without a word all have fingerprint zero and are linked like any other. Rows are
    neither dropped nor merged: repeated ids come back as often as they came, and a null id
    belongs to a group without naming it unless all its ids are null.
    """
    prints = saved(spark, docs.select(F.col(id_col).alias("id"),
                                      fingerprint(F.col(text_col), shingle_words).alias("fp")))
    firsts = saved(spark, prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    parts = connected_components(spark, near_pairs(spark, firsts.select("fp")))
    named = firsts.join(parts.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")
