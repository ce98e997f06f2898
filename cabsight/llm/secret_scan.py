"""Spans of secrets in text: known formats, and random strings by character Markov models.

Keys and passwords are drawn at random, names and identifiers are not. Two first-order models
of characters, one trained on random strings and one on ordinary words, each give a string a
likelihood; a long string for which the random model is clearly likelier is reported, whatever
its format. Training counts character pairs, so a model is a table of fixed size. Texts are
scanned with built-in functions in their own rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known formats, in the order in which spans with one start are listed: pattern, and the
# least length of its last group.
FORMATS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Strings that the models judge.
CANDIDATE = r"([A-Za-z0-9+/_=-]{16,})"
# Printable ASCII, the characters of the models.
FIRST, CHARS = 32, 95
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def find_spans(text: Column, pattern: str, kind: str, rank: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose group has at least ``least`` characters.

    Starts and ends count code points, ends are exclusive. The pieces between matches and the
    matches themselves give the offsets, since no built-in function returns them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"),
                         values.alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done.at + F.length(part.gap)
        end = start + F.coalesce(F.length(part.hit), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), part.value.alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(part.value) >= least, F.concat(done.spans, F.array(span)))
            .otherwise(done.spans).cast(SPAN).alias("spans"))

    none = F.array().cast(SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                        lambda done: done.spans)
    return F.when(text.rlike(pattern), found).otherwise(none)


def labelled_strings(docs: DataFrame, text_col: str = "text", most_docs: int = 20_000) -> DataFrame:
    """Training strings from documents: ``value`` and ``is_random``.

    Random strings are the values of known formats that have a digit and a letter, ordinary
    ones are words and numbers of six or more characters. Documents are chosen by a hash of their text, about ``most_docs``
    of them at most.
    """
    one_in = max(1, math.ceil(docs.count() / most_docs))
    text = F.coalesce(F.col(text_col), F.lit(""))
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(one_in)) == 0).select(text.alias("t"))
    known = F.concat(*[F.regexp_extract_all("t", F.lit(p), F.lit(1)) for p, _ in FORMATS.values()])
    plain = F.regexp_extract_all("t", F.lit(r"\b([A-Za-z]{6,}|[0-9]{6,})\b"), F.lit(1))
    pairs = [(known, True), (plain, False)]
    out = [chosen.select(F.explode(v).alias("value"), F.lit(r).alias("is_random")) for v, r in pairs]
    return out[0].where("value rlike '[0-9]' and value rlike '[A-Za-z]' and length(value) >= 16").unionByName(out[1])


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of random over ordinary for every pair of printable characters.

    ``samples`` has ``value`` and ``is_random``; null values count for nothing, and without
    samples every ratio is zero. Only pair counts reach the driver, at most 9,025 a model.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c) - FIRST)
    pairs = (samples.where("length(value) > 1").withColumn("codes", codes)
             .select("is_random", F.explode(F.transform(
                 F.sequence(F.lit(1), F.length("value") - 1),
                 lambda i: F.struct(F.get("codes", i - 1).alias("a"), F.get("codes", i).alias("b")))))
             .select("is_random", "col.*").where(
                 F.col("a").between(0, CHARS - 1) & F.col("b").between(0, CHARS - 1)))
    counts = {True: [1.0] * CHARS * CHARS, False: [1.0] * CHARS * CHARS}
    for r in pairs.groupBy("is_random", "a", "b").count().collect():
        counts[r.is_random][r.a * CHARS + r.b] += r["count"]

    def logs(n: list[float]) -> list[float]:
        rows = [n[i:i + CHARS] for i in range(0, len(n), CHARS)]
        return [math.log(x / sum(row)) for row in rows for x in row]

    return [a - b for a, b in zip(logs(counts[True]), logs(counts[False]))]


def randomness(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string of printable characters, in nats."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(codes, start, lambda a, c: F.struct(c.alias("last"), (
        a["sum"] + F.coalesce(F.get(table, a["last"] * CHARS + c), F.lit(0.0))).alias("sum")),
        lambda a: a["sum"])


def scan_secrets(docs: DataFrame, model: list[float], text_col: str = "text",
                 least_ratio: float = 12.0) -> DataFrame:
    """Adds ``secrets``, all spans of every whole text by start and kind.

    A span has start, end, kind and value. Kinds are those of :data:`FORMATS`, then
    ``random``: strings that no known format covers and whose ratio by ``model`` is at least
    ``least_ratio`` nats. Null and empty texts have none. A column ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[find_spans(text, pattern, kind, rank, least)
                       for rank, (kind, (pattern, least)) in enumerate(FORMATS.items())])
    likely = F.filter(find_spans(text, CANDIDATE, "random", len(FORMATS), 1),
                      lambda s: randomness(s.value, model) >= least_ratio)
    both = F.struct(known.alias("known"), likely.alias("likely"))
    spans = F.transform(F.array(both), lambda b: F.concat(b.known, F.filter(
        b.likely, lambda s: ~F.exists(b.known, lambda k: (k.start < s.end) & (s.start < k.end)))))[0]
    return docs.withColumn("secrets", F.array_sort(spans))
