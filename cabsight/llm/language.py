"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound into one vector by
multiplying its letters' vectors, each rotated by its place, and a text's profile is the sum of
its trigrams' vectors. Profiles of labelled documents add up to one prototype per language, and
a text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.llm.worker import kept_tables

DIMENSIONS = 1024
# Letter vectors; letters of code points that leave the same remainder share one.
LETTERS = 2048
# Trigrams whose vectors are held at a time.
TRIGRAMS = 1024
UNKNOWN = "und"


def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS), np.int8)
    return (2 * signs - 1).astype(np.float32)


class Profiler:
    """Turns texts into profiles of unit length."""

    def __init__(self) -> None:
        last = _letter_vectors()
        self.places = [np.roll(last, 2, 1), np.roll(last, 1, 1), last]
        # Folded letter of every code point: 1 and up, or 0 for whatever parts words.
        folded = np.zeros(0x110000, np.int64)
        for c in range(0x30000):
            if (letter := chr(c)).isalpha():
                folded[c] = 1 + ord(letter.lower()[0]) % (LETTERS - 1)
        self.folded = folded

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigrams of a whole text and their counts; runs of non-letters are one."""
        codes = self.folded[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        codes = np.concatenate(([0], codes, [0]))
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        grams = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
        return np.unique(grams, return_counts=True)

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One row per text; texts without letters have a row of zeros."""
        found = [self.trigrams(t) for t in texts]
        rows = np.repeat(np.arange(len(texts)), [len(g) for g, _ in found])
        grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
        order = np.argsort(place, kind="stable")
        rows, place, n = rows[order], place[order], np.concatenate([n for _, n in found])[order]
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        # A few trigrams at a time, so that memory does not grow with their number.
        for k in range(0, len(grams), TRIGRAMS):
            g = grams[k:k + TRIGRAMS]
            here = slice(*np.searchsorted(place, (k, k + TRIGRAMS)))
            counts = np.zeros((len(texts), len(g)), np.float32)
            counts[rows[here], place[here] - k] = n[here]
            bound = self.places[0][g // LETTERS ** 2]
            bound *= self.places[1][g // LETTERS % LETTERS]
            bound *= self.places[2][g % LETTERS]
            out += counts @ bound
        size = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, size, out=np.zeros_like(out), where=size > 0)


def profiler() -> Profiler:
    """This worker's profiler."""
    return kept_tables("language profiler", Profiler)


def _groups(texts: pa.Array, size: int = 256) -> Iterator[list[str]]:
    for k in range(0, len(texts), size):
        yield [t or "" for t in texts.slice(k, size).to_pylist()]


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
          most_docs: int = 20_000) -> dict[str, np.ndarray]:
    """Prototype of every language among labelled documents.

    Every distinct text counts once, and rows with a null language or text are left out. About
    ``most_docs`` texts at most are used. Languages share them evenly, so that small ones are
    used whole; of larger ones the texts with the smallest hashes are used, one at least. Only
    one vector per language reaches the driver.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = (known.select("lang", F.xxhash64("text").alias("hash")).distinct()
             .groupBy("lang").agg(F.count("*").alias("n"), F.min("hash").alias("least")).collect())
    tops, left = [], most_docs
    for k, r in enumerate(sorted(sizes, key=lambda r: r.n)):
        share = min(r.n, left / (len(sizes) - k))
        left -= share
        tops.append((r.lang, max(r.least, int(share / r.n * (2 ** 64 - 1)) - 2 ** 63 if share < r.n else 2 ** 63 - 1)))
    limits = docs.sparkSession.createDataFrame(tops, "lang string, top long")
    chosen = (known.join(F.broadcast(limits), "lang").where(F.xxhash64("text") <= F.col("top"))
              .select("lang", "text").distinct())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for langs, texts in zip(_groups(batch.column(0)), _groups(batch.column(1))):
                rows = profiler().profiles(texts)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + rows[np.array(langs) == lang].sum(0)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "total": [v.astype(float).tolist() for v in sums.values()]},
            pa.schema([("lang", pa.string()), ("total", pa.list_(pa.float64()))]))

    parts = chosen.mapInArrow(add, "lang string, total array<double>")
    sums = parts.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("v")).collect()
    vectors = {r.lang: np.array([x.x for x in r.v]) for r in rows}
    return {k: (v / np.linalg.norm(v)).astype(np.float32)
            for k, v in sorted(vectors.items()) if np.any(v)}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang``, ``score`` and ``has_letters`` for each whole text.

    The score is the cosine with the chosen prototype, at least 0. Null texts, texts without a
    letter, and all texts if there is no prototype get ``und`` and 0. Of equal cosines the
    first language by name wins.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names] or [[0.0] * DIMENSIONS], np.float32).T

    @F.arrow_udf("struct<lang:string,score:double,has_letters:boolean>")
    def best(texts: pa.Array) -> pa.Array:
        langs, scores, lettered = [], [], []
        for group in _groups(texts):
            rows = profiler().profiles(group)
            cosines = rows @ matrix
            top = cosines.argmax(1)
            letters = rows.any(1)
            known = letters & bool(names)
            langs += [names[k] if ok else UNKNOWN for k, ok in zip(top, known)]
            scores += np.where(known, np.clip(cosines.max(1), 0, 1), 0).tolist()
            lettered += letters.tolist()
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(lettered, pa.bool_())],
            ["lang", "score", "has_letters"])

    # Spark repeats a deterministic function for each use of its result; this one runs once.
    return best.asNondeterministic()(text)
