"""Phrase mining against a count of all phrases, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cabsight.llm import collocations

DOCS = "lang string, text string, phrase string, n long"


def brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = lang or "und"
        total[lang] += 0
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            ws = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(ws)
            counts[lang].update(tuple(ws[i:i + k]) for k in range(1, 5) for i in range(len(ws) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, b in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if 100 * b >= 80 * f[q[i:i + k]]}
        scored = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, phrase.decode(), -a, l, r, total[lang], -score)
                for n, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)]
    return out


def test_collocations_equal_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    words = ["New", "york", "taxi", "ÉTÉ", "of", "the", "a\x01b", "x"]
    prose = ["".join(pick.choice(words) + pick.choice([" ", " ", "\t ", ", ", "\n", ". "]) for _ in range(n))
             for n in (3, 1, 40, 500, 2000)]
    copied = "one two three four five six seven eight nine ten"
    rows = [(lang, text, "x", 1) for lang in ("en", None, "und") for text in [*prose, None, "", " . ", "one", copied, copied]]
    docs = spark.createDataFrame(rows, DOCS)
    for graph_words in (collocations.GRAPH_WORDS, 50):
        monkeypatch.setattr(collocations, "GRAPH_WORDS", graph_words)
        for least, most in ((2, 1000), (30, 7)):
            got = collocations.collocations(spark, docs, least, most).collect()
            assert sorted(map(tuple, got)) == sorted(brute_force(rows, least, most))


def test_phrases_that_always_go_on_are_stored_with_the_longer_one(spark):
    docs = spark.createDataFrame([("en", "a b c d. a b c d. a x", "x", 1)] * 2, DOCS)
    got = {(r.phrase, r.shortest, r.n) for r in collocations.phrase_counts(docs, 2).collect() if r["size"] > 1}
    assert got == {("a b c d", 2, 4), ("b c d", 2, 4), ("c d", 2, 4), ("a x", 2, 2)}


def test_collocations_of_no_documents(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], DOCS)).collect() == []
