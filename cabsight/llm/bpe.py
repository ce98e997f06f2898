"""BPE encoding and decoding with a tokenization automaton.

The merge list is compiled into an automaton over tokens: reading a token moves to that
token's state, and a state has an arc for every token that may follow it. Each merge
``a b -> ab`` is one gadget: it takes the arc ``b`` away from the state of ``a``, and adds the
arc ``ab`` wherever the arc ``a`` stood. Gadgets are applied in merge order, so of all ways to
cut a word into tokens exactly one survives, the one that BPE gives.

A word is encoded by following arcs from its start; a row of token ids is decoded by writing
the labels of its arcs, joined by one space.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.llm.worker import kept_tables

# Words and arcs kept in a worker's memory before a table starts afresh. The word table before
# the current one is kept too, so that common words outlive it.
WORD_TABLE_SIZE = 100_000
ARC_TABLE_SIZE = 150_000
# Texts whose tokens are held at a time.
TEXTS = 256


class TokenAutomaton:
    """The automaton of one merge list. Tokens are numbered by age: base symbols first, then
    one token per merge, so a token's number says after which gadget it exists."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        made = {a + b for a, b in merges}
        age = {label: n for n, label in enumerate(t for t in vocab if t not in made)}
        self.base = len(age)
        self.first_half = list(range(self.base))
        self.second_half = list(range(self.base))
        self.removed: dict[tuple[int, int], int] = {}
        for a, b in merges:
            left, right = age[a], age[b]
            if a + b not in age:
                age[a + b] = len(age)
                self.first_half.append(left)
                self.second_half.append(right)
            self.removed.setdefault((left, right), age[a + b])
        self.age = age
        self.ids = np.zeros(len(age), np.int32)
        for label, n in age.items():
            self.ids[n] = vocab[label]
        self.arcs: dict[int, bool] = {}

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``. Arcs are worked out on first use."""
        if len(self.arcs) >= ARC_TABLE_SIZE:
            self.arcs.clear()
        found = self.arcs[state * len(self.age) + token] = self._replay(state, token)
        return found

    def _replay(self, left: int, right: int) -> bool:
        # Undo the newer of the two tokens step by step. The arc is gone if some gadget joined
        # the two neighbours at a time when both were there. Of equal pairs in a row the left
        # one is joined first, so undoing the right token also counts its own gadget.
        until = len(self.age)
        while self.removed.get((left, right), until) >= until:
            if max(left, right) < self.base:
                return True
            if left > right:
                until, left = left, self.second_half[left]
            else:
                until, right = right + 1, self.first_half[right]
        return False

    def encode(self, word: str, word_end: str) -> list[int]:
        """Token numbers of a word of base symbols; ``word_end`` belongs to the last one.

        Every prefix of a word has one path of arcs, and so one last token: the first that
        has an arc from the state where it starts.
        """
        known, arc, size = self.age.get, self.arcs.get, len(self.age)
        states, starts = [-1], [0]
        for end in range(1, len(word) + 1):
            label = word[:end] if end < len(word) else word + word_end
            for start in range(end - 1, -1, -1):
                token = known(label[start:])
                if token is None:
                    continue
                state = states[start]
                found = start == 0 or arc(state * size + token)
                if found is None:
                    found = self.has_arc(state, token)
                if found:
                    break
            else:
                raise ValueError(f"no token ends with {word[end - 1]!r}")
            states.append(token)
            starts.append(start)
        out = []
        at = len(word)
        while at:
            out.append(states[at])
            at = starts[at]
        return out[::-1]


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordTokenizer:
    """A tokenizer file with normalization NFC, white space to one space and lower case, a
    split pattern, byte-level symbols, and a mark at the end of each word."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: label for label, i in [*model["vocab"].items(), *specials.items()]}
        self.automaton = TokenAutomaton(
            {t: i for t, i in model["vocab"].items() if t not in specials}, merges)
        self.word_end = model["end_of_word_suffix"]
        self.pieces = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"))
        self.specials = {t: np.int32(i).tobytes() for t, i in specials.items()}
        self.special = regex.compile("|".join(
            regex.escape(t) for t in sorted(specials, key=len, reverse=True)) or r"(?!)")
        self.symbols = _byte_symbols()
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def _word(self, piece: str) -> bytes:
        # Latin-1 gives each byte one character, which the table turns into its symbol.
        word = piece.encode().decode("latin-1").translate(self.symbols)
        return self.automaton.ids[self.automaton.encode(word, self.word_end)].tobytes()

    def _plain(self, text: str) -> bytes:
        # Each character is lower-cased by itself, so a final sigma is an ordinary one.
        # White space only parts words, so runs of it need no replacing.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = self.pieces.findall(text)
        if len(self.words) > WORD_TABLE_SIZE:
            self.older_words, self.words = self.words, {}
        words, older = self.words, self.older_words
        for piece in set(pieces).difference(words):
            words[piece] = older[piece] if piece in older else self._word(piece)
        return b"".join(map(words.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        out = []
        at = 0
        for m in self.special.finditer(text):
            out += self._plain(text[at:m.start()]), self.specials[m[0]]
            at = m.end()
        out.append(self._plain(text[at:] if at else text))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.labels.__getitem__, ids))


def _tokenizer(spec: str) -> WordTokenizer:
    return kept_tables(("tokenizer", spec), lambda: WordTokenizer(spec))


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _id_rows(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids (array of int) of each whole text; null and empty texts have none.

    Strings of special tokens in a text become those tokens. ``tokenizer_path`` names a
    tokenizer file of the kind :class:`WordTokenizer` describes; it is read on the driver.
    """
    spec = _read(tokenizer_path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(spec)
        return _id_rows([tokenizer.encode(t.as_py()) for t in texts])

    return ids(F.coalesce(text, F.lit("")))


def tokenize(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, as :func:`encode` gives them, and ``decoded``, the text that
    :func:`decode` makes of them, in place of the text and of columns with these names.

    Both come from one pass and one copy of the tokenizer's tables, a few texts at a time.
    """
    spec = _read(tokenizer_path)
    rest = [c for c in docs.columns if c not in (text_col, "token_ids", "decoded")]
    out = docs.select(*rest, F.lit(None).cast("array<int>").alias("token_ids"), F.lit("").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        for batch in batches:
            for k in range(0, len(batch), TEXTS):
                *others, texts = batch.slice(k, TEXTS).columns
                ids = [tokenizer.encode(t.as_py() or "") for t in texts]
                decoded = pa.array([tokenizer.decode(row.tolist()) for row in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*others, _id_rows(ids), decoded], out.names)

    return docs.select(*rest, text_col).mapInArrow(run, out)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of each row of token ids: the labels of its tokens joined by one space.
    Null gives an empty text."""
    spec = _read(tokenizer_path)

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(spec)
        return pa.array([tokenizer.decode(r.values.to_numpy().tolist() if r.is_valid else ())
                         for r in rows], pa.string())

    return text(ids)
