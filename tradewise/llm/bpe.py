"""Byte-pair encoding and decoding with a published vocabulary file.

A text is split into pieces (word parts, digits, punctuation runs). The symbols
of a piece form a doubly linked list; a priority queue holds the merges that
neighbouring symbols allow, best rank first. A merge changes its neighbours, so
queue entries can be stale when their turn comes and are then skipped.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession

from tradewise.llm.texts import map_texts, read_table

VOCABULARY = "word_bpe_49k.json"
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+").findall
WORD_END = "</w>"
# Words and pieces remembered by a worker, and the length of the longest; the memory is emptied when full.
REMEMBERED = 400_000
LONGEST = 64


def byte_symbols() -> list[str]:
    """One printable character per byte: itself, or the next free one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Codec:
    """Encodes texts to ids and back with the vocabulary and merges of a JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self.ids = vocabulary
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = {i: s for s, i in [*vocabulary.items(), *self.special.items()]}
        self.merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.last = [vocabulary[s + WORD_END] for s in symbols]
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: str) -> tuple[int, ...]:
        """The ids of one piece."""
        data = piece.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        end, merges = len(ids), self.merges
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(found[0], i, *pair, found[1]) for i, pair in enumerate(zip(ids, ids[1:]))
                 if (found := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j == end or ids[j] != right:
                continue
            ids[i], ids[j] = made, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((made, ids[k])):
                    heapq.heappush(queue, (found[0], i, made, ids[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], made))):
                heapq.heappush(queue, (found[0], h, ids[h], made, found[1]))
        return tuple([i for i in ids if i >= 0])

    def word(self, word: str) -> tuple[int, ...]:
        """Encode what stands between two spaces, by its pieces, and remember it unless it is long."""
        known = self.known
        if len(known) >= REMEMBERED:
            known.clear()
        pieces = PIECES(word)
        ids = self.merge(word) if pieces == [word] else tuple(chain.from_iterable(
            [known[p] if p in known else self.word(p) for p in pieces]))
        if len(word) <= LONGEST:
            known[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text. Strings of special tokens in it become those tokens.

        The ids equal those of the tokenizers library for all characters up to
        Unicode 15; of later ones it may take a letter for a symbol.
        """
        ids: list[int] = []
        for part in self.split(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                # Final sigma is lower-cased like any other: the vocabulary knows no context.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                known = self.known
                ids.extend(chain.from_iterable(
                    [known[w] if w in known else self.word(w) for w in plain.split(" ")]))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, with a space between tokens."""
        return " ".join(map(self.strings.__getitem__, ids))


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a file, kept by the worker process from task to task."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``ids``, its token ids. A null or blank text has none."""
    return map_texts(docs, lambda: lambda text: (codec(path).encode(text),),
                     "ids array<int>", text_col)


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """Replace ``ids`` by ``text``, the decoded tokens; null ids give an empty text."""
    return map_texts(tokens, lambda: lambda ids: (codec(path).decode(ids or []),), "text string", "ids")


def round_trip(text: str, path: str) -> tuple[int, str, str]:
    """Token count and the SHA-256 of the ids (joined by spaces) and of the decoded text."""
    own = codec(path)
    ids = own.encode(text)
    listed = " ".join(map(str, ids))
    return (len(ids), hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(own.decode(ids).encode()).hexdigest())


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Replace the text by its token count and the digests of its encoding and decoding."""
    path = path or vocabulary_path()
    return map_texts(docs, lambda: lambda text: round_trip(text, path),
                     "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, base_dir, "documents").select("doc_id", "text"))
