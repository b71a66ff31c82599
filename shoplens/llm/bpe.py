"""Byte-level BPE encoding and decoding in numpy, many words at once.

The symbols of all words of a batch lie in one flat array. Every round finds the
rank of each pair of neighbours by binary search over the sorted pair keys, takes the
lowest rank of each word and merges that pair wherever the word has it. Words without a
known pair are done and leave the array.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shoplens.llm.pieces import Remembered, cut
from shoplens.llm.tables import id_and_text
from shoplens.llm.words import blocks

#: How byte-level vocabularies split a text into words: contractions, then letters, digits or signs with one space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NO_PAIR = np.int64(1) << 40


def byte_letters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it prints, else the next one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for a vocabulary file with ``vocab``, ``merges`` and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            file = json.load(source)
        vocab = file["model"]["vocab"]
        letters = byte_letters()
        self.of_byte = np.array([vocab[c] for c in letters], np.int64)
        self.span = max(vocab.values()) + 1
        pairs = np.array([(vocab[a] * self.span + vocab[b], vocab[a + b]) for a, b in file["model"]["merges"]], np.int64).reshape(-1, 2)
        self.keys, self.ranks = np.unique(pairs[:, 0], return_index=True)  # the first of equal pairs counts
        self.merged = pairs[:, 1]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        to_byte = {c: b for b, c in enumerate(letters)}
        self.bytes_of = {i: bytes(map(to_byte.__getitem__, token)) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words ``data[first[k]:first[k + 1]]``, none empty, and where each word's ids begin (and the total)."""
        count = len(first) - 1
        word = np.repeat(np.arange(count), np.diff(first))
        symbol = self.of_byte[data]
        last = np.r_[word[1:] != word[:-1], True] if len(word) else np.zeros(0, bool)
        rank = np.full(len(word), NO_PAIR)
        inner = np.flatnonzero(~last)
        rank[inner] = self._rank(symbol[inner], symbol[inner + 1])
        done = []
        while len(word):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[starts, len(word)])
            low = np.minimum.reduceat(rank, starts)
            open_ = np.repeat(low < NO_PAIR, size)
            done.append((word[~open_], symbol[~open_]))
            low = np.repeat(low, size)[open_]
            word, symbol, rank = word[open_], symbol[open_], rank[open_]
            if not len(word):
                break
            # in a run such as "aaaa" pairs overlap: every other one counts, from the left
            hit = np.flatnonzero(rank == low)
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) > 1], place, 0))
            hit = hit[(place - run) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            keep = np.ones(len(word), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            word, symbol, rank = word[keep], symbol[keep], rank[keep]
            stale = np.unique(np.concatenate([at, at[at > 0] - 1]))
            inner = stale[(stale + 1 < len(word)) & (word[stale] == word[np.minimum(stale + 1, len(word) - 1)])]
            rank[stale] = NO_PAIR
            rank[inner] = self._rank(symbol[inner], symbol[inner + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(count + 1, np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbol[order], np.r_[0, np.cumsum(np.bincount(word, minlength=count))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; special tokens inside a text are recognised."""
        words, owner = [], []
        for k, text in enumerate(texts):
            for part in self.split.split(text) if self.split else [text]:
                found = [part] if part in self.special else WORDS.findall(part)
                words += found
                owner += [k] * len(found)
        plain = [w.encode() for w in words if w not in self.special]
        first = np.r_[0, np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)))]
        ids, begin = self.merge(np.frombuffer(b"".join(plain), np.uint8), first)
        ids, begin = ids.tolist(), begin.tolist()
        out, at = [[] for _ in texts], 0
        for k, word in zip(owner, words):
            if word in self.special:
                out[k].append(self.special[word])
            else:
                out[k] += ids[begin[at] : begin[at + 1]]
                at += 1
        return out

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


@lru_cache(maxsize=2)
def _round_trips(path: str) -> Remembered:
    """For pieces: number of ids, the ids in decimal with a comma after each, and the decoded bytes."""
    bpe = byte_bpe(path)
    return Remembered(lambda new: [(len(ids), "".join(f"{i}," for i in ids).encode(), bpe.decode_bytes(ids)) for ids in bpe.encode(new)])


def _digest(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            pieces = cut(batch.column("text"))
            known = _round_trips(path)(pieces.distinct)
            rows, codes = [], pieces.codes.tolist()
            for start, end in zip(pieces.first[:-1].tolist(), pieces.first[1:].tolist()):
                found = [known[c] for c in codes[start:end]]
                numbers = b"".join([f[1] for f in found])[:-1]
                text = b"".join([f[2] for f in found]).decode("utf-8", "replace")
                rows.append((sum(f[0] for f in found), hashlib.sha256(numbers).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            n, ids, text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids), pa.array(text)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def bpe_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encodes and decodes every text: per row ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the decimal ids joined by commas and of the decoded text in UTF-8.
    Null and empty texts have no ids and an empty text. Rows are independent.
    """
    return id_and_text(docs).mapInArrow(_digest(tokenizer_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
