"""Fast tokenization of whole texts by encoding each distinct piece once.

A text is cut into pieces at places where no tokenizer with a word-splitting pattern joins
characters: before white space that follows other characters, and before a comma, full
stop and the like after a letter or digit. The tokens of a text are then the tokens of its
pieces, so a distinct piece is encoded once and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoplens.llm.words import MULTIPLIER, flat_text, mix

#: A worker remembers at most this many pieces between batches, about 30 MB.
REMEMBERED = 150_000

#: The places of a ``TokenTable``, as a power of two, and the longest piece and most ids that fit in one: 21 MB together.
TABLE_BITS, PIECE_BYTES, PIECE_IDS = 19, 15, 6

#: Letters that no normalizer joins with a letter beside them.
_LETTERS = "".join(c for c in map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]) if c.isalpha())
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".,;:!?"]] = True
_WORD = np.array([chr(c).isalnum() and c < 128 for c in range(256)])


class Pieces(NamedTuple):
    distinct: list[str]  #: the distinct pieces
    codes: np.ndarray  #: for each piece in order its place in ``distinct``
    first: np.ndarray  #: for each text its first piece, then the number of all pieces


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending places in ``data`` where a piece begins, with its length at the end.

    White space after a character that may itself be white space outside ASCII
    begins no piece, since a run of white space must stay whole.
    """
    begins = np.zeros(len(data) + 1, bool)
    if len(data):
        before = np.r_[np.uint8(32), data[:-1]]
        lead = np.r_[np.uint8(0), np.uint8(0), data[:-2]][: len(data)]
        solid = (before < 128) & ~_WHITE[before] | (before >= 128) & (lead >= 0xC3) & (lead <= 0xDF)
        accented = (lead == 0xC3) & (before != 0x97) & (before != 0xB7)  # U+00C0 to U+00FF without the signs for times and divided by
        begins[:-1] = _WHITE[data] & solid | _STOPS[data] & (_WORD[before] | accented)
    begins[offsets] = True
    return np.flatnonzero(begins)


def _spans(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])


def _distinct(spans: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct spans, and for each span its place among them."""
    spans = spans.dictionary_encode()
    return spans.dictionary.cast(pa.large_string()).to_pylist(), spans.indices.to_numpy(zero_copy_only=False)


def cut(column: pa.Array) -> Pieces:
    """The pieces of every text of a column."""
    data, offsets = flat_text(column)
    starts = piece_starts(data, offsets)
    return Pieces(*_distinct(_spans(data, starts)), np.searchsorted(starts, offsets))


class Remembered:
    """Answers for distinct pieces, kept between the batches of a worker.

    When there are too many, the half that came first stays, since common pieces come early.
    """

    def __init__(self, answer: Callable[[list[str]], list]):
        self.answer, self.known = answer, {}

    def __call__(self, pieces: list[str]) -> list:
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, self.answer(new)))
        answers = list(map(self.known.__getitem__, pieces))
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        return answers


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes pieces.

    Letters with or without a space before them are one word to every file, so such pieces skip
    the library's normalizer and word splitter and go straight to its model, which is far quicker.
    """
    tokenizer = _tokenizer(path)
    model = tokenizer.model

    def spelled(text: str) -> str:
        normalized = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    spelling = {ord(c): spelled(c) for c in _LETTERS} | {ord(" "): spelled(" a")[:-1]}

    def encode(pieces: list[str]) -> list[list[int]]:
        plain = list(map(_PLAIN_WORD.fullmatch, pieces))
        rest = iter(tokenizer.encode_batch_fast([p for p, word in zip(pieces, plain) if not word], add_special_tokens=False))
        return [[t.id for t in model.tokenize(p.translate(spelling))] if word else next(rest).ids for p, word in zip(pieces, plain)]

    return encode


@lru_cache(maxsize=4)
def piece_lengths(path: str) -> Remembered:
    """For pieces, their number of tokens."""
    encode = _encoder(path)
    return Remembered(lambda new: list(map(len, encode(new))))


def piece_keys(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two integers that hold the bytes and the length of each piece; longer ones than ``PIECE_BYTES`` have the length 255."""
    size = np.diff(starts)
    at = np.ndarray(len(data) + 9, "<u8", np.r_[data, np.zeros(16, np.uint8)], strides=(1,))  # the eight bytes from each place on
    used = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    low = at[starts[:-1]] & used[np.minimum(size, 8)]
    high = at[np.minimum(starts[:-1] + 8, len(data))] & used[np.clip(size - 8, 0, 7)]
    return low, high | np.where(size > PIECE_BYTES, 255, size).astype(np.uint64) << np.uint64(56)


class TokenTable:
    """The ids of pieces, kept between the batches of a worker in arrays of a fixed size.

    A piece has one place, where it replaces the one before it. Common pieces are soon back.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.low, self.high = np.zeros((2, 1 << TABLE_BITS), np.uint64)
        self.size = np.zeros(1 << TABLE_BITS, np.uint8)
        self.ids = np.zeros((1 << TABLE_BITS, PIECE_IDS), np.uint32)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and where each piece's ids begin (and the total)."""
        low, high = piece_keys(data, starts)
        place = (mix(low + high * np.uint64(MULTIPLIER)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        known = (self.low[place] == low) & (self.high[place] == high)
        size, found = self.size[place].astype(np.int64), self.ids[place[known]]
        found = found[np.arange(PIECE_IDS) < size[known, None]]

        new = np.flatnonzero(~known)
        distinct, codes = _distinct(_spans(data, starts).take(pa.array(new)))
        encoded = self.encode(distinct)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        values, first = np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum()), np.cumsum(lengths) - lengths
        size[new] = lengths[codes]
        begin = np.r_[0, np.cumsum(size)]
        ids, old = np.empty(begin[-1], np.uint32), np.repeat(known, size)
        ids[old] = found
        ids[~old] = values[np.repeat(first[codes] - np.cumsum(size[new]) + size[new], size[new]) + np.arange(size[new].sum())]

        fits = new[(high[new] >> np.uint64(56) <= PIECE_BYTES) & (size[new] <= PIECE_IDS)]
        taken, one = np.unique(place[fits], return_index=True)
        kept = fits[one]
        self.low[taken], self.high[taken], self.size[taken] = low[kept], high[kept], size[kept]
        self.ids[taken] = np.r_[ids, np.zeros(PIECE_IDS, np.uint32)][begin[kept, None] + np.arange(PIECE_IDS)]
        return ids, begin


@lru_cache(maxsize=4)
def _token_table(path: str) -> TokenTable:
    return TokenTable(_encoder(path))


def token_ids(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and each text's first one (and the total)."""
    data, offsets = flat_text(column)
    starts = piece_starts(data, offsets)
    ids, begin = _token_table(path)(data, starts)
    return ids, begin[np.searchsorted(starts, offsets)]


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with one more id at the end of each."""
    return np.insert(ids, first[1:], end_id).astype(np.uint32), first + np.arange(len(first))
