"""Rearranges documents so that a left-to-right model learns to fill in a missing middle.

A document is cut at two places between units, which are lines by default, and its parts are
written in another order, each after its marker: prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``). What is drawn for a document depends only on its id and a seed.

All texts of a block form one sequence of bytes, and each byte has a class: one for each character that
ends a unit, one for the inner bytes of long characters, one for the rest. A wavelet matrix counts any class before any
place, which gives both the units and the characters up to it. The place where a given number of units
ends is found by bisection on these counts, for all documents at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rank_index import WaveletMatrix
from shoplens.llm.words import blocks, flat_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)

OTHER, INNER_BYTE, FIRST_END = 0, 1, 2


class Units:
    """Where the units of each document of a block end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ends: str) -> None:
        classes = np.full(len(data), OTHER, np.uint8)
        classes[data & 0xC0 == 0x80] = INNER_BYTE
        for k, end in enumerate(ends.encode("ascii")):
            classes[data == end] = FIRST_END + k
        self.kinds = range(FIRST_END, FIRST_END + len(ends))
        self.index = WaveletMatrix(classes, FIRST_END + len(ends))
        self.begin, self.end = offsets[:-1], offsets[1:]
        # the rest after the last end is a unit too
        open_end = (self.end > self.begin) & (self.ends_before(np.maximum(self.end - 1, 0)) == self.ends_before(self.end))
        self.counts = self.ends_before(self.end) - self.ends_before(self.begin) + open_end

    def ends_before(self, at: np.ndarray) -> np.ndarray:
        return sum(self.index.rank(kind, at) for kind in self.kinds)

    def chars_before(self, at: np.ndarray) -> np.ndarray:
        return at - self.index.rank(INNER_BYTE, at)

    def place_after(self, units: np.ndarray) -> np.ndarray:
        """For each document the first place with so many whole units before it; its end where the last has no end of its own."""
        low, high = self.begin.copy(), self.end.copy()
        wanted = self.ends_before(self.begin) + units
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.ends_before(middle) >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low


def _rearrange(ends: str, fim_percent: int, spm_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = flat_text(batch.column("text"))
            units = Units(data, offsets, ends)
            draws = [batch.column(f"draw_{k}").to_numpy() for k in range(4)]
            first, second = units.place_after(draws[0] % (units.counts + 1)), units.place_after(draws[1] % (units.counts + 1))
            cut_1, cut_2 = np.minimum(first, second), np.maximum(first, second)
            chars = [units.chars_before(at) for at in (units.begin, cut_1, cut_2)]
            text, forms, outputs = data.tobytes(), [], []
            for k, (begin, a, b, end) in enumerate(zip(units.begin, cut_1, cut_2, units.end)):
                whole = text[begin:end]
                if not whole or draws[2][k] % 100 >= fim_percent or any(marker.encode() in whole for marker in MARKERS):
                    form, output = "plain", whole
                else:
                    prefix, middle, suffix = (m.encode() + part for m, part in zip((PREFIX, MIDDLE, SUFFIX), (text[begin:a], text[a:b], text[b:end])))
                    form = "spm" if draws[3][k] % 100 < spm_percent else "psm"
                    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
                forms.append(form)
                outputs.append(output)
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(units.counts),
                    pa.array(forms),
                    pa.array(chars[1] - chars[0], mask=plain),
                    pa.array(chars[2] - chars[1], mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return run


def fill_in_middle(docs: DataFrame, seed: int, fim_percent: int = 100, spm_percent: int = 50, ends: str = "\n") -> DataFrame:
    """Per row ``doc_id, n, form, prefix_chars, middle_chars, output``: each text with its middle moved to the end.

    A unit ends after each of the ASCII characters ``ends`` and at the end of the text; ``n`` is their number.
    Of all documents ``fim_percent`` are rearranged, and of these ``spm_percent`` begin with the suffix. The others,
    empty and null texts and those that contain a marker are ``plain``: ``output`` is the text itself, and both
    lengths, which count code points, are null. Rows with the same id get the same draws; a missing id counts as an
    empty one. A very long text takes about ten times its size in memory.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *draws)
    return rows.mapInArrow(
        _rearrange(ends, fim_percent, spm_percent), "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    def part(marker: str, following: str) -> Column:
        """What stands between two markers."""
        return F.substring_index(F.substring_index(output, following, 1), marker, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(output)
    )
