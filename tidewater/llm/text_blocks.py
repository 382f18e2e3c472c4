"""Whole texts as byte arrays, with vectorised words, lines and substring hashes.

Spark hands a task batches of texts; these helpers cut a batch into blocks of
a few megabytes, so the arrays a task holds stay small however many texts a
batch has. A single longer text is a block of its own: texts are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit values over all output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, _BASE, np.uint64)]))
        _inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)]))


class TextBlock:
    """Consecutive texts of a batch: ``data`` holds their UTF-8 bytes, ``bounds`` where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data = data
        self.bounds = bounds
        self.first_row = first_row
        self._sums = None

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes in each ``[start, end)``; equal bytes give equal hashes anywhere."""
        if self._sums is None:
            _grow_powers(len(self.data))
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _powers[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words (runs without blanks, tabs or line ends), and each text's first word."""
        return self.runs(~((self.data == 32) | ((self.data >= 9) & (self.data <= 13))))

    def runs(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of chosen bytes within each text, and each text's first run."""
        inside = np.zeros(len(chosen) + 2, bool)
        inside[1:-1] = chosen
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.bounds[1:-1]
        touching = cuts[inside[cuts] & inside[cuts + 1]]
        starts[touching] = True
        ends[touching] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, np.searchsorted(starts, self.bounds)

    def per_text(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes are chosen in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(chosen, dtype=np.int64)])[self.bounds])

    def positions(self) -> np.ndarray:
        """For each byte offset, the code points before it in the block; differences are lengths in code points."""
        return np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines of all texts, split at every line feed."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], feeds]), kind="stable")
        return starts, ends


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow column in order, as blocks; a null text counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        last = min(max(last, row + 1), len(texts), row + 65536)
        yield TextBlock(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], row)
        row = last


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..`` for each start, ``count`` values each, in one array."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def map_texts(docs: DataFrame, keep: Sequence[str], compute: Callable[..., Sequence], schema: str, *more: str) -> DataFrame:
    """Columns computed from whole texts, beside a struct ``row`` of the columns in ``keep``.

    ``compute`` gets a block, and the values of the columns ``more`` for its
    texts; it returns one array per column of ``schema``, with a value for each
    text. Rows stay where they are: nothing is shuffled.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").cast("string"), *more)
    names = ["row", *(part.split()[0] for part in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = [batch.column(i).slice(block.first_row, block.rows) for i in (0, *range(2, batch.num_columns))]
                columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(block, *rows[1:])]
                yield pa.RecordBatch.from_arrays([rows[0], *columns], names=names)

    return source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, {schema}")
