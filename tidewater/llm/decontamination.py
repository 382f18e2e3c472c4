"""Passages of evaluation sets found in documents, also with a few edits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import TextBlock, map_texts, mix, ranges, text_blocks
from tidewater.sources.tables import read_table

#: Edits allowed per character of an item.
EDIT_RATE = 0.1
#: Characters (bytes) of a q-gram: one 64-bit integer.
Q = 8
#: Bytes of items that are held in memory at once; larger evaluation sets are searched in turns.
INDEX_BYTES = 16_000_000
_TABLE_BITS = 22


def folded(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with lower-case letters and single blanks: their bytes, where each text begins, and the old place of each byte."""
    data = block.data
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    kept = np.ones(len(data), bool)
    kept[1:] = ~(blank[1:] & blank[:-1])
    data = np.where(blank, 32, np.where((data >= 65) & (data <= 90), data + 32, data)).astype(np.uint8)
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[block.bounds], np.flatnonzero(kept)


def grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at each position, read as an integer."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


@dataclass
class ItemIndex:
    """The q-grams of evaluation items, sorted, each with its item and place."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> ItemIndex:
        parts = [folded(b) for b in text_blocks(pa.array([t.strip() for t in texts], pa.string()))]
        sizes = np.concatenate([np.diff(b) for _, b, _ in parts] or [np.zeros(0, np.int64)])
        data = np.concatenate([d for d, _, _ in parts] or [np.zeros(0, np.uint8)])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        item = np.repeat(np.arange(len(sizes)), np.maximum(sizes - Q + 1, 0))
        place = ranges(np.zeros(len(sizes), np.int64), np.maximum(sizes - Q + 1, 0))
        found = grams(data)[bounds[item] + place]
        order = np.argsort(found, kind="stable")
        keys, first = np.unique(found[order], return_index=True)
        return cls(np.array(ids, np.int64), data, bounds, keys, np.append(first, len(found)), item[order], place[order])

    def __post_init__(self):
        self.size = np.diff(self.bounds)
        # An edit spoils at most Q of an item's q-grams; the budget leaves at least one whole.
        self.budget = np.minimum((self.size * EDIT_RATE).astype(np.int64), np.maximum(self.size - Q, 0) // Q)
        self.least = self.size - Q + 1 - self.budget * Q
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[mix(self.keys) >> np.uint64(64 - _TABLE_BITS)] = True

    def search(self, block: TextBlock) -> list[list[dict]]:
        """For each text of a block, the items found in it: place in code points, and edits."""
        out: list[list[dict]] = [[] for _ in range(block.rows)]
        data, bounds, old = folded(block)
        found = grams(data)
        if not len(found) or not len(self.keys):
            return out
        at = np.flatnonzero(self.table[mix(found) >> np.uint64(64 - _TABLE_BITS)])
        key = np.minimum(np.searchsorted(self.keys, found[at]), len(self.keys) - 1)
        text = np.searchsorted(bounds, at, "right") - 1
        known = (self.keys[key] == found[at]) & (at + Q <= bounds[text + 1])
        at, key, text = at[known], key[known], text[known]
        counts = self.first[key + 1] - self.first[key]
        entry = ranges(self.first[key], counts)
        item, text = self.item[entry], np.repeat(text, counts)
        # Diagonals: where the item would begin. Each lies in two overlapping bands, twice as wide as the item's budget.
        width = self.budget[item] + 1
        diagonal = np.repeat(at, counts) - self.place[entry] + int(self.size.max())
        band = diagonal // width
        for_text = (text * len(self.size) + item) * (len(data) + int(self.size.max()) + 2)
        hits = np.concatenate([for_text + band, for_text + band + 1])
        cells = (mix(hits.view(np.uint64)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        enough = np.bincount(cells, minlength=1 << _TABLE_BITS)[cells] >= np.concatenate([self.least[item]] * 2)
        hits, shared = np.unique(hits[enough], return_counts=True)
        rest, band = np.divmod(hits, len(data) + int(self.size.max()) + 2)
        text, item = np.divmod(rest, len(self.size))
        enough = shared >= self.least[item]
        text, item, band = text[enough], item[enough], band[enough]
        begin = (band - 1) * (self.budget[item] + 1) - int(self.size.max()) - self.budget[item]
        points = block.positions()
        near = np.zeros(len(text), bool)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        # Many items begin alike; their second halves tell most of them from the text in a few steps.
        for some in range(0, len(text), 256):
            part = slice(some, some + 256)
            edits, _ = self.align(data, bounds, text[part], item[part], begin[part], second_half=True)
            near[part] = edits <= self.budget[item[part]]
        text, item, begin = text[near], item[near], begin[near]
        for some in range(0, len(text), 256):
            part = slice(some, some + 256)
            edits, ends = self.align(data, bounds, text[part], item[part], begin[part])
            for t, i, e, end in zip(text[part].tolist(), item[part].tolist(), edits.tolist(), ends.tolist(), strict=True):
                if e <= self.budget[i]:
                    best[t, i] = min(best.get((t, i), (e, end)), (e, end))
        for (t, i), (e, end) in sorted(best.items()):
            begin = max(end - int(self.size[i]), int(bounds[t]))
            a, b = points[old[begin]], points[old[end - 1] + 1]
            base = points[block.bounds[t]]
            out[t].append({"item_id": int(self.ids[i]), "start": int(a - base), "end": int(b - base), "edits": e})
        return out

    def align(self, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, begin: np.ndarray,
              second_half: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Least edits that turn each item into a part of its text within a band of diagonals, and where that part ends.

        All pairs advance together, an item's character at a time; a cell of the band stands for a diagonal.
        A pair is given up once all its cells exceed the item's budget, which no later character can mend.
        With ``second_half``, only that part of each item is aligned; it takes no more edits than the whole.
        """
        width = int(4 * self.budget[item].max() + 3)
        steps = np.arange(width)
        cost = np.zeros((len(item), width), np.int64)
        low, high = bounds[text][:, None], bounds[text + 1][:, None]
        first = self.size[item] // 2 if second_half else np.zeros(len(item), np.int64)
        waiting = np.arange(len(item))
        for i in range(int(first.min()), int(self.size[item].max())):
            if i % Q == 0:
                waiting = waiting[cost[waiting].min(axis=1) <= self.budget[item[waiting]]]
                if not len(waiting):
                    break
            live = waiting[(i >= first[waiting]) & (i < self.size[item[waiting]])]
            place = begin[live, None] + i + steps
            inside = (place >= low[live]) & (place < high[live])
            letters = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
            old = cost[live]
            new = old + (letters != self.data[self.bounds[item[live]] + i][:, None])
            new[:, :-1] = np.minimum(new[:, :-1], old[:, 1:] + 1)
            cost[live] = np.minimum.accumulate(new - steps, axis=1) + steps
        ends = begin[:, None] + self.size[item][:, None] + steps
        cost = np.where((ends > low) & (ends <= high), cost, 1 << 30)
        chosen = cost.argmin(axis=1)
        return cost[np.arange(len(item)), chosen], ends[np.arange(len(item)), chosen]


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, each of a bounded number of bytes."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and length(trim(text)) >= 8")
    turns = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES)
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).orderBy("item_id", "text").collect()
        yield ItemIndex.build([r.item_id for r in rows], [r.text for r in rows])


_LEAK = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])


def _searched(docs: DataFrame, keep: list[str], index: ItemIndex) -> DataFrame:
    return map_texts(docs, keep, lambda block: [pa.array(index.search(block), pa.list_(_LEAK))],
                     "leaks array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: every item (``item_id``, ``text``) found in a document.

    An item is found if at most a tenth of its characters must be edited to
    turn it into a part of the text; letter case and the kind and number of
    blanks don't count. Shared q-grams are counted in overlapping bands of
    diagonals, bands below the bound that the edits allow are dropped, and the
    rest is verified by alignment within the band. ``start`` and ``end`` are
    code points of the best place. Null texts hold nothing; items of under
    eight characters and items without an id are ignored. Repeated documents
    are reported as often as they occur.
    """
    found = None
    for index in _indexes(items):
        some = _searched(docs, ["doc_id"], index).select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
        found = some if found is None else found.union(some)
    if found is None:
        found = docs.select("doc_id", *[F.lit(None).cast(t).alias(n) for n, t in (("item_id", "long"), ("start", "long"), ("end", "long"), ("edits", "int"))]).limit(0)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds no item, with all their columns."""
    for index in _indexes(items):
        docs = _searched(docs, docs.columns, index).where(F.size("leaks") == 0).select("row.*")
    return docs


def corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
