"""Packing of documents into training sequences without mixing a source or a group of copies."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import TextBlock, map_texts
from tidewater.sources.tables import read_table, written

CAPACITY = 2048
#: Documents that are packed against each other; a corpus is dealt to as many such shards as it needs.
SHARD_ROWS = 20_000


class Bins:
    """Open bins, ordered by the room left in them; bins of equal room, sources and copies are kept together.

    Each bin carries two bitmaps: the sources and the groups of copies that it holds.
    """

    def __init__(self, capacity: int, n_sources: int):
        self.capacity = capacity
        self.bins = 0
        self.open = np.zeros(capacity + 1, np.int32)
        self.holding = np.zeros((n_sources, capacity + 1), np.int32)
        self.by_room: list[dict[tuple[int, int], list[int]]] = [defaultdict(list) for _ in range(capacity + 1)]

    def place(self, size: int, source: int | None, copies: int) -> tuple[int, int]:
        """Put an item in the tightest bin that has room and holds neither its source nor a copy; returns bin and offset.

        ``copies`` is the bitmap of its group of copies, 0 for none. Without such a bin, a new one is opened.
        """
        mark = 0 if source is None else 1 << source
        room = size
        while room <= self.capacity:
            fit = self.open[room:] > (0 if source is None else self.holding[source, room:])
            step = int(fit.argmax())
            if not fit[step]:
                break
            room += step
            for (sources, held), bins in self.by_room[room].items():
                if not sources & mark and not held & copies:
                    bin_no = bins.pop()
                    if not bins:
                        del self.by_room[room][sources, held]
                    self._count(sources, room, -1)
                    self._keep(bin_no, room - size, sources | mark, held | copies)
                    return bin_no, self.capacity - room
            room += 1
        self.bins += 1
        self._keep(self.bins - 1, self.capacity - size, mark, copies)
        return self.bins - 1, 0

    def _keep(self, bin_no: int, room: int, sources: int, held: int) -> None:
        if room:
            self.by_room[room][sources, held].append(bin_no)
            self._count(sources, room, 1)

    def _count(self, sources: int, room: int, n: int) -> None:
        self.open[room] += n
        while sources:
            low = sources & -sources
            self.holding[low.bit_length() - 1, room] += n
            sources ^= low


def pack_items(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int]]:
    """``item, piece, bin, offset`` of every piece of the items of one shard, in the order given.

    An item above the capacity fills bins of its own; what is left of it is packed like other items.
    """
    names = {s: i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    repeated = {c: 1 << i for i, c in enumerate(c for c, n in Counter(clusters).items() if n > 1 and c is not None)}
    bins, out = Bins(capacity, len(names)), []
    for item, (size, source, cluster) in enumerate(zip(sizes, sources, clusters, strict=True)):
        for piece in range(size // capacity):
            out.append((item, piece, bins.bins, 0))
            bins.bins += 1
        if size % capacity or not size:
            out.append((item, size // capacity, *bins.place(size % capacity, names.get(source), repeated.get(cluster, 0))))
    return out


def pack(items: DataFrame, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Best-fit packing of ``items`` (``doc_id, source, cluster, size``) into bins of ``capacity``.

    Returns ``doc_id, piece, size, bin_id, bin_offset``, one row for each piece
    of a document. No bin holds two documents of a source, or two of a cluster;
    a null source or cluster conflicts with nothing. Documents are dealt to
    shards by hash and packed largest first; a shard that still grows far above
    ``shard_rows`` is packed in turns, so memory stays bounded. Repeated rows
    are packed as often as they occur, and an item of size zero takes no room.
    """
    items = written(items.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("cluster").cast("long"), F.col("size").cast("int")), "items")
    shards = max(1, -(-items.count() // shard_rows))

    names = ["doc_id", "piece", "size", "bin_id", "bin_offset"]

    def packed(shard: int, first_bin: int, rows: pa.Table) -> tuple[pa.RecordBatch, int]:
        sizes = rows["size"].to_pylist()
        placed = np.array(pack_items(sizes, rows["source"].to_pylist(), rows["cluster"].to_pylist(), capacity), np.int64)
        item, piece, bin_no, offset = placed.T
        taken = np.minimum(np.array(sizes, np.int64)[item] - piece * capacity, capacity)
        columns = [rows["doc_id"].combine_chunks().take(pa.array(item)), pa.array(piece.astype(np.int32)), pa.array(taken.astype(np.int32)),
                   pa.array((shard << 40) + first_bin + bin_no), pa.array(offset.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=names), first_bin + int(bin_no.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, bins, rows = None, 0, []
        for batch in batches:
            shard_of = batch.column(4).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shard_of)) + 1).tolist(), len(shard_of)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if rows and (shard_of[begin] != shard or sum(map(len, rows)) >= 4 * shard_rows):
                    out, bins = packed(shard, bins, pa.Table.from_batches(rows))
                    yield out
                    rows = []
                if shard_of[begin] != shard:
                    shard, bins = int(shard_of[begin]), 0
                rows.append(batch.slice(begin, end - begin))
        if rows:
            yield packed(shard, bins, pa.Table.from_batches(rows))[0]

    return (items.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "size"), F.lit(shards)))
            .repartition("shard").sortWithinPartitions("shard", F.desc("size"), "doc_id")
            .mapInArrow(run, "doc_id long, piece int, size int, bin_id long, bin_offset int"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole texts (``doc_id, text, source``) by their number of words, each followed by a separator.

    Texts of equal bytes are a group of copies. A null, empty or blank text is its separator alone.
    """

    def compute(block: TextBlock) -> list[np.ndarray]:
        _, _, first = block.words()
        return [(np.diff(first) + 1).astype(np.int32), block.hashes(block.bounds[:-1], block.bounds[1:]).view(np.int64)]

    found = map_texts(docs, ["doc_id", "source"], compute, "size int, cluster long")
    return pack(found.select("row.doc_id", "row.source", "cluster", "size"), capacity)


def corpus_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 words."""
    return pack_documents(read_table(spark, data_dir, "documents"))
