"""Near-duplicate documents by SimHash: a self-join of fingerprints in a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import Merger, deal_groups, whole_groups
from tidewater.llm.text_blocks import TextBlock, map_texts, ranges
from tidewater.operators.components import connected_components
from tidewater.sources.tables import read_table, written

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Fingerprints that one task compares at once; larger groups are dealt to several tasks.
GROUP_ROWS = 50_000
#: Node pairs held at once while a trie is traversed.
FRONTIER = 1 << 19


def block_fingerprints(block: TextBlock, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text of a block; a bit is set if over half of the shingle hashes set it."""
    data = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint8)
    starts, ends, first = block.words()
    n_words = np.diff(first)
    # Words joined by one blank each: where word w begins in the joined bytes.
    lengths = ends - starts
    joined_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    joined = np.full(int(joined_starts[-1]), 32, np.uint8)
    joined[ranges(joined_starts[:-1], lengths)] = data[ranges(starts, lengths)]
    text = joined.tobytes()
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    heads = ranges(first[:-1], n_shingles)
    tails = np.minimum(heads + shingle_words, np.repeat(first[1:], n_shingles))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in
                          zip(joined_starts[heads].tolist(), (joined_starts[tails] - 1).tolist())), np.uint64, len(heads))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out = np.zeros(block.rows, np.uint64)
    full = np.flatnonzero(n_shingles)
    if len(full):
        begins = (np.cumsum(n_shingles) - n_shingles)[full]
        counts = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * counts > n_shingles[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for every row of ``docs``."""
    found = map_texts(docs, ["doc_id"], lambda block: [block_fingerprints(block, shingle_words).view(np.int64)], "bits long")
    return found.select(F.col("row.doc_id").cast("long").alias("doc_id"), "bits")


def trie_links(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """Link values of one group ``[start, end)`` that differ in at most ``max_bits`` bits.

    Values are sorted within each group, so a trie node is a range of them.
    Pairs of nodes are followed down bit by bit; a pair is dropped once the
    bits in which its paths differ exceed the budget. Returns, per position,
    the first position of its linked set; no list of all pairs is kept.
    """
    merger = Merger(len(values))
    many = ends - starts > 1
    root = (starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int8))
    stack = [(63, root)]
    while stack:
        bit, (a0, a1, b0, b1, spent) = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(bit, tuple(x[half:] for x in (a0, a1, b0, b1, spent))), (bit, tuple(x[:half] for x in (a0, a1, b0, b1, spent)))]
            continue
        small = (a1 - a0) * (b1 - b0) <= 64 if bit >= 0 else np.ones(len(a0), bool)
        if small.any():
            wide = (b1 - b0)[small]
            left = ranges(a0[small], (a1 - a0)[small])
            per_left = np.repeat(wide, (a1 - a0)[small])
            right = ranges(np.repeat(b0[small], (a1 - a0)[small]), per_left)
            left = np.repeat(left, per_left)
            near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
            merger.join(left[near], right[near])
        a0, a1, b0, b1, spent = (x[~small] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                    (am, a1, b0, np.where(same, b0, bm), spent + 1)]
        joined = tuple(np.concatenate(x) for x in zip(*children, strict=True))
        live = (joined[1] > joined[0]) & (joined[3] > joined[2]) & (joined[4] <= max_bits)
        stack.append((bit - 1, tuple(x[live] for x in joined)))
    return merger.parent


def near_links(marks: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``marks`` has one row per distinct fingerprint: ``bits`` and the ``node``
    that stands for it. Two fingerprints that differ in ``max_bits`` bits agree
    in one of ``max_bits + 1`` bands, so each band deals the fingerprints to
    groups, and a trie join runs within each. A group above ``group_rows`` is
    dealt to parts, and every pair of its parts is joined in a task of its own.
    """
    n_bands = max_bits + 1
    edges = [64 * i // n_bands for i in range(n_bands + 1)]
    band = F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(F.shiftleft("bits", 64 - high), 64 - high + low).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])).alias("key")
    dealt = deal_groups(marks.select("bits", "node", band).select("bits", "node", "key.*"), ["band", "value"], "bits", group_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2 * group_rows):
            groups, bits, nodes = (table.column(i).to_numpy() for i in range(3))
            bits = bits.view(np.uint64)
            order = np.lexsort((bits, groups))
            groups, bits, nodes = groups[order], bits[order], nodes[order]
            starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            parent = trie_links(bits, starts, np.append(starts[1:], len(groups)), max_bits)
            linked = np.flatnonzero(parent != np.arange(len(parent)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[parent[linked]])], names=["a", "b"])

    return dealt.select("group", "bits", "node").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are lower-cased (A-Z), and shingles of ``shingle_words`` words are
    hashed into a 64-bit fingerprint, written as 16 hex digits. Documents whose
    fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id among all that links connect. Null,
    empty and blank texts have fingerprint zero and are linked like others; a
    text shorter than a shingle is one shingle. Repeated rows stay repeated. A
    row without ``doc_id`` gets a fingerprint, takes no part in linking, and
    has the component of equal fingerprints, if there are any.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    marks = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = connected_components(near_links(marks, max_bits))
    classes = (marks.join(found, "node", "left")
               .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(classes, "bits", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document with the smallest id stays.

    All columns are kept. Rows are told apart by id and text together: unlike
    texts that share an id, or have none, all stay. Of a group without any id
    one document stays, and of rows that are equal in both, one.
    """
    key = F.xxhash64("doc_id", "text")
    found = map_texts(docs.select("doc_id", "text", key.alias("key")), ["doc_id", "key"], lambda block: [block_fingerprints(block, shingle_words).view(np.int64)], "bits long")
    # One row per fingerprint, with the document that would stay for it.
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("none"), "row.doc_id", "row.key")).alias("first")
    marks = written(found.groupBy("bits").agg(first), "fingerprints")
    groups = connected_components(near_links(marks.select("bits", F.col("bits").alias("node")), max_bits))
    kept = (marks.join(groups, F.col("bits") == F.col("node"), "left").groupBy(F.coalesce("component", "bits").alias("group"))
            .agg(F.min("first").alias("first")).select(F.col("first.key").alias("key")))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
