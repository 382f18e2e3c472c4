"""Passages that repeat across documents, exactly or with small changes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import Merger, deal_groups, whole_groups
from tidewater.llm.text_blocks import TextBlock, map_texts, mix, ranges
from tidewater.operators.components import connected_components
from tidewater.sources.tables import read_table, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shorter pieces repeat by chance and are left alone.
MIN_WORDS = 10
#: Words from one cut by content to the next at least; twice as many are never reached. A repeat of
#: 50 words then holds a whole piece in all but about one of a thousand cases.
PIECE_WORDS = 8
#: Words that decide how readily a text is cut before them.
CUT_WORDS = 3
#: Code points that removed passages and pieces in a row must span, about 25 words: shorter
#: repeats are common phrases, and without them a text of its own would have holes.
MIN_REMOVED = 150
#: Code points (blanks, as a rule) between two spans that still count as one row.
MAX_GAP = 2
#: Minima that make up a band, and the share of similar passages that have to meet in some band.
BAND_ROWS = 2
RECALL = 0.99
#: Passages of one band that a task compares at once; larger groups are dealt to several tasks.
GROUP_ROWS = 2000


def bands_for(similarity: float = SIMILARITY, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands of ``rows`` minima needed so that two passages of this similarity share one with the wanted chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def content_cuts(spelled: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each word, given the words' hashes and each text's first word.

    Texts are cut where the hash of the next few words is smallest, then where
    it is next smallest, and so on, but never closer than ``PIECE_WORDS`` to
    another cut or an end of the text. So copies of a passage are cut at the
    same words, whatever stands around them.
    """
    new = np.zeros(len(spelled) + 1, bool)
    new[texts] = True
    near = np.zeros(len(spelled) + 2 * PIECE_WORDS, np.int64)
    np.add.at(near, np.maximum(texts - PIECE_WORDS + 1, 0), 1)
    np.add.at(near, texts + PIECE_WORDS, -1)
    free = bytearray((np.cumsum(near)[:len(spelled)] == 0).tobytes())
    padded, hashes = np.append(spelled, np.zeros(CUT_WORDS, np.uint64)), np.zeros(len(spelled), np.uint64)
    for k in range(CUT_WORDS):
        hashes = mix(hashes + padded[k:k + len(spelled)])
    blank = bytes(2 * PIECE_WORDS - 1)
    for i in np.argsort(hashes, kind="stable").tolist():
        if free[i]:
            new[i] = True
            free[i - PIECE_WORDS + 1:i + PIECE_WORDS] = blank
    return new[:-1]


class Passages:
    """The passages of a block: text between line ends and ends of sentences, of ``MIN_WORDS`` words or more.

    With ``by_content``, they are the pieces between :func:`content_cuts` instead, which leave out no word
    of a text of ``PIECE_WORDS`` words or more.
    """

    def __init__(self, block: TextBlock, by_content: bool = False):
        data = block.data
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends, texts = block.words()
        self.spelled = TextBlock(lower, block.bounds, 0).hashes(starts, ends)
        if by_content:
            new, least = content_cuts(self.spelled, texts), PIECE_WORDS
        else:
            feeds = np.concatenate([[0], np.cumsum(data == 10)])
            new, least = np.zeros(len(starts), bool), MIN_WORDS
            new[texts[:-1][texts[:-1] < len(starts)]] = True
            new[1:] |= np.isin(data[ends[:-1] - 1], np.frombuffer(b".!?", np.uint8)) | (feeds[starts[1:]] > feeds[ends[:-1]])
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(starts)))
        first, counts = first[counts >= least], counts[counts >= least]
        self.starts, self.ends = starts[first], ends[first + counts - 1]
        self.first, self.counts = first, counts

    def digests(self) -> np.ndarray:
        """A hash of each passage's words in their order."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        place = ranges(np.zeros(len(self.first), np.int64), self.counts).astype(np.uint64)
        words = mix(self.spelled[ranges(self.first, self.counts)] + place * np.uint64(0x9E3779B97F4A7C15))
        return np.add.reduceat(words, np.cumsum(self.counts) - self.counts)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all shingles, and how many each passage has."""
        counts = self.counts - SHINGLE_WORDS + 1
        at = ranges(self.first, counts)
        out = np.zeros(len(at), np.uint64)
        for k in range(SHINGLE_WORDS):
            out = mix(out + self.spelled[at + k])
        return out, counts

    def bands(self, n_bands: int) -> list[np.ndarray]:
        """For each band, a hash of the band's number and minima."""
        shingles, counts = self.shingles()
        begins = np.cumsum(counts) - counts
        out = []
        for band in range(n_bands):
            key = np.full(len(counts), band + 1, np.uint64)
            for row in range(BAND_ROWS):
                seed = mix(np.array([band * BAND_ROWS + row + 1], np.uint64))
                key = mix(key + np.minimum.reduceat(mix(shingles ^ seed), begins)) if len(counts) else key
            out.append(key.view(np.int64))
        return out


def similar_passages(shingles: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set of shingles, the first set that links of at least this Jaccard similarity lead to.

    Sets that are already linked with the first one are not compared with each other again.
    """
    sizes = np.array([len(s) for s in shingles])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, place, shared = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    owner = owner[np.argsort(place, kind="stable")]
    first = np.cumsum(shared) - shared
    merger, at = Merger(len(sizes)), np.append(0, np.cumsum(sizes))
    for i in range(len(sizes)):
        if i and merger.parent[i] == 0:
            continue
        mine = place[at[i]:at[i + 1]]
        common = np.bincount(owner[ranges(first[mine], shared[mine])], minlength=len(sizes))
        near = np.flatnonzero(common >= similarity * (sizes[i] + sizes - common) - 1e-9)
        merger.join(np.full(len(near), i), near)
    return merger.parent


def similar_links(docs: DataFrame, similarity: float = SIMILARITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` between digests of different passages whose shingles are similar; ``docs`` has ``key`` and ``text``.

    Equal passages are merged first. Those that share a band are fetched from
    one document each, and their exact similarity is computed.
    """
    n_bands = bands_for(similarity)
    names = [f"band{i}" for i in range(n_bands)]

    def sketch(block: TextBlock) -> list[pa.Array]:
        passages = Passages(block)
        bounds = pa.array(np.searchsorted(passages.starts, block.bounds), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (passages.digests().view(np.int64), *passages.bands(n_bands))]

    sketched = map_texts(docs, ["key"], sketch, ", ".join(f"{n} array<long>" for n in ("digest", *names)))
    distinct = (sketched.select("row.key", F.explode(F.arrays_zip("digest", *names)).alias("p")).select("key", "p.*")
                .groupBy("digest").agg(F.min("key").alias("key"), *[F.min(n).alias(n) for n in names]))
    meeting = written(distinct.select("digest", "key", F.explode(F.array(*names)).alias("band"))
                      .withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1").drop("n"), "meeting")
    wanted = meeting.groupBy("key").agg(F.collect_set("digest").alias("wanted"))

    def fetch(block: TextBlock, wanted: pa.Array) -> list[pa.Array]:
        passages = Passages(block)
        digests, (shingles, counts) = passages.digests().view(np.int64), passages.shingles()
        begins, cuts = np.cumsum(counts) - counts, np.searchsorted(passages.starts, block.bounds)
        out = []
        for row, asked in enumerate(wanted.to_pylist()):
            found = {d: i for i, d in enumerate(digests[cuts[row]:cuts[row + 1]].tolist(), int(cuts[row]))}
            out.append([{"digest": d, "shingles": np.unique(shingles[begins[found[d]]:begins[found[d]] + counts[found[d]]]).view(np.int64)} for d in asked])
        return [pa.array(out, pa.list_(pa.struct([("digest", pa.int64()), ("shingles", pa.list_(pa.int64()))])))]

    fetched = (map_texts(docs.join(wanted, "key"), ["key"], fetch, "found array<struct<digest:bigint,shingles:array<bigint>>>", "wanted")
               .select(F.explode("found").alias("f")).select("f.*"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group_rows):
            groups, digests = table.column(0).to_numpy(), table.column(1).to_numpy()
            lists = table.column(2).combine_chunks()
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            sets = np.split(flat, ends[:-1])
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for begin, end in zip(cuts, cuts[1:]):
                parent = begin + similar_passages(sets[begin:end], similarity)
                linked = np.flatnonzero(parent != np.arange(begin, end))
                yield pa.RecordBatch.from_arrays([pa.array(digests[begin + linked]), pa.array(digests[parent[linked]])], names=["a", "b"])

    members = meeting.select("band", "digest").join(fetched, "digest")
    return deal_groups(members, ["band"], "digest", group_rows).select("group", "digest", "shingles").mapInArrow(run, "a long, b long")


def outside(pieces: pa.Array, removed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the ``removed`` spans of each row leave of its ``pieces``: the piece, start and end of each part.

    Both are lists of structs with ``start`` and ``end``, in ascending order and without overlaps.
    """
    def places(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        base = np.repeat(np.arange(len(lists), dtype=np.int64) << 32, lists.value_lengths().to_numpy())
        flat = lists.flatten()
        return flat.field("start").to_numpy() + base, flat.field("end").to_numpy() + base

    (starts, ends), (cut_starts, cut_ends) = places(pieces), places(removed)
    # The gaps between removed spans, of which each piece meets one or more, or none.
    gap_starts, gap_ends = np.append(-1, cut_ends), np.append(cut_starts, np.iinfo(np.int64).max)
    first = np.searchsorted(gap_ends, starts, "right")
    counts = np.maximum(np.searchsorted(gap_starts, ends, "left") - first, 0)
    piece, gap = np.repeat(np.arange(len(starts)), counts), ranges(first, counts)
    low, high = np.maximum(starts[piece], gap_starts[gap]), np.minimum(ends[piece], gap_ends[gap])
    return piece, low & 0xFFFFFFFF, high & 0xFFFFFFFF


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """Parts to remove because their piece is repeated word for word: ``doc_id, start, end, kept_in``.

    ``docs`` has ``doc_id``, ``pieces`` and the spans ``removed`` already. Only a piece that these leave whole can
    be the one that stays, so some copy always does.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch.column(0), batch.column(1)
            flat = pieces.flatten()
            piece, start, end = outside(pieces, batch.column(2))
            owner = np.repeat(np.arange(len(ids)), pieces.value_lengths().to_numpy())[piece]
            whole = (start == flat.field("start").to_numpy()[piece]) & (end == flat.field("end").to_numpy()[piece])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), flat.field("digest").take(pa.array(piece)), pa.array(start.astype(np.int32)),
                                              pa.array(end.astype(np.int32)), pa.array(whole)], names=["doc_id", "digest", "start", "end", "whole"])

    parts = (docs.where("doc_id is not null").select("doc_id", "pieces", "removed")
             .mapInArrow(run, "doc_id long, digest long, start int, end int, whole boolean"))
    stays = (parts.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.when(F.col("whole"), F.struct("doc_id", "start"))).alias("stays"))
             .where("n > 1 and stays is not null").select("digest", "stays"))
    return (parts.join(stays, "digest").where(F.struct("doc_id", "start") != F.col("stays"))
            .select("doc_id", "start", "end", F.col("stays.doc_id").alias("kept_in")).distinct())


def in_long_rows(spans: pa.Array, least: int) -> pa.Array:
    """The ``spans`` (lists of structs with ``start`` and ``end``, in order) that lie in a row of at least ``least`` code points."""
    flat, counts = spans.flatten(), spans.value_lengths().to_numpy()
    starts, ends = flat.field("start").to_numpy(), flat.field("end").to_numpy()
    owner = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(starts), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (starts[1:] - ends[:-1] > MAX_GAP)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    kept = np.repeat(ends[last] - starts[first] >= least, last - first + 1)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(counts)))])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat.take(pa.array(np.flatnonzero(kept))))


def find_repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, min_removed: int = MIN_REMOVED) -> DataFrame:
    """Which passages of each row of ``docs`` (``doc_id``, ``text``) repeat others, and which of them to remove.

    A passage is a piece between line ends and ends of sentences of at least
    ten words. Two are similar if they share at least ``similarity`` of their
    five-word shingles (letter case of A-Z aside), and similar passages form
    classes. Of each class, the first passage in the document with the smallest
    id stays; all others are to be removed.

    Repeats also begin and end inside sentences, or consist of short ones. So
    what is left is compared once more, word for word, in pieces of 8 to 15
    words that are cut by content (see :func:`content_cuts`) and hold every
    word of a text; again the first copy stays. Of all that, only rows of at
    least ``min_removed`` code points are removed; single common sentences stay.

    Returns ``doc_id, n_passages, n_repeated`` (both without these pieces),
    ``n_removed`` and ``removed``: start and end in code points of all that is
    to be removed, without overlaps, and the document that keeps it. Texts of
    under eight words, also null and empty ones, have zeros. Repeated rows of
    one id remove nothing from each other. Rows without an id are not compared.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = docs.where("doc_id is not null").withColumn("key", F.xxhash64("doc_id", "text"))
    classes = connected_components(similar_links(keyed, similarity))

    def locate(block: TextBlock) -> list[pa.Array]:
        points, out = block.positions(), []
        for passages in (Passages(block), Passages(block, by_content=True)):
            cuts = np.searchsorted(passages.starts, block.bounds)
            base = np.repeat(points[block.bounds[:-1]], np.diff(cuts))
            spans = pa.StructArray.from_arrays([pa.array(passages.digests().view(np.int64)), pa.array((points[passages.starts] - base).astype(np.int32)),
                                                pa.array((points[passages.ends] - base).astype(np.int32))], ["digest", "start", "end"])
            out.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans))
        return out

    span = "array<struct<digest:bigint,start:int,end:int>>"
    located = written(map_texts(docs, ["doc_id"], locate, f"passages {span}, pieces {span}").select("row.doc_id", "passages", "pieces"), "passages")
    places = (located.where("doc_id is not null").select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*")
              .join(classes, F.col("digest") == F.col("node"), "left")
              .select("doc_id", "start", "end", F.coalesce("component", "digest").alias("class")))
    repeated = places.groupBy("class").agg(F.count("*").alias("n"), F.min("doc_id").alias("kept_in")).where("n > 1").drop("n")
    order = F.row_number().over(Window.partitionBy("class", "doc_id").orderBy("start"))
    marked = (places.join(repeated, "class").distinct()
              .withColumn("stays", (F.col("doc_id") == F.col("kept_in")) & (order == 1)))
    by_doc = marked.groupBy("doc_id").agg(
        F.count("*").alias("n_repeated"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("start", "end", "kept_in")))).alias("removed"))
    nothing = F.array().cast("array<struct<start:int,end:int,kept_in:bigint>>")
    judged = written(located.select("doc_id", F.size("passages").cast("long").alias("n_passages"), "pieces").join(by_doc, "doc_id", "left")
                     .select("doc_id", "n_passages", F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"), "pieces",
                             F.coalesce("removed", nothing).alias("removed")), "judged")
    more = repeated_pieces(judged).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "kept_in")).alias("more"))
    removed = F.sort_array(F.concat("removed", F.coalesce("more", nothing)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], in_long_rows(batch.column(3), min_removed)], names=batch.schema.names)

    return (judged.drop("pieces").join(more, "doc_id", "left").select("doc_id", "n_passages", "n_repeated", removed.alias("removed"))
            .mapInArrow(choose, "doc_id long, n_passages long, n_repeated long, removed array<struct<start:int,end:int,kept_in:bigint>>")
            .select("doc_id", "n_passages", "n_repeated", F.size("removed").cast("long").alias("n_removed"), "removed"))


def corpus_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))
