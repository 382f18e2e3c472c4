"""Long byte strings that occur more than once in a corpus, removed wherever they stand.

The corpus is parsed into phrases at triggers of a rolling hash. Repetitive
text repeats its phrases, so most of the work is done once per distinct phrase
and context, not once per byte. A string of the wanted length is repeated if
its suffix has a neighbour with an equal beginning of that length in corpus
order; grouping equal beginnings finds these neighbours without a global sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import TextBlock, map_texts, ranges
from tidewater.sources.tables import read_table, written

LENGTH = 400
_TRIGGER = 16
_PLACE_BITS = 27


def phrases(block: TextBlock, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a block: first start, number of starts, and trigger of each.

    A start is a place where a string of ``length`` bytes fits into its text.
    Its trigger is the place of the smallest rolling hash in the first quarter
    of that string, so equal strings have their triggers at equal places;
    starts in a row with the same trigger are a phrase.
    """
    reach = length // 4
    fit = np.maximum(np.diff(block.bounds) - length + 1, 0)
    starts = ranges(block.bounds[:-1], fit)
    if not len(starts):
        return starts, starts, starts
    places = np.arange(max(len(block.data) - _TRIGGER + 1, 0))
    least = block.hashes(places, places + _TRIGGER) >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | (places % (1 << _PLACE_BITS)).astype(np.uint64)
    span = 1
    while 2 * span <= reach + 1:  # least[i] covers the places i .. i + span - 1
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = reach + 1 - span
    least = np.minimum(least[starts], least[starts + rest])
    trigger = starts + ((least.astype(np.int64) - starts) & ((1 << _PLACE_BITS) - 1))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(trigger) != 0) | (np.diff(starts) != 1)]))
    return starts[new], np.diff(np.append(new, len(starts))), trigger[new]


def _lists(block: TextBlock, places: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Values at ascending places of a block, as one list per text for each column."""
    bounds = pa.array(np.searchsorted(places, block.bounds), pa.int32())
    return [pa.ListArray.from_arrays(bounds, pa.array(c)) for c in columns]


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, start, n``: runs of ``n`` places in a text from which ``length`` bytes occur elsewhere too.

    ``docs`` has the columns ``key`` and ``text``. First, phrases are kept if
    the three quarters of a string that follow their trigger occur twice; in most text few do. A
    phrase whose whole context occurs twice is repeated as a whole. Of the
    others, which stand at the ends of repeated passages, each start is looked
    up on its own, against one phrase of each distinct context.
    """
    core = length - length // 4

    def parse(block: TextBlock) -> list[pa.Array]:
        first, n, trigger = phrases(block, length)
        base = block.bounds[np.searchsorted(block.bounds, first, "right") - 1]
        return _lists(block, first, (first - base).astype(np.int32), n.astype(np.int32), block.hashes(trigger, trigger + core).view(np.int64),
                      block.hashes(first, first + n - 1 + length).view(np.int64))

    parsed = (map_texts(docs, ["key"], parse, "start array<int>, n array<int>, core array<long>, context array<long>")
              .select("row.key", F.explode(F.arrays_zip("start", "n", "core", "context")).alias("p")).select("key", "p.*"))
    common = parsed.groupBy("core").count().where("count > 1").select("core")
    known = written(parsed.join(common, "core", "left_semi"), "phrases")

    contexts = known.groupBy("core", "context").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("one"))
    several = contexts.groupBy("core").count().where("count > 1").select("core")
    shown = (contexts.join(several, "core", "left_semi")
             .select("one.key", F.struct("one.start", "one.n", (F.col("copies") == 1).alias("open")).alias("p"))
             .groupBy("key").agg(F.sort_array(F.collect_list("p")).alias("shown")))

    def spell(block: TextBlock, shown: pa.Array) -> list[pa.Array]:
        flat, counts = shown.flatten(), shown.value_lengths().to_numpy()
        first, n = flat.field(0).to_numpy() + np.repeat(block.bounds[:-1], counts), flat.field(1).to_numpy()
        places = ranges(first, n)
        strings = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(block.hashes(places, places + length).view(np.int64)))
        runs = pa.StructArray.from_arrays([flat.field(0), flat.field(2), strings], ["start", "open", "strings"])
        return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), runs)]

    single = written(map_texts(docs.join(shown, "key"), ["key"], spell, "runs array<struct<start:int,open:boolean,strings:array<bigint>>>", "shown")
                     .select("row.key", F.explode("runs").alias("r")).select("key", "r.*"), "strings")
    twice = single.select(F.explode("strings").alias("string")).groupBy("string").count().where("count > 1").select("string")
    opened = (single.where("open").select("key", "start", F.posexplode("strings").alias("at", "string"))
              .select("key", (F.col("start") + F.col("at")).alias("start"), "string"))
    return (known.join(contexts.where("copies > 1").select("core", "context"), ["core", "context"], "left_semi").select("key", "start", "n")
            .union(opened.join(twice, "string", "left_semi").select("key", "start", F.lit(1))))


def cut_repeats(docs: DataFrame, keep: list[str], length: int = LENGTH) -> DataFrame:
    """For every row of ``docs``: a struct ``row`` of the ``keep`` columns, and what is left of its text.

    ``n_bytes`` is the length of the text in UTF-8 (null: 0), ``n_removed`` the
    bytes that a string of ``length`` bytes covers which also starts anywhere
    else in the corpus, ``n_spans`` the runs they form, and ``rest`` the other
    bytes. Strings never cross texts and are judged on the texts as given, so
    every copy is removed, the first one too. Texts of fewer bytes stay whole;
    repeated rows are texts that repeat each other. Strings are compared by
    64-bit hashes.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The same for rows that are equal anyway, and known without an id.
    whole = whole.withColumn("key", F.xxhash64("row", "text"))
    found = (repeated_starts(whole.where(F.octet_length("text") >= length).select("key", "text"), length)
             .groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("runs")))

    def cut(block: TextBlock, runs: pa.Array) -> list:
        flat, counts = runs.flatten(), runs.value_lengths().fill_null(0).to_numpy()
        first = flat.field(0).to_numpy() + np.repeat(block.bounds[:-1], counts)
        cover = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(cover, first, 1)
        np.add.at(cover, first + flat.field(1).to_numpy() - 1 + length, -1)
        removed = np.cumsum(cover)[:-1] > 0
        _, _, spans = block.runs(removed)
        left = [block.data[a:b][~removed[a:b]].tobytes() for a, b in zip(block.bounds.tolist(), block.bounds[1:].tolist())]
        return [np.diff(block.bounds), block.per_text(removed), np.diff(spans).astype(np.int64), pa.array(left, pa.binary())]

    return map_texts(whole.join(found, "key", "left"), ["row"], cut, "n_bytes long, n_removed long, n_spans long, rest binary", "runs").select(
        "row.row", "n_bytes", "n_removed", "n_spans", "rest")


def corpus_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats strings of 400 bytes, and a digest of what is left."""
    return (cut_repeats(read_table(spark, data_dir, "documents"), ["doc_id"])
            .select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256")))
