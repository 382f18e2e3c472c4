"""Stretches of a text that repeat the same few words over and over."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import TextBlock, map_texts, mix, ranges

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4

RUN = "struct<start:long,length:long,period:long>"


def _seeds(words: np.ndarray):
    """Positions and lags of equal stretches of words, by lags from 1, 2 to 3, 4 to 7, and so on.

    A run of period ``q`` matches itself ``q`` words later over all but ``q`` of
    its words. The shortest such match among the lags of a step is the length
    of the stretches that are compared there, so every run holds one. They are
    longer than the lags; so within a run, a stretch comes next after exactly
    one smallest period, and only neighbouring occurrences are paired.
    """
    lag, size = 1, max(MIN_WORDS, MIN_PERIODS) - 1
    at = np.arange(max(0, len(words) - size + 1))
    spelled = words
    for k in range(1, size):
        spelled = mix(spelled[:-1]) + words[k:]
    while len(at):
        order = np.argsort(spelled[at], kind="stable")
        found = spelled[at[order]]
        same = np.flatnonzero(found[1:] == found[:-1])
        left, right = at[order[same]], at[order[same + 1]]
        near = (right - left >= lag) & (right - left < 2 * lag)
        by_place = np.argsort(left[near])
        yield left[near][by_place].tolist(), (right - left)[near][by_place].tolist(), size
        # A longer stretch occurs again only if its beginning does.
        at = np.unique(np.concatenate([left, right]))
        lag *= 2
        longer = max(MIN_WORDS, MIN_PERIODS * lag) - lag
        step = longer - size
        spelled = mix(spelled[:max(0, len(spelled) - step)]) + spelled[step:]
        size = longer
        at = at[at < len(spelled)]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in a sequence of hashed words, by start and period."""
    runs, listed = [], words.tolist()
    for places, lags, size in _seeds(words):
        covered: dict[int, int] = {}  # for each lag, where the last match at that lag ends
        for place, lag in zip(places, lags):
            if place < covered.get(lag, 0):
                continue
            start, end, last = place, place, len(listed) - lag
            while start and listed[start - 1] == listed[start - 1 + lag]:
                start -= 1
            while end < last and listed[end] == listed[end + lag]:
                end += 1
            covered[lag] = max(end, place + 1)
            if end - start >= max(size, max(MIN_WORDS, MIN_PERIODS * lag) - lag):
                runs.append((start, end + lag - start, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _block_runs(block: TextBlock) -> list[pa.Array]:
    starts, ends, first = block.words()
    owner = np.repeat(np.arange(block.rows, dtype=np.uint64), np.diff(first))
    # Words of different texts never equal each other, so no run crosses from text to text.
    runs = np.array(find_runs(mix(block.hashes(starts, ends) + owner * np.uint64(0x9E3779B97F4A7C15))), np.int64).reshape(-1, 3)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0

    cuts = np.searchsorted(runs[:, 0], first)
    runs[:, 0] -= np.repeat(first[:-1], np.diff(cuts))
    found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=["start", "length", "period"]))

    # Kept words with a blank after each but the last of a text.
    lengths = (ends - starts)[kept]
    sizes = np.diff(np.concatenate([[0], np.cumsum(kept)])[first])
    spaced = lengths + 1
    spaced[np.cumsum(sizes)[sizes > 0] - 1] -= 1
    places = np.cumsum(spaced) - spaced
    out = np.full(int(spaced.sum()), 32, np.uint8)
    out[ranges(places, lengths)] = block.data[ranges(starts[kept], lengths)]
    bounds = np.concatenate([[0], np.cumsum(spaced)])[np.concatenate([[0], np.cumsum(sizes)])]
    collapsed = pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
    return [pa.array(np.diff(first).astype(np.int64)), found, collapsed.cast(pa.string())]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without blanks, tabs and line ends, numbered from 0. A run is
    a stretch of six words or more that holds its smallest period at least four
    times, as long as it can be; ``runs`` lists each with ``start``, ``length``
    and ``period``. ``collapsed`` joins the words that remain when every run
    keeps its first period only. Null, empty and blank texts have no words and
    collapse to an empty text. Repeated rows stay repeated.
    """
    found = map_texts(docs, ["doc_id"], _block_runs, f"n_words long, runs array<{RUN}>, collapsed string")
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", "runs", "collapsed")


def run_summary(found: DataFrame) -> DataFrame:
    """One line for each document: its number of runs, the longest (of equal ones the first, then that of the smallest period), and digests.

    ``runs_sha256`` covers ``start,length,period`` and a line feed for every
    run, ``collapsed_sha256`` the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed")
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
