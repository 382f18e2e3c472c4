"""Quality rules whose cutoffs are chosen so that good documents are rarely rejected."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import TextBlock, map_texts, mix
from tidewater.sources.tables import read_table, written

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: The largest share of good documents of a stratum that all rules together may reject.
MAX_FALSE_REJECTION = 0.05
#: The chance that the cutoffs of any stratum break that limit.
ERROR_CHANCE = 0.05
#: A cutoff must reject this many times as large a share of bad documents as of good ones.
GAIN = 5.0

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_letters long, n_marks long, text_key long"

#: Each rule rejects documents whose ratio is above a cutoff, taken from its grid.
RULES = {
    "symbols": ("n_symbols", "n_words", (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0)),
    "repeats": ("n_repeat_words", "n_words", (0.01, 0.02, 0.05, 0.08, 0.1, 0.12, 0.15, 0.18)),
    "lines": ("n_dup_lines", "n_lines", (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8)),
    "capitals": ("n_capitals", "n_letters", (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)),
    "marks": ("n_marks", "n_words", (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5)),
    "length": ("word_chars", "n_words", (5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0)),
}


def _chosen(data: np.ndarray, characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table[data]


def measure_block(block: TextBlock) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text of a block; ``text_key`` is a hash of the text."""
    data, rows = block.data, np.arange(block.rows)
    starts, ends, first = block.words()
    n_words = np.diff(first)
    blank = np.ones(len(data), bool)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    blank = np.cumsum(inside[:-1], dtype=np.int8) == 0
    characters = block.per_text(~blank & ((data & 0xC0) != 0x80))

    # Lines that hold a word and equal an earlier line of their text.
    line_starts, line_ends = block.lines()
    words_before = np.concatenate([[0], np.cumsum(~blank, dtype=np.int64)])
    full = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    owner = np.searchsorted(block.bounds, line_starts, "right") - 1
    n_lines = np.bincount(owner, minlength=block.rows)
    marks = mix(block.hashes(line_starts, line_ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, where = np.unique(marks, return_index=True)
    n_dup_lines = n_lines - np.bincount(owner[where], minlength=block.rows)

    # Words inside a window of words that its text holds at least twice.
    owner = np.repeat(rows, n_words)
    spelled = block.hashes(starts, ends)
    windows = owner[:max(0, len(owner) - WINDOW_WORDS + 1)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(WINDOW_WORDS):
        windows = mix(windows + spelled[k:k + len(windows)])
    whole = np.flatnonzero(owner[:len(windows)] == owner[WINDOW_WORDS - 1:]) if len(windows) else np.zeros(0, np.int64)
    order = whole[np.argsort(windows[whole], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    cover = np.zeros(len(owner) + WINDOW_WORDS + 1, np.int64)
    at = order[repeated]
    cover[at] += 1
    cover[at + WINDOW_WORDS] -= 1
    n_repeat = np.bincount(owner[np.cumsum(cover)[:len(owner)] > 0], minlength=block.rows)

    capitals = (data >= 65) & (data <= 90)
    return [n_words.astype(np.int64), characters, block.per_text(_chosen(data, "#*$%&|<>")), n_dup_lines.astype(np.int64),
            n_repeat.astype(np.int64), n_lines.astype(np.int64), block.per_text(capitals),
            block.per_text(capitals | ((data >= 97) & (data <= 122))), block.per_text(data == 33),
            block.hashes(block.bounds[:-1], block.bounds[1:]).view(np.int64)]


def ratio(rule: str) -> Column:
    part, whole, _ = RULES[rule]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def at_most(k: int, n: int, rate: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials that each succeed at ``rate``."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log1p(-rate)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def _step(rule: str) -> Column:
    """The first step at which a rule rejects a document, if each step takes the next smaller cutoff; null if none does."""
    grid = RULES[rule][2]
    passed = sum(((ratio(rule) <= cutoff).cast("int") for cutoff in grid), F.lit(0))
    return F.when(passed < len(grid), passed)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error_chance: float = ERROR_CHANCE) -> list[tuple[str, dict[str, float]]]:
    """For each stratum of ``measured`` with labels, the cutoff of every rule that may be used there.

    All labelled documents (``labels``: ``doc_id``, ``quality``) are the
    holdout; copies of one text are one trial. Each choice of rules is a sequence of tests: it begins with the
    largest cutoffs and makes all of them smaller step by step. An exact
    binomial test has to show that the rules together reject no more than
    ``max_false_rejection`` of the good documents; the first failure ends the
    sequence. So a sequence needs ``error_chance`` only once, divided by the
    number of sequences over all strata, and all the limits hold together. Of
    the cutoffs that pass, those that tell bad from good documents best are
    taken. A stratum has none if no test passes (with four strata, it needs 167
    good documents) or if none tells them apart. Documents and texts with
    contradicting or null labels are left out.
    """
    choices = sorted((c for n in range(1, len(RULES) + 1) for c in combinations(RULES, n)), key=len)
    marks = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("good"), F.max("quality").alias("most")).where("good = most").select("doc_id", "good"))
    steps = (measured.where("not base_failed").join(marks, "doc_id").select("stratum", "text_key", "good", *[_step(rule).alias(rule) for rule in RULES])
             .groupBy("stratum", "text_key", *RULES).agg(F.min("good").alias("good"), F.max("good").alias("most")).where("good = most")
             .groupBy("stratum", "good", *RULES).agg(F.count("*").alias("n")))
    first = F.array(*[F.array_min(F.array(*choice)) for choice in choices])
    counts = (steps.select("stratum", "good", "n", F.posexplode(first).alias("choice", "step"))
              .groupBy("stratum", "good", "choice", "step").agg(F.sum("n").alias("n")).collect())
    longest = max(len(grid) for _, _, grid in RULES.values())
    by: dict[tuple[str, int], np.ndarray] = {}
    for r in counts:
        table = by.setdefault((r.stratum, r.good), np.zeros((len(choices), longest + 1), np.int64))
        table[r.choice, longest if r.step is None else r.step] = r.n
    strata, none = sorted({s for s, _ in by}), np.zeros((len(choices), longest + 1), np.int64)
    level = error_chance / max(1, len(strata) * len(choices))
    chosen = []
    for stratum in strata:
        good, bad = (np.cumsum(by.get((stratum, label), none), axis=1).tolist() for label in (1, 0))
        best, cutoffs = 0.0, {}
        for i, choice in enumerate(choices):
            n_good, n_bad = good[i][-1], bad[i][-1]
            for step in range(longest):
                if at_most(good[i][step], n_good, max_false_rejection) > level:
                    break
                gain = bad[i][step] / max(1, n_bad) - GAIN * good[i][step] / n_good
                if gain > best:
                    best, cutoffs = gain, {rule: RULES[rule][2][max(0, len(RULES[rule][2]) - 1 - step)] for rule in choice}
        chosen.append((stratum, cutoffs))
    return chosen


def _judged(measured: DataFrame, cutoffs: Sequence[tuple[str, dict[str, float]]]) -> DataFrame:
    """``measured`` with the verdict ``kept``; strata without cutoffs have the base rules only."""
    table = measured.sparkSession.createDataFrame(
        [(s, [c.get(rule) for rule in RULES]) for s, c in cutoffs], "stratum string, cutoffs array<double>")
    rejected = F.lit(False)
    for i, rule in enumerate(RULES):
        rejected = rejected | F.coalesce(ratio(rule) > F.col("cutoffs")[i], F.lit(False))
    # One row per stratum that the labels know: as small as the list it is made of.
    return measured.join(F.broadcast(table), "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)


def measure(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    found = map_texts(docs, keep, measure_block, MEASURES)
    return found.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _stratum(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("stratum")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and the verdict ``kept`` for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Words are runs without blanks, tabs and line ends. ``base_failed`` marks
    texts of under ten words, or with over a fifth of their words in repeated
    five-word windows. ``kept`` is false for these and for documents beyond a
    cutoff of their language (see :func:`choose_cutoffs`). Null and empty texts
    have zero words and fail. Null languages are a stratum of their own.
    """
    measured = measure(docs.select("doc_id", "text", "lang"), ["doc_id", "lang"])
    measured = written(measured.select("row.doc_id", _stratum("row.lang"), *[c for c in measured.columns if c != "row"]), "measures")
    return (_judged(measured, choose_cutoffs(measured, labels))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    rows = written(measure(docs, docs.columns).withColumn("stratum", _stratum("row.lang")), "measured-documents")
    cutoffs = choose_cutoffs(rows.select("row.doc_id", *[c for c in rows.columns if c != "row"]), labels)
    return _judged(rows, cutoffs).where("kept").select("row.*")


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
