"""Runs of repeated words against a search of every stretch."""

import hashlib
import random

import numpy as np

from tidewater.llm import periodic_runs


def direct_runs(words):
    """Try every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            stretch = words[start:end + q]
            if length >= max(6, 4 * q) and all(stretch[p:] != stretch[:-p] for p in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(draw):
    words = []
    while len(words) < draw.choice([0, 8, 40, 150]):
        part = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 20]))]
        words += part * draw.choice([1, 1, 3, 4, 5, 9]) + part[:draw.randint(0, len(part))]
    return words


def test_equals_a_search_of_every_stretch():
    draw = random.Random(2)
    for _ in range(1500):
        words = made_up(draw)
        assert periodic_runs.find_runs(np.array([ord(w) for w in words], np.uint64)) == direct_runs(words), words


def test_periods_whose_short_stretches_all_repeat():
    # Each stretch of five words occurs twice within the period of 64.
    bits, seen = [0] * 6, {(0,) * 6}
    while len(bits) < 64 + 5:
        window = tuple(bits[-5:])
        bits.append(1 if (*window, 1) not in seen else 0)
        seen.add(tuple(bits[-6:]))
    words = bits[:64] * 5
    assert periodic_runs.find_runs(np.array(words, np.uint64)) == direct_runs(words)
    assert (0, 320, 64) in {(0, length, q) for _, length, q in direct_runs(words)}


def test_documents_with_odd_and_repeated_rows(spark, documents, odd_texts):
    draw = random.Random(4)
    texts = odd_texts | {100 + i: "  ".join(made_up(draw)) for i in range(60)} | {200: "x\ty\n" * 4 + "é", 201: "x y " * 3}
    rows = [*texts.items(), (200, texts[200]), (None, "w " * 7)]
    found = periodic_runs.periodic_runs(documents(rows))
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    expected = []
    for i, text in rows:
        words = (text or "").replace("\x0b", " ").split()
        runs = direct_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        expected.append((i or 0, len(words), runs, collapse(words, runs)))
    assert got == sorted(expected)
    assert periodic_runs.periodic_runs(documents({})).count() == 0


def test_summary_names_the_longest_run(spark, documents):
    rows = {r.doc_id: r for r in periodic_runs.run_summary(periodic_runs.periodic_runs(documents({
        1: "a " * 6 + "b " + "c " * 6, 2: "a b " * 4 + "a", 3: None}))).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 6, 1, 6000)
    assert (rows[2].n_runs, rows[2].start, rows[2].length, rows[2].period, rows[2].exponent_milli) == (1, 0, 9, 2, 4500)
    assert (rows[3].n_runs, rows[3].start, rows[3].length, rows[3].period, rows[3].exponent_milli) == (0, None, None, None, None)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert rows[2].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
