"""Repeated strings against a direct search of every string of every text."""

import hashlib
import random
from collections import Counter

import pytest

from tidewater.llm import repeated_spans


def direct(texts, length):
    """Per text: bytes, removed bytes, removed runs, digest of the rest."""
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[k] = (len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())
    return out


@pytest.mark.parametrize("length", [40, 401])
def test_removed_bytes_match_a_direct_search(documents, odd_texts, length):
    rng = random.Random(length)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (length // 8, length // 4, length, 3 * length)]
    texts = {k: t if k != 6 else "word " * 600 for k, t in odd_texts.items()}
    texts |= {7: "é" * 900, 12: "0" * 1000}
    for i in range(20, 60):
        text = " ".join(rng.choice([prose(rng.randint(1, 60)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 9):-rng.randint(1, 9)]])
                        for _ in range(rng.randint(1, 4)))
        at = rng.randrange(len(text))
        texts[i] = text[:at] + rng.choice(["", "x", "yy"]) + text[at + 1:]
    texts |= {60: texts[20], 61: texts[21] * 2}
    docs = documents([(k, t) for k, t in texts.items()])
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.rest).hexdigest())
           for r in repeated_spans.cut_repeats(docs, ["doc_id"], length).collect()}
    assert got == direct(texts, length)


def test_repeated_rows_and_an_empty_table(documents):
    rows = repeated_spans.cut_repeats(documents([(1, "ab" * 30), (1, "ab" * 30), (None, "c" * 39), (2, "x y" * 20)]), ["doc_id", "rows"], 50).collect()
    assert sorted((str(r.row.doc_id), r.n_removed) for r in rows) == [("1", 60), ("1", 60), ("2", 60), ("None", 0)]
    assert repeated_spans.cut_repeats(documents({}), ["doc_id"]).count() == 0
