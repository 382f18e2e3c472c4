"""Repeated passages against a comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from tidewater.llm import paragraphs
from tidewater.llm.text_blocks import TextBlock


def passages(text):
    """Start, end and lower-case words of each passage."""
    words, out, now = [(m.start(), m.end()) for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")], [], []
    for i, (a, b) in enumerate(words):
        now.append((a, b))
        if i + 1 == len(words) or text[b - 1] in ".!?" or "\n" in text[b:words[i + 1][0]]:
            if len(now) >= 10:
                out.append((now[0][0], now[-1][1], [text[x:y].lower() for x, y in now]))
            now = []
    return out


def direct(texts):
    """Per document, the passages to remove and who keeps them."""
    places = [(d, a, b, {tuple(w[i:i + 5]) for i in range(len(w) - 4)}) for d, t in sorted(texts.items()) for a, b, w in passages(t)]
    group = list(range(len(places)))
    for i, (*_, x) in enumerate(places):
        for j in range(i):
            if len(x & places[j][3]) >= 0.8 * len(x | places[j][3]) - 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    out = {d: [] for d in texts}
    for i, (d, a, b, _) in enumerate(places):
        if group[i] != i:
            out[d].append((a, b, places[group[i]][0]))
    return out


def pieces(text):
    """Start, end and lower-case words of each piece cut by content."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    found, at = paragraphs.Passages(TextBlock(data, np.array([0, len(data)]), 0), by_content=True), (text or "").encode()
    places = [(len(at[:a].decode()), len(at[:b].decode())) for a, b in zip(found.starts.tolist(), found.ends.tolist())]
    return [(a, b, tuple(re.findall(r"[^\x20\x09-\x0D]+", text[a:b].lower()))) for a, b in places]


def with_pieces(texts, removed):
    """``removed`` and what is left of the pieces that stand whole somewhere before, one character at a time."""
    gone = {d: {i for a, b, _ in spans for i in range(a, b)} for d, spans in removed.items()}
    cut = [(d, a, b, w) for d, t in sorted(texts.items()) for a, b, w in pieces(t)]
    kept, out = {}, {d: set(places) for d, places in gone.items()}
    for d, a, b, w in cut:
        if not gone[d] & set(range(a, b)):
            kept.setdefault(w, (d, a))
    for d, a, b, w in cut:
        if kept.get(w, (d, a)) != (d, a):
            out[d] |= set(range(a, b))
    return out


@pytest.mark.parametrize("group_rows", [2000, 5])
def test_removed_passages_match_a_comparison_of_all_pairs(documents, odd_texts, group_rows, monkeypatch):
    monkeypatch.setattr(paragraphs.similar_links, "__defaults__", (0.8, group_rows))
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))
    shared = [prose(n) for n in (12, 40, 60, 80)]
    texts = dict(odd_texts)
    for i in range(20, 80):
        parts = [prose(rng.randint(1, 30)) + "." for _ in range(rng.randint(0, 4))]
        for _ in range(rng.randint(0, 2)):
            words = rng.choice(shared).split()
            for _ in range(rng.choice((0, 0, 1))):  # one changed word leaves most shingles of a long passage
                words[rng.randrange(len(words))] = "changed"
            parts.insert(rng.randint(0, len(parts)), " ".join(words).capitalize() + rng.choice((".", "\n", "!")))
        texts[i] = " ".join(parts)
    got = {r.doc_id: r for r in paragraphs.find_repeated_passages(documents(texts), min_removed=0).collect()}
    expected = direct(texts)
    assert {d: len(passages(t)) for d, t in texts.items()} == {d: r.n_passages for d, r in got.items()}
    for d, r in got.items():
        assert set(expected[d]) <= {tuple(x) for x in r.removed}
        assert all(x.end <= y.start for x, y in zip(r.removed, r.removed[1:]))
    assert {d: {i for x in r.removed for i in range(x.start, x.end)} for d, r in got.items()} == with_pieces(texts, expected)
    assert any(expected.values()) and all(r.n_removed == len(r.removed) for r in got.values())


def test_repeats_of_short_sentences_and_inside_long_lines_are_found(documents):
    rng = random.Random(5)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]
    short = " ".join(w + "." * (i % 6 == 5) for i, w in enumerate(prose(60)))
    inside = " ".join(prose(60))
    texts = {i: " ".join([*prose(90 + i), short if i % 2 else inside, *prose(120)]) for i in range(1, 9)}
    for r in paragraphs.find_repeated_passages(documents(texts), min_removed=0).collect():
        at = texts[r.doc_id].index(short if r.doc_id % 2 else inside)
        size = len(short if r.doc_id % 2 else inside)
        assert all(at <= x.start and x.end <= at + size and x.kept_in == 2 - r.doc_id % 2 for x in r.removed)
        removed = sum(x.end - x.start for x in r.removed)
        assert removed == 0 if r.doc_id < 3 else removed > size / 3


def test_common_sentences_stay_and_long_repeats_go(documents):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))
    licence, passage = prose(14) + ".", " ".join(prose(20) + "." for _ in range(3))
    texts = {i: f"{prose(40)}. {licence} {prose(40)}. {passage if i % 2 else prose(60)} {prose(40)}." for i in range(1, 9)}
    for r in paragraphs.find_repeated_passages(documents(texts)).collect():
        removed = " ".join("".join(texts[r.doc_id][x.start:x.end] + " " for x in r.removed).split())
        assert removed == (passage if r.doc_id in (3, 5, 7) else ""), r.doc_id


def test_pieces_hold_every_word_and_have_bounded_lengths(odd_texts):
    rng = random.Random(3)
    for text in [*odd_texts.values(), *(" ".join(rng.choices("abcdefgh", k=n)) for n in range(40)), " ".join(rng.choices("abcdefgh", k=5000))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        found = [w for *_, w in pieces(text)]
        assert [x for w in found for x in w] == (words if len(words) >= 8 else [])
        assert all(8 <= len(w) <= 15 for w in found)


def test_bands_reach_the_recall():
    assert 1 - (1 - 0.8 ** 2) ** paragraphs.bands_for(0.8, 2, 0.99) >= 0.99


def test_repeated_rows_null_ids_and_an_empty_table(documents):
    text = "one two three four five six seven eight nine ten eleven"
    rows = paragraphs.find_repeated_passages(documents([(1, text), (1, text), (2, text + "\n" + text), (None, text)]), min_removed=0).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("1", 0), ("1", 0), ("2", 2), ("None", 0)]
    assert paragraphs.find_repeated_passages(documents({})).count() == 0
