"""SimHash near-duplicates against a direct comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from tidewater.llm import simhash


def direct_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def direct_components(marks):
    group = {i: i for i in marks}
    for _ in marks:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
        if not changed:
            return group
    return group


def test_fingerprints_and_components_match_a_direct_comparison(documents, odd_texts):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = dict(odd_texts)
    for i in range(20, 60, 4):
        base = [rng.choice(words) for _ in range(rng.choice((3, 40, 300)))]
        for k in range(4):
            copy = list(base)
            for _ in range(k):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[i + k] = " ".join(copy)
    marks = {i: direct_fingerprint(t) for i, t in texts.items()}
    group = direct_components(marks)
    got = simhash.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{m:016x}", group[i]) for i, m in marks.items()}
    assert len({r.component_id for r in got}) < len(got)


def test_repeated_rows_null_ids_and_an_empty_table(documents):
    got = simhash.near_duplicates(documents([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "q r s t")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert simhash.near_duplicates(documents({})).count() == 0


def test_only_near_duplicates_are_dropped(documents):
    texts = ["a b c d e f", "q r s t u v", "k l m n o p", "w x y z w y"]
    docs = documents([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[2]), (8, texts[2]), (1, texts[0]), (None, texts[3]), (None, None), (9, "")])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == [(0, texts[3]), (1, texts[0]), (1, texts[1]), (7, texts[2]), (9, "")]
    assert simhash.without_near_duplicates(documents({})).count() == 0


@pytest.mark.parametrize("group_rows", [50_000, 20])
def test_links_connect_all_close_fingerprints_also_in_split_groups(spark, group_rows):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    marks = {int(centre)}
    while len(marks) < 150:  # a crowd of fingerprints a few bits apart, and strangers
        near = int(rng.choice(list(marks)))
        for bit in rng.integers(0, 64, rng.integers(1, 7)):
            near ^= 1 << int(bit)
        marks |= {near, int(rng.integers(0, 1 << 63, dtype=np.uint64))}
    marks = dict(enumerate(sorted(marks)))
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, i) for i, v in marks.items()], "bits long, node long")
    links = [(r.a, r.b) for r in simhash.near_links(table, group_rows=group_rows).collect()]
    assert all((marks[a] ^ marks[b]).bit_count() for a, b in links)
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == direct_components(marks)
