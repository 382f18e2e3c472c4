"""Leaked items against an exhaustive alignment of made-up texts."""

import random

from tidewater.llm import decontamination


def least_edits(item, text):
    """Edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, n):
    text = list(text)
    for _ in range(n):
        at = rng.randrange(len(text))
        text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "zz"[:1]])
    return "".join(text)


def test_found_items_are_those_within_the_edit_budget(documents, odd_texts, spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = {i: prose(rng.choice((12, 30, 50))) for i in range(12)} | {12: "short", 13: "exactly eight or more"}
    texts = dict(odd_texts)
    for i in range(100, 160):
        leak = items[i % 12]
        texts[i] = f"{prose(rng.randint(0, 40))} {edited(rng, leak, rng.choice((0, 0, 3, 8, 20)))} {prose(rng.randint(0, 40))}"
    texts[160], texts[161] = items[1].upper().replace(" ", " \n "), items[2][: len(items[2]) // 2]
    table = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(None, prose(20), 1), (50, None, 1)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents(texts), table).collect()}
    for d, text in texts.items():
        if d < 100:
            continue
        plain = " ".join(text.lower().split())
        for i, item in items.items():
            if len(item) >= 8:
                edits = least_edits(item, plain)
                budget = min(int(len(item) * 0.1), (len(item) - 8) // 8)
                assert ((d, i) in got) == (edits <= budget), (d, i, edits, budget)
                if (d, i) in got:
                    assert got[d, i].edits == edits
                    assert edits or " ".join(text[got[d, i].start:got[d, i].end].lower().split()) == item
    clean = {r.doc_id for r in decontamination.without_leaks(documents(texts), table).collect()}
    assert clean == set(texts) - {d for d, _ in got}


def test_empty_tables(documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents({1: "some text"})
    assert decontamination.find_leaks(docs, none).count() == 0 and decontamination.without_leaks(docs, none).count() == 1
    one = spark.createDataFrame([(1, "some text that is long")], "item_id long, text string")
    assert decontamination.find_leaks(documents({}), one).count() == 0
