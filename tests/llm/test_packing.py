"""Packing: no conflicts, no overlaps, nothing lost, and the tightest bin at each step."""

import random
from collections import defaultdict

from tidewater.llm import packing


def test_each_item_goes_to_the_tightest_compatible_bin():
    rng = random.Random(5)
    for _ in range(20):
        items = sorted(((rng.randint(1, 50), rng.choice("aaabcdef"), rng.choice([1, 2, *range(3, 40)])) for _ in range(60)), reverse=True)
        bins = {}
        for item, _, bin_no, offset in packing.pack_items(*map(list, zip(*items, strict=True)), 64):
            size, source, cluster = items[item]
            fits = [64 - sum(s for s, _, _ in held) for held in bins.values() if all(source != a and cluster != b for _, a, b in held)]
            assert 64 - offset == min((room for room in fits if room >= size), default=64)
            bins.setdefault(bin_no, []).append(items[item])
            assert sum(s for s, _, _ in bins[bin_no]) == offset + size


def test_packing_keeps_its_promises(documents, odd_texts):
    rng = random.Random(2)
    texts = odd_texts | {i: " ".join("w" * rng.randint(1, 4) for _ in range(rng.choice((3, 50, 900)))) for i in range(20, 400)}
    texts |= {i: "the same few words" for i in range(400, 450)}
    docs = documents(texts)
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = packing.pack_documents(docs, capacity=1000).collect()
    sizes, bins = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.doc_id] += r.size
        bins[r.bin_id].append(r)
    assert sizes == {i: len((t or "").replace("\x0b", " ").split()) + 1 for i, t in texts.items()}
    for held in bins.values():
        held.sort(key=lambda r: r.bin_offset)
        assert held[0].bin_offset == 0 and all(a.bin_offset + a.size == b.bin_offset for a, b in zip(held, held[1:]))
        assert held[-1].bin_offset + held[-1].size <= 1000
        known = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert len(known) == len(set(known))
        assert sum(400 <= r.doc_id < 450 for r in held) <= 1
    assert packing.pack_documents(documents({})).count() == 0


def test_repeated_rows_and_shards(spark):
    items = spark.createDataFrame([(1, "a", 1, 10)] * 30 + [(i, None, None, 3) for i in range(100)], "doc_id long, source string, cluster long, size int")
    rows = packing.pack(items, capacity=20, shard_rows=7).collect()
    assert len(rows) == 130 and len({(r.bin_id, r.bin_offset) for r in rows}) == 130
    assert len({r.bin_id for r in rows if r.size == 10}) == 30
