"""Quality measures against a direct count, and the guarantee on planted labels."""

import re
from collections import Counter

from tidewater.llm import quality


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_measures_match_a_direct_count(documents, odd_texts, spark):
    phrase = "one two three four five six seven"
    texts = odd_texts | {20: f"{phrase} x {phrase}", 21: "a b\na b\n a b\n\n\na b", 22: "a a a a a a", 23: "a[b] #*$ %&| <é>　x",
                         24: " ".join(f"w{i}" for i in range(60)), 25: phrase, 26: phrase}
    labels = spark.createDataFrame([(24, 1, 0), (24, None, None), (None, 0, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judge_quality(documents(texts), labels).collect()}
    for i, text in texts.items():
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == direct(text), i
        assert r.kept == (not r.base_failed)  # too few labels for any cutoff


def test_cutoffs_reject_marked_documents_and_spare_good_ones(documents, spark):
    good = {i: " ".join(f"w{i}x{k}" for k in range(12)) for i in range(3000)}
    bad = {i: " ".join(f"w{i}x{k}***" for k in range(12)) for i in range(3000, 3300)}
    labels = spark.createDataFrame([(i, int(i < 3000), 0) for i in range(3300)], "doc_id long, quality int, toxic int")
    docs = documents(good | bad)
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids & set(good)) > 0.95 * len(good)
    assert not {i for i in ids & set(bad) if i % 3}  # the smaller stratum may lack the rows to prove a cutoff
    assert quality.keep_good_documents(documents({}), labels).count() == 0


def test_a_small_stratum_gets_cutoffs_within_the_joint_limit(documents, spark):
    good = {3 * i + 1: " ".join(f"w{i}x{k}" for k in range(12)) for i in range(200)}
    bad = {3 * i + 1: " ".join(f"w{i}x{k}***" for k in range(12)) for i in range(200, 230)}
    few = {3 * i: text for i, text in enumerate([*list(good.values())[:60], *list(bad.values())[:9]])}
    labels = spark.createDataFrame([(i, int("*" not in t), 0) for i, t in (good | bad | few).items()], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good_documents(documents(good | bad | few), labels).collect()}
    assert kept == set(good) | set(few)  # 60 good documents can't prove a cutoff


def test_copies_of_a_text_are_one_trial(documents, spark):
    good = {3 * i + 1: " ".join(f"w{i % 60}x{k}" for k in range(12)) for i in range(600)}
    bad = {3 * i + 1: " ".join(f"w{i}x{k}***" for k in range(12)) for i in range(600, 700)}
    labels = spark.createDataFrame([(i, int("*" not in t), 0) for i, t in (good | bad).items()], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good_documents(documents(good | bad), labels).collect()}
    assert kept == set(good) | set(bad)  # ten copies each of 60 good documents prove no more than the 60


def test_binomial_tail():
    assert abs(quality.at_most(1, 3, 0.5) - 0.5) < 1e-12
    assert abs(quality.at_most(0, 100, 0.01) - 0.99 ** 100) < 1e-12
