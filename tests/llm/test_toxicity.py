"""Toxicity: accuracy on held-out documents made up for the test, and the sentences found."""

import random

from tidewater.llm import toxicity


def corpus(n, seed):
    """Random words; a third of the documents hold two or three made-up insults, one of them in changing forms."""
    rng, texts, labels = random.Random(seed), {}, {}
    for i in range(n):
        sentences = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(8)) for _ in range(rng.randint(2, 12))]
        labels[i] = int(i % 3 == 0)
        for _ in range(rng.randint(2, 3) * labels[i]):
            at = rng.randrange(len(sentences))
            sentences[at] += " " + rng.choice(["Zounder", "klotz", "grimpel" + "".join(rng.choices("abc", k=3))])
        texts[i] = ". ".join(sentences) + "."
    return texts, labels


def test_held_out_accuracy_and_sentences(documents, spark):
    texts, labels = corpus(900, 1)
    model = toxicity.train(documents(texts), spark.createDataFrame([(i, t) for i, t in labels.items() if i < 600], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score(documents(texts), model).collect()}
    assert sum(got[i].predicted == labels[i] for i in range(600, 900)) >= 294
    for i in range(600, 900):
        for s in got[i].sentences if labels[i] else []:
            assert any(w in texts[i][s.start:s.end] for w in ("Zounder", "klotz", "grimpel"))
    assert all(got[i].sentences for i in range(600, 900) if labels[i] and got[i].predicted)


def test_odd_texts_and_labels(documents, odd_texts, spark):
    labels = spark.createDataFrame([(4, 1), (5, None), (None, 1), (10, 0), (10, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents(odd_texts), labels)
    rows = toxicity.score(documents(odd_texts), model).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score(documents({}), toxicity.train(documents({}), labels.limit(0))).count() == 0
