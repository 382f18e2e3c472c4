"""Toxic documents and the sentences that make them so, learned from labels of whole documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import TextBlock, map_texts
from tidewater.sources.tables import read_table, written

#: Labelled documents of each class that the model is fitted on, at most.
TRAINING_DOCS = 6000
#: Words and word beginnings that the model knows.
FEATURES = 4096
#: Lengths in bytes of the word beginnings that count beside the whole word.
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.7


def sentence_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings of a block, and the sentence of each (numbered through the block).

    Words are runs of letters in lower case; sentences end at ``.``, ``!``, ``?`` or a line end, and with their text.
    """
    data = block.data
    capital = ((data >= 65) & (data <= 90)) | (np.concatenate([[0], data[:-1]]) == 0xC3) & (data >= 0x80) & (data <= 0x9E)
    block = TextBlock(np.where(capital, data + 32, data).astype(np.uint8), block.bounds, block.first_row)
    starts, ends, _ = block.runs(((block.data >= 97) & (block.data <= 122)) | (block.data >= 128))
    sentence = sentence_numbers(block)[starts]
    hashes = [block.hashes(starts, ends)]
    sentences = [sentence]
    for n in BEGINNINGS:
        longer = ends - starts > n
        hashes.append(block.hashes(starts[longer], starts[longer] + n) ^ np.uint64(n))
        sentences.append(sentence[longer])
    return np.concatenate(hashes), np.concatenate(sentences)


def sentence_numbers(block: TextBlock) -> np.ndarray:
    """The sentence of each byte; a new one begins after each end mark and with each text."""
    marks = np.zeros(len(block.data) + 1, np.int64)
    marks[1:] += np.isin(block.data, np.frombuffer(b".!?\n", np.uint8))
    np.add.at(marks, block.bounds[1:-1], 1)
    return np.cumsum(marks)


@dataclass
class ToxicityModel:
    """Weights of the known hashes (ascending) and the bias of a sentence that holds any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The sentences of a block that hold known words, and the chance that each is toxic."""
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0)
        hashes, sentences = sentence_features(block)
        table = np.zeros(1 << 16, bool)
        table[self.features & np.uint64(0xFFFF)] = True
        likely = np.flatnonzero(table[hashes & np.uint64(0xFFFF)])
        hashes, sentences = hashes[likely], sentences[likely]
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = self.features[at] == hashes
        pairs = np.unique(sentences[known] * len(self.features) + at[known])
        found, place = np.unique(pairs // len(self.features), return_inverse=True)
        total = np.bincount(place, self.weights[pairs % len(self.features)], len(found))
        return found, 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _training_words(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, toxic, sentence, word`` of the chosen labelled documents, each word once per sentence."""

    def words(block: TextBlock) -> list[pa.Array]:
        hashes, sentences = sentence_features(block)
        pairs = np.unique(np.rec.fromarrays([sentences, hashes.view(np.int64)], names="s,w"))
        first = np.searchsorted(pairs.s, sentence_numbers(block)[block.bounds[:-1]] if len(block.data) else np.zeros(block.rows, np.int64))
        bounds = pa.array(np.concatenate([first, [len(pairs)]]), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(np.ascontiguousarray(pairs.s))), pa.ListArray.from_arrays(bounds, pa.array(np.ascontiguousarray(pairs.w)))]

    # At most TRAINING_DOCS rows of either class.
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return (map_texts(picked, ["doc_id", "toxic"], words, "sentences array<long>, words array<long>")
            .select("row.doc_id", "row.toxic", F.explode(F.arrays_zip("sentences", "words")).alias("x"))
            .select("doc_id", "toxic", F.col("x.sentences").alias("sentence"), F.col("x.words").alias("word")))


def fit_noisy_or(rows: pd.DataFrame, toxic: np.ndarray, n_features: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of the sentence scores whose noisy-or explains the labels of documents best.

    ``rows`` has ``doc``, ``sentence`` and ``feature``, all numbered from 0. A
    document is toxic if any of its sentences is: one minus the product of
    their chances of not being so. Fitted by gradient steps (Adam) on the
    log-likelihood, with a small penalty on large weights.
    """
    weights, bias = np.zeros(n_features), -1.0
    if not len(rows):
        return weights, bias
    feature, sentence = rows.feature.to_numpy(), rows.sentence.to_numpy()
    n_sentences = int(sentence.max()) + 1
    owner = np.zeros(n_sentences, np.int64)
    owner[sentence] = rows.doc.to_numpy()
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    mean, spread = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, rounds + 1):
        z = np.bincount(sentence, weights[feature], n_sentences) + bias
        total = np.bincount(owner, np.logaddexp(0, z), len(toxic))
        # d loss / d total: 1 for clean documents, -exp(-total) / (1 - exp(-total)) for toxic ones.
        slope = share * np.where(toxic == 1, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        by_sentence = slope[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, by_sentence[sentence], n_features) + 1e-5 * weights, by_sentence.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        move = 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS, features: int = FEATURES) -> ToxicityModel:
    """Fit a model on up to ``training_docs`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null and contradicting
    labels are left out. Spark counts in how many toxic and clean documents
    each word occurs; the ``features`` words that speak most clearly for toxic
    documents are kept, and only their occurrences are gathered for the fit.
    """
    labels = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").select("doc_id", "toxic"))
    chosen = None
    for kind in (0, 1):
        some = labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
        chosen = some if chosen is None else chosen.union(some)
    chosen = written(chosen, "labels")
    sizes = dict(chosen.groupBy("toxic").count().collect())
    words = written(_training_words(docs, chosen), "words")
    counts = (words.select("doc_id", "toxic", "word").distinct().groupBy("word")
              .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")))
    rate = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1), (F.col("clean") + 0.5) / (sizes.get(0, 0) + 1)
    known = (counts.where((F.col("toxic") >= 2) & (rate[0] > 2 * rate[1]))
             .orderBy(F.desc(F.col("toxic") * F.log(rate[0] / rate[1])), "word").limit(features).select("word"))
    rows = words.join(F.broadcast(known), "word").select("doc_id", "sentence", "word").toPandas()
    documents = chosen.toPandas()
    place = pd.Series(np.arange(len(documents)), index=documents.doc_id)
    names, feature = np.unique(rows.word.to_numpy(np.int64).view(np.uint64), return_inverse=True)
    table = pd.DataFrame({"doc": place.loc[rows.doc_id].to_numpy(), "sentence": rows.groupby(["doc_id", "sentence"]).ngroup(), "feature": feature})
    weights, bias = fit_noisy_or(table, documents.toxic.to_numpy(), len(names))
    return ToxicityModel(names, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted, sentences`` for every row of ``docs``.

    ``score`` is the noisy-or of the sentence scores; ``sentences`` locates
    those at or above one half: start and end in code points, and score. A text
    without known words, also an empty or null one, scores 0.
    """

    def compute(block: TextBlock) -> list:
        found, chances = model.sentence_scores(block)
        number = sentence_numbers(block)
        first = number[block.bounds[:-1]] if len(block.data) else np.zeros(block.rows, np.int64)
        # Texts begin a sentence each; an empty text shares its number with none that has words.
        owner = np.searchsorted(first, found, "right") - 1
        scores = 1 - np.exp(np.bincount(owner, np.log1p(-np.minimum(chances, 1 - 1e-12)), block.rows))
        found, chances, owner = (x[chances >= 0.5] for x in (found, chances, owner))
        points = block.positions()
        at = np.searchsorted(number, found), np.searchsorted(number, found, "right")
        at = np.maximum(at[0], block.bounds[owner]), np.minimum(at[1], block.bounds[owner + 1])
        base = points[block.bounds[owner]]
        spans = pa.StructArray.from_arrays([pa.array(points[at[0]] - base), pa.array(points[at[1]] - base), pa.array(chances)], ["start", "end", "score"])
        return [np.clip(scores, 0.0, 1.0), pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(block.rows + 1)), pa.int32()), spans)]

    found = map_texts(docs, ["doc_id"], compute, "score double, sentences array<struct<start:bigint,end:bigint,score:double>>")
    return found.select("row.doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "sentences")


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that a third of the ids, the held-out ones, had no part in."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "sentences")
