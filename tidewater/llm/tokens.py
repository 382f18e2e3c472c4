"""Token ids of a corpus in ORC files that readers can split and prune."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import text_blocks
from tidewater.llm.worker_store import kept_in_worker
from tidewater.sources.tables import new_work_dir, read_table

END_ID = 2

#: Rows between two entries of an ORC row index.
INDEX_ROWS = 1000
#: Words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 800_000

_LETTERS, _DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ƺ", "0-9²³¹¼-¾"
#: Texts of these characters are split here as byte-level tokenizers split them; all others go to the tokenizer whole.
_covered = re.compile("[\t\n\r -~¡-ƺ]*")
_parts = re.compile(rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+")


#: Settings of tokenizers that split texts in this way.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, found by the tokenizer's model when first asked for."""

    def __init__(self, model, limit: int):
        super().__init__()
        self.model, self.limit = model, limit
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
        self.written = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(visible)))}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.written))
        ids = self[word] = array("I", [t.id for t in tokens]).tobytes()
        return ids


class WordEncoder:
    """Encodes texts as the tokenizer does, but looks up each distinct word only once.

    Byte-level vocabularies encode the words of a text one by one, so the ids
    of the words, put together, are those of the text. Tokenizers with other
    settings encode whole texts.
    """

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        self.word_by_word = not settings["normalizer"] and not settings["model"].get("ignore_merges") and settings["pre_tokenizer"] == BYTE_LEVEL
        self.words = WordIds(self.tokenizer.model, remembered)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")

    def encode(self, text: str) -> bytes:
        if self.word_by_word and _covered.fullmatch(text) and not self.special.search(text):
            return b"".join(map(self.words.__getitem__, _parts.findall(text)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, part, part_start, n_tokens, ids`` in ascending ``doc_id`` order.

    ``ids`` are the token ids of the whole text and ``end_id``; ``part`` numbers
    the sorted partitions, and ``part_start`` counts the ids before the document
    in its part. A null text counts as empty; rows without ``doc_id`` come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, start = kept_in_worker(("word ids", tokenizer_file), lambda: WordEncoder(tokenizer_file)), 0
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                data, bounds = block.data.tobytes(), block.bounds.tolist()
                coded = [encoder.encode(data[a:b].decode()) + end for a, b in zip(bounds, bounds[1:])]
                counts = np.array([len(x) // 4 for x in coded])
                ends = np.cumsum(counts)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                               pa.array(np.frombuffer(b"".join(coded), "<u4").astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), pa.array(np.full(block.rows, part, np.int32)),
                     pa.array(start + ends - counts), pa.array(counts.astype(np.int32)), ids], names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(run, "doc_id long, part int, part_start long, n_tokens int, ids array<int>"))


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Write encoded documents as ORC: run-length coded ids in stripes, with row indexes and a Bloom filter on ids of documents.

    Readers take stripes in parallel, and a filter on ``doc_id`` skips stripes and row groups by these indexes.
    """
    (encoded.write.option("orc.create.index", "true").option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of token files; ``start`` counts the ids of all documents before."""
    rows = spark.read.orc(path)
    # One row for each part of the files.
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long"), "ids"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers, in place of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            flat, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), np.cumsum(ids.value_lengths().to_numpy()) * 4
            sums = [zlib.crc32(flat[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def corpus_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents into token files and describe each document as read back from them.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    write_token_files(encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file), path)
    return token_digests(read_token_files(spark, path))
