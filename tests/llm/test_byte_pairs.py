"""Token ids against the tiktoken library, and decoded texts against the originals."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from tidewater.llm import byte_pairs
from tidewater.llm.text_blocks import text_blocks

#: The split of the vocabulary, as its library takes it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs(rank_file):
    found = byte_pairs.BytePairs(rank_file)
    found.load()
    return found


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def test_random_texts_get_the_ids_of_the_library(pairs, library):
    draw = random.Random(5)
    parts = [*"'''sstmdrevlaZ  \n\t\r  59²_-!., \x1cé中\U0001F600Ᲊ̀", "'re", "'ll", "'s", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(20_000)] + ["ab" * 3000, "a" * 5000, " " * 999, "é" * 700, None]
    for block in text_blocks(pa.array(texts), 10_000):
        ids, begins = pairs.encode(block)
        found = zip(texts[block.first_row:], ids.to_pylist(), begins.to_pylist(), pairs.decode(ids, begins).to_pylist())
        for text, own, starts, decoded in found:
            text = text or ""
            assert own == library.encode_ordinary(text), text[:100]
            assert decoded == text.encode()
            assert starts == [len(library.decode_bytes(own[:i])) for i in range(len(own))] or len(own) > 50


def test_long_and_short_merges_agree(pairs, monkeypatch):
    draw = random.Random(6)
    pieces = ["".join(draw.choices("etaoin shrdlu", k=40)).encode() for _ in range(300)]
    short = [byte_pairs.merge_pairs(p, pairs.ranks) for p in pieces]
    monkeypatch.setattr(byte_pairs, "LONG_PIECE", 1)
    assert [byte_pairs.merge_pairs(p, pairs.ranks) for p in pieces] == short


def test_remembered_pieces_can_run_out(rank_file, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    text = "one two three four five one two three zzyzx qwrtp " * 3
    block, = text_blocks(pa.array([text]))
    assert byte_pairs.BytePairs(rank_file).encode(block)[0].to_pylist() == [library.encode_ordinary(text)]


def test_tables_with_odd_and_repeated_rows(spark, documents, odd_texts, rank_file, library):
    rows = [*odd_texts.items(), (4, "a"), (None, "b c")]
    found = byte_pairs.decode_texts(byte_pairs.encode_texts(documents(rows), rank_file), rank_file).collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=key) == sorted(
        ((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows), key=key)
    assert byte_pairs.encode_texts(documents({}), rank_file).count() == 0


def test_invalid_bytes_become_replacement_characters(spark, rank_file, library):
    docs = spark.sql("select 1L doc_id, cast(x'61ff62' as string) text union all select 2L, 'c'")
    found = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, rank_file), rank_file).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {1: "a�b", 2: "c"}
