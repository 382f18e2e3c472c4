"""Token files against the tokenizer itself, document by document."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TRICKY = ["a  b", " x", "x ", "a\n b", "a \n b", "  b  c", "<|endoftext|> a <|endoftext|>b", "it's 's don't'x", "", "a\x1c b \x1cc",
          "　 x", "a\tb  \t c", "\U0001F600 é", "café À la 2² ½ x", "中文 А", "\r\n\r\n x", "­­ a"]


def test_words_are_encoded_as_whole_texts_are(tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    encoder = tokens.WordEncoder(tokenizer_file, remembered=3)
    for text in TRICKY:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_tokenizers_with_other_settings_encode_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encoder = Tokenizer.from_file(file), tokens.WordEncoder(file)
    for text in ["Some WORDS, 123  here", "it's"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_files_read_back_as_written(spark, documents, odd_texts, tokenizer_file, scratch):
    texts = odd_texts | {100 + i: t for i, t in enumerate(TRICKY)}
    tokens.write_token_files(tokens.encode_documents(documents(texts), tokenizer_file), f"{scratch}/ids")
    got = {r.doc_id: r for r in tokens.token_digests(tokens.read_token_files(spark, f"{scratch}/ids")).collect()}
    whole, start = Tokenizer.from_file(tokenizer_file), 0
    for i in sorted(texts):
        ids = whole.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), i
        start += len(ids)
    assert len(got) == len(texts)


def test_repeated_rows_and_an_empty_table(spark, documents, tokenizer_file, scratch):
    tokens.write_token_files(tokens.encode_documents(documents([(5, "a"), (5, "a"), (None, "b")]), tokenizer_file), f"{scratch}/ids")
    assert sorted(r.start for r in tokens.read_token_files(spark, f"{scratch}/ids").collect()) == [0, 2, 4]
    tokens.write_token_files(tokens.encode_documents(documents({}), tokenizer_file), f"{scratch}/none")
    assert tokens.token_digests(tokens.read_token_files(spark, f"{scratch}/none")).count() == 0
