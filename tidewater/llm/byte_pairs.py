"""Byte-level BPE: texts to token ids and back, without regular expressions.

Texts are cut into pieces by a small automaton over classes of characters. Its
steps are functions from state to state, and joining functions is associative,
so a whole block of texts is scanned in columns instead of one character after
the other. Each distinct piece is then merged once, pair by pair.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text_blocks import TextBlock, map_texts, ranges
from tidewater.llm.worker_store import kept_in_worker
from tidewater.sources.tables import read_table

#: Pieces whose ids a worker remembers, and their longest length in bytes.
REMEMBERED, REMEMBERED_BYTES = 300_000, 64
#: Texts and tokens that are decoded at once.
DECODED_ROWS, DECODED = 1_000, 1 << 18
#: Longer pieces are merged with a heap, whose time hardly grows faster than their length.
LONG_PIECE = 200

# Classes of characters.
OTHER, LETTER, NUMBER, BLANK = range(4)
# What a character may do, given what follows it in its text: the marks 's 't 'm 'd and 're 've 'll take one or two
# letters with them; of blanks before a word, the last stands alone, and if it is a space, it begins the word.
WORD, DIGITS, SIGNS, MARK_ONE, MARK_TWO, BLANKS, LAST_BLANK, LAST_SPACE = range(8)
# The piece that is open after a character.
CLOSED, IN_WORD, IN_DIGITS, IN_SIGNS, AFTER_SPACE, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)


def _step(action: int, state: int) -> tuple[int, bool]:
    """The next state, and whether the character begins a piece."""
    if action == WORD and state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if action in (MARK_ONE, MARK_TWO):
        if state in (IN_SIGNS, AFTER_SPACE):
            return IN_SIGNS, False
        return (ONE_MORE if action == MARK_ONE else TWO_MORE), True
    if action in (LAST_BLANK, LAST_SPACE):
        return (CLOSED if action == LAST_BLANK else AFTER_SPACE), True
    run = {WORD: IN_WORD, DIGITS: IN_DIGITS, SIGNS: IN_SIGNS, BLANKS: IN_BLANKS}[action]
    return run, not (state == run or (state == AFTER_SPACE and action != BLANKS))


class PieceScanner:
    """Finds where pieces begin. Actions 8 to 15 are actions 0 to 7 at the start of a text."""

    def __init__(self):
        from tiktoken import Encoding

        # A pattern of one class keeps only the characters of that class; so the classes are those of the tokenizer's library.
        characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.classes = np.zeros(0x110000, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
            chosen = Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={}).encode_ordinary(characters)
            self.classes[np.frombuffer(bytes(chosen).decode().encode("utf-32-le"), np.uint32)] = kind

        steps = [[_step(action % 8, state if action < 8 else CLOSED) for state in range(8)] for action in range(16)]
        self.begins = np.array([[begins or action >= 8 for _, begins in row] for action, row in enumerate(steps)])
        # All functions that steps can add up to, numbered; one of them changes nothing and fills up the last stretch.
        functions = dict.fromkeys(tuple(state for state, _ in row) for row in steps)
        single = [tuple(state for state, _ in row) for row in steps]
        functions[tuple(range(8))] = None
        waiting = list(functions)
        while waiting:
            f = waiting.pop()
            for g in single:
                joined = tuple(g[state] for state in f)
                if joined not in functions:
                    functions[joined] = None
                    waiting.append(joined)
        number = {f: i for i, f in enumerate(functions)}
        self.results = np.array(list(functions), np.uint8)
        self.of_action = np.array([number[f] for f in single], np.uint16)
        self.nothing = number[tuple(range(8))]
        self.joined = np.array([[number[tuple(g[state] for state in f)] for g in functions] for f in functions], np.uint16)

    def actions(self, characters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """What each character does; ``firsts`` are the positions where texts begin."""
        kinds = self.classes[characters]
        actions = np.array([SIGNS, WORD, DIGITS, BLANKS], np.uint8)[kinds]
        begins = np.zeros(len(characters) + 3, bool)
        begins[firsts] = True
        begins[len(characters):] = True
        blanks = np.flatnonzero(kinds == BLANK)
        inner = blanks[~begins[blanks + 1]]
        last = inner[kinds[inner + 1] != BLANK]
        actions[last] = np.where(characters[last] == 32, LAST_SPACE, LAST_BLANK)
        marks = np.flatnonzero(characters == 39)
        marks = marks[~begins[marks + 1]]
        following = characters[marks + 1]
        actions[marks[np.isin(following, [ord(c) for c in "stmd"])]] = MARK_ONE
        two = ~begins[marks + 2]
        marks, following = marks[two], following[two]
        after = characters[marks + 2]
        pairs = [(following == ord(a)) & (after == ord(b)) for a, b in ("re", "ve", "ll")]
        actions[marks[pairs[0] | pairs[1] | pairs[2]]] = MARK_TWO
        actions[firsts] += 8
        return actions

    def starts(self, characters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Positions at which pieces begin."""
        actions = self.actions(characters, firsts)
        n = len(actions)
        width = int(n ** 0.5) + 1
        height = -(-n // width)
        steps = np.full(height * width, self.nothing, np.uint16)
        steps[:n] = self.of_action[actions]
        # Row k holds step k of every stretch of ``width`` characters; each row is joined to the one before it.
        steps = np.ascontiguousarray(steps.reshape(height, width).T)
        for k in range(1, width):
            steps[k] = self.joined[steps[k - 1], steps[k]]
        entered = np.zeros(height, np.uint8)
        for i, whole in enumerate(steps[-1, :-1].tolist()):
            entered[i + 1] = self.results[whole, entered[i]]
        states = np.empty((height, width), np.uint8)
        states[:, 0] = entered
        states[:, 1:] = self.results[steps[:-1], entered].T
        return np.flatnonzero(self.begins[actions, states.ravel()[:n]])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece: of all neighbours that form a token, those of the lowest rank are merged first, from the left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    none, rank_of = len(ranks), ranks.get
    last = len(piece) - 1
    bounds = [*range(last + 2)]
    pairs = [rank_of(piece[i:i + 2], none) for i in range(last)]
    while last and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        del pairs[i], bounds[i + 1]
        last -= 1
        if i < last:
            pairs[i] = rank_of(piece[bounds[i]:bounds[i + 2]], none)
        if i:
            pairs[i - 1] = rank_of(piece[bounds[i - 1]:bounds[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(bounds, bounds[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges; a heap finds the next pair, and pairs that other merges have changed are skipped."""
    n = len(piece)
    after, before = [*range(1, n + 1), n + 1], list(range(-1, n))
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if middle is None or after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, None, start
        for a, b in ((before[start], end), (start, after[end])):
            if a >= 0 and b <= n and (rank := ranks.get(piece[a:b])) is not None:
                heappush(heap, (rank, a, b))
    found, at = [], 0
    while at < n:
        found.append(ranks[piece[at:after[at]]])
        at = after[at]
    return found


class BytePairs(dict):
    """A vocabulary of ranked byte strings, read when first needed; as a dict, it remembers the ids of pieces."""

    def __init__(self, rank_file: str):
        super().__init__()
        self.rank_file = rank_file
        self.ranks: dict[bytes, int] = {}
        self.scanner: PieceScanner | None = None

    def load(self) -> None:
        if self.ranks:
            return
        with open(self.rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.first = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        ids = array("i", merge_pairs(piece, self.ranks)).tobytes()
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                oldest = dict(islice(self.items(), REMEMBERED // 2))  # frequent pieces come early
                self.clear()
                self.update(oldest)
            self[piece] = ids
        return ids

    def encode(self, block: TextBlock) -> tuple[pa.Array, pa.Array]:
        """For each text its token ids, and the byte at which each token begins."""
        self.load()
        self.scanner = self.scanner or PieceScanner()
        data, bounds = block.data.tobytes(), block.bounds
        try:
            characters = data.decode()
        except UnicodeDecodeError:
            texts = [data[a:b].decode("utf-8", "replace").encode() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            data, bounds = b"".join(texts), np.cumsum([0, *map(len, texts)])
            characters = data.decode()
        ids = np.zeros(0, np.int32)
        if data:
            at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # the first byte of each character
            firsts = np.searchsorted(at, np.unique(bounds[:-1][np.diff(bounds) > 0]))
            starts = at[self.scanner.starts(np.frombuffer(characters.encode("utf-32-le"), np.uint32), firsts)].tolist()
            ids = np.frombuffer(b"".join([self[data[a:b]] for a, b in zip(starts, [*starts[1:], len(data)])]), np.int32)
        lengths = self.lengths[ids]
        begins = np.cumsum(lengths) - lengths
        cuts = np.searchsorted(begins, bounds)
        begins -= np.repeat(bounds[:-1], np.diff(cuts))
        cuts = pa.array(cuts, pa.int32())
        return pa.ListArray.from_arrays(cuts, pa.array(ids)), pa.ListArray.from_arrays(cuts, pa.array(begins.astype(np.int32)))

    def decode(self, ids: pa.ListArray, begins: pa.ListArray) -> pa.Array:
        """The bytes of each text: every token is written where it began."""
        self.load()
        cuts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        ids, begins = (x.flatten().to_numpy() for x in (ids, begins))
        # A text ends where its last token does.
        last = cuts[1:] - 1
        sizes = np.where(np.diff(cuts) > 0, begins[last] + self.lengths[ids[last]], 0) if len(ids) else np.zeros(len(last), np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = np.empty(int(ends[-1]), np.uint8)
        for at in range(0, len(ids), DECODED):
            some = ids[at:at + DECODED]
            text = np.searchsorted(cuts, np.arange(at, at + len(some)), "right") - 1
            out[ranges(begins[at:at + DECODED] + ends[text], self.lengths[some])] = self.bytes[ranges(self.first[some], self.lengths[some])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())


def byte_pairs(rank_file: str) -> BytePairs:
    """This worker's vocabulary, with the pieces that it remembers."""
    return kept_in_worker(("byte pairs", rank_file), lambda: BytePairs(rank_file))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, begins`` for every row of ``docs``: token ids, and the byte at which each token begins.

    The ids are those that the ``tiktoken`` library gives with the ranks in
    ``rank_file`` and the usual split into words, numbers, signs and blanks;
    special tokens count as text. ``begins`` leads from a token to its place in
    the text and back. A null text counts as empty and has no tokens; bytes that
    are no valid UTF-8 become U+FFFD. Repeated rows stay repeated.
    """
    found = map_texts(docs, ["doc_id"], lambda block: byte_pairs(rank_file).encode(block), "ids array<int>, begins array<int>")
    return found.select(F.col("row.doc_id").alias("doc_id"), "ids", "begins")


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its tokens stand for, in place of ``begins``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                keys, ids, begins = batch.slice(at, DECODED_ROWS).columns
                yield pa.RecordBatch.from_arrays([keys, ids, byte_pairs(rank_file).decode(ids, begins)], names=["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids", "begins").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def corpus_byte_pairs(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and give digests of both.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), rank_file), rank_file)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
