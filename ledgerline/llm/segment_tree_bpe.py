"""Byte-level BPE encoding and decoding by a segment tree over the ranks of adjacent pairs.

Text is split as the vocabulary's pre-tokenizer does.  Within a piece, every pair of
adjacent symbols is a leaf of a segment tree that holds the pair's merge rank and place, so
the root names the leftmost pair of lowest rank.  Merging it changes three leaves, each in
logarithmic time, until no pair can be merged.  A piece of n bytes thus takes n log n steps,
however long it is.  Token ids are kept packed, four little-endian bytes each.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from ledgerline.llm.batches import append_columns

# How byte-level vocabularies cut text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
BLOCK_CHARS = 1 << 16     # characters split at a time
TOGETHER = 1 << 17        # pieces looked up at a time
KNOWN_PIECES = 1 << 18    # encoded pieces a task remembers
SHORT_BYTES = 128         # pieces below this length are merged many at a time
_CUT = re.compile(r"[^\W_](?=[ \n])")   # no piece runs across such a place
_PLACE_BITS = 40
_NOTHING = (1 << 63) - 1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters for themselves, the other bytes in order from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer: dict):
        model, letters = tokenizer["model"], byte_letters()
        ids = model["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.added = {}
        for token in tokenizer["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"] or token["normalized"]:
                raise ValueError(f"added token {token['content']!r} is not taken as it stands")
            self.added[token["content"]] = token["id"]
            self.bytes_of[token["id"]] = token["content"].encode()


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        return Vocabulary(json.load(file))


def default_vocabulary_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merge_piece(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost adjacent pair of lowest rank until none is left."""
    count = len(symbols)
    if count < 2:
        return symbols
    leaves = 1 << (count - 2).bit_length()
    tree = array("q", [_NOTHING]) * (2 * leaves)
    for i in range(count - 1):
        found = merges.get((symbols[i], symbols[i + 1]))
        if found:
            tree[leaves + i] = found[0] << _PLACE_BITS | i
    for i in range(leaves - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def update(place: int, value: int) -> None:
        at = leaves + place
        tree[at] = value
        at >>= 1
        while at:
            low = min(tree[2 * at], tree[2 * at + 1])
            if tree[at] == low:
                return
            tree[at] = low
            at >>= 1

    def pair(left: int, right: int) -> int:
        found = merges.get((symbols[left], symbols[right])) if right < count else None
        return found[0] << _PLACE_BITS | left if found else _NOTHING

    after, before = array("q", range(1, count + 1)), array("q", range(-1, count - 1))
    while tree[1] != _NOTHING:
        left = tree[1] & ((1 << _PLACE_BITS) - 1)
        right = after[left]
        symbols[left] = merges[symbols[left], symbols[right]][1]
        symbols[right] = -1
        after[left] = behind = after[right]
        if behind < count:
            before[behind] = left
        if right < count - 1:
            update(right, _NOTHING)
        update(left, pair(left, behind))
        if before[left] >= 0:
            update(before[left], pair(before[left], left))
    return [s for s in symbols if s >= 0]


def merge_pieces(symbols: np.ndarray, keys: np.ndarray, made: np.ndarray) -> np.ndarray:
    """:func:`merge_piece` for many short pieces at once, one segment tree each.

    ``symbols`` has one row per piece, padded by -1.  ``keys`` holds left << 32 | right of all
    merges in order and ``made`` their rank << 32 | new id.  Merged symbols leave -1 behind.
    """
    rows, width = symbols.shape
    leaves = 1 << max(width - 2, 0).bit_length()
    bits = 8
    symbols = np.column_stack([symbols, np.full(rows, -1)]).astype(np.int64)   # nothing follows

    def leaf(row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = symbols[row, left] << 32 | symbols[row, right]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, made[at] >> 32 << bits | left, _NOTHING)

    tree = np.full((2 * leaves, rows), _NOTHING)
    everyone = np.arange(rows)
    for i in range(width - 1):
        tree[leaves + i] = leaf(everyone, np.full(rows, i), np.full(rows, i + 1))
    for i in range(leaves - 1, 0, -1):
        tree[i] = np.minimum(tree[2 * i], tree[2 * i + 1])
    by_rank = np.empty(len(made), np.int64)
    by_rank[made >> 32] = made & 0xFFFFFFFF
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
    before = np.tile(np.arange(-1, width), (rows, 1))
    while True:
        row = np.flatnonzero(tree[1] != _NOTHING)
        if not len(row):
            return symbols[:, :-1]
        least = tree[1, row]
        left = least & ((1 << bits) - 1)
        right = after[row, left]
        behind = after[row, right]
        symbols[row, left] = by_rank[least >> bits]
        symbols[row, right] = -1
        after[row, left] = behind
        before[row, behind] = left
        # The last symbol has no leaf; it stands in for the leaf of its pair, which is gone.
        tree[leaves + np.minimum(right, width - 2), row] = _NOTHING
        tree[leaves + np.minimum(left, width - 2), row] = leaf(row, left, behind)
        ahead = before[row, left]
        some = ahead >= 0
        tree[leaves + ahead[some], row[some]] = leaf(row[some], ahead[some], left[some])
        nodes = leaves + np.concatenate([np.minimum(right, width - 2), left, np.maximum(ahead, 0)])
        column = np.tile(row, 3)
        while nodes[0] > 1:
            nodes >>= 1
            tree[nodes, column] = np.minimum(tree[2 * nodes, column], tree[2 * nodes + 1, column])


class _Pieces(dict):
    """Packed ids by piece, and by number for added tokens."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.first, self.merges = np.array(vocabulary.first), vocabulary.merges
        merges = sorted((left << 32 | right, rank << 32 | new)
                        for (left, right), (rank, new) in vocabulary.merges.items())
        self.keys, self.made = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self.added = {i: struct.pack("<I", i) for i in vocabulary.added.values()}
        self.update(self.added)

    def learn(self, pieces: set[str | int]) -> None:
        """Encode the pieces that are not known yet."""
        new = [piece for piece in pieces if piece not in self]
        if len(self) + len(new) > KNOWN_PIECES:
            self.clear()
            self.update(self.added)
            new = [piece for piece in pieces if piece not in self]
        by_leaves: dict[int, list[str]] = {}
        for piece in new:
            size = len(piece.encode())
            by_leaves.setdefault(max(size - 2, 0).bit_length(), []).append(piece)
        for bits, group in by_leaves.items():
            if (1 << bits) >= SHORT_BYTES:
                for piece in group:
                    ids = merge_piece(self.first[list(piece.encode())].tolist(), self.merges)
                    self[piece] = np.array(ids, "<u4").tobytes()
                continue
            data = [piece.encode() for piece in group]
            width = (1 << bits) + 1
            codes = np.frombuffer(b"".join(d.ljust(width, b"\0") for d in data), np.uint8)
            sizes = np.array(list(map(len, data)))
            inside = np.arange(width) < sizes[:, None]
            symbols = merge_pieces(np.where(inside, self.first[codes.reshape(-1, width)], -1),
                                   self.keys, self.made)
            packed = symbols[symbols >= 0].astype("<u4").tobytes()
            ends = 4 * np.cumsum((symbols >= 0).sum(1))
            for piece, start, end in zip(group, [0, *ends[:-1].tolist()], ends.tolist()):
                self[piece] = packed[start:end]


def _unassigned() -> np.ndarray:
    """By code point: whether this Unicode version lacks it, so that others may class it anew."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


class SegmentTreeCodec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = _Pieces(vocabulary)
        self.split = regex.compile(SPLIT_PATTERN)
        self.unsettled = _unassigned()
        self.tokenizer_split = ByteLevel(add_prefix_space=False)
        longest = sorted(vocabulary.added, key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, longest))) if longest else None

    def _blocks(self, text: str, start: int, end: int) -> Iterator[list[str]]:
        while start < end:
            cut = _CUT.search(text, start + BLOCK_CHARS, end)
            stop = cut.end() if cut else end
            block = text if stop - start == len(text) else text[start:stop]
            if not block.isascii() and self.unsettled[
                    np.frombuffer(block.encode("utf-32-le"), "<u4")].any():
                yield [block[a:b] for _, (a, b) in self.tokenizer_split.pre_tokenize_str(block)]
            else:
                yield self.split.findall(block)
            start = stop

    def _split(self, text: str) -> Iterator[list[str | int]]:
        """Pieces of a text in blocks; an added token in it is a piece by its number."""
        at = 0
        for token in self.added.finditer(text) if self.added else ():
            yield from self._blocks(text, at, token.start())
            yield [self.vocabulary.added[token.group()]]
            at = token.end()
        yield from self._blocks(text, at, len(text))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        packed: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str | int]]] = []
        count = 0

        def flush() -> None:
            self.pieces.learn(set().union(*(block for _, block in waiting)))
            for i, block in waiting:
                packed[i].append(b"".join(map(self.pieces.__getitem__, block)))
            waiting.clear()

        for i, text in enumerate(texts):
            for block in self._split(text):
                waiting.append((i, block))
                count += len(block)
                if count >= TOGETHER:
                    flush()
                    count = 0
        flush()
        return list(map(b"".join, packed))

    def decode(self, packed: bytes) -> str:
        """Text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode(errors="replace")


def _shared_codec(df: DataFrame, vocabulary_file: str | None):
    """A function for tasks that builds the codec once; a vocabulary is a few MB."""
    vocabulary = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_file or default_vocabulary_file()))
    made: list[SegmentTreeCodec] = []

    def codec() -> SegmentTreeCodec:
        if not made:
            made.append(SegmentTreeCodec(vocabulary.value))
        return made[0]

    return codec


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None,
                 text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) and ``token_ids`` (packed ids) of column ``text``.

    Null and empty texts have no tokens.  Texts are encoded whole, whatever their
    length; other columns and repeated rows stay, and a column that has the name of an
    added one is replaced.
    """
    codec = _shared_codec(docs, vocabulary_file)

    def run(column: pa.Array) -> list[pa.Array]:
        packed = codec().encode([t or "" for t in column.to_pylist()])
        return [pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())]

    return append_columns(docs, text, T.StructType([
        T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())]), run)


def decode_tokens(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for (null ids: an empty one)."""
    codec = _shared_codec(encoded, vocabulary_file)

    def run(column: pa.Array) -> list[pa.Array]:
        return [pa.array([codec().decode(v or b"") for v in column.to_pylist()], pa.string())]

    return append_columns(encoded, "token_ids",
                          T.StructType([T.StructField("decoded", T.StringType())]), run)
