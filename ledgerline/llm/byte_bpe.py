"""Byte-level BPE encoding and decoding as tree reductions.

Encoding is a monoid: a text's halves are encoded on their own and joined by
encoding a window around the cut anew.  The window grows on either side until it
ends where a word character is followed by a space or newline.  No match of the
split pattern runs across such a place and none looks back over it, so tokens
outside the window are those of the whole text.  Decoding concatenates the bytes
of both halves.  Token ids are kept packed, four little-endian bytes each, which is
how training shards store them.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.batches import append_columns

# How text is cut before merging, for the rank files this module reads.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
LEAF_CHARS = 1 << 14
LEAF_IDS = 1 << 14
FIRST_WINDOW = 64
_STABLE = re.compile(r"[A-Za-z0-9](?=[ \n])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class TreeCodec:
    """Encodes and decodes texts of any length by halves."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 leaf_chars: int = LEAF_CHARS):
        self.leaf_chars = leaf_chars
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                      special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str,
              right_ids: list[int]) -> list[int]:
        tail, head = left[_last_stable(left):], right[:_first_stable(right)]
        kept = len(left_ids) - len(self.leaf(tail))
        return left_ids[:kept] + self.leaf(tail + head) + right_ids[len(self.leaf(head)):]

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _last_stable(text: str) -> int:
    """Where the last place that no match crosses lies; 0 if there is none."""
    size = FIRST_WINDOW
    while True:
        start = max(0, len(text) - size)
        found = [m.end() for m in _STABLE.finditer(text, start)]
        if found or start == 0:
            return found[-1] if found else 0
        size *= 2


def _first_stable(text: str) -> int:
    """Where the first place that no match crosses lies; the text's end if there is none."""
    found = _STABLE.search(text)
    return found.end() if found else len(text)


def _shared_codec(df: DataFrame, rank_file: str | None):
    """A function for tasks that builds the codec once; the vocabulary is under 1 MB."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))
    made: list[TreeCodec] = []

    def codec() -> TreeCodec:
        if not made:
            made.append(TreeCodec(ranks.value))
        return made[0]

    return codec


def encode_texts(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) and ``token_ids`` (packed ids) of column ``text``.

    Null and empty texts have no tokens.  Texts are encoded whole, whatever their
    length; all other columns and repeated rows stay.
    """
    codec = _shared_codec(docs, rank_file)

    def run(column: pa.Array) -> list[pa.Array]:
        packed = [np.array(codec().encode(t or ""), dtype="<u4").tobytes()
                  for t in column.to_pylist()]
        return [pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())]

    added = T.StructType([T.StructField("n_tokens", T.LongType()),
                          T.StructField("token_ids", T.BinaryType())])
    return append_columns(docs, text, added, run)


def decode_tokens(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for (null ids: none)."""
    codec = _shared_codec(encoded, rank_file)

    def run(column: pa.Array) -> list[pa.Array]:
        return [pa.array([codec().decode(np.frombuffer(v or b"", "<u4"))
                          for v in column.to_pylist()], pa.binary())]

    return append_columns(encoded, "token_ids",
                          T.StructType([T.StructField("decoded", T.BinaryType())]), run)
