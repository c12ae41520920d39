"""Removal of long word passages that an earlier document already has.

A difference cover D of period P holds, for any two offsets, a shift below P after which
both lie in D modulo P.  So if two documents share a window, hashing short anchors only
at positions in D finds at least one anchor that both hash, wherever the passage begins.
Only windows around anchors that several documents have are hashed whole, and those
whose words another document of a smaller id has too are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import parts, text_bytes
from ledgerline.llm.words import window_hashes, word_hashes

WINDOW_WORDS = 50
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)   # every difference modulo 31 occurs between two of these
_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover and the 48-bit hashes of the anchors there.

    Anchors only point out where to hash whole windows, so a chance match costs a little
    work and never a word; shorter hashes are cheaper to move.
    """
    hashes = window_hashes(words, window - PERIOD + 1) >> np.uint64(16)
    at = np.flatnonzero(np.resize(_IN_COVER, len(hashes)))
    return at, hashes[at]


def windows_around(words: np.ndarray, shared: np.ndarray, window: int) -> np.ndarray:
    """Hashes of the windows that hold, among their first PERIOD positions, a shared anchor."""
    at, hashes = anchors(words, window)
    marked = np.zeros(len(words) + 1, dtype=np.int64)
    found = at[np.isin(hashes, shared)]
    np.add.at(marked, np.maximum(found - PERIOD + 1, 0), 1)
    np.add.at(marked, found + 1, -1)
    whole = window_hashes(words, window)
    return whole[np.cumsum(marked)[:len(whole)] > 0]


def covered(words: np.ndarray, removable: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window whose hash is in ``removable``."""
    starts = np.flatnonzero(np.isin(window_hashes(words, window), removable))
    marked = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(marked, starts, 1)
    np.add.at(marked, starts + window, -1)
    return np.cumsum(marked)[:-1] > 0


def _hash_rows(hashes: list[np.ndarray], ids: pa.Array) -> pa.RecordBatch:
    row = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    values = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), ids.take(pa.array(row))],
                                      names=["hash", "doc_id"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document doc_id, n_words, n_removed and text: the words that stay, joined by spaces.

    A word goes if a window of ``window`` words (more than 31) around it also starts in a
    document with a smaller doc_id.  Null texts have no words.  Rows without a doc_id
    neither lose words nor cost others any; repeated rows of one id are the same document.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = f"hash long, doc_id {kind}"
    texts = docs.select("doc_id", "text")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, 1 << 21):
                yield _hash_rows([np.unique(anchors(word_hashes(t), window)[1])
                                  for t in text_bytes(batch.column("text"))],
                                 batch.column("doc_id"))

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, 1 << 21):
                found = []
                for text, shared in zip(text_bytes(batch.column("text")),
                                        batch.column("hashes"), strict=True):
                    found.append(np.unique(windows_around(
                        word_hashes(text), _values(shared), window)) if shared.is_valid
                        else np.empty(0, np.uint64))
                yield _hash_rows(found, batch.column("doc_id"))

    def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole):
                kept, total, gone = [], [], []
                for text, removable in zip(text_bytes(batch.column("text")),
                                           batch.column("hashes"), strict=True):
                    words, removed = text.split(), 0
                    total.append(len(words))
                    if removable.is_valid:
                        drop = covered(word_hashes(text), _values(removable), window)
                        words = [w for w, d in zip(words, drop.tolist(), strict=True) if not d]
                        removed = int(drop.sum())
                    gone.append(removed)
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"])

    found = texts.where(F.col("doc_id").isNotNull()).mapInArrow(find_anchors, hashed)
    shared = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    around = _by_document(found.join(shared, "hash", "left_semi"))
    whole_windows = texts.join(around, "doc_id", "left").mapInArrow(find_windows, hashed)
    first = (whole_windows.groupBy("hash")
             .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    repeated = whole_windows.join(first, "hash").where("doc_id > first_id")
    return texts.join(_by_document(repeated), "doc_id", "left").mapInArrow(
        keep_words, f"doc_id {kind}, n_words long, n_removed long, text string")


def _values(hashes: pa.ListScalar) -> np.ndarray:
    return hashes.values.to_numpy().view(np.uint64)


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))
