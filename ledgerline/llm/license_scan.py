"""Finding licence notices and texts inside documents.

Templates are fingerprinted by winnowing: of every few consecutive word n-grams the one
with the smallest hash is kept, so a shared run of words long enough always shares a
fingerprint.  Fingerprints of a document that the inverted index of the templates knows
say where which template may lie; a banded alignment there measures how much of it does.
Words that name a licence or its variant must agree, however much of the rest is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.batches import parts, text_bytes
from ledgerline.llm.license_texts import NAMES, TEMPLATES, VARIANTS
from ledgerline.llm.words import window_hashes, word_hashes

GRAM_WORDS = 3
WINNOW = 3          # a shared run of GRAM_WORDS + WINNOW - 1 words is always found
MIN_COVERAGE = 0.8
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def normalised(text: bytes) -> bytes:
    """Lower-case words with all punctuation turned to spaces; positions stay."""
    return text.lower().translate(_PLAIN)


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed n-grams."""
    grams = window_hashes(words, GRAM_WORDS)
    if len(grams) <= WINNOW:
        at = np.array([grams.argmin()] if len(grams) else [], dtype=np.int64)
    else:
        views = np.lib.stride_tricks.sliding_window_view(grams, WINNOW)
        at = np.unique(views.argmin(1) + np.arange(len(views)))
    return at, grams[at]


def align(template: np.ndarray, words: np.ndarray, offset: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence of a template and a document within a diagonal band.

    Template word i may match document words ``offset + i - band`` to ``offset + i + band``.
    Returns the number of matched words and the first and last of them in the document.
    """
    scale = np.int64(1) << np.int64(40)   # a cell holds matched words, then the latest start
    width = 2 * band + 1
    before = np.zeros(width, dtype=np.int64)
    best = (0, 0, 0)
    for i, word in enumerate(template):
        at = offset + i - band + np.arange(width)
        inside = (at >= 0) & (at < len(words))
        same = np.zeros(width, dtype=bool)
        same[inside] = words[at[inside]] == word
        matched = np.where(before > 0, before, np.maximum(at, 0)) + scale
        skipped = np.append(before[1:], 0)
        row = np.maximum.accumulate(np.maximum(np.where(same, matched, 0), skipped))
        top = int(row.max())
        if top >> 40 > best[0]:
            best = (top >> 40, top & int(scale - 1), int(at[int(np.argmax(row >= top))]))
        before = row
    return best


_NAMES = word_hashes(NAMES.encode())
_VARIANTS = np.concatenate([window_hashes(word_hashes(v.encode()), 2) for v in VARIANTS])


def variants(words: np.ndarray) -> set[int]:
    """Which of the pairs that tell licences apart are in ``words``."""
    return set(np.intersect1d(window_hashes(words, 2), _VARIANTS).tolist())


class LicenseIndex:
    """Inverted index of the templates' fingerprints."""

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES):
        self.names = [name for name, _ in templates]
        self.words = [word_hashes(normalised(text.encode())) for _, text in templates]
        self.named = [np.intersect1d(words, _NAMES) for words in self.words]
        self.variants = [variants(words) for words in self.words]
        entries = sorted((int(h), t, int(at)) for t, words in enumerate(self.words)
                         for at, h in zip(*fingerprints(words), strict=True))
        self.hashes = np.array([e[0] for e in entries], dtype=np.uint64)
        self.entries = [e[1:] for e in entries]

    def find(self, text: bytes, min_coverage: float = MIN_COVERAGE) -> list[tuple]:
        """(name, coverage, matched words, start, end) of each template in ``text``, in bytes."""
        plain = normalised(text)
        words = word_hashes(plain)
        at, hashes = fingerprints(words)
        first = np.searchsorted(self.hashes, hashes)
        last = np.searchsorted(self.hashes, hashes, side="right")
        starts: dict[int, set[int]] = {}
        for i in np.flatnonzero(last > first):
            for template, place in self.entries[first[i]:last[i]]:
                starts.setdefault(template, set()).add(int(at[i]) - place)
        found = []
        for template, offsets in starts.items():
            wanted, done = self.words[template], None
            band = 2 + len(wanted) // 10
            for offset in sorted(offsets):
                if done is not None and offset <= done + band:
                    continue   # the band around the last alignment holds this one
                near = words[max(0, offset - band):offset + len(wanted) + band]
                if not np.isin(self.named[template], near).all():
                    continue
                done = offset
                matched, begin, end = align(wanted, words, offset, band)
                span = words[begin:end + 1]
                if (matched >= min_coverage * len(wanted)
                        and np.isin(self.named[template], span).all()
                        and variants(span) == self.variants[template]):
                    found.append((template, matched, begin, end))
        kept: list[tuple] = []   # of findings inside each other, the one that matches most
        for item in sorted(found, key=lambda f: (-f[1], -f[1] / len(self.words[f[0]]), f[2], f[0])):
            if not any(k[2] <= item[3] and item[2] <= k[3] for k in kept):
                kept.append(item)
        if not kept:
            return []
        spans = [m.span() for m in _WORD.finditer(plain)]
        return [(self.names[t], matched / len(self.words[t]), matched, spans[begin][0], spans[end][1])
                for t, matched, begin, end in sorted(kept, key=lambda k: k[2])]


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per licence found in documents (doc_id, text).

    Columns: doc_id, license, coverage (share of the template's words found, in order),
    matched_words, and the span start and end in code points of the whole text.  Null and
    empty texts have none; repeated rows are reported each.  Where templates overlap in a
    text, the one with more matched words is reported.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    index: list[LicenseIndex] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not index:
            index.append(LicenseIndex(templates))
        for whole in batches:
            for batch in parts(whole):
                rows, found = [], []
                for i, text in enumerate(text_bytes(batch.column("text"))):
                    for name, coverage, matched, start, end in index[0].find(text, min_coverage):
                        rows.append(i)
                        found.append((name, coverage, matched,
                                      len(text[:start].decode("utf-8", "replace")),
                                      len(text[:end].decode("utf-8", "replace"))))
                values = list(zip(*found, strict=True)) if found else [[]] * 5
                kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                     *[pa.array(v, k) for v, k in zip(values, kinds, strict=True)]],
                    names=["doc_id", "license", "coverage", "matched_words", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, matched_words long, "
             "start long, end long")
