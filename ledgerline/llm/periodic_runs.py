"""Finding and collapsing periodic runs of words: passages that repeat themselves at once.

A run is a stretch of words that equals itself shifted by its period, its smallest one, and
that no neighbouring word extends.  Runs are found among the suffixes of each text by
Kruskal's way: neighbours in suffix order are united by decreasing length of their common
prefix, each class keeping its positions in order.  A run's first position and the one a
period later come to be neighbours just when their common prefix is the run without one
period.  Hence pairs that become neighbours at a distance within their common prefix name
all runs, and no pair with a multiple of the smallest period does.

Words are compared by 64-bit hashes.  Memory grows with the texts handled together, which
are a few MB, or with a single longer text.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.batches import append_columns, text_bytes
from ledgerline.llm.words import word_hashes

MIN_PERIODS = 4
MIN_WORDS = 6
TOGETHER = 4 << 20   # bytes of text whose suffixes are sorted at once

Run = tuple[int, int, int]   # first word, length, period


def _first_ranks(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Rank of each word among those of its text; every text ends with a word of its own."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    text = np.repeat(np.arange(len(texts)), sizes)
    text[ends] = len(texts) + np.arange(len(texts))
    words = np.zeros(len(text), np.uint64)
    words[np.delete(np.arange(len(text)), ends)] = np.concatenate(texts)
    order = np.lexsort((words, text))
    new = np.ones(len(order), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.flatnonzero(new)[np.cumsum(new) - 1]   # a class is named by its first place
    return ranks


def common_prefixes(texts: Sequence[np.ndarray], least: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order within a text that share ``least`` words or more.

    Returns both positions, in the texts laid end to end with one place after each, and the
    number of shared words.  Sorts by doubling: only suffixes that still tie are sorted again.
    """
    ranks = _first_ranks(texts)
    count, size, levels = len(ranks), 1, []
    tied = np.argsort(ranks, kind="stable")
    while True:
        rank = ranks[tied]
        same = np.zeros(len(tied) + 1, bool)
        same[1:-1] = rank[1:] == rank[:-1]
        tied = tied[same[1:] | same[:-1]]
        if not len(tied):
            break
        rank = ranks[tied]
        levels.append((size, tied, rank))
        following = ranks[tied + size]
        order = np.argsort(rank * count + following, kind="stable")
        tied, rank, following = tied[order], rank[order], following[order]
        starts = np.ones(len(tied), bool)
        starts[1:] = rank[1:] != rank[:-1]
        parts = starts.copy()
        parts[1:] |= following[1:] != following[:-1]
        place = np.arange(len(tied))
        ranks[tied] = (rank + place[parts][np.cumsum(parts) - 1]
                       - place[starts][np.cumsum(starts) - 1])
        size *= 2
    suffixes = np.empty(count, np.int64)
    suffixes[ranks] = np.arange(count)
    unique = -1 - np.arange(count)
    left = right = shared = None
    for size, tied, rank in reversed(levels):
        classes = unique.copy()
        classes[tied] = rank
        if left is None:
            # Every suffix that shares a word may have a neighbour; start from the first level.
            candidates = np.sort(ranks[levels[_level(levels, least)][1]])
            candidates = candidates[candidates > 0]
            left, right = suffixes[candidates - 1], suffixes[candidates]
            shared = np.zeros(len(left), np.int64)
        shared += np.where(classes[left + shared] == classes[right + shared], size, 0)
    if left is None:
        return (np.empty(0, np.int64),) * 3
    long = shared >= least
    return left[long], right[long], shared[long]


def _level(levels: list, least: int) -> int:
    """The last level whose ties include all pairs that share ``least`` words."""
    return max(i for i, (size, _, _) in enumerate(levels) if size <= least)


def _seeds(left: list[int], right: list[int], shared: list[int]) -> list[tuple[int, int, int]]:
    """(position, distance, shared words) of positions that become neighbours in a class at a
    distance within their common prefix; pairs come by decreasing number of shared words."""
    owner: dict[int, list[int]] = {}   # position: the ordered positions of its class
    found = []
    for a, b, length in zip(left, right, shared):
        big, small = owner.get(a) or [a], owner.get(b) or [b]
        if len(big) < len(small):
            big, small = small, big
        owner[big[0]] = big
        for position in small:
            insort(big, position)
        known = set(small)   # neighbours before
        for position in small:
            at = bisect_left(big, position)
            if at and position - big[at - 1] <= length and big[at - 1] not in known:
                found.append((big[at - 1], position - big[at - 1], length))
            if at + 1 < len(big) and big[at + 1] - position <= length and big[at + 1] not in known:
                found.append((position, big[at + 1] - position, length))
            owner[position] = big
    return found


def find_runs(texts: Sequence[np.ndarray], min_periods: int = MIN_PERIODS,
              min_words: int = MIN_WORDS) -> list[list[Run]]:
    """All runs of every text, given as word hashes, by first word and period.

    A run has ``min_periods`` periods (2 at least) and ``min_words`` words or more.
    """
    runs: list[list[Run]] = [[] for _ in texts]
    if not texts:
        return runs
    # The prefix shared across one period is shortest for the shortest run that counts.
    least = min(max(min_words, min_periods * p) - p for p in range(1, min_words + 1))
    left, right, shared = common_prefixes(texts, max(least, 1))
    order = np.argsort(-shared, kind="stable")
    seeds = _seeds(left[order].tolist(), right[order].tolist(), shared[order].tolist())
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    found = np.array(seeds, np.int64).reshape(-1, 3)
    owners = np.searchsorted(begins, found[:, 0], "right") - 1
    for i, (position, period, length) in zip(owners.tolist(), found.tolist()):
        start, words = position - int(begins[i]), texts[i]
        if length + period < max(min_words, min_periods * period):
            continue
        if start and words[start - 1] == words[start + period - 1]:
            continue   # inside a run that begins earlier
        runs[i].append((start, length + period, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def _collapse(text: bytes, runs: list[Run]) -> bytes:
    """Words outside the later periods of any run, joined by one space."""
    words = text.split()
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))


def collapse_runs(docs: DataFrame, text: str = "text", min_periods: int = MIN_PERIODS,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs``, an array of (start, length, period) in words by start, then period, and
    ``collapsed``, the text with only the first period of each run, words joined by one space.

    Words are runs of characters other than space and 0x09-0x0D.  Null and empty texts have
    no runs and collapse to an empty text.  Texts are searched whole, whatever their length;
    other columns and repeated rows stay, and a column that has the name of an added one is
    replaced.
    """
    run = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in run.names]))

    def compute(column: pa.Array) -> list[pa.Array]:
        texts, runs, waiting, size = text_bytes(column), [], [], 0
        for content in texts:
            waiting.append(word_hashes(content))
            size += len(content)
            if size >= TOGETHER:
                runs += find_runs(waiting, min_periods, min_words)
                waiting, size = [], 0
        runs += find_runs(waiting, min_periods, min_words)
        collapsed = [_collapse(t, r) for t, r in zip(texts, runs)]
        named = [[dict(zip(run.names, r)) for r in found] for found in runs]
        return [pa.array(named, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]

    return append_columns(docs, text, T.StructType([
        T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())]),
        compute)
