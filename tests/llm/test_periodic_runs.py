import random

import numpy as np
import pytest

from ledgerline.llm.periodic_runs import collapse_runs, find_runs
from ledgerline.llm.words import word_hashes


def slow_runs(words: list, min_periods: int, min_words: int) -> list[tuple[int, int, int]]:
    """Every period tried over the whole text."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if length >= max(min_words, min_periods * period) and not any(
                    stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
            while start < n - period and words[start] != words[start + period]:
                start += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters, size, min_periods, min_words",
                         [(1, 30, 4, 6), (2, 60, 4, 6), (2, 40, 2, 2), (3, 80, 3, 4), (2, 90, 4, 6)])
def test_runs_are_those_of_trying_every_period(letters, size, min_periods, min_words):
    rng = random.Random(size)
    texts = []
    for _ in range(200):
        words = [rng.randrange(letters) for _ in range(rng.randrange(size))]
        if rng.random() < 0.7 and words:   # a planted run
            at, unit = rng.randrange(len(words)), words[:rng.randrange(1, 8)]
            words[at:at] = unit * rng.randrange(2, 7)
        texts.append(words)
    found = find_runs([np.array(t, np.uint64) for t in texts], min_periods, min_words)
    assert any(found)
    assert found == [slow_runs(t, min_periods, min_words) for t in texts]


def test_long_run_is_found_whole():
    words = word_hashes(b"a b " * 200_000)
    assert find_runs([words, words[:7], words[:0]]) == [[(0, 400_000, 2)], [], []]


def test_only_the_first_period_of_a_run_stays(make_docs):
    docs = make_docs([(1, "so\tgo on  " + "no no no no no no no end"), (2, None), (3, ""),
                      (4, "no no no no no"), (5, "x y z " * 4 + "x"), (5, "x y z " * 4 + "x")])
    rows = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"], r["hash"])
            for r in collapse_runs(docs).orderBy("doc_id").collect()]
    assert rows == [(1, [(3, 7, 1)], "so go on no end", "x"), (2, [], "", "x"), (3, [], "", "x"),
                    (4, [], "no no no no no", "x"), (5, [(0, 13, 3)], "x y z", "x"),
                    (5, [(0, 13, 3)], "x y z", "x")]
    assert collapse_runs(docs.where("false")).count() == 0
