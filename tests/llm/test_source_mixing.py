from collections import defaultdict

import pytest

from ledgerline.llm.source_mixing import mix_sources, take_mix


def targets(sizes):
    """Share by weight, cut at twice the size, share the rest again, until nothing is cut."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def check(docs, tolerance):
    rows = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2 and (r["size"] or not r["copies"])
    wanted = targets(sizes)
    for r in rows:
        assert r["target"] == pytest.approx(wanted[r["source"]]) and r["source_size"] == sizes[r["source"]]
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= tolerance(target), source
    return rows


def test_sources_reach_their_targets(documents, make_docs):
    first = check(documents, lambda t: 0.05 * t)
    assert sorted(map(tuple, first)) == sorted(map(tuple, mix_sources(documents).collect()))
    rows = [(i, "w " * (i % 7 + 1), None, source) for i, source in enumerate(
        ["a"] * 500 + ["b"] * 40 + [None] * 60 + ["é"] * 300)]
    rows += [(1000, None, None, "a"), (None, "w w", None, "a"), (1001, "", None, "empty")]
    check(make_docs(rows), lambda t: 7)
    check(make_docs([(1, None, None, "a"), (2, "", None, None)]), lambda t: 0)
    assert mix_sources(documents.limit(0)).isEmpty()


def test_the_mix_repeats_whole_rows(make_docs):
    docs = make_docs([(i, f"t{i} x", None, "a" if i < 50 else None) for i in range(100)] + [(7, None)])
    mixed, plan = take_mix(docs), mix_sources(docs).collect()
    assert mixed.columns == docs.columns
    ids = [r["doc_id"] for r in mixed.collect()]
    assert sorted(ids) == sorted(r["doc_id"] for r in plan for _ in range(r["copies"]))
