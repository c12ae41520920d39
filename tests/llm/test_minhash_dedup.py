import random

import numpy as np

from ledgerline.llm import minhash_dedup as dedup


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    return sorted((d, len(sets[i]), min(groups[find(i)])) for i, (d, _) in enumerate(rows))


def result(docs, size, percent):
    rows = dedup.near_duplicate_groups(docs, size, percent).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows)


def test_groups_equal_brute_force(make_docs, documents):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(300):   # made-up copies, each with some words changed
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(150)] = f"v{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    rows += [(400, None), (401, ""), (402, " \n"), (403, "One"), (404, "one"), (405, "a b"), (406, "A\tB"),
             (407, "a b c"), (7, rows[7][1]), (408, "É É É É"), (409, "é é é é")]
    for size, percent in ((3, 85), (5, 80)):
        assert result(make_docs(rows), size, percent) == brute(rows, size, percent)
    given = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert result(documents, 3, 85) == brute(given, 3, 85)
    assert result(make_docs(rows).limit(0), 5, 80) == []


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(3, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "other words"),
                      (5, None), (6, "a b c d e f!")])
    kept = dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {
        (2, "a b c d e f"), (None, "other words"), (5, None), (6, "a b c d e f!")}


def test_repeated_rows_and_ids_leave_one_document_of_a_group(make_docs):
    words = [f"w{i}" for i in range(60)]
    text, near, apart = " ".join(words), " ".join(words[1:]), " ".join(reversed(words))
    docs = make_docs([(1, text), (1, text), (1, near), (2, text), (1, apart), (1, apart), (3, apart),
                      (None, "no id here"), (None, "no id here"), (None, "No id here"), (4, ""), (4, ""), (5, "")])
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in dedup.drop_near_duplicates(docs).collect())
    assert [i for i, _ in kept] == [0, 1, 1, 4, 5]
    assert kept[0][1].lower() == "no id here" and {t for i, t in kept if i == 1} in ({text, apart}, {near, apart})


def test_signature_estimates_similarity_with_low_error():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(60):
        pool = rng.integers(0, 2**63, 300, dtype=np.uint64)
        a, b = dedup.super_minhash(pool[:260]), dedup.super_minhash(pool[40:])
        errors.append((a == b).mean() - 220 / 300)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03
    one = dedup.super_minhash(pool[:1])
    assert sorted(one >> np.uint64(40)) == list(range(len(one)))   # a permutation of the rounds
