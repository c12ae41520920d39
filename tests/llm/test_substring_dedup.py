import random

from ledgerline.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages


def brute(rows, window=50):
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - window + 1):
            if i is not None and first[tuple(words[s:s + window])] < i:
                gone.update(range(s, s + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((-1 if i is None else i, len(words), len(gone), kept))
    return sorted(out)


def result(docs):
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_removed"], r["text"])
                  for r in remove_repeated_passages(docs).collect())


def test_every_difference_occurs_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removed_words_equal_brute_force_on_made_up_texts(make_docs):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnop") + str(rng.randrange(40))
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 300)]
    rows = [(i, " ".join(sum(([word() for _ in range(rng.randrange(40))] + rng.choice(shared)[
        rng.randrange(3):] for _ in range(rng.randrange(4))), []))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "x " * 200), (73, "x " * 120), (None, " ".join(shared[4])),
             (5, rows[5][1]), (74, " ".join(shared[4]).replace(" ", "\n"))]
    got = result(make_docs(rows))
    assert got == brute(rows) and sum(r[2] for r in got) > 1000
    assert remove_repeated_passages(make_docs(rows).limit(0)).isEmpty()


def test_removed_words_equal_brute_force_on_documents(documents):
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert result(documents) == brute(rows)
