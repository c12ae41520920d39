import re
from collections import Counter

from ledgerline.llm.quality_rules import judge_quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "a b a b a b a"), (5, "x\n\n x\nx\nx \nx"), (6, "\x1f é\x85😀 # | <"),
       (7, "the one " * 400), (7, "the one " * 400), (None, "a b c\r\na b c\n\x0b\n"), (8, "a b c d a b c d b c d")]


def test_counts_equal_brute_force(make_docs, documents):
    for docs in (make_docs(ODD), documents):
        got = sorted((r["doc_id"] or 0, r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                      r["n_repeat_words"], r["base_failed"]) for r in judge_quality(docs).collect())
        assert got == sorted(((r["doc_id"] or 0), *brute(r["text"]))
                             for r in docs.select("doc_id", "text").collect())
    assert judge_quality(documents.limit(0)).isEmpty()


def test_rules_keep_good_documents_and_find_most_junk(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).where("NOT base_failed")
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    assert sum(good) >= 0.98 * len(good)
    junk = [r["kept"] for r in rows if r["quality"] == 0]
    assert junk and sum(junk) <= 0.5 * len(junk)


def test_stop_words_judge_only_languages_that_have_some(make_docs):
    """Made-up texts without any stop word."""
    text = " ".join(f"slowo{i}" for i in range(80))
    docs = make_docs([(1, text, "pl"), (2, text, "en"), (3, text, None)])
    assert {r["doc_id"]: r["kept"] for r in judge_quality(docs).collect()} == {1: True, 2: False, 3: False}
    assert not judge_quality(docs.drop("lang")).where("kept").count()
