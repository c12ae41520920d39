import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import language_id


def test_held_out_documents_are_recognised(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir.replace('sf0.001', 'sf0.01')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    trees = language_id.learn_languages(docs.where(~held_out))
    np.testing.assert_allclose(np.exp2(-trees.bits.reshape(-1, 256, len(trees.languages))).sum(1), 1, rtol=1e-4)
    rows = language_id.identify_languages(docs.where(held_out), trees).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    text = ("Le temps est là, and more. " * 300).encode()
    at_once = trees.code_lengths(text)
    monkeypatch.setattr(language_id, "BLOCK", 100)
    np.testing.assert_allclose(trees.code_lengths(text), at_once)


def test_odd_texts_and_nothing_to_learn_from(make_docs):
    docs = make_docs([(1, "the one of the", "en"), (2, None, "en"), (3, "", "fr"), (4, "12 !?", None),
                      (5, "le la les", "fr"), (5, "le la les", "fr"), (None, "é", None), (6, "1" * 999 + "x", None)])
    trees = language_id.learn_languages(docs)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, trees).collect()}
    assert [got[i] for i in range(1, 6)] == ["en", "und", "und", "und", "fr"] and got[6] != "und"
    assert language_id.learn_languages(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_many_copies_of_a_text_hide_no_other(make_docs):
    """Made-up texts: one of them fills almost all rows of its language."""
    copies = [(i, "same words again", "xx") for i in range(3000)]
    others = [(9000 + i, f"zu und {i} mit der die das", "xx") for i in range(40)]
    english = [(9900 + i, f"the {i} of that and this", "en") for i in range(40)]
    trees = language_id.learn_languages(make_docs(copies + others + english), sample_per_language=60)
    found = language_id.identify_languages(make_docs([(1, "und mit der die"), (2, "that and this")]), trees)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "xx", 2: "en"}
