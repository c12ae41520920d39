import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import queries
from ledgerline.llm.segment_tree_bpe import (SegmentTreeCodec, decode_tokens, default_vocabulary_file,
                                             encode_texts, merge_piece, read_vocabulary)

# Made-up texts: empty ones, added tokens, long pieces, odd characters and white space.
ODD = ["", " ", "a", "it's  here's\n\n x", "<|endoftext|>", "a<|endoftext|> b<|endoftext|", "\x1c\x85 a",
       "漢字 ٣٣ é́ 🙂🙂 ՘a", "ab" * 5000, " " * 300, "x" * 129, "long word " * 20000]


@pytest.fixture(scope="module")
def codec():
    return SegmentTreeCodec(read_vocabulary(default_vocabulary_file()))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary_file())


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_are_those_of_the_tokenizer_library(codec, library):
    for text, packed in zip(ODD, codec.encode(ODD)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(packed) == expected
        assert codec.decode(packed) == library.decode(expected, skip_special_tokens=False) == text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab  \n't.sre1é漢🙂 "), max_size=40), max_size=5))
def test_any_texts_encode_as_the_library_does(codec, library, texts):
    assert [ids(p) for p in codec.encode(texts)] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]


def test_leftmost_pair_of_lowest_rank_merges_first():
    merges = {(0, 0): (1, 10), (0, 1): (0, 11), (10, 10): (2, 12), (11, 11): (3, 13)}
    rng = random.Random(5)
    for _ in range(300):
        symbols = [rng.randrange(2) for _ in range(rng.randrange(1, 30))]
        slow = symbols[:]
        while True:   # the same by trying every pair
            ranked = [(merges[p][0], i) for i, p in enumerate(zip(slow, slow[1:])) if p in merges]
            if not ranked:
                break
            i = min(ranked)[1]
            slow[i:i + 2] = [merges[slow[i], slow[i + 1]][1]]
        assert merge_piece(symbols[:], merges) == slow


def test_bytes_that_are_no_text_decode_to_replacement_characters(codec, library):
    cut = ids(codec.encode(["🙂"])[0])[:1]
    assert codec.decode(np.array(cut, "<u4").tobytes()) == library.decode(cut)


def test_null_texts_and_clashing_columns(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "two words"), (3, "two words")])
    rows = decode_tokens(encode_texts(docs)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["decoded"]) for r in rows] == [(0, ""), (0, ""), (2, "two words"),
                                                             (2, "two words")]
    assert rows[0]["size"] == "x"
    assert encode_texts(docs.where("false")).count() == 0


def test_query_digests_match_the_library(spark, small_dir, library):
    import hashlib
    docs = {r["doc_id"]: r["text"] or "" for r in
            spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    rows = queries.merged_tokens(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        found = library.encode(docs[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(found)
        assert row["ids_sha256"] == hashlib.sha256(np.array(found, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(docs[row["doc_id"]].encode()).hexdigest()
