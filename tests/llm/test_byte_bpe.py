import random

import numpy as np
import tiktoken

from ledgerline.llm import byte_bpe

RANKS = byte_bpe.read_ranks(byte_bpe.default_rank_file())
WHOLE = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


def test_joined_halves_equal_the_whole_text():
    rng = random.Random(2)
    codec = byte_bpe.TreeCodec(RANKS, leaf_chars=8)
    pieces = ["the", " ", "  ", "\n", "'s", "don't", "12345", "é", "漢字", " ", "...", "\x1c", "😀", "a", "\t", "ß"]
    for _ in range(1500):
        text = "".join(rng.choices(pieces, k=rng.randrange(80)))
        ids = codec.encode(text)
        assert ids == WHOLE.encode_ordinary(text), text
        assert codec.decode(np.array(ids, dtype="<u4")) == text.encode()
    for text in ("a" * 50_000, " " * 50_000, "漢" * 20_000, "ab 1" * 9_000):
        assert byte_bpe.TreeCodec(RANKS).encode(text) == WHOLE.encode_ordinary(text)


def test_encoding_and_decoding_keep_rows_and_texts(make_docs, documents):
    odd = make_docs([(1, None), (2, ""), (3, "x"), (3, "x"), (None, "<|endoftext|>"), (5, "word " * 30_000)])
    for docs in (odd, documents):
        rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs)).collect()
        assert len(rows) == docs.count()
        for r in rows:
            ids = WHOLE.encode_ordinary(r["text"] or "")
            assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
            assert r["decoded"] == (r["text"] or "").encode()
    assert byte_bpe.encode_texts(documents.limit(0)).isEmpty()
