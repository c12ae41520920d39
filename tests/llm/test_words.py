import numpy as np

from ledgerline.llm import words


def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch):
    text = "  one two\tthree\x0bone é \n\x1ftwo\x85x  ".encode()
    plain = words.word_hashes(text)
    assert len(plain) == len(text.split())
    assert [plain.tolist().index(h) for h in plain.tolist()] == [
        text.split().index(w) for w in text.split()]
    monkeypatch.setattr(words, "BLOCK", 12)
    long = b"word " * 9 + b"x" * 40 + b" tail " + b"y" * 11 + b" " + b"y" * 12
    cut = words.word_hashes(long)
    assert len(cut) == len(long.split()) and len(set(cut.tolist())) == 5


def test_window_hashes_match_brute_force():
    h = np.array([1, 2, 3, 1, 2, 3, 1, 2, 9], dtype=np.uint64)
    for size in range(1, 10):
        got = words.window_hashes(h, size).tolist()
        tuples = [tuple(h[i:i + size]) for i in range(len(h) - size + 1)]
        assert [got.index(g) for g in got] == [tuples.index(t) for t in tuples]
    assert len(words.window_hashes(h, 10)) == 0
