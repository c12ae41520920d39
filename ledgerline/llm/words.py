"""Words of UTF-8 text and 64-bit hashes of words and word windows, vectorised.

A word is a run of bytes other than space and the control characters 0x09-0x0D,
which is what ``bytes.split()`` finds.  Memory stays proportional to a block of
text, whatever its length.
"""

from __future__ import annotations

import hashlib

import numpy as np

BLOCK = 1 << 18   # bytes hashed at a time; longer words are hashed one by one

SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_BYTE = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BASE = 0x5851F42D4C957F2D
_POWER = _powers(_BASE, BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _LEFT
    x = (x ^ (x >> np.uint64(29))) * _RIGHT
    return x ^ (x >> np.uint64(32))


def _block_hashes(block: bytes) -> np.ndarray:
    codes = np.frombuffer(block, np.uint8)
    edge = np.ones(len(codes) + 2, dtype=bool)
    edge[1:-1] = _IS_SPACE[codes]
    cuts = np.flatnonzero(edge[1:] != edge[:-1])
    starts, ends = cuts[0::2], cuts[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[codes] * _POWER[:len(codes)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _INVERSE[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``text``, in order."""
    if len(text) < BLOCK:
        return _block_hashes(text)
    found, at = [], 0
    while len(text) - at >= BLOCK:
        cut = max(text.rfind(bytes([s]), at, at + BLOCK) for s in SPACES)
        if cut > at:
            found.append(_block_hashes(text[at:cut]))
            at = cut
        elif cut == at:
            at += 1
        else:
            ends = [e for s in SPACES if (e := text.find(bytes([s]), at + BLOCK)) >= 0]
            end = min(ends, default=len(text))
            digest = hashlib.blake2b(text[at:end], digest_size=8).digest()
            found.append(np.frombuffer(digest, np.uint64))
            at = end
    found.append(_block_hashes(text[at:]))
    return np.concatenate(found)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left * _LEFT + right) * _ODD
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive words, by where the window starts."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    count, out, covered = len(words) - size + 1, None, 0
    span, width = words, 1
    while True:
        if size & width:
            part = span[covered:covered + count]
            out = part if out is None else _joined(out, part)
            covered += width
        if covered == size:
            return out if size > 1 else scramble(out)
        span, width = _joined(span[:-width], span[width:]), width * 2
