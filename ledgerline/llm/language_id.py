"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to three bytes holds how often each
byte followed.  A byte that a context has not seen escapes to the next shorter context
(escape weight: the number of distinct bytes seen; bytes already ruled out are
excluded), and below the empty context all bytes are equally likely.  With the counts
frozen, each (context, byte) has one exact code length in each language, so a text is
scored by table look-ups; the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.batches import append_columns, parts, text_bytes

UNDETERMINED = "und"
DEPTH = 3                  # longest context, in bytes
SAMPLE_PER_LANGUAGE = 1000  # labelled texts to learn each language from, about
MAX_CONTEXTS = 4096        # contexts kept, the most frequent ones: 1 MB for each 1024 x language
BLOCK = 1 << 18
_LEAD = b"\n" * DEPTH      # what the first bytes of a text are taken to follow


class ContextTrees:
    """Frozen code lengths of every byte after every kept context, for all languages."""

    def __init__(self, languages: list[str], follow: np.ndarray, bits: np.ndarray):
        self.languages, self.follow, self.bits = languages, follow, bits

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray,
            max_contexts: int = MAX_CONTEXTS) -> ContextTrees:
        """From counts of (language number, DEPTH + 1 bytes as one big-endian number)."""
        context, byte = gram >> 8, gram & 255
        seen: dict[tuple[int, int], int] = {}
        for size in range(1, DEPTH + 1):
            values, where = np.unique(context & ((1 << 8 * size) - 1), return_inverse=True)
            totals = np.bincount(where, weights=count)
            seen |= {(size, int(v)): int(n) for v, n in zip(values, totals, strict=True)}
        frequent = sorted(seen, key=lambda k: (-seen[k], k))[:max_contexts]
        kept = {(0, 0)}
        for size, value in frequent:   # with all that a context begins and ends with
            for first in range(size):
                for last in range(first + 1, size + 1):
                    part = (value >> 8 * (size - last)) & ((1 << 8 * (last - first)) - 1)
                    kept.add((last - first, part))
        order = {key: i for i, key in enumerate(sorted(kept))}
        bits = np.empty((len(order), 256, len(languages)), dtype=np.float32)
        follow = np.zeros((len(order), 256), dtype=np.int32)
        chances = np.empty(bits.shape)
        for size in range(DEPTH + 1):
            table = np.zeros((len(order), 256, len(languages)), dtype=np.float32)
            ids = {v: i for (s, v), i in order.items() if s == size}
            suffix = context & ((1 << 8 * size) - 1)
            values, where = np.unique(suffix, return_inverse=True)
            at = np.array([ids.get(int(v), -1) for v in values])[where]
            ok = at >= 0
            np.add.at(table, (at[ok], byte[ok], language[ok]), count[ok])
            for value, i in ids.items():
                shorter = (chances[order[(size - 1, value & ((1 << 8 * (size - 1)) - 1))]]
                           if size else np.full((256, len(languages)), 1 / 256))
                counts = table[i]
                distinct, total = (counts > 0).sum(0), counts.sum(0)
                left = np.where(counts > 0, 0, shorter)
                rest = left.sum(0)
                escape = np.where(rest > 0, distinct / np.maximum(total + distinct, 1), 0)
                escape = np.where(total > 0, escape, 1)
                new = counts / np.maximum(total, 1) * (1 - escape)
                chances[i] = new + left / np.where(rest > 0, rest, 1) * escape
        bits[:] = -np.log2(chances)
        for (size, value), i in order.items():
            for b in range(256):
                longer, length = (value << 8) | b, size + 1
                while (length, longer & ((1 << 8 * length) - 1)) not in order:
                    length -= 1
                follow[i, b] = order[(length, longer & ((1 << 8 * length) - 1))]
        return cls(languages, follow, bits.reshape(-1, len(languages)))

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that ``text`` takes in each language."""
        total = np.zeros(len(self.languages))
        codes = np.frombuffer(_LEAD + text, np.uint8)
        for start in range(0, len(text), BLOCK):
            block = codes[start:start + BLOCK + DEPTH]
            state = np.zeros(len(block) - DEPTH, dtype=np.int32)
            for back in range(DEPTH):
                state = self.follow[state, block[back:back + len(state)]]
            total += self.bits[state * 256 + block[DEPTH:]].sum(0, dtype=np.float64)
        return total

    def predict(self, text: bytes) -> tuple[str, float]:
        """The most likely language and its probability, all being equally likely before."""
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in parts(whole, 1 << 20):
            by_language: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(),
                                  text_bytes(batch.column("text")), strict=True):
                by_language.setdefault(lang, []).append(_LEAD + text)
            for lang, texts in by_language.items():
                found = []
                for text in texts:
                    codes = np.frombuffer(text, np.uint8).astype(np.int64)
                    size = len(codes) - DEPTH
                    found.append(sum(codes[i:i + size] << 8 * (DEPTH - i)
                                     for i in range(DEPTH + 1)))
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                     pa.array(counts, pa.int64())], names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                    max_contexts: int = MAX_CONTEXTS) -> ContextTrees | None:
    """Fit context trees on columns ``text`` and ``lang``; None if no row has both.

    Each language is learned from about ``sample_per_language`` different texts, picked by a
    hash of the text, however many copies some have.  That bounds the counts brought to the
    driver.
    """
    usable = labelled.select("lang", "text").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_per_language / n)).otherwise(share)
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    counted = (picked.mapInArrow(_gram_counts, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not counted.num_rows:
        return None
    languages = sorted(set(counted["lang"].unique().to_pylist()))
    number = counted["lang"].combine_chunks().dictionary_encode()
    if isinstance(number, pa.ChunkedArray):
        number = number.combine_chunks()
    as_sorted = np.array([languages.index(x) for x in number.dictionary.to_pylist()])
    return ContextTrees.fit(languages, as_sorted[number.indices.to_numpy()],
                            counted["gram"].to_numpy(), counted["n"].to_numpy(), max_contexts)


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), predicted from column ``text`` alone.

    Null texts and texts without a letter are undetermined (``und``, score 0), as is
    everything when nothing could be learned.  Whole texts count; other columns and
    repeated rows stay.
    """
    added = T.StructType([T.StructField("lang_pred", T.StringType()),
                          T.StructField("score", T.DoubleType())])
    if trees is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(column: pa.Array) -> list[pa.Array]:
        model, out = shared.value, []
        for text in text_bytes(column):
            lettered = any(map(str.isalpha, text[:256].decode("utf-8", "ignore"))) or any(
                map(str.isalpha, text.decode("utf-8", "ignore")))
            out.append(model.predict(text) if lettered else (UNDETERMINED, 0.0))
        return [pa.array([x[0] for x in out], pa.string()),
                pa.array([x[1] for x in out], pa.float64())]

    return append_columns(docs, "text", added, run)
