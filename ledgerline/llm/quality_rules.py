"""Heuristic quality rules for texts, compiled from a threshold table into DataFrame expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.expressions import bound

SPACES = " \t\n\x0b\f\r"
REPEAT_WINDOW = 3

# Frequent function words by language; texts in other languages are not judged by them.
STOP_WORDS = {
    "en": "a an and are as at be by for from in is it of on or that the this to was with",
    "fr": "au avec dans de des du en est et la le les par pour qui sur un une",
    "de": "auf das dem den der die ein eine ist mit nicht sich und von zu",
    "es": "con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Threshold:
    """Bounds, both allowed, on one count divided by another."""

    count: str
    per: str
    least: float = 0.0
    most: float = float("inf")


THRESHOLDS = (
    Threshold("word_chars", "n_words", 2.0, 15.0),       # mean word length
    Threshold("n_symbols", "word_chars", most=0.10),
    Threshold("n_stop_words", "n_words", least=0.02),
    Threshold("n_dup_lines", "n_lines", most=0.50),
)


def verdict(thresholds: Sequence[Threshold]) -> Column:
    """Whether every ratio is within its bounds; a ratio over nothing is 0, a null count passes."""
    checks = F.lit(True)
    for t in thresholds:
        # Multiplied out, so that no division by zero can occur.
        count, per = F.col(t.count), F.col(t.per)
        checks = checks & F.coalesce(count >= per * t.least, F.lit(True))
        if t.most != float("inf"):
            checks = checks & F.coalesce(count <= per * t.most, F.lit(True))
    return checks


def repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur more than once."""
    starts = F.when(F.size(words) >= REPEAT_WINDOW, F.sequence(
        F.lit(0), F.size(words) - REPEAT_WINDOW)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(REPEAT_WINDOW)]))

    def covered(windows: Column) -> Column:
        twice = F.array_sort(F.array_compact(F.transform(windows, lambda w, i: F.when(
            (w["hash"] == F.get(windows, i - 1)["hash"])
            | (w["hash"] == F.get(windows, i + 1)["hash"]), w["start"]))))
        return F.aggregate(
            twice, F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda s, start: F.struct(start.alias("last"), (
                s["n"] + F.least(start - s["last"], F.lit(REPEAT_WINDOW))).alias("n")))["n"]

    # Most texts repeat no window; only the others are sorted.
    return bound(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), bound(F.array_sort(F.transform(
            h, lambda x, i: F.struct(x.alias("hash"), i.alias("start")))), covered))
        .otherwise(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row doc_id and the counts that rules use, over the whole text (null: empty).

    n_words, word_chars, n_symbols, n_stop_words, n_lines (with a word), n_dup_lines (equal
    to an earlier one) and n_repeat_words (in 3-word windows that occur more than once).
    n_stop_words is null where column ``lang`` names a language without stop words here; texts
    without a language, or tables without the column, count the stop words of all languages.
    """
    listed = F.lit(True)
    if "lang" in docs.columns:
        listed = F.coalesce(F.col("lang").isin(list(STOP_WORDS)), F.lit(True))
    stop_words = sorted(set(" ".join(STOP_WORDS.values()).split()))
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    split = (docs.select("doc_id", text.alias("text"), F.when(
        trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+"))
        .otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"), listed.alias("listed")))
    words = F.col("words")
    return split.select(
        "doc_id", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", "")))
        .cast("long").alias("n_symbols"),
        F.when(F.col("listed"), F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))).cast("long"))
        .alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        bound(words, repeated_words).alias("n_repeat_words"))


def judge_quality(docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """Statistics of every row and whether it passes: base_failed and kept.

    A text fails the base rules with fewer than 50 words or with more than half of its words
    in repeated 3-word windows.  It is kept if it passes them and every threshold.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(thresholds))
