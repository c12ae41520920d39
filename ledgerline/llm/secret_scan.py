"""Secret scanning over many versions of texts, through a ledger of scanned contents.

Each version is addressed by the SHA-256 of its content.  The ledger has one row for every
(content, rule version) scanned, also when nothing was found, so a later scan reads only
contents or rule versions it has not seen, and findings are joined back to every version.
All of it runs as built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.expressions import bound


@dataclass(frozen=True)
class Rule:
    """A pattern whose match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


# What may stand between the lines of a key: breaks, also as escapes, and marks of quoted text.
_BREAKS = r"""(?:[\s"'+,>#]|\\[rn])++"""
# A key's own lines: headers, then long runs of base64, however broken, with shorter ones among
# them.  Its END line counts only right after them, so text that just names both markers stays.
# Without an END line a key goes on through lines of nothing but base64.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:{_BREAKS}(?:Proc-Type|DEK-Info):\s*[\w,-]++)*+"
    rf"(?:(?:{_BREAKS}[A-Za-z0-9+/=]{{32,}}+)++(?:{_BREAKS}[A-Za-z0-9+/=]++)?+"
    rf"(?:(?:{_BREAKS}[A-Za-z0-9+/=]++)*+(?={_BREAKS}-----END ))?+)?+"
    r"""(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]++(?![^\s\\"']|[^\S\r\n]))*+"""
    rf"(?:{_BREAKS}-----END [A-Z ]*PRIVATE KEY-----)?+")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
    Rule("private_key", _PRIVATE_KEY, version=3),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
LEDGER_SCHEMA = ("content string, kind string, rule_version int, "
                 "spans array<struct<start: int, end: int>>")
REPLACEMENT = "[removed]"


def content_address(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("binary"), F.lit(b"")), 256)


def _searched(rule: Rule) -> str:
    """The pattern for cutting texts.

    Where a whole run of characters must be long enough, shorter runs need not be found.
    """
    if rule.group == 0 and rule.pattern.endswith("]+"):
        fixed = len(rule.pattern.partition("[")[0])
        return f"{rule.pattern[:-1]}{{{rule.least - fixed},}}"
    return rule.pattern


def _cut(text: Column, rule: Rule) -> Column:
    """Per match: the text before it since the last match, the match, and whether it counts."""
    pattern = F.lit(_searched(rule))
    found = F.arrays_zip(F.split(text, _searched(rule), -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    return F.when(text.rlike(_searched(rule)), found)


def _measured(rule: Rule) -> Column:
    """Lengths of what ``_cut`` finds in column ``text``, if the rule is due by column ``rules``."""
    none = F.array().cast("array<struct<gap:string,match:string,value:string>>")
    due = F.exists("rules", lambda r: r["kind"] == rule.kind)
    return F.transform(
        F.coalesce(F.when(due, _cut(F.col("text"), rule)), none),
        lambda m, i: F.struct(
            F.lit(rule.kind).alias("kind"), i.alias("place"), F.length(m["gap"]).alias("gap"),
            F.length(m["match"]).alias("size"), (F.length(m["value"]) >= rule.least).alias("counts")))


def _redacted(text: Column, rule: Rule) -> Column:
    """The text with every match that counts replaced."""
    def replaced(whole: Column) -> Column:
        kept = F.transform(_cut(whole, rule), lambda m: F.concat(
            m["gap"], F.when(F.length(m["value"]) >= rule.least, REPLACEMENT)
            .otherwise(F.coalesce(m["match"], F.lit("")))))
        return F.coalesce(F.array_join(kept, ""), whole)

    return bound(text, replaced)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows for all contents of ``versions`` (doc_id, text) not yet in ``ledger``.

    Spans are in code points from 0, the end exclusive, in order.  A content that many
    versions share is scanned once.
    """
    addressed = versions.select("doc_id", "text", content_address(F.col("text")).alias("content"))
    due = addressed.groupBy("content").agg(F.min("doc_id").alias("any_id"))
    every = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version"))
                      for r in rules])
    if ledger is None:
        due = due.withColumn("rules", every)
    else:
        due = (due.select("*", F.inline(every))
               .join(ledger, ["content", "kind", "rule_version"], "left_anti")
               .groupBy("content", "any_id")
               .agg(F.collect_list(F.struct("kind", "rule_version")).alias("rules")))
    # Joined on both columns, so that many copies of one content are spread.
    texts = addressed.join(due.withColumnRenamed("content", "address"),
                           (F.col("content") == F.col("address"))
                           & F.col("doc_id").eqNullSafe(F.col("any_id")))
    matches = F.concat(*[_measured(rule) for rule in rules])
    running = Window.partitionBy("content", "kind").orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0)
    spans = (texts.select("content", matches.alias("matches"))
             .dropDuplicates(["content"]).select("content", F.inline("matches"))
             .where("size IS NOT NULL")
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(running).cast("int"))
             .where("counts")
             .groupBy("content", "kind").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("size")).alias("start"), "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (due.select("content", F.inline("rules")).join(spans, ["content", "kind"], "left")
            .select("content", "kind", "rule_version", F.coalesce("spans", none).alias("spans")))


def findings_by_version(versions: DataFrame, ledger: DataFrame,
                        rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per version doc_id, content and ``found``: structs of start, rule number, kind and end.

    They are ordered by start, then by the rules' order.  A version without text or without
    findings has an empty array; repeated rows stay.
    """
    current = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("rule_version") == r.version),
                                  F.lit(i)) for i, r in enumerate(rules)])
    found = (ledger.where(F.size("spans") > 0).withColumn("rule", current)
             .where("rule IS NOT NULL").select("content", "rule", "kind", F.inline("spans"))
             .groupBy("content").agg(F.sort_array(F.collect_list(
                 F.struct("start", "rule", "kind", "end"))).alias("found")))
    none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
    return (versions.select("doc_id", content_address(F.col("text")).alias("content"))
            .join(found, "content", "left")
            .select("doc_id", "content", F.coalesce("found", none).alias("found")))


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace every secret that a scan finds in column ``text``; all rows and columns stay.

    ``n_chars``, if there is one, follows the new text.
    """
    ledger = scan_unseen(docs, rules=rules)
    dirty = (ledger.where(F.size("spans") > 0).select("content").distinct()
             .withColumn("found", F.lit(True)))
    text = docs["text"]
    # Private keys first: a match of another rule inside one would break up its lines.
    for rule in sorted(rules, key=lambda r: r.kind != "private_key"):
        text = _redacted(text, rule)
    text = F.when(dirty["found"], text).otherwise(docs["text"])
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(
            dirty["found"], F.length(text).cast(docs.schema["n_chars"].dataType)
            ).otherwise(docs["n_chars"])
    return (docs.join(dirty, content_address(docs["text"]) == dirty["content"], "left")
            .select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns]))
