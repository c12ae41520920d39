"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty or an optional system message followed by pairs of a
user's and an assistant's message.  Each message is kept, given another role or deleted, and
empty messages may be inserted; blank and repeated messages must go, and a message that
breaks off costs extra if it stays.  Of the cheapest repairs the one whose edits, written as
initials in order, come first is taken.

Repairs are derivations in Knuth's sense.  An item says that the messages up to a place are
repaired and where in the pattern that leaves the conversation; a deduction joins an item
with an edit.  The agenda pops items by (cost, edits).  Both only grow along deductions, so
an item's first pop is its lightest derivation.

A conversation of any length is cut into blocks by turn number.  Every block is derived on
its own, once for each place of the pattern it may start at; a second agenda joins blocks by
those results alone.  No task holds the texts of a whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.batches import parts
from ledgerline.session import fresh_scratch_path

BLOCK_TURNS = 64
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3   # costs; keeping a message is free

# Places in the pattern, by what came last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
WHOLE = (NOTHING, ASSISTANT)   # where a conversation may end
LEGAL_PAIRS = {"su", "ua", "au"}
_SOLID = re.compile(r"[^\x20\x09-\x0D]")
_LAST_SOLID = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

Weight = tuple[int, str]


def lightest_derivations(start: object,
                         deductions: Callable[[object], Iterable[tuple[int, str, object]]]
                         ) -> dict[object, Weight]:
    """The lightest (cost, edits) of every item that can be derived from ``start``.

    ``deductions(item)`` yields what is added to the cost and the edits, and the conclusion.
    """
    agenda, final = [(0, "", start)], {}
    while agenda:
        cost, edits, item = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, edits
        for added, more, conclusion in deductions(item):
            if conclusion not in final:
                heappush(agenda, (cost + added, edits + more, conclusion))
    return final


def _due(place: int) -> str:
    """Initial of the role that comes next in the pattern."""
    return "a" if place == USER else "u"


def message_fault(text: str, repeated: bool) -> str | None:
    """The first fault of a message: blank, duplicate, truncated or none."""
    if not _SOLID.search(text):
        return "blank"
    if repeated:
        return "duplicate"
    return None if _LAST_SOLID.search(text).group(1) in ".!?" else "truncated"


def derive_block(messages: list[tuple[str, str | None]], start: int) -> dict[int, Weight]:
    """Lightest repair of (role initial, fault) messages by the place where it ends."""
    def deductions(item: tuple[int, int]) -> Iterator[tuple[int, str, tuple[int, int]]]:
        at, place = item
        due = _due(place)
        yield INSERT, "I", (at, AFTER[due])
        if at == len(messages):
            return
        role, fault = messages[at]
        yield DELETE, "D", (at + 1, place)
        if fault in ("blank", "duplicate"):
            return
        extra = BROKEN_OFF if fault else 0
        yield REROLE + extra, "R", (at + 1, AFTER[due])
        if role == due or (role == "s" and place == NOTHING):
            yield extra, "K", (at + 1, AFTER[role])

    found = lightest_derivations((0, start), deductions)
    return {place: weight for (at, place), weight in found.items() if at == len(messages)}


def join_blocks(blocks: list[list[dict]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the lightest whole repair, and the start and edits it takes of every block."""
    def deductions(item: tuple[int, int]) -> Iterator[tuple[int, str, tuple[int, int]]]:
        at, place = item
        for way in blocks[at] if at < len(blocks) else ():
            if way["start"] == place:
                yield way["cost"], way["edits"], (at + 1, way["end"])

    found = lightest_derivations((0, NOTHING), deductions)
    place = min((p for p in WHOLE if (len(blocks), p) in found),
                key=lambda p: found[len(blocks), p])
    cost, edits = found[len(blocks), place]
    taken = []
    for at in range(len(blocks), 0, -1):   # back along the edits
        way = next(w for w in blocks[at - 1] if w["end"] == place
                   and found.get((at - 1, w["start"])) is not None
                   and (found[at - 1, w["start"]][0] + w["cost"],
                        found[at - 1, w["start"]][1] + w["edits"]) == found[at, place])
        taken.append((way["start"], way["edits"]))
        place = way["start"]
    return cost, taken[::-1]


def apply_edits(messages: list[dict], start: int, edits: str) -> list[dict]:
    """The repaired messages of a block: role, text and the edit that gave each."""
    out, place, rest = [], start, iter(messages)
    for edit in edits:
        message = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = message["role"] if edit == "K" else ROLES[_due(place)]
        out.append({"role": role, "text": message["text"], "edit": edit})
        place = AFTER[role[0]]
    return out


_BLOCK = ("conv_id {id}, block long, messages array<struct<role string, text string>>, "
          "ways array<struct<start int, end int, cost long, edits string>>, blank long, "
          "duplicate long, truncated long, illegal long, first string, last string, "
          "turns long, low long, high long")
_PLAN = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, "
         "cost long, audit string, taken array<struct<block long, start int, edits string>>")
_REPAIRED = ("conv_id {id}, block long, "
             "messages array<struct<role string, text string, edit string>>")


def _map_rows(df: DataFrame, schema: str, compute: Callable[[dict], dict]) -> DataFrame:
    """``compute`` for every row, as dictionaries; conv_id keeps its type."""
    made = T.DataType.fromDDL(schema.format(id=df.schema["conv_id"].dataType.simpleString()))
    kinds = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole):
                yield pa.RecordBatch.from_pylist(list(map(compute, batch.to_pylist())), kinds)

    return df.mapInArrow(run, made)


def _block_row(row: dict) -> dict:
    turns = row["turns"]
    faults = [message_fault(t["text"], t["repeated"]) for t in turns]
    roles = [t["role"][:1] for t in turns]
    known = [t["turn"] for t in turns if t["turn"] is not None]
    ways = [{"start": start, "end": end, "cost": cost, "edits": edits}
            for start in range(4)
            for end, (cost, edits) in derive_block(list(zip(roles, faults)), start).items()]
    return {"conv_id": row["conv_id"], "block": row["block"], "messages": turns, "ways": ways,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
            "first": roles[0], "last": roles[-1], "turns": len(set(known)),
            "low": min(known, default=None), "high": max(known, default=None)}


def _plan_row(row: dict) -> dict:
    blocks = row["blocks"]
    cost, taken = join_blocks([b["ways"] for b in blocks])
    known = [b for b in blocks if b["turns"]]
    gaps = (max(b["high"] for b in known) - min(b["low"] for b in known) + 1
            - sum(b["turns"] for b in known)) if known else 0
    return {"conv_id": row["conv_id"], "gaps": gaps, "cost": cost,
            **{fault: sum(b[fault] for b in blocks) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(b["illegal"] for b in blocks) + sum(
                a["last"] + b["first"] not in LEGAL_PAIRS for a, b in zip(blocks, blocks[1:])),
            "audit": "".join(edits for _, edits in taken),
            "taken": [{"block": b["block"], "start": start, "edits": edits}
                      for b, (start, edits) in zip(blocks, taken)]}


def _repaired_row(row: dict) -> dict:
    return {"conv_id": row["conv_id"], "block": row["block"],
            "messages": apply_edits(row["messages"], row["start"], row["edits"])}


def derive_repairs(turns: DataFrame) -> DataFrame:
    """Every way to repair each block of the conversations in ``turns``, stored.

    turns: (conv_id, turn, role, text), other columns are left aside.  Messages come by turn,
    null first, and by role and text within a turn.  A null role or text counts as one space,
    null conv_ids as one conversation.
    """
    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    blocks = (said.withColumn("repeated", F.row_number().over(same) > 1)
              .groupBy("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "repeated")))
                   .alias("turns")))
    stored = fresh_scratch_path(turns.sparkSession, "conversations")
    _map_rows(blocks, _BLOCK, _block_row).write.parquet(stored)
    return turns.sparkSession.read.parquet(stored)


def plan_repairs(derived: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of the lightest repair.

    gaps counts turn numbers that are missing between the lowest and the highest; illegal
    counts neighbours whose roles can't follow each other; audit holds the edits' initials.
    """
    blocks = derived.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "block", "ways", "blank", "duplicate", "truncated", "illegal", "first", "last", "turns",
        "low", "high"))).alias("blocks"))
    return _map_rows(blocks, _PLAN, _plan_row)


def repaired_messages(derived: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired messages (role, text, edit) of every block, in order."""
    taken = plans.select(F.col("conv_id").alias("_conv"), F.explode("taken").alias("t")).select(
        "_conv", F.col("t.block").alias("_block"), "t.start", "t.edits")
    both = derived.select("conv_id", "block", "messages").join(
        taken, F.col("conv_id").eqNullSafe(F.col("_conv"))
        & F.col("block").eqNullSafe(F.col("_block")))
    return _map_rows(both.drop("_conv", "_block"), _REPAIRED, _repaired_row)
