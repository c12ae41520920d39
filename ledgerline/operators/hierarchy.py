"""Reports-to hierarchies: chains to the top and team membership.

Both follow ``reportsto`` links with joins, never with per-row Python.  The
chain uses pointer doubling: after k rounds every employee knows the node 2^k
links up (terminal nodes point at themselves), so ``ceil(log2 n) + 1`` rounds
settle every chain, and a chain still pointing at a non-terminal node loops.
Team membership is the reflexive-transitive closure of the links, grown a
level per round until no new (manager, member) pair appears; its size is
bounded by employees x chain depth.  Each round's result is materialized so
the plan stays flat.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize


def reporting_chains(employees: DataFrame) -> DataFrame:
    """employeenumber, depth, top_employeenumber, chain_status ('root', 'ok', 'broken', 'cycle')."""
    emp = employees.select("employeenumber", "reportsto")
    known = emp.select(F.col("employeenumber").alias("_to"))
    # One step up: a node with no manager, or whose manager is unknown, is terminal.
    step = (emp.join(known, emp["reportsto"] == known["_to"], "left")
            .select("employeenumber",
                    F.when(F.col("_to").isNotNull(), F.col("_to"))
                    .otherwise(F.col("employeenumber")).alias("up"),
                    F.col("_to").isNotNull().cast("int").alias("dist"),
                    F.when(F.col("reportsto").isNull(), "root")
                    .when(F.col("_to").isNull(), "broken").alias("terminal")))
    step = materialize(step)
    n = step.count()
    jump = step.select("employeenumber", "up", "dist")
    for _ in range(max(1, math.ceil(math.log2(max(n, 2)))) + 1):
        nxt = jump.select(F.col("employeenumber").alias("_via"), F.col("up").alias("_up2"),
                          F.col("dist").alias("_d2"))
        jump = materialize(jump.join(nxt, jump["up"] == nxt["_via"])
                           .select("employeenumber", F.col("_up2").alias("up"),
                                   (F.col("dist") + F.col("_d2")).alias("dist")))
    ends = step.select(F.col("employeenumber").alias("up"), F.col("terminal").alias("end_kind"))
    own = step.select("employeenumber", F.col("terminal").alias("own_kind"))
    out = jump.join(ends, "up").join(own, "employeenumber")
    status = (F.when(F.col("own_kind") == "root", "root")
              .when(F.col("end_kind").isNull(), "cycle")
              .when(F.col("end_kind") == "root", "ok").otherwise("broken"))
    cyc = status == "cycle"
    return out.select("employeenumber",
                      F.when(cyc, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
                      F.when(cyc, F.lit(None)).otherwise(F.col("up")).cast("long")
                      .alias("top_employeenumber"),
                      status.alias("chain_status"))


def team_members(employees: DataFrame) -> DataFrame:
    """(manager, member) pairs: every employee with itself and everyone whose chain
    reaches it, each pair once, cycles included."""
    emp = employees.select("employeenumber", "reportsto")
    known = emp.select(F.col("employeenumber").alias("manager"))
    links = (emp.join(known, emp["reportsto"] == known["manager"])
             .select("manager", F.col("employeenumber").alias("member")))
    pairs = materialize(emp.select(F.col("employeenumber").alias("manager"),
                                   F.col("employeenumber").alias("member")))
    frontier = pairs
    while True:
        # Members of a member's reports: one more level down.
        grown = (frontier.join(links.select(F.col("manager").alias("member"),
                                            F.col("member").alias("_sub")), "member")
                 .select("manager", F.col("_sub").alias("member")).distinct())
        new = materialize(grown.join(pairs, ["manager", "member"], "left_anti"))
        if new.isEmpty():
            return pairs
        pairs = materialize(pairs.unionByName(new))
        frontier = new
