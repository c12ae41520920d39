"""Hierarchy jobs against a brute-force walk of the small tables in plain Python."""

from decimal import Decimal

from helpers import data_dir
from ledgerline.plans import hierarchy
from ledgerline.plans.asof import current_table


def _walk(reports: dict[int, int | None], e: int):
    seen, cur, depth = {e}, e, 0
    while True:
        up = reports[cur]
        if up is None:
            return ("root", 0, e) if cur == e else ("ok", depth, cur)
        if up not in reports:
            return ("broken", depth, cur)
        if up in seen:
            return ("cycle", None, None)
        seen.add(up)
        cur, depth = up, depth + 1


def test_reporting_chain_matches_a_walk(spark):
    source = data_dir("odd")
    emp = current_table(spark, source, "employees", None).collect()
    reports = {r["employeenumber"]: r["reportsto"] for r in emp}
    got = {r["employeenumber"]: (r["chain_status"], r["depth"], r["top_employeenumber"])
           for r in hierarchy.employee_reporting_chain(spark, source).collect()}
    assert got == {e: _walk(reports, e) for e in reports}


def test_team_rollup_matches_brute_force(spark):
    source = data_dir("sf0.001")
    emp = {r["employeenumber"]: r["reportsto"]
           for r in current_table(spark, source, "employees", None).collect()}
    reps = {r["customernumber"]: r["salesrepemployeenumber"]
            for r in current_table(spark, source, "customers", None).collect()}
    order_cust = {r["ordernumber"]: r["customernumber"]
                  for r in current_table(spark, source, "orders", None).collect()}
    direct = {e: Decimal(0) for e in emp}
    for r in current_table(spark, source, "orderdetails", None).collect():
        cust = order_cust.get(r["ordernumber"])
        if cust in reps and reps[cust] in direct and r["priceeach"] is not None:
            direct[reps[cust]] += r["quantityordered"] * r["priceeach"]

    def ancestors(e):
        out, cur = {e}, e
        while emp.get(cur) in emp and emp[cur] not in out:
            cur = emp[cur]
            out.add(cur)
        return out

    team = {e: set() for e in emp}
    for e in emp:
        for a in ancestors(e):
            team[a].add(e)
    got = {r["employeenumber"]: (r["direct_amount"], r["team_amount"], r["team_size"])
           for r in hierarchy.team_sales_rollup(spark, source).collect()}
    want = {e: (direct[e], sum((direct[m] for m in team[e]), Decimal(0)), len(team[e]))
            for e in emp}
    assert got == want
