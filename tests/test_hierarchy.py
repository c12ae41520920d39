from decimal import Decimal

from ledgerline.operators.hierarchy import reporting_chains, team_members


def _employees(spark):
    # 1 is the root; 2,3 report to 1; 4 to 3; 5 to an unknown 99; 6<->7 loop; 8 reports to 6;
    # 9 reports to itself.
    rows = [(1, None), (2, 1), (3, 1), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9)]
    return spark.createDataFrame(rows, "employeenumber long, reportsto long")


def test_reporting_chains(spark):
    out = {r["employeenumber"]: (r["depth"], r["top_employeenumber"], r["chain_status"])
           for r in reporting_chains(_employees(spark)).collect()}
    assert out[1] == (0, 1, "root")
    assert out[4] == (2, 1, "ok")
    assert out[5] == (0, 5, "broken")
    assert out[6] == (None, None, "cycle") and out[8] == (None, None, "cycle")
    assert out[9] == (None, None, "cycle")


def test_team_members_with_cycles_counted_once(spark):
    pairs = {(r["manager"], r["member"]) for r in team_members(_employees(spark)).collect()}
    team = lambda m: {b for a, b in pairs if a == m}
    assert team(1) == {1, 2, 3, 4}
    assert team(6) == {6, 7, 8} and team(7) == {6, 7, 8}
    assert team(9) == {9} and team(5) == {5}
