"""Stock shares compared with serving one line after the other, on made-up lines."""

import datetime as dt
import random

import pytest

from ledgerline.plans.stock import share_stock

SCHEMA = ("ordernumber long, productcode string, required_day date, quantityordered int, "
          "stock int")


def served_in_turn(lines):
    left, out = {}, []
    for order, product, day, quantity, stock in sorted(
            lines, key=lambda r: (r[1], r[2] is None, r[2] or dt.date.min, r[0])):
        have = left.setdefault(product, max(stock or 0, 0))
        want = max(quantity or 0, 0)
        got = min(want, have)
        left[product] -= got
        out.append((order, product, got, want - got))
    short = {order for order, _, _, lack in out if lack}
    return sorted((o, p, got, lack, o not in short) for o, p, got, lack in out)


@pytest.mark.parametrize("orders_per_block", [1, 7, 10_000])
def test_shares_equal_serving_line_by_line(spark, orders_per_block):
    pick = random.Random(5)
    stock = {"hot": 400, "none": None, "owed": -3, "plenty": 10_000, "": 20}
    days = [dt.date(2024, 7, d) for d in (1, 2, 3)] + [None]
    lines = [(order, product, day, pick.choice([None, -2, 0, 1, 5, 12]), stock[product])
             for order in range(-5, 120) for day in [pick.choice(days)]
             for product in stock if product == "hot" or pick.random() < 0.3]
    got = share_stock(spark.createDataFrame(lines, SCHEMA), orders_per_block)
    assert sorted((r.ordernumber, r.productcode, r.allocated_quantity, r.short_quantity,
                   r.order_ready) for r in got.collect()) == served_in_turn(lines)


def test_no_open_lines_give_no_rows(spark):
    assert share_stock(spark.createDataFrame([], SCHEMA)).count() == 0
