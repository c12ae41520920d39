"""Expected-result SQL (DuckDB dialect) stating what several jobs return, over views named
like the source tables (``src_orders``, ``batch_calendar``, ...).  The tests run it
beside the Spark jobs and compare the rows.

Current images are picked with ``row_number()`` ordered by the update time and then
every other column descending with NULLs last, i.e. the greatest row wins a tie.
"""

from __future__ import annotations

# Source columns in table order, used to break ties between rows with equal times.
COLUMNS = {
    "offices": ["officecode", "city", "phone", "addressline1", "addressline2", "state",
                "country", "postalcode", "territory", "create_timestamp", "update_timestamp"],
    "employees": ["employeenumber", "lastname", "firstname", "extension", "email", "officecode",
                  "reportsto", "jobtitle", "create_timestamp", "update_timestamp"],
    "productlines": ["productline", "create_timestamp", "update_timestamp"],
    "products": ["productcode", "productname", "productline", "productscale", "productvendor",
                 "quantityinstock", "buyprice", "msrp", "create_timestamp", "update_timestamp"],
    "customers": ["customernumber", "customername", "contactlastname", "contactfirstname",
                  "phone", "addressline1", "addressline2", "city", "state", "postalcode",
                  "country", "salesrepemployeenumber", "creditlimit", "create_timestamp",
                  "update_timestamp"],
    "orders": ["ordernumber", "orderdate", "requireddate", "shippeddate", "status",
               "customernumber", "create_timestamp", "update_timestamp", "cancelleddate"],
    "orderdetails": ["ordernumber", "productcode", "quantityordered", "priceeach",
                     "orderlinenumber", "create_timestamp", "update_timestamp"],
    "payments": ["customernumber", "checknumber", "paymentdate", "amount", "create_timestamp",
                 "update_timestamp"],
}
KEYS = {"offices": ["officecode"], "employees": ["employeenumber"],
        "productlines": ["productline"], "products": ["productcode"],
        "customers": ["customernumber"], "orders": ["ordernumber"],
        "orderdetails": ["ordernumber", "productcode"], "payments": ["checknumber"]}


def current_cte(table: str, cutoff: str | None) -> str:
    """``cur_<table>``: per key the latest image before ``cutoff`` (a timestamp literal)."""
    cols = COLUMNS[table]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c != "update_timestamp")
    where = f"WHERE update_timestamp < TIMESTAMP '{cutoff}'" if cutoff else ""
    return (f"cur_{table} AS (SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER ("
            f"PARTITION BY {', '.join(KEYS[table])} ORDER BY update_timestamp DESC, {ties}) AS rn "
            f"FROM src_{table} {where}) t WHERE rn = 1)")


def warehouse_ctes(cutoff: str | None) -> str:
    """Current tables plus the parent-filtered warehouse views ``wh_*``."""
    parts = [current_cte(t, cutoff) for t in COLUMNS]
    parts += [
        "wh_products AS (SELECT * FROM cur_products WHERE productline IN "
        "(SELECT productline FROM cur_productlines))",
        "wh_orders AS (SELECT * FROM cur_orders WHERE customernumber IN "
        "(SELECT customernumber FROM cur_customers))",
        "wh_lines AS (SELECT * FROM cur_orderdetails WHERE ordernumber IN "
        "(SELECT ordernumber FROM wh_orders) AND productcode IN (SELECT productcode FROM wh_products))",
        "wh_payments AS (SELECT * FROM cur_payments WHERE customernumber IN "
        "(SELECT customernumber FROM cur_customers))",
        "star AS (SELECT l.ordernumber, l.productcode, o.customernumber, o.orderdate, "
        "o.shippeddate, o.cancelleddate, o.status, l.quantityordered, l.priceeach, p.buyprice, "
        "p.msrp, p.productline FROM wh_lines l JOIN wh_orders o USING (ordernumber) "
        "JOIN wh_products p USING (productcode))",
    ]
    return "WITH " + ",\n".join(parts)


def _customer_branches(d: str) -> dict[str, str]:
    return {
        "customer_ordered": f"""
SELECT CAST(orderdate AS DATE) AS summary_date, customernumber,
       count(DISTINCT ordernumber) AS order_count, 1 AS order_apd,
       sum(quantityordered * priceeach) AS ordered_amount,
       sum(quantityordered * buyprice) AS order_cost_amount,
       sum(quantityordered * msrp) AS order_mrp_amount
FROM star WHERE CAST(orderdate AS DATE) >= DATE '{d}' GROUP BY 1, 2""",
        "customer_cancelled": f"""
SELECT CAST(cancelleddate AS DATE) AS summary_date, customernumber,
       count(DISTINCT ordernumber) AS cancelled_order_count,
       sum(quantityordered * priceeach) AS cancelled_order_amount, 1 AS cancelled_order_apd
FROM star WHERE status = 'Cancelled' AND CAST(cancelleddate AS DATE) >= DATE '{d}'
GROUP BY 1, 2""",
        "customer_shipped": f"""
SELECT CAST(shippeddate AS DATE) AS summary_date, customernumber,
       count(DISTINCT ordernumber) AS shipped_order_count,
       sum(quantityordered * priceeach) AS shipped_order_amount, 1 AS shipped_order_apd
FROM star WHERE status = 'Shipped' AND CAST(shippeddate AS DATE) >= DATE '{d}'
GROUP BY 1, 2""",
        "customer_payments": f"""
SELECT CAST(paymentdate AS DATE) AS summary_date, customernumber, 1 AS payment_apd,
       sum(amount) AS payment_amount
FROM wh_payments WHERE CAST(paymentdate AS DATE) >= DATE '{d}' GROUP BY 1, 2""",
        "customer_new": f"""
SELECT DISTINCT CAST(f.create_timestamp AS DATE) AS summary_date, f.customernumber,
       1 AS new_customer_apd
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customernumber
        ORDER BY update_timestamp, {", ".join(c + " DESC NULLS LAST" for c in COLUMNS["customers"] if c != "update_timestamp")}) AS rn
      FROM src_customers WHERE customernumber IN (SELECT customernumber FROM cur_customers)) t
      WHERE rn = 1) f
WHERE CAST(f.create_timestamp AS DATE) >= DATE '{d}'""",
        "customer_first_order": f"""
SELECT summary_date, customernumber, 1 AS new_customer_paid_apd FROM (
  SELECT customernumber, min(CAST(orderdate AS DATE)) AS summary_date FROM wh_orders
  GROUP BY customernumber) t WHERE summary_date >= DATE '{d}'""",
    }


def _next_day(d: str) -> str:
    import datetime as dt
    return (dt.date.fromisoformat(d) + dt.timedelta(days=1)).isoformat() + " 00:00:00"


def customer_branch_sql(name: str, d: str = "2024-11-15") -> str:
    return warehouse_ctes(_next_day(d)) + _customer_branches(d)[name]


DAILY_MEASURES = {
    "customer_ordered": ["order_count", "order_apd", "ordered_amount", "order_cost_amount",
                         "order_mrp_amount"],
    "customer_cancelled": ["cancelled_order_count", "cancelled_order_amount",
                           "cancelled_order_apd"],
    "customer_shipped": ["shipped_order_count", "shipped_order_amount", "shipped_order_apd"],
    "customer_payments": ["payment_apd", "payment_amount"],
    "customer_new": ["new_customer_apd"],
    "customer_first_order": ["new_customer_paid_apd"],
}


def daily_customer_summary_sql(d: str = "2024-11-15", cut_day: str | None = None) -> str:
    """The six branches joined on (day, customer); 0 where a branch has no row."""
    branches = _customer_branches(cut_day or d)
    ctes = [f"b_{n} AS ({sql})" for n, sql in branches.items()]
    keys = " UNION ".join(f"SELECT summary_date, customernumber FROM b_{n}" for n in branches)
    cols, joins = [], []
    for n, ms in DAILY_MEASURES.items():
        joins.append(f"LEFT JOIN b_{n} USING (summary_date, customernumber)")
        for m in ms:
            cols.append(f"CASE WHEN b_{n}.customernumber IS NULL THEN 0 ELSE b_{n}.{m} END AS {m}")
    return (warehouse_ctes(_next_day(d)) + ",\n" + ",\n".join(ctes) +
            f", k AS ({keys})\nSELECT summary_date, customernumber, " + ", ".join(cols) +
            f", TIMESTAMP '{d} 00:00:00' AS dw_create_timestamp, "
            f"(SELECT max(etl_batch_no) FROM batch_calendar WHERE etl_batch_date <= DATE '{d}')"
            f" AS etl_batch_no, DATE '{d}' AS etl_batch_date FROM k " + " ".join(joins))


def product_sql(d: str = "2024-11-15", cut_day: str | None = None) -> dict[str, str]:
    cut_day = cut_day or d
    ordered = f"""
SELECT CAST(orderdate AS DATE) AS summary_date, productcode,
       count(DISTINCT customernumber) AS customer_apd,
       sum(quantityordered * priceeach) AS product_cost_amount,
       sum(quantityordered * msrp) AS product_mrp_amount
FROM star WHERE CAST(orderdate AS DATE) >= DATE '{cut_day}' GROUP BY 1, 2"""
    cancelled = f"""
SELECT CAST(cancelleddate AS DATE) AS summary_date, productcode,
       count(DISTINCT productcode) AS cancelled_product_qty,
       sum(quantityordered * priceeach) AS cancelled_cost_amount,
       sum(quantityordered * msrp) AS cancelled_mrp_amount, 1 AS cancelled_order_apd
FROM star WHERE status = 'Cancelled' AND CAST(cancelleddate AS DATE) >= DATE '{cut_day}'
GROUP BY 1, 2"""
    ctes = warehouse_ctes(_next_day(d))
    both = f"""
, o AS ({ordered}), c AS ({cancelled})
SELECT coalesce(o.summary_date, c.summary_date) AS summary_date,
       coalesce(o.productcode, c.productcode) AS productcode,
       CASE WHEN c.productcode IS NULL THEN o.customer_apd WHEN o.productcode IS NULL THEN 0
            ELSE greatest(coalesce(o.customer_apd, 0), 0) END AS customer_apd,
       CASE WHEN c.productcode IS NULL THEN o.product_cost_amount WHEN o.productcode IS NULL THEN 0
            ELSE greatest(coalesce(o.product_cost_amount, 0), 0) END AS product_cost_amount,
       CASE WHEN c.productcode IS NULL THEN o.product_mrp_amount WHEN o.productcode IS NULL THEN 0
            ELSE greatest(coalesce(o.product_mrp_amount, 0), 0) END AS product_mrp_amount,
       CASE WHEN o.productcode IS NULL THEN c.cancelled_product_qty WHEN c.productcode IS NULL THEN 0
            ELSE greatest(coalesce(c.cancelled_product_qty, 0), 0) END AS cancelled_product_qty,
       CASE WHEN o.productcode IS NULL THEN c.cancelled_cost_amount WHEN c.productcode IS NULL THEN 0
            ELSE greatest(coalesce(c.cancelled_cost_amount, 0), 0) END AS cancelled_cost_amount,
       CASE WHEN o.productcode IS NULL THEN c.cancelled_mrp_amount WHEN c.productcode IS NULL THEN 0
            ELSE greatest(coalesce(c.cancelled_mrp_amount, 0), 0) END AS cancelled_mrp_amount,
       CASE WHEN o.productcode IS NULL THEN c.cancelled_order_apd WHEN c.productcode IS NULL THEN 0
            ELSE greatest(coalesce(c.cancelled_order_apd, 0), 0) END AS cancelled_order_apd,
       TIMESTAMP '{d} 00:00:00' AS dw_create_timestamp,
       (SELECT max(etl_batch_no) FROM batch_calendar WHERE etl_batch_date <= DATE '{d}')
         AS etl_batch_no, DATE '{d}' AS etl_batch_date
FROM o FULL OUTER JOIN c USING (summary_date, productcode)"""
    return {"product_ordered": ctes + ordered, "product_cancelled": ctes + cancelled,
            "daily_product_summary": ctes + both}


def monthly_product_summary_sql(d: str = "2024-11-15") -> str:
    daily = product_sql(d, cut_day=d[:8] + "01")["daily_product_summary"]
    return f"""
SELECT CAST(date_trunc('month', summary_date) AS DATE), productcode, sum(customer_apd),
       CASE WHEN sum(customer_apd) > 0 THEN 1 ELSE 0 END, sum(product_cost_amount),
       sum(product_mrp_amount), sum(cancelled_product_qty), sum(cancelled_cost_amount),
       sum(cancelled_mrp_amount), sum(cancelled_order_apd),
       CASE WHEN sum(cancelled_order_apd) > 0 THEN 1 ELSE 0 END, TIMESTAMP '{d} 00:00:00',
       max(etl_batch_no), DATE '{d}'
FROM ({daily}) daily GROUP BY 1, 2"""


def monthly_customer_summary_sql(d: str = "2024-11-15") -> str:
    month = d[:8] + "01"
    daily = daily_customer_summary_sql(d, cut_day=month)
    flags = {"order_apm": "order_apd", "cancelled_order_apm": "cancelled_order_apd",
             "shipped_order_apm": "shipped_order_apd", "payment_apm": "payment_apd",
             "new_customer_apm": "new_customer_apd",
             "new_customer_paid_apm": "new_customer_paid_apd"}
    order = ["order_count", "order_apd", "order_apm", "ordered_amount", "order_cost_amount",
             "order_mrp_amount", "cancelled_order_count", "cancelled_order_amount",
             "cancelled_order_apd", "cancelled_order_apm", "shipped_order_count",
             "shipped_order_amount", "shipped_order_apd", "shipped_order_apm", "payment_apd",
             "payment_apm", "payment_amount", "new_customer_apd", "new_customer_apm",
             "new_customer_paid_apd", "new_customer_paid_apm"]
    cols = [f"CASE WHEN sum({flags[c]}) > 0 THEN 1 ELSE 0 END AS {c}" if c in flags
            else f"sum({c}) AS {c}" for c in order]
    return (f"SELECT CAST(date_trunc('month', summary_date) AS DATE) AS start_of_the_month_date,"
            f" customernumber, {', '.join(cols)}, TIMESTAMP '{d} 00:00:00' AS dw_create_timestamp,"
            f" max(etl_batch_no) AS etl_batch_no, DATE '{d}' AS etl_batch_date"
            f" FROM ({daily}) daily WHERE summary_date >= DATE '{month}' GROUP BY 1, 2")


ORDER_STATUS_SNAPSHOT = warehouse_ctes("2024-11-16 00:00:00") + """
SELECT status, count(*) AS order_count FROM cur_orders GROUP BY status"""

LATE_SHIPMENTS_MONTHLY = warehouse_ctes(None) + """
SELECT CAST(date_trunc('month', shippeddate) AS DATE) AS ship_month, count(*) AS shipped_orders,
       count(*) FILTER (WHERE requireddate IS NOT NULL AND shippeddate > requireddate) AS late_orders,
       CAST(count(*) FILTER (WHERE requireddate IS NOT NULL AND shippeddate > requireddate) AS DOUBLE)
         / count(*) AS late_share
FROM cur_orders WHERE shippeddate IS NOT NULL GROUP BY 1"""

ORDER_FULFILLMENT_DAYS = warehouse_ctes(None) + """
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, count(*) AS shipped_orders,
       avg(date_diff('day', CAST(orderdate AS DATE), CAST(shippeddate AS DATE))) AS avg_days,
       max(date_diff('day', CAST(orderdate AS DATE), CAST(shippeddate AS DATE))) AS max_days,
       min(date_diff('day', CAST(orderdate AS DATE), CAST(shippeddate AS DATE))) AS min_days
FROM cur_orders WHERE orderdate IS NOT NULL AND shippeddate IS NOT NULL GROUP BY 1"""

INVENTORY_VALUE_BY_LINE = warehouse_ctes("2025-01-01 00:00:00") + """
SELECT productline, count(*) AS products, sum(quantityinstock) AS units,
       sum(quantityinstock * buyprice) AS cost_value, sum(quantityinstock * msrp) AS list_value
FROM cur_products GROUP BY productline"""

CUSTOMER_BALANCE = warehouse_ctes("2025-01-01 00:00:00") + """
, shipped AS (SELECT customernumber, sum(quantityordered * priceeach) AS s FROM star
              WHERE status = 'Shipped' GROUP BY 1),
  paid AS (SELECT customernumber, sum(amount) AS p FROM wh_payments GROUP BY 1)
SELECT c.customernumber, coalesce(s, 0) AS shipped_amount, coalesce(p, 0) AS paid_amount,
       coalesce(s, 0) - coalesce(p, 0) AS balance
FROM cur_customers c LEFT JOIN shipped USING (customernumber) LEFT JOIN paid USING (customernumber)"""

PAYMENTS_MONTHLY_BY_COUNTRY = warehouse_ctes(None) + """
SELECT CAST(date_trunc('month', p.paymentdate) AS DATE) AS pay_month, c.country,
       count(*) AS payments, count(DISTINCT p.customernumber) AS customers,
       sum(p.amount) AS paid_amount
FROM cur_payments p LEFT JOIN cur_customers c USING (customernumber)
WHERE p.paymentdate IS NOT NULL GROUP BY 1, 2"""

OFFICE_HEADCOUNT = warehouse_ctes("2025-01-01 00:00:00") + """
SELECT o.officecode, o.city, o.country, count(e.employeenumber) AS headcount,
       count(*) FILTER (WHERE e.jobtitle = 'Sales Rep') AS reps
FROM cur_offices o LEFT JOIN cur_employees e ON e.officecode = o.officecode
GROUP BY 1, 2, 3"""

DEDUPE_STAGED_LATEST = warehouse_ctes(None) + """
SELECT * FROM cur_orderdetails"""

ORDER_TOTALS = warehouse_ctes(None) + """
SELECT o.ordernumber, o.customernumber, o.status, count(l.productcode) AS line_count,
       coalesce(sum(l.quantityordered), 0) AS total_quantity,
       coalesce(sum(l.quantityordered * l.priceeach), 0) AS order_amount
FROM cur_orders o LEFT JOIN cur_orderdetails l USING (ordernumber) GROUP BY 1, 2, 3"""

MONTHLY_ORDERED_BY_PRODUCT_LINE = warehouse_ctes("2025-01-01 00:00:00") + """
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, productline,
       count(DISTINCT ordernumber) AS order_count, sum(quantityordered) AS quantity,
       sum(quantityordered * priceeach) AS ordered_amount
FROM star WHERE orderdate IS NOT NULL GROUP BY 1, 2"""

PRODUCT_MARGIN_MONTHLY = warehouse_ctes("2025-01-01 00:00:00") + """
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, productcode,
       sum(quantityordered) AS quantity, sum(quantityordered * priceeach) AS sale_amount,
       sum(quantityordered * buyprice) AS cost_amount,
       sum(quantityordered * priceeach) - sum(quantityordered * buyprice) AS margin
FROM star WHERE status <> 'Cancelled' AND orderdate IS NOT NULL GROUP BY 1, 2"""

CANCELLATION_RATE_BY_PRODUCT_LINE = warehouse_ctes("2025-01-01 00:00:00") + """
SELECT productline, count(*) AS total_lines,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_lines,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE) / count(*) AS cancel_rate,
       coalesce(sum(quantityordered * priceeach) FILTER (WHERE status = 'Cancelled'), 0)
         AS cancelled_amount
FROM star GROUP BY 1"""

TOP_CUSTOMERS_BY_PAYMENTS = warehouse_ctes(None) + """
SELECT CAST(row_number() OVER (ORDER BY paid_amount DESC, customernumber) AS INTEGER) AS rank,
       customernumber, customername, payment_count, paid_amount FROM (
  SELECT p.customernumber, c.customername, count(*) AS payment_count, sum(p.amount) AS paid_amount
  FROM cur_payments p JOIN cur_customers c USING (customernumber) GROUP BY 1, 2) t
ORDER BY paid_amount DESC, customernumber LIMIT 20"""


def _two_batch_load(table: str, day: str, out_key: str, attrs: list[str],
                    with_ids: str | None) -> str:
    """A dimension after the initial batch (2024-07-01) and one batch up to ``day``."""
    cols = COLUMNS[table]
    key = KEYS[table][0]
    text = [c for c in attrs if c not in ("creditlimit", "salesrepemployeenumber")]
    clean = ", ".join(f"nullif({c}, '') AS {c}" if c in text else c for c in attrs)
    b1 = current_cte(table, "2024-07-02 00:00:00").replace(f"cur_{table} AS", "b1_raw AS", 1)
    b2 = current_cte(table, _next_day(day)).replace(f"cur_{table} AS", "b2_raw AS", 1)
    ids = ""
    id_col = ""
    if with_ids:
        ids = (f", ids AS (SELECT {key}, row_number() OVER (ORDER BY {key}) AS i FROM b1 UNION ALL "
               f"SELECT {key}, (SELECT count(*) FROM b1) + row_number() OVER (ORDER BY {key}) "
               f"FROM b2 WHERE {key} NOT IN (SELECT {key} FROM b1))")
        id_col = f", ids.i AS {with_ids}"
    pick = ", ".join(f"CASE WHEN b2.{key} IS NOT NULL THEN b2.{c} ELSE b1.{c} END AS {c}"
                     for c in attrs)
    return (f"WITH {b1}, {b2}, "
            f"b1 AS (SELECT {key}, {clean}, create_timestamp, update_timestamp FROM b1_raw), "
            f"b2 AS (SELECT {key}, {clean}, create_timestamp, update_timestamp FROM b2_raw "
            f"WHERE update_timestamp >= TIMESTAMP '2024-07-02 00:00:00'){ids} "
            f"SELECT coalesce(b1.{key}, b2.{key}) AS {out_key}, {pick}, "
            f"coalesce(b1.create_timestamp, b2.create_timestamp) AS src_create_timestamp, "
            f"CASE WHEN b2.{key} IS NOT NULL THEN b2.update_timestamp ELSE b1.update_timestamp END "
            f"AS src_update_timestamp{id_col}, "
            f"CASE WHEN b2.{key} IS NOT NULL THEN TIMESTAMP '{day} 00:00:00' "
            f"ELSE TIMESTAMP '2024-07-01 00:00:00' END AS dw_update_timestamp, "
            f"CASE WHEN b2.{key} IS NOT NULL THEN 2 ELSE 1 END AS etl_batch_no, "
            f"CASE WHEN b2.{key} IS NOT NULL THEN DATE '{day}' ELSE DATE '2024-07-01' END "
            f"AS etl_batch_date "
            f"FROM b1 FULL OUTER JOIN b2 ON b1.{key} = b2.{key}"
            + (f" JOIN ids ON ids.{key} = coalesce(b1.{key}, b2.{key})" if with_ids else ""))


LOAD_OFFICES = _two_batch_load(
    "offices", "2024-11-15", "officecode",
    ["city", "phone", "addressline1", "addressline2", "state", "country", "postalcode",
     "territory"], None)

LOAD_CUSTOMERS = _two_batch_load(
    "customers", "2024-11-15", "src_customernumber",
    ["customername", "contactlastname", "contactfirstname", "phone", "addressline1",
     "addressline2", "city", "state", "postalcode", "country", "salesrepemployeenumber",
     "creditlimit"], "dw_customer_id")


# Per child table: (parent table, child column, parent key).
PARENTS = {"employees": [("offices", "officecode", "officecode")],
           "payments": [("customers", "customernumber", "customernumber")],
           "orders": [("customers", "customernumber", "customernumber")],
           "products": [("productlines", "productline", "productline")],
           "orderdetails": [("orders", "ordernumber", "ordernumber"),
                            ("products", "productcode", "productcode")]}
TEXT = ("lastname", "firstname", "extension", "email", "officecode", "jobtitle", "status",
        "productname", "productline", "productscale", "productvendor")


def _loaded_ctes(table: str, day: str) -> list[str]:
    """``dw_<table>``: its rows after the initial batch (2024-07-01) and one up to ``day``.

    ``born`` is the batch that inserted a row, once all its parents were there; ``ins`` the image
    and parent ids it was inserted with; ``batch`` the last one that staged or inserted it.
    """
    parents, keys = PARENTS.get(table, []), ", ".join(KEYS[table])
    clean = ", ".join(f"nullif({c}, '') AS {c}" if c in TEXT and c not in KEYS[table] else c
                      for c in COLUMNS[table])

    def inserted(rows: str, born: int) -> str:
        joins = "".join(f" JOIN dw_{p} ON s.{c} = dw_{p}.{k}" + (" AND dw_{}.born = 1".format(p)
                        if born == 1 else "") for p, c, k in parents)
        ids = "".join(f", dw_{p}.id AS {p}_id" for p, _, _ in parents)
        return f"SELECT s.*{ids}, {born} AS born FROM {rows} s{joins}"

    out = [cte for p, _, _ in parents for cte in _loaded_ctes(p, day)]
    for n, cutoff, since in ((1, "2024-07-02 00:00:00", "0001-01-01"), (2, _next_day(day), "2024-07-02")):
        out += [current_cte(table, cutoff).replace(f"cur_{table} AS", f"raw{n}_{table} AS", 1),
                f"s{n}_{table} AS (SELECT {clean} FROM raw{n}_{table} "
                f"WHERE update_timestamp >= TIMESTAMP '{since} 00:00:00')"]
    return out + [
        f"last_{table} AS (SELECT *, 2 AS staged FROM s2_{table} UNION ALL "
        f"SELECT *, 1 FROM s1_{table} ANTI JOIN s2_{table} USING ({keys}))",
        f"one_{table} AS ({inserted(f's1_{table}', 1)})",
        f"ins_{table} AS (SELECT * FROM one_{table} UNION ALL " + inserted(
            f"(SELECT * EXCLUDE (staged) FROM last_{table} ANTI JOIN one_{table} USING ({keys}))", 2)
        + ")",
        f"dw_{table} AS (SELECT l.*, i AS ins, i.born, greatest(l.staged, i.born) AS batch, "
        f"row_number() OVER (ORDER BY i.born, {', '.join('l.' + k for k in KEYS[table])}) AS id "
        f"FROM last_{table} l JOIN ins_{table} i USING ({keys}))"]


def _loaded(table: str, columns: str, day: str = "2024-11-15") -> str:
    return (f"WITH {', '.join(dict.fromkeys(_loaded_ctes(table, day)))} SELECT {columns}, "
            f"CASE batch WHEN 1 THEN TIMESTAMP '2024-07-01' ELSE TIMESTAMP '{day}' END, batch, "
            f"CASE batch WHEN 1 THEN DATE '2024-07-01' ELSE DATE '{day}' END FROM dw_{table} t")


LOAD_EMPLOYEES = _loaded("employees", """
employeenumber, lastname, firstname, extension, email, officecode, reportsto, jobtitle,
ins.create_timestamp, update_timestamp, id, TRY_CAST(ins.officecode AS BIGINT),
coalesce((SELECT m.id FROM dw_employees m WHERE m.employeenumber = t.reportsto),
         (SELECT m.id FROM dw_employees m WHERE m.employeenumber = t.ins.reportsto
          AND m.born = 1 AND t.born = 1))""")
LOAD_PAYMENTS = _loaded("payments", """
ins.customernumber, checknumber, paymentdate, amount, ins.customers_id, ins.create_timestamp,
update_timestamp""")
LOAD_ORDERS = _loaded("orders", """
ordernumber, orderdate, requireddate, shippeddate, status, customernumber, cancelleddate, id,
ins.customers_id, ins.create_timestamp, update_timestamp""")
LOAD_PRODUCTLINES = _loaded("productlines", "productline, id, ins.create_timestamp, update_timestamp")
LOAD_PRODUCTS = _loaded("products", """
productcode, productname, productline, productscale, productvendor, quantityinstock, buyprice,
msrp, id, ins.productlines_id, ins.create_timestamp, update_timestamp""")
LOAD_ORDERDETAILS = _loaded("orderdetails", """
ordernumber, productcode, quantityordered, priceeach, orderlinenumber, ins.orders_id,
ins.products_id, ins.create_timestamp, update_timestamp""")

RESOLVE_MANAGERS = "WITH " + current_cte("employees", "2024-11-16 00:00:00") + """
, ids AS (SELECT *, row_number() OVER (ORDER BY employeenumber) AS id FROM cur_employees)
SELECT e.employeenumber, e.reportsto, e.id, m.id
FROM ids e LEFT JOIN ids m ON m.employeenumber = e.reportsto"""

ASSIGN_SURROGATE_KEYS = """
WITH firsts AS (SELECT customernumber, CASE WHEN min(update_timestamp) < TIMESTAMP '2024-07-02'
                                            THEN 1 ELSE 2 END AS batch
                FROM src_customers WHERE update_timestamp < TIMESTAMP '2024-11-16' GROUP BY 1)
SELECT customernumber, row_number() OVER (ORDER BY batch, customernumber), batch FROM firsts"""

EXTRACT_INCREMENTAL = "WITH " + current_cte("orders", "2024-11-16 00:00:00") + """
SELECT * FROM cur_orders WHERE update_timestamp >= (
  SELECT max(etl_batch_date) FROM batch_calendar WHERE etl_batch_date < DATE '2024-11-15')"""

EXTRACT_SNAPSHOT = "WITH " + current_cte("customers", "2024-11-16 00:00:00") + """
SELECT * FROM cur_customers"""

# Empty texts come back from CSV as NULL.
LAND_EXTRACTS_CSV = """
SELECT customernumber, """ + ", ".join(
    f"nullif({c}, '')" for c in COLUMNS["customers"][1:11]) + """,
       salesrepemployeenumber, creditlimit, create_timestamp, update_timestamp FROM src_customers"""

SALES_STAR_LINES = warehouse_ctes("2024-11-16 00:00:00") + """
SELECT ordernumber, productcode, customernumber, CAST(orderdate AS DATE), status, country,
       productline, quantityordered, priceeach, buyprice, msrp, quantityordered * priceeach
FROM star JOIN cur_customers USING (customernumber)"""


def _dedupe_by_time(table: str) -> str:
    """Per (key, update time), the greatest row: exact repeats count once."""
    cols = COLUMNS[table]
    keys = KEYS[table]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c not in keys
                     and c != "update_timestamp")
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"{', '.join(keys)}, update_timestamp ORDER BY {ties}) AS rn FROM src_{table}) t "
            f"WHERE rn = 1")


PRODUCT_PRICE_CHANGES = f"""
SELECT productcode, update_timestamp AS changed_at, old_msrp, msrp AS new_msrp,
       CASE WHEN old_msrp IS NULL OR msrp IS NULL OR old_msrp = 0 THEN NULL
            ELSE CAST(msrp AS DOUBLE) / CAST(old_msrp AS DOUBLE) - 1 END AS change_ratio
FROM (SELECT *, lag(msrp) OVER w AS old_msrp, row_number() OVER w AS n
      FROM ({_dedupe_by_time("products")}) v
      WINDOW w AS (PARTITION BY productcode ORDER BY update_timestamp)) t
WHERE n > 1 AND old_msrp IS DISTINCT FROM msrp"""

DAILY_ORDER_STATUS_TRANSITIONS = f"""
SELECT CAST(update_timestamp AS DATE) AS change_day, status, count(*) AS transitions
FROM (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS n
      FROM ({_dedupe_by_time("orders")}) v
      WINDOW w AS (PARTITION BY ordernumber ORDER BY update_timestamp)) t
WHERE n = 1 OR prev IS DISTINCT FROM status GROUP BY 1, 2"""


def _first_rows(table: str) -> str:
    cols = COLUMNS[table]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c != "update_timestamp")
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(KEYS[table])} "
            f"ORDER BY update_timestamp, {ties}) AS rn FROM src_{table}) t WHERE rn = 1")


LATE_ARRIVING_ROWS = f"""
SELECT 'src_orders' AS table_name, CAST(ordernumber AS VARCHAR) AS row_key,
       CAST(orderdate AS DATE) AS business_day, CAST(create_timestamp AS DATE) AS arrival_day,
       date_diff('day', CAST(orderdate AS DATE), CAST(create_timestamp AS DATE)) AS lag_days
FROM ({_first_rows("orders")}) o
WHERE orderdate IS NOT NULL AND CAST(create_timestamp AS DATE) > CAST(orderdate AS DATE)
UNION ALL
SELECT 'src_payments', checknumber, CAST(paymentdate AS DATE), CAST(create_timestamp AS DATE),
       date_diff('day', CAST(paymentdate AS DATE), CAST(create_timestamp AS DATE))
FROM ({_first_rows("payments")}) p
WHERE paymentdate IS NOT NULL AND CAST(create_timestamp AS DATE) > CAST(paymentdate AS DATE)"""

CREDIT_LIMIT_AS_OF_ORDER = warehouse_ctes(None) + f"""
, v AS ({_dedupe_by_time("customers")})
SELECT o.ordernumber, o.customernumber, o.create_timestamp, v.creditlimit AS creditlimit_at_entry,
       v.customernumber IS NOT NULL AS known_customer_at_entry
FROM cur_orders o ASOF LEFT JOIN v
  ON o.customernumber = v.customernumber AND o.create_timestamp >= v.update_timestamp"""

LINES_AT_HISTORIC_MSRP = warehouse_ctes(None) + f"""
, v AS ({_dedupe_by_time("products")}),
  l AS (SELECT l.ordernumber, l.productcode, l.quantityordered, CAST(o.orderdate AS DATE) AS order_day,
               CAST(CAST(o.orderdate AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS cutoff
        FROM cur_orderdetails l JOIN cur_orders o USING (ordernumber) WHERE o.orderdate IS NOT NULL)
SELECT l.ordernumber, l.productcode, l.quantityordered, l.order_day, v.msrp AS msrp_at_order,
       l.quantityordered * v.msrp AS mrp_amount_at_order
FROM l ASOF LEFT JOIN v ON l.productcode = v.productcode AND l.cutoff > v.update_timestamp"""

CUSTOMER_FIRST_ORDER_COHORTS = warehouse_ctes(None) + """
, a AS (SELECT DISTINCT customernumber, CAST(date_trunc('month', orderdate) AS DATE) AS m
        FROM cur_orders WHERE orderdate IS NOT NULL
          AND customernumber IN (SELECT customernumber FROM cur_customers)),
  c AS (SELECT customernumber, min(m) AS cohort_month FROM a GROUP BY 1),
  s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, a.m AS activity_month,
       CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size
FROM a JOIN c USING (customernumber) JOIN s USING (cohort_month) GROUP BY 1, 2, 3, 5"""

CUSTOMER_RECENCY_FREQUENCY = warehouse_ctes("2025-01-01 00:00:00") + """
, o AS (SELECT * FROM cur_orders WHERE orderdate IS NOT NULL AND status <> 'Cancelled'
          AND customernumber IN (SELECT customernumber FROM cur_customers)),
  a AS (SELECT ordernumber, sum(quantityordered * priceeach) AS amount FROM cur_orderdetails GROUP BY 1)
SELECT customernumber, max(CAST(orderdate AS DATE)) AS last_order_day,
       CAST(date_diff('day', max(CAST(orderdate AS DATE)), DATE '2024-12-31') AS INTEGER) AS days_since_last,
       count(*) AS order_count, coalesce(sum(amount), 0) AS ordered_amount
FROM o LEFT JOIN a USING (ordernumber) GROUP BY 1"""

SALES_REP_MONTHLY_PERFORMANCE = warehouse_ctes("2025-01-01 00:00:00") + """
, a AS (SELECT ordernumber, sum(quantityordered * priceeach) AS amount FROM cur_orderdetails
        WHERE productcode IN (SELECT productcode FROM wh_products) GROUP BY 1)
SELECT CAST(date_trunc('month', o.orderdate) AS DATE) AS order_month, c.salesrepemployeenumber,
       count(DISTINCT o.customernumber) AS customers, count(DISTINCT o.ordernumber) AS order_count,
       count(DISTINCT o.ordernumber) FILTER (WHERE o.status = 'Cancelled') AS cancelled_orders,
       coalesce(sum(a.amount), 0) AS ordered_amount
FROM wh_orders o JOIN cur_customers c USING (customernumber) LEFT JOIN a USING (ordernumber)
WHERE o.orderdate IS NOT NULL GROUP BY 1, 2"""


def _key_null(table: str) -> str:
    return " OR ".join(f"{k} IS NULL" for k in KEYS[table])


VALIDATE_EXTRACTS = "\nUNION ALL\n".join(
    [f"SELECT 'src_{t}' AS table_name, 'null_key' AS rule, "
     f"count(*) FILTER (WHERE {_key_null(t)}) AS violations FROM src_{t}\n"
     f"UNION ALL SELECT 'src_{t}', 'update_before_create', "
     f"count(*) FILTER (WHERE update_timestamp < create_timestamp) FROM src_{t}" for t in COLUMNS]
    + ["SELECT 'src_orderdetails', 'nonpositive_quantity', count(*) FILTER (WHERE quantityordered <= 0)"
       " FROM src_orderdetails",
       "SELECT 'src_orderdetails', 'null_price', count(*) FILTER (WHERE priceeach IS NULL)"
       " FROM src_orderdetails",
       "SELECT 'src_orders', 'unknown_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN "
       "('In Process', 'Shipped', 'Cancelled', 'On Hold', 'Disputed', 'Resolved')) FROM src_orders",
       "SELECT 'src_orders', 'null_orderdate', count(*) FILTER (WHERE orderdate IS NULL) FROM src_orders",
       "SELECT 'src_payments', 'negative_amount', count(*) FILTER (WHERE amount < 0) FROM src_payments",
       "SELECT 'src_payments', 'null_paymentdate', count(*) FILTER (WHERE paymentdate IS NULL)"
       " FROM src_payments"])

EXACT_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"SELECT 'src_{t}' AS table_name, (SELECT count(*) FROM src_{t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM src_{t})) AS distinct_rows, "
    f"(SELECT count(*) FROM src_{t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_{t})) "
    f"AS repeated_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(KEYS[t])} FROM src_{t})) AS keys, "
    f"(SELECT count(*) FROM (SELECT {', '.join(KEYS[t])} FROM (SELECT DISTINCT * FROM src_{t}) d "
    f"GROUP BY {', '.join(KEYS[t])} HAVING count(*) > 1)) AS versioned_keys" for t in COLUMNS)

_RELATIONS = (("orders", "customernumber", "customers", "customernumber"),
              ("payments", "customernumber", "customers", "customernumber"),
              ("orderdetails", "ordernumber", "orders", "ordernumber"),
              ("orderdetails", "productcode", "products", "productcode"),
              ("products", "productline", "productlines", "productline"),
              ("employees", "officecode", "offices", "officecode"),
              ("employees", "reportsto", "employees", "employeenumber"),
              ("customers", "salesrepemployeenumber", "employees", "employeenumber"))

ORPHAN_REPORT = warehouse_ctes(None) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS relation, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {col} NOT IN (SELECT {pcol} FROM cur_{p} WHERE {pcol} IS NOT NULL)) "
    f"AS orphan_rows FROM cur_{c} WHERE {col} IS NOT NULL" for c, col, p, pcol in _RELATIONS)


HOLD_BACK_ORPHANS = warehouse_ctes("2024-11-16 00:00:00") + """
, held_orders AS (SELECT * FROM cur_orders WHERE customernumber NOT IN
                  (SELECT customernumber FROM cur_customers))
SELECT DISTINCT * FROM (
  SELECT 'src_orders' AS table_name, CAST(ordernumber AS VARCHAR) AS row_key,
         'src_customers' AS missing_parent FROM held_orders
  UNION ALL SELECT 'src_payments', checknumber, 'src_customers' FROM cur_payments
   WHERE customernumber NOT IN (SELECT customernumber FROM cur_customers)
  UNION ALL SELECT 'src_orderdetails', CAST(ordernumber AS VARCHAR) || '|' || productcode, 'src_orders'
   FROM cur_orderdetails WHERE ordernumber NOT IN (SELECT ordernumber FROM cur_orders)
      OR ordernumber IN (SELECT ordernumber FROM held_orders)
  UNION ALL SELECT 'src_orderdetails', CAST(ordernumber AS VARCHAR) || '|' || productcode, 'src_products'
   FROM cur_orderdetails WHERE productcode NOT IN (SELECT productcode FROM cur_products)
  UNION ALL SELECT 'src_products', productcode, 'src_productlines' FROM cur_products
   WHERE productline IS NULL OR productline NOT IN (SELECT productline FROM cur_productlines)) t"""

SALES_BY_TERRITORY_MONTH = warehouse_ctes("2025-01-01 00:00:00") + """
, terr AS (SELECT c.customernumber, f.territory FROM cur_customers c
           LEFT JOIN cur_employees e ON e.employeenumber = c.salesrepemployeenumber
           LEFT JOIN cur_offices f ON f.officecode = e.officecode)
SELECT CAST(date_trunc('month', s.orderdate) AS DATE) AS order_month, terr.territory,
       count(DISTINCT s.customernumber) AS customers, count(DISTINCT s.ordernumber) AS order_count,
       sum(s.quantityordered * s.priceeach) AS ordered_amount
FROM star s LEFT JOIN terr USING (customernumber) WHERE s.orderdate IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_SALES_REP = warehouse_ctes("2024-11-16 00:00:00") + """
SELECT c.customernumber, c.customername, c.salesrepemployeenumber, e.lastname AS rep_lastname,
       e.firstname AS rep_firstname, e.officecode AS rep_officecode, f.territory AS rep_territory
FROM cur_customers c LEFT JOIN cur_employees e ON e.employeenumber = c.salesrepemployeenumber
LEFT JOIN cur_offices f ON f.officecode = e.officecode"""

TOP_PRODUCTS_MONTHLY = warehouse_ctes("2025-01-01 00:00:00") + """
SELECT order_month, rank, productcode, units FROM (
  SELECT order_month, productcode, units,
         CAST(row_number() OVER (PARTITION BY order_month ORDER BY units DESC,
              CAST(productcode AS BLOB)) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, productcode,
               sum(quantityordered) AS units FROM star WHERE orderdate IS NOT NULL GROUP BY 1, 2) u) r
WHERE rank <= 10"""

CREDIT_LIMIT_EXPOSURE = warehouse_ctes("2025-01-01 00:00:00") + """
, o AS (SELECT customernumber, sum(quantityordered * priceeach) AS open_amount FROM star
        WHERE status IN ('In Process', 'On Hold') GROUP BY 1)
SELECT c.customernumber, c.creditlimit, o.open_amount, o.open_amount - c.creditlimit AS excess
FROM cur_customers c JOIN o USING (customernumber)
WHERE c.creditlimit IS NOT NULL AND o.open_amount > c.creditlimit"""



def _backfill(table: str, value: str, until: str) -> str:
    cols = COLUMNS[table]
    key = KEYS[table][0]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c not in (key, "update_timestamp"))
    return f"""
SELECT {key}, {value}, day AS effective_from_date,
       lead(day) OVER (PARTITION BY {key} ORDER BY day) AS effective_to_date,
       CASE WHEN lead(day) OVER (PARTITION BY {key} ORDER BY day) IS NULL THEN 1 ELSE 0 END
         AS dw_active_record_ind
FROM (SELECT *, lag({value}) OVER (PARTITION BY {key} ORDER BY day) AS prev,
             row_number() OVER (PARTITION BY {key} ORDER BY day) AS n
      FROM (SELECT *, CAST(update_timestamp AS DATE) AS day, row_number() OVER (
              PARTITION BY {key}, CAST(update_timestamp AS DATE)
              ORDER BY update_timestamp DESC, {ties}) AS rn
            FROM src_{table} WHERE update_timestamp < TIMESTAMP '{until}') d WHERE rn = 1) t
WHERE n = 1 OR prev IS DISTINCT FROM {value}"""


BACKFILL_CUSTOMER_HISTORY = _backfill("customers", "creditlimit", "2025-01-01 00:00:00")
BACKFILL_PRODUCT_HISTORY = _backfill("products", "msrp", "2025-01-01 00:00:00")

RECEIVABLES_AGING = warehouse_ctes("2025-01-01 00:00:00") + """
, amounts AS (SELECT customernumber, ordernumber, CAST(shippeddate AS DATE) AS shipped,
                     CAST(sum(quantityordered * priceeach) AS DECIMAL(38, 8)) AS amount
              FROM star WHERE status = 'Shipped' GROUP BY 1, 2, 3)
, credit AS (SELECT customernumber, sum(amount) AS credit FROM (
               SELECT customernumber, amount FROM wh_payments
               UNION ALL SELECT customernumber, -amount FROM amounts WHERE amount < 0) c GROUP BY 1)
, due AS (SELECT a.*, greatest(coalesce(credit, 0), 0) AS credit, sum(amount) OVER (
            PARTITION BY customernumber ORDER BY shipped NULLS FIRST, ordernumber) AS so_far
          FROM amounts a LEFT JOIN credit USING (customernumber) WHERE amount > 0)
, unpaid AS (SELECT customernumber, DATE '2024-12-31' - shipped AS age,
                    least(amount, greatest(so_far - credit, 0)) AS amount FROM due)
SELECT customernumber, sum(amount), coalesce(sum(amount) FILTER (age <= 30), 0),
       coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0),
       coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0),
       coalesce(sum(amount) FILTER (age > 90 OR age IS NULL), 0)
FROM unpaid WHERE amount > 0 GROUP BY 1"""

ALLOCATE_STOCK_TO_OPEN_ORDERS = warehouse_ctes("2025-01-01 00:00:00") + """
, waiting AS (SELECT l.ordernumber, l.productcode, CAST(o.requireddate AS DATE) AS required_day,
                     l.quantityordered, greatest(coalesce(l.quantityordered, 0), 0) AS wanted,
                     greatest(coalesce(p.quantityinstock, 0), 0) AS stock
              FROM wh_lines l JOIN wh_orders o USING (ordernumber) JOIN wh_products p USING (productcode)
              WHERE o.status IN ('In Process', 'On Hold'))
, served AS (SELECT *, least(wanted, greatest(0, stock + wanted - sum(wanted) OVER (
               PARTITION BY productcode ORDER BY required_day NULLS LAST, ordernumber))) AS allocated
             FROM waiting)
SELECT ordernumber, productcode, required_day, quantityordered, allocated, wanted - allocated,
       bool_and(wanted = allocated) OVER (PARTITION BY ordernumber) FROM served"""

PRODUCTS_ORDERED_TOGETHER = warehouse_ctes("2025-01-01 00:00:00") + """
, has AS (SELECT DISTINCT ordernumber, productcode FROM star)
, n AS (SELECT productcode, count(*) AS orders FROM has GROUP BY 1)
SELECT p.a, p.b, p.together, na.orders, nb.orders,
       p.together * (SELECT count(DISTINCT ordernumber) FROM has)::DOUBLE
         / (na.orders::DOUBLE * nb.orders)
FROM (SELECT x.productcode AS a, y.productcode AS b, count(*) AS together
      FROM has x JOIN has y USING (ordernumber) WHERE x.productcode < y.productcode
      GROUP BY 1, 2) p
JOIN n na ON na.productcode = p.a JOIN n nb ON nb.productcode = p.b"""


def _source_changes(table: str) -> str:
    key = " || '|' || ".join(f"CAST({{0}}.{k} AS VARCHAR)" for k in KEYS[table])
    match = " AND ".join(f"o.{k} = n.{k}" for k in KEYS[table])

    def text(side: str, column: str) -> str:
        if column.endswith(("_timestamp", "date")):
            return f"strftime({side}.{column}, '%Y-%m-%d %H:%M:%S.%f')"
        return f"CAST({side}.{column} AS VARCHAR)"

    images = (current_cte(table, "2024-07-02 00:00:00").replace(f"cur_{table}", "o", 1) + ", "
              + current_cte(table, "2024-11-16 00:00:00").replace(f"cur_{table}", "n", 1))
    rows = [f"SELECT 'src_{table}', {key.format('n')}, '', 'added', NULL, NULL FROM n "
            f"WHERE NOT EXISTS (SELECT 1 FROM o WHERE {match})"]
    rows += [f"SELECT 'src_{table}', {key.format('n')}, '{c}', 'changed', {text('o', c)}, "
             f"{text('n', c)} FROM o JOIN n ON {match} WHERE o.{c} IS DISTINCT FROM n.{c}"
             for c in COLUMNS[table] if c not in KEYS[table] and c != "update_timestamp"]
    return f"SELECT * FROM (WITH {images} {' UNION ALL '.join(rows)})"


SOURCE_CHANGE_AUDIT = " UNION ALL ".join(_source_changes(t) for t in COLUMNS)


DISTINCT_CUSTOMERS_BY_PERIOD = warehouse_ctes("2025-01-01 00:00:00") + """,
periods AS (SELECT unnest(['month', 'quarter', 'year']) AS period_type),
days AS (SELECT DISTINCT period_type, CAST(date_trunc(period_type, orderdate) AS DATE) AS period_start,
    CAST(orderdate AS DATE) AS day, productcode, customernumber FROM star, periods WHERE orderdate IS NOT NULL)
SELECT period_type, period_start, productcode, count(DISTINCT customernumber) AS customers,
    count(DISTINCT (day, customernumber)) AS customer_days
FROM days GROUP BY GROUPING SETS ((period_type, period_start, productcode), (period_type, period_start))
"""


def expected_queries() -> dict[str, str]:
    """Every expected-result SQL by the name of the job it states."""
    out = {n: customer_branch_sql(n) for n in DAILY_MEASURES}
    out["daily_customer_summary"] = daily_customer_summary_sql()
    out.update(product_sql())
    out["monthly_customer_summary"] = monthly_customer_summary_sql()
    out["monthly_product_summary"] = monthly_product_summary_sql()
    out.update({
        "order_status_snapshot": ORDER_STATUS_SNAPSHOT,
        "late_shipments_monthly": LATE_SHIPMENTS_MONTHLY,
        "order_fulfillment_days": ORDER_FULFILLMENT_DAYS,
        "inventory_value_by_line": INVENTORY_VALUE_BY_LINE,
        "customer_balance": CUSTOMER_BALANCE,
        "payments_monthly_by_country": PAYMENTS_MONTHLY_BY_COUNTRY,
        "office_headcount": OFFICE_HEADCOUNT,
        "dedupe_staged_latest": DEDUPE_STAGED_LATEST,
        "order_totals": ORDER_TOTALS,
        "monthly_ordered_by_product_line": MONTHLY_ORDERED_BY_PRODUCT_LINE,
        "product_margin_monthly": PRODUCT_MARGIN_MONTHLY,
        "cancellation_rate_by_product_line": CANCELLATION_RATE_BY_PRODUCT_LINE,
        "top_customers_by_payments": TOP_CUSTOMERS_BY_PAYMENTS,
        "load_offices": LOAD_OFFICES,
        "load_customers": LOAD_CUSTOMERS,
        "load_employees": LOAD_EMPLOYEES,
        "load_payments": LOAD_PAYMENTS,
        "load_orders": LOAD_ORDERS,
        "load_productlines": LOAD_PRODUCTLINES,
        "load_products": LOAD_PRODUCTS,
        "load_orderdetails": LOAD_ORDERDETAILS,
        "resolve_managers": RESOLVE_MANAGERS,
        "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS,
        "extract_incremental": EXTRACT_INCREMENTAL,
        "extract_snapshot": EXTRACT_SNAPSHOT,
        "land_extracts_csv": LAND_EXTRACTS_CSV,
        "sales_star_lines": SALES_STAR_LINES,
        "product_price_changes": PRODUCT_PRICE_CHANGES,
        "daily_order_status_transitions": DAILY_ORDER_STATUS_TRANSITIONS,
        "late_arriving_rows": LATE_ARRIVING_ROWS,
        "credit_limit_as_of_order": CREDIT_LIMIT_AS_OF_ORDER,
        "lines_at_historic_msrp": LINES_AT_HISTORIC_MSRP,
        "customer_first_order_cohorts": CUSTOMER_FIRST_ORDER_COHORTS,
        "customer_recency_frequency": CUSTOMER_RECENCY_FREQUENCY,
        "sales_rep_monthly_performance": SALES_REP_MONTHLY_PERFORMANCE,
        "validate_extracts": VALIDATE_EXTRACTS,
        "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
        "orphan_report": ORPHAN_REPORT,
        "hold_back_orphans": HOLD_BACK_ORPHANS,
        "sales_by_territory_month": SALES_BY_TERRITORY_MONTH,
        "customer_sales_rep": CUSTOMER_SALES_REP,
        "top_products_monthly": TOP_PRODUCTS_MONTHLY,
        "credit_limit_exposure": CREDIT_LIMIT_EXPOSURE,
        "receivables_aging": RECEIVABLES_AGING,
        "allocate_stock_to_open_orders": ALLOCATE_STOCK_TO_OPEN_ORDERS,
        "products_ordered_together": PRODUCTS_ORDERED_TOGETHER,
        "source_change_audit": SOURCE_CHANGE_AUDIT,
        "distinct_customers_by_period": DISTINCT_CUSTOMERS_BY_PERIOD,
        "backfill_customer_history": BACKFILL_CUSTOMER_HISTORY,
        "backfill_product_history": BACKFILL_PRODUCT_HISTORY,
    })
    return out
