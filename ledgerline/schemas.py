"""Table specifications of the eight source tables and their warehouse forms.

A spec names the table's columns in source order, its natural key, how the
warehouse renames columns, which attributes a restaging overwrites, its own
surrogate key and the parents a new row must find before it may load.  The
generic extract, stage and upsert jobs are driven by these specs alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(20, 8)
AUDIT = ("create_timestamp", "update_timestamp")
BATCH_STAMPS = ("dw_update_timestamp", "etl_batch_no", "etl_batch_date")


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "offices": _struct([
        ("officecode", T.StringType()), ("city", T.StringType()), ("phone", T.StringType()),
        ("addressline1", T.StringType()), ("addressline2", T.StringType()),
        ("state", T.StringType()), ("country", T.StringType()),
        ("postalcode", T.StringType()), ("territory", T.StringType()),
        ("create_timestamp", TS), ("update_timestamp", TS)]),
    "employees": _struct([
        ("employeenumber", T.LongType()), ("lastname", T.StringType()),
        ("firstname", T.StringType()), ("extension", T.StringType()),
        ("email", T.StringType()), ("officecode", T.StringType()),
        ("reportsto", T.LongType()), ("jobtitle", T.StringType()),
        ("create_timestamp", TS), ("update_timestamp", TS)]),
    "productlines": _struct([
        ("productline", T.StringType()), ("create_timestamp", TS), ("update_timestamp", TS)]),
    "products": _struct([
        ("productcode", T.StringType()), ("productname", T.StringType()),
        ("productline", T.StringType()), ("productscale", T.StringType()),
        ("productvendor", T.StringType()), ("quantityinstock", T.IntegerType()),
        ("buyprice", MONEY), ("msrp", MONEY),
        ("create_timestamp", TS), ("update_timestamp", TS)]),
    "customers": _struct([
        ("customernumber", T.LongType()), ("customername", T.StringType()),
        ("contactlastname", T.StringType()), ("contactfirstname", T.StringType()),
        ("phone", T.StringType()), ("addressline1", T.StringType()),
        ("addressline2", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("postalcode", T.StringType()),
        ("country", T.StringType()), ("salesrepemployeenumber", T.LongType()),
        ("creditlimit", MONEY), ("create_timestamp", TS), ("update_timestamp", TS)]),
    "orders": _struct([
        ("ordernumber", T.LongType()), ("orderdate", TS), ("requireddate", TS),
        ("shippeddate", TS), ("status", T.StringType()), ("customernumber", T.LongType()),
        ("create_timestamp", TS), ("update_timestamp", TS), ("cancelleddate", TS)]),
    "orderdetails": _struct([
        ("ordernumber", T.LongType()), ("productcode", T.StringType()),
        ("quantityordered", T.IntegerType()), ("priceeach", MONEY),
        ("orderlinenumber", T.IntegerType()), ("create_timestamp", TS), ("update_timestamp", TS)]),
    "payments": _struct([
        ("customernumber", T.LongType()), ("checknumber", T.StringType()),
        ("paymentdate", TS), ("amount", AMOUNT),
        ("create_timestamp", TS), ("update_timestamp", TS)]),
}

BATCH_CALENDAR_SCHEMA = _struct([
    ("etl_batch_no", T.IntegerType()), ("etl_batch_date", T.DateType()),
    ("source_snapshot", T.StringType())])

RUN_LOG_SCHEMA = _struct([
    ("etl_batch_no", T.IntegerType()), ("etl_batch_date", T.DateType()),
    ("etl_batch_status", T.StringType()), ("etl_batch_start_time", TS),
    ("etl_batch_end_time", TS)])


@dataclass(frozen=True)
class Parent:
    """A parent a new child row must find in the warehouse before it loads."""

    table: str
    child_cols: tuple[str, ...]      # staged (source) column names
    parent_cols: tuple[str, ...]     # matching warehouse columns of the parent
    take: tuple[tuple[str, str], ...] = ()  # (parent column, child column) copied on insert


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)
    update_cols: tuple[str, ...] = ()           # warehouse attributes a restaging overwrites
    surrogate: str | None = None                # own surrogate key column
    parents: tuple[Parent, ...] = ()
    warehouse_columns: tuple[str, ...] = ()     # output column order
    # Columns that are set on insert from the staged row: (column, SQL expression
    # over staged source names).  They never change afterwards.
    on_insert: tuple[tuple[str, str], ...] = ()
    extract_columns: tuple[str, ...] | None = None  # column list pruned at the source

    @property
    def source_table(self) -> str:
        return f"src_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(SOURCE_SCHEMAS[self.name].fieldNames())

    @property
    def schema(self) -> T.StructType:
        return SOURCE_SCHEMAS[self.name]

    def wname(self, source_col: str) -> str:
        """Warehouse name of a source column."""
        if source_col in AUDIT:
            return "src_" + source_col
        return self.renames.get(source_col, source_col)

    @property
    def warehouse_key(self) -> tuple[str, ...]:
        return tuple(self.wname(c) for c in self.key)


SPECS: dict[str, TableSpec] = {
    "offices": TableSpec(
        name="offices", key=("officecode",),
        update_cols=("city", "phone", "addressline1", "addressline2", "state", "country",
                     "postalcode", "territory"),
        warehouse_columns=("officecode", "city", "phone", "addressline1", "addressline2",
                           "state", "country", "postalcode", "territory",
                           "src_create_timestamp", "src_update_timestamp") + BATCH_STAMPS),
    "employees": TableSpec(
        name="employees", key=("employeenumber",),
        update_cols=("lastname", "firstname", "extension", "email", "officecode",
                     "reportsto", "jobtitle"),
        surrogate="dw_employee_id",
        parents=(Parent("offices", ("officecode",), ("officecode",)),),
        on_insert=(("dw_office_id", "TRY_CAST(officecode AS BIGINT)"),),
        warehouse_columns=("employeenumber", "lastname", "firstname", "extension", "email",
                           "officecode", "reportsto", "jobtitle", "src_create_timestamp",
                           "src_update_timestamp", "dw_employee_id", "dw_office_id",
                           "dw_reporting_employee_id") + BATCH_STAMPS),
    "customers": TableSpec(
        name="customers", key=("customernumber",),
        renames={"customernumber": "src_customernumber"},
        update_cols=("customername", "contactlastname", "contactfirstname", "phone",
                     "addressline1", "addressline2", "city", "state", "postalcode",
                     "country", "salesrepemployeenumber", "creditlimit"),
        surrogate="dw_customer_id",
        warehouse_columns=("src_customernumber", "customername", "contactlastname",
                           "contactfirstname", "phone", "addressline1", "addressline2",
                           "city", "state", "postalcode", "country",
                           "salesrepemployeenumber", "creditlimit", "src_create_timestamp",
                           "src_update_timestamp", "dw_customer_id") + BATCH_STAMPS),
    "payments": TableSpec(
        name="payments", key=("checknumber",),
        renames={"customernumber": "src_customernumber"},
        update_cols=("paymentdate", "amount"),
        parents=(Parent("customers", ("customernumber",), ("src_customernumber",),
                        (("dw_customer_id", "dw_customer_id"),)),),
        warehouse_columns=("src_customernumber", "checknumber", "paymentdate", "amount",
                           "dw_customer_id", "src_create_timestamp",
                           "src_update_timestamp") + BATCH_STAMPS),
    "orders": TableSpec(
        name="orders", key=("ordernumber",),
        renames={"ordernumber": "src_ordernumber", "customernumber": "src_customernumber"},
        update_cols=("orderdate", "requireddate", "shippeddate", "cancelleddate", "status",
                     "src_customernumber"),
        surrogate="dw_order_id",
        parents=(Parent("customers", ("customernumber",), ("src_customernumber",),
                        (("dw_customer_id", "dw_customer_id"),)),),
        extract_columns=("ordernumber", "orderdate", "requireddate", "shippeddate", "status",
                         "customernumber", "create_timestamp", "update_timestamp",
                         "cancelleddate"),
        warehouse_columns=("src_ordernumber", "orderdate", "requireddate", "shippeddate",
                           "status", "src_customernumber", "cancelleddate", "dw_order_id",
                           "dw_customer_id", "src_create_timestamp",
                           "src_update_timestamp") + BATCH_STAMPS),
    "productlines": TableSpec(
        name="productlines", key=("productline",),
        surrogate="dw_product_line_id",
        extract_columns=("productline", "create_timestamp", "update_timestamp"),
        warehouse_columns=("productline", "dw_product_line_id", "src_create_timestamp",
                           "src_update_timestamp") + BATCH_STAMPS),
    "products": TableSpec(
        name="products", key=("productcode",),
        renames={"productcode": "src_productcode"},
        update_cols=("productname", "productline", "productscale", "productvendor",
                     "quantityinstock", "buyprice", "msrp"),
        surrogate="dw_product_id",
        parents=(Parent("productlines", ("productline",), ("productline",),
                        (("dw_product_line_id", "dw_product_line_id"),)),),
        extract_columns=("productcode", "productname", "productline", "productscale",
                         "productvendor", "quantityinstock", "buyprice", "msrp",
                         "create_timestamp", "update_timestamp"),
        warehouse_columns=("src_productcode", "productname", "productline", "productscale",
                           "productvendor", "quantityinstock", "buyprice", "msrp",
                           "dw_product_id", "dw_product_line_id", "src_create_timestamp",
                           "src_update_timestamp") + BATCH_STAMPS),
    "orderdetails": TableSpec(
        name="orderdetails", key=("ordernumber", "productcode"),
        renames={"ordernumber": "src_ordernumber", "productcode": "src_productcode"},
        update_cols=("quantityordered", "priceeach", "orderlinenumber"),
        parents=(Parent("orders", ("ordernumber",), ("src_ordernumber",),
                        (("dw_order_id", "dw_order_id"),)),
                 Parent("products", ("productcode",), ("src_productcode",),
                        (("dw_product_id", "dw_product_id"),))),
        warehouse_columns=("src_ordernumber", "src_productcode", "quantityordered",
                           "priceeach", "orderlinenumber", "dw_order_id", "dw_product_id",
                           "src_create_timestamp", "src_update_timestamp") + BATCH_STAMPS),
}

# Parents before children: the order in which a batch loads the warehouse.
LOAD_ORDER = ("offices", "employees", "customers", "payments", "orders", "productlines",
              "products", "orderdetails")
