"""Fixed schemas of the legacy export tables.

Tables are always read with these schemas, never inferred, so a file with a
drifted column type fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY4 = T.DecimalType(10, 4)
_MONEY = T.DecimalType(12, 2)


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS = {
    "places": _struct(("geo_id", _L), ("country", _S), ("city", _S)),
    "product_groups": _struct(("group_id", _L), ("group_name", _S), ("description", _S)),
    "product_categories": _struct(
        ("category_id", _L), ("category_name", _S), ("group_id", _L), ("description", _S)
    ),
    "suppliers": _struct(
        ("supplier_id", _L), ("supplier_name", _S), ("email", _S), ("city", _S),
        ("country", _S), ("lead_time", _I), ("delay_time", _I), ("delivery_cycle", _I),
        ("created_at", _TS),
    ),
    "products": _struct(
        ("product_id", _L), ("product_name", _S), ("category_id", _L), ("supplier_id", _L),
        ("price", _MONEY4), ("cost_price", _MONEY4), ("reorder_level", _I),
        ("reorder_quantity", _I), ("created_at", _TS),
    ),
    "customers": _struct(
        ("customer_id", _L), ("customer_name", _S), ("email", _S), ("address", _S),
        ("city", _S), ("country", _S), ("created_at", _TS),
    ),
    "opening_stock": _struct(
        ("inventory_id", _L), ("product_id", _L), ("quantity", _I),
        ("cost_price_amount", _MONEY4), ("created_at", _TS),
    ),
    "purchase_orders": _struct(
        ("purchase_id", _L), ("product_id", _L), ("supplier_id", _L), ("order_date", _TS),
        ("delivery_date", _TS), ("order_quantity", _I), ("order_cost", _MONEY), ("status", _S),
    ),
    "stock_counts": _struct(
        ("daily_inventory_id", _L), ("product_id", _L), ("quantity", _I),
        ("cost_price_amount", _MONEY4), ("inventory_date", _TS),
    ),
    "shipped_lines": _struct(
        ("sales_id", _L), ("order_id", _L), ("order_date", T.DateType()), ("customer_id", _L),
        ("product_id", _L), ("quantity", _I), ("price", _MONEY4), ("cost_price", _MONEY4),
        ("discount", _MONEY4),
    ),
    "order_lines": _struct(
        ("line_id", _L), ("order_id", _L), ("order_ts", _TS), ("received_ts", _TS),
        ("customer_id", _L), ("product_id", _L), ("quantity", _I), ("channel", _S),
    ),
}

# Tables whose first column is their primary key, in load order.
KEYED_TABLES = [
    "places", "product_groups", "product_categories", "suppliers", "products", "customers",
    "opening_stock", "purchase_orders", "stock_counts", "shipped_lines", "order_lines",
]


def key_column(table: str) -> str:
    """Name of a table's key, its first column."""
    return SCHEMAS[table].fields[0].name


_D = T.DateType()

# Working-layer fact tables written by the stock ledger.
WORKING_SCHEMAS = {
    "sales_fact": _struct(
        ("sales_id", _L), ("order_id", _L), ("order_date", _D), ("product_id", _L),
        ("quantity", _I), ("sales", _MONEY), ("cogs", _MONEY), ("profit", _MONEY),
        ("discount", _MONEY), ("customer_id", _L),
    ),
    "orders_fact": _struct(("order_id", _L), ("order_date", _D), ("expenses", _MONEY), ("customer_id", _L)),
    "backorders_fact": _struct(
        ("backorder_id", _L), ("quantity", _I), ("date_backorder", _D), ("product_id", _L),
        ("customer_id", _L),
    ),
    "daily_inventory_fact": _struct(
        ("daily_inventory_id", _L), ("product_id", _L), ("quantity", _L),
        ("cost_price", T.DecimalType(18, 2)), ("inventory_date", _D),
    ),
    "purchase_fact": _struct(
        ("purchase_id", _L), ("order_date", _D), ("delivery_date", _D), ("supplier_id", _L),
        ("product_id", _L), ("order_quantity", _I), ("order_cost", _MONEY), ("status", _S),
    ),
    "inventory_fact": _struct(
        ("inventory_id", _L), ("product_id", _L), ("quantity", _I), ("cost_price", _MONEY),
    ),
}
