"""Data-quality jobs over the export tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import quality
from stockroom.plans.common import Tables
from stockroom.sources.schemas import KEYED_TABLES, key_column

# Child column -> parent key, for every relation between the export tables.
RELATIONS = [
    ("product_categories", "group_id", "product_groups", "group_id"),
    ("products", "category_id", "product_categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("opening_stock", "product_id", "products", "product_id"),
    ("purchase_orders", "product_id", "products", "product_id"),
    ("stock_counts", "product_id", "products", "product_id"),
    ("shipped_lines", "product_id", "products", "product_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("shipped_lines", "customer_id", "customers", "customer_id"),
    ("order_lines", "customer_id", "customers", "customer_id"),
]

# Column rules the warehouse schema enforces: (table, column, rule, limit).
COLUMN_RULES = [
    ("product_groups", "group_name", "too_long", 100),
    ("product_categories", "category_name", "too_long", 100),
    ("products", "product_name", "too_long", 100),
    ("customers", "customer_name", "too_long", 100),
    ("suppliers", "supplier_name", "too_long", 50),
    ("customers", "email", "too_long", 100),
    ("products", "price", "negative", None),
    ("products", "cost_price", "negative", None),
    ("opening_stock", "quantity", "negative", None),
    ("purchase_orders", "order_quantity", "negative", None),
    ("order_lines", "quantity", "not_positive", None),
    ("suppliers", "lead_time", "negative", None),
]


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated values of each table's key column."""
    t = Tables(spark, data_dir)
    return quality.check_primary_keys({n: (getattr(t, n), key_column(n)) for n in KEYED_TABLES})


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST({key_column(n)} AS BIGINT) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {n} GROUP BY {key_column(n)} "
    f"HAVING {key_column(n)} IS NULL OR count(*) > 1"
    for n in KEYED_TABLES
)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL references that point at no parent row, per relation and orphan value."""
    t = Tables(spark, data_dir)
    parts = [
        quality.check_foreign_key(getattr(t, c), cc, getattr(t, p), pc, c)
        for c, cc, p, pc in RELATIONS
    ]
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, CAST({cc} AS BIGINT) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {c} WHERE {cc} IS NOT NULL "
    f"AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in RELATIONS
)


def column_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the schema's length and range rules, one row per rule (zeros included)."""
    t = Tables(spark, data_dir)
    by_table: dict[str, list] = {}
    for table, col, rule, limit in COLUMN_RULES:
        by_table.setdefault(table, []).append((col, rule, limit))
    parts = [quality.check_columns(getattr(t, table), table, rules) for table, rules in by_table.items()]
    return reduce(DataFrame.unionByName, parts)


def _rule_sql(table, col, rule, limit):
    cond = {"too_long": f"length({col}) > {limit}", "negative": f"{col} < 0",
            "not_positive": f"{col} <= 0"}[rule]
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}")


COLUMN_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(_rule_sql(*r) for r in COLUMN_RULES)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts of every export table."""
    t = Tables(spark, data_dir)
    return quality.row_counts({n: getattr(t, n) for n in KEYED_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in KEYED_TABLES
)
