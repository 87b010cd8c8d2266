"""Data-quality checks.

Parquet tables enforce no keys or constraints, so each warehouse constraint
is an operator that returns its violations as rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.sources.tables import shuffle_parts


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts, for each table and key column.

    Nearly all keys are different, so they are dealt to all shuffle partitions before they are counted: counting
    within input files first would hold every key of a file in memory and leave as many rows to shuffle.
    """
    keys = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"))
        for name, (df, key) in tables.items()
    ])
    return (
        keys.repartition(shuffle_parts(keys), "table_name", "key_value")
        .groupBy("table_name", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("key_value").isNull() | (F.col("rows") > 1))
    )


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """:func:`check_primary_keys` of one table."""
    return check_primary_keys({table_name: (df, key)})


def check_foreign_key(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                      child_table: str) -> DataFrame:
    """Non-NULL references of ``child`` with no parent row, counted per orphan value.

    Child rows are reduced to one row per key value before the anti join, so
    a hot key costs one row in the join, not millions.
    """
    keys = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias("key_value"))
    return keys.join(parents, "key_value", "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.col("key_value").cast("bigint").alias("key_value"), "rows",
    )


def rule_expr(column: str, rule: str, limit: int | None = None) -> Column:
    """Predicate that is true when ``column`` breaks ``rule``; NULL never breaks a rule."""
    c = F.col(column)
    if rule == "too_long":
        return F.length(c) > F.lit(limit)
    if rule == "negative":
        return c < F.lit(0)
    if rule == "not_positive":
        return c <= F.lit(0)
    raise ValueError(f"unknown rule {rule}")


def check_columns(df: DataFrame, table_name: str, rules: list[tuple]) -> DataFrame:
    """Count rule violations of one table in a single scan.

    ``rules`` holds ``(column, rule, limit)``. All counters are computed by
    one aggregate and then unpivoted to one row per rule.
    """
    counters = [
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.count_if(F.coalesce(rule_expr(col, rule, limit), F.lit(False))).alias("violations"))
        for col, rule, limit in rules
    ]
    return df.agg(F.array(*counters).alias("counters")).select(
        F.lit(table_name).alias("table_name"), F.inline("counters"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def calendar_days_per_year(calendar: DataFrame) -> DataFrame:
    """Days per calendar year, as a completeness check of the calendar."""
    return calendar.groupBy("year").agg(F.count(F.lit(1)).alias("days"))
