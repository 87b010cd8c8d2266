"""Shared plumbing of the jobs: lazy table access and exact-division SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources.tables import read_table


class Tables:
    """Lazy, schema-checked access to the export tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def sql_round_div(num: str, den: str, places: int, scale: int = 4) -> str:
    """DuckDB text for ``round(num / den, places)`` half away from zero, in exact integers.

    Both operands are scaled by ``10^scale`` to integers first; DuckDB would
    otherwise divide decimals as doubles. NULL when the divisor is 0 or NULL.
    """
    n = f"CAST(({num}) * {10 ** scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** scale} AS HUGEINT)"
    k = 10 ** places
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {k} + abs({d})) // (2 * abs({d}))))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END)")
