"""stockroom: retail category-management analytics as Spark DataFrame jobs.

The package turns a legacy shop export (master data, opening stock, purchase
orders, stock counts, shipped-line history and raw 2017 order lines) into a
dimensional warehouse, a star-schema sales mart, a stock ledger with
allocation, moving-average costing, goods receipts and daily snapshots,
replenishment decisions, and reports on revenue, margin, inventory return,
purchasing and data quality.

Layout:
    sources    fixed schemas, table readers and writers
    functions  column expressions shared by the operators
    operators  DataFrame -> DataFrame building blocks
    plans      jobs that read a data folder and compose operators
    streaming  Structured Streaming jobs over the order-line feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
