"""Reading the export and guest tables.

A table directory holds one Parquet dataset per table, named
``<table>.parquet``. Export tables keep every value as text exactly as the
point-of-sale system wrote it, plus ``location_id``, ``business_day`` (the
day folder, ``yyyyMMdd``) and ``line_no`` (1-based position in the file).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Export tables and the vendor file each one comes from.
EXPORT_FILES = {
    "order_exports": "OrderDetails",
    "item_exports": "ItemSelectionDetails",
    "payment_exports": "PaymentDetails",
    "modifier_exports": "ModifiersSelectionDetails",
    "time_exports": "TimeEntries",
    "cash_exports": "CashEntries",
}

GUEST_TABLES = ("store_locations", "guest_customers", "guest_orders")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one directory, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def exports(self) -> dict[str, DataFrame]:
        """The six export tables by name."""
        return {name: getattr(self, name) for name in EXPORT_FILES}
