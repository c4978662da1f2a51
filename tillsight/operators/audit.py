"""Integrity audit of the warehouse tables.

A relational database rejects rows that break a primary key, a NOT NULL
column or a foreign key. Parquet tables enforce none of these, so the
load runs this audit instead: one row per rule with the number of rows
that break it.

All tables are counted together. Every row gives an entry for its own key and one
for each key it refers to, named by the table that the key belongs to, and one
shuffle brings equal keys together. A key with several own entries is duplicated;
one with references but no own entry is an orphan. So each table is read once,
however many rules it takes part in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Primary key of each warehouse table, of one or two columns.
PRIMARY_KEYS = {
    "dim_location": ("location_id",),
    "dim_revenue_center": ("center_id",),
    "dim_menu_item": ("menu_item_id",),
    "dim_modifier": ("modifier_id",),
    "dim_employee": ("employee_id",),
    "fact_order": ("order_id",),
    "fact_check": ("check_id",),
    "fact_payment": ("payment_id",),
    "fact_order_item": ("item_selection_id",),
    "fact_order_item_modifier": ("item_selection_id", "modifier_selection_id"),
    "fact_cash_drawer": ("cash_entry_id",),
    "fact_time_entry": ("time_entry_id",),
}

# Required columns beyond the keys.
REQUIRED = {
    "dim_location": ("location_name",),
    "dim_employee": ("display_name",),
    "dim_revenue_center": ("center_name",),
    "dim_menu_item": ("menu_item_name",),
    "dim_modifier": ("modifier_name",),
}

# (child table, column, parent table, parent key column)
FOREIGN_KEYS = (
    ("fact_order", "location_id", "dim_location", "location_id"),
    ("fact_cash_drawer", "location_id", "dim_location", "location_id"),
    ("fact_time_entry", "location_id", "dim_location", "location_id"),
    ("fact_order", "revenue_center_id", "dim_revenue_center", "center_id"),
    ("fact_check", "order_id", "fact_order", "order_id"),
    ("fact_order_item", "order_id", "fact_order", "order_id"),
    ("fact_payment", "check_id", "fact_check", "check_id"),
    ("fact_order_item", "check_id", "fact_check", "check_id"),
    ("fact_order_item", "menu_item_id", "dim_menu_item", "menu_item_id"),
    ("fact_order_item_modifier", "item_selection_id", "fact_order_item", "item_selection_id"),
    ("fact_order_item_modifier", "modifier_id", "dim_modifier", "modifier_id"),
    ("fact_time_entry", "employee_id", "dim_employee", "employee_id"),
)


def columns_checked(table: str) -> list[str]:
    """The columns of a table that some rule looks at."""
    references = [column for child, column, _, _ in FOREIGN_KEYS if child == table]
    return list(dict.fromkeys([*PRIMARY_KEYS[table], *REQUIRED.get(table, ()), *references]))


def _entry(table: str, key: Sequence[str], own: int, nulls: Sequence[Column], references: Sequence[int]) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.col(key[0]).cast("string").alias("key"),
        (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("string").alias("key_end"),
        F.lit(own).cast("long").alias("own"),
        *[n.cast("long").alias(f"null_{k}") for k, n in enumerate(nulls)],
        *[F.lit(r).cast("long").alias(f"refers_{k}") for k, r in enumerate(references)],
    )


def constraint_violations(tables: dict[str, DataFrame], stored_keys: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per primary-key, not-null and foreign-key rule with its violation count.

    ``tables`` maps table names to their rows. Foreign keys are looked up there and,
    for parents in ``stored_keys``, among the hashes of keys stored before (one long
    column ``key_hash``). Rules of tables that are not given are left out.
    """
    stored_keys = stored_keys or {}
    checked = {t: [*PRIMARY_KEYS[t], *REQUIRED.get(t, ())] for t in PRIMARY_KEYS if t in tables}
    # The foreign keys that refer to each table; a key counts them apart.
    referring: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent, _ in FOREIGN_KEYS:
        if child in tables and parent in tables:
            referring.setdefault(parent, []).append((child, column))
    n_nulls = max(map(len, checked.values()), default=0)
    n_refers = max(map(len, referring.values()), default=0)

    entries = None
    for table, columns in checked.items():
        nulls = [F.col(c).isNull() for c in columns] + [F.lit(False)] * (n_nulls - len(columns))
        of_row = [_entry(table, PRIMARY_KEYS[table], 1, nulls, [0] * n_refers)]
        for parent, children in referring.items():
            for slot, (child, column) in enumerate(children):
                if child == table:
                    refers = _entry(parent, [column], 0, [F.lit(False)] * n_nulls, [int(k == slot) for k in range(n_refers)])
                    of_row.append(F.when(F.col(column).isNotNull(), refers))
        part = tables[table].select(F.explode(F.array_compact(F.array(*of_row))).alias("e")).select("e.*")
        entries = part if entries is None else entries.unionByName(part)

    counts = ["own", *[f"null_{k}" for k in range(n_nulls)], *[f"refers_{k}" for k in range(n_refers)]]
    keys = entries.groupBy("table_name", "key", "key_end").agg(*[F.sum(c).alias(c) for c in counts])
    looked_up = [t for t in referring if t in stored_keys]
    if looked_up:
        missing = F.col("table_name").isin(looked_up) & (F.col("own") == 0)
        found = keys.where(~missing)
        for table in looked_up:
            key_type = tables[table].schema[PRIMARY_KEYS[table][0]].dataType
            own_hash = F.xxhash64(F.col("key").cast(key_type))
            of_table = keys.where((F.col("table_name") == table) & (F.col("own") == 0)).withColumn("key_hash", own_hash)
            found = found.unionByName(of_table.join(stored_keys[table], "key_hash", "left_anti").drop("key_hash"))
        keys = found

    totals = keys.groupBy("table_name").agg(
        F.sum(F.when(F.col("own") > 1, F.col("own"))).alias("own"),
        *[F.sum(f"null_{k}").alias(f"null_{k}") for k in range(n_nulls)],
        *[F.sum(F.when(F.col("own") == 0, F.col(f"refers_{k}"))).alias(f"refers_{k}") for k in range(n_refers)],
    )
    rules = []
    for table, columns in checked.items():
        rules.append((table, "own", table, "primary_key", ",".join(PRIMARY_KEYS[table])))
        rules += [(table, f"null_{k}", table, "not_null", c) for k, c in enumerate(columns)]
    for parent, children in referring.items():
        rules += [(parent, f"refers_{k}", child, "foreign_key", c) for k, (child, c) in enumerate(children)]
    counted = totals.unpivot("table_name", counts, "count_name", "violations").withColumnRenamed("table_name", "counted_in")
    listed = entries.sparkSession.createDataFrame(rules, "counted_in string, count_name string, table_name string, rule string, column_name string")
    return listed.join(counted, ["counted_in", "count_name"], "left").select(
        "table_name", "rule", "column_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )
