"""Export rows kept as Parquet, so that a growing export tree is read file by file, once.

A store folder has a ledger, ``files``, with a row for every file taken in (its size,
its time of change and the batch that read it), and a folder of rows per export table
with one part per batch. ``refresh`` reads only files that the ledger does not know in
their present state. Rows are written before their ledger rows: a refresh that stops
halfway leaves rows that no ledger row names and nobody reads, and the next refresh
takes the same files in again. One refresh may run at a time.

A corrected file is a new batch for its store and day, and hides the rows of earlier
ones. Files that were removed from the tree keep their rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import ensure_checkpoint_dir
from tillsight.sources.csv_tree import EXPORTS, export_schema, list_export_files, read_export_files
from tillsight.sources.warehouse import path_exists

LEDGER = "path string, length bigint, modified timestamp, export string, location_id string, business_day string, batch string"


def known_files(spark: SparkSession, store: str) -> DataFrame:
    """The ledger: one row for every state of a file that was taken in."""
    path = f"{store}/files"
    return spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)


def refresh(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Take in the new and changed files under ``root``; returns their ledger rows."""
    known = known_files(spark, store)
    state = ["path", "length", "modified"]
    listed = list_export_files(spark, root).where(F.col("export").isin(*EXPORTS))
    latest = known.groupBy("path").agg(F.max_by(F.struct("length", "modified"), "batch").alias("s")).select("path", "s.*")
    last = known.agg(F.max("batch")).first()[0]
    # Batches sort by number; the rest of the name sets a stopped refresh apart from its repetition.
    batch = f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex}"
    ensure_checkpoint_dir(spark)
    fresh = listed.join(latest, state, "left_anti").withColumn("batch", F.lit(batch)).checkpoint(eager=True)
    for export, (table, headers) in EXPORTS.items():
        new = fresh.where(F.col("export") == export)
        if last is None:
            # All files are new, and Spark lists a tree much faster than the same files one by one.
            paths = [] if new.isEmpty() else root
        else:
            # Spark lists the files of any scan on the driver; these are only the new ones.
            paths = [r["path"] for r in new.select("path").collect()]
        if paths:
            read_export_files(spark, paths, export, headers).write.parquet(f"{store}/{table}/batch={batch}")
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(f"{store}/files")
    return fresh


def stored_exports(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The six export tables as of the last refresh, by name."""
    newest = known_files(spark, store).groupBy("export", "location_id", "business_day").agg(F.max("batch").alias("batch"))
    tables = {}
    for export, (table, headers) in EXPORTS.items():
        schema = export_schema(headers)
        if path_exists(spark, f"{store}/{table}"):
            rows = spark.read.schema(schema.add("batch", "string")).parquet(f"{store}/{table}")
            current = newest.where(F.col("export") == export).drop("export")
            tables[table] = rows.join(current, ["location_id", "business_day", "batch"], "left_semi").drop("batch")
        else:
            tables[table] = spark.createDataFrame([], schema)
    return tables
