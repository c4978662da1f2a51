"""Small helpers shared by the document jobs.

Jobs that hand whole rows through (filters, marks) hold the caller's columns in
one struct while they work, so that a column of the caller's may have any name. One
that is named like a column of the result gives way to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root, ensure_checkpoint_dir

# One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def boxed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The rows of ``docs`` in a struct ``row``, beside the given columns."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def unboxed(df: DataFrame, *extra: str) -> DataFrame:
    """The caller's columns again, without those named like a result, and then the named result columns."""
    taken = {name.lower() for name in extra}
    own = [f.name for f in df.schema["row"].dataType if f.name.lower() not in taken]
    return df.select(*[F.col("row").getField(name).alias(name) for name in own], *extra)


def measured(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, whose size Spark knows when it plans a join.

    A side small enough to be sent to all tasks then leaves the other where it is.
    """
    path = f"{checkpoint_root(df.sparkSession)}/side-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
