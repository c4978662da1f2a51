"""Composite reports: template texts and dashboards assembled from the other jobs.

Texts are fixed templates filled with Spark's own formatting functions; no
model is involved. Dashboards are returned as one long table of sections:
each row carries the section name, the store (when the section is per
store), a position and the section row itself as JSON, so one DataFrame
holds everything a dashboard page shows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.formatting import plain_fixed

DEFAULT_QUESTION = "What is performing best?"
ACTIONS = "Actions: lean into best channels, feature top items, and coach low performers based on mix."


def insight_summary(
    summary: DataFrame,
    top_items: DataFrame,
    channels: DataFrame,
    question: str = DEFAULT_QUESTION,
    channel_by: str = "sales",
) -> DataFrame:
    """One insight text per store from its summary, top item and leading channel.

    ``channel_by="sales"`` names the order source with the highest sales;
    ``"name"`` the first by name, as an alphabetically sorted mix shows it.
    Missing parts are left out of the text.
    """
    top = top_items.where(F.col("rank") == 1).select(
        "location_id", F.col("menu_item").alias("top_item")
    )
    if channel_by == "sales":
        lead = channels.where(F.col("rank") == 1).select(
            "location_id", F.col("order_source").alias("channel")
        )
    elif channel_by == "name":
        lead = channels.groupBy("location_id").agg(F.min("order_source").alias("channel"))
    else:
        raise ValueError(f"channel_by must be 'sales' or 'name', not {channel_by!r}")
    joined = summary.join(top, "location_id", "left").join(lead, "location_id", "left")
    text = F.concat_ws(
        "\n",
        F.format_string(
            "Revenue $%s across %d orders; net $%s.",
            F.format_number("gross", 0),
            F.col("orders"),
            F.format_number("net", 0),
        ),
        F.format_string(
            "Avg check $%s; per guest $%s.",
            F.format_number("avg_check", 2),
            F.format_number("per_guest", 2),
        ),
        F.when(F.col("top_item").isNotNull(), F.format_string("Top item: %s.", "top_item")),
        F.when(F.col("channel").isNotNull(), F.format_string("Leading channel: %s.", "channel")),
        F.lit(f"Question: {question}"),
        F.lit(ACTIONS),
    )
    return joined.select("location_id", "top_item", "channel", text.alias("insight"))


def business_digest(kpis: DataFrame, counts: DataFrame, top_items: DataFrame) -> DataFrame:
    """The one-row digest of loyalty metrics and top items, with its text.

    The inputs are one-row tables (and at most a handful of top items), so
    each is folded into the single output row as a scalar subquery rather
    than joined.
    """
    k = kpis.select(F.struct("revenue", "orders", "avg_order_value", "avg_tip_percent")).scalar()
    c = counts.select(F.struct("customers", "members")).scalar()
    listed = top_items.agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("rank", "item", "times"))),
                lambda r: F.concat(r["item"], F.lit(" ("), r["times"].cast("string"), F.lit(")")),
            ),
            ", ",
        )
    ).scalar()
    one = kpis.sparkSession.range(1).select(
        k.alias("k"), c.alias("c"), F.coalesce(listed, F.lit("")).alias("top_items")
    )
    row = one.select(
        F.col("k.revenue").alias("revenue"),
        F.col("k.orders").alias("orders"),
        F.col("k.avg_order_value").alias("avg_order_value"),
        F.col("c.customers").alias("customers"),
        F.col("c.members").alias("members"),
        F.col("k.avg_tip_percent").alias("avg_tip_percent"),
        "top_items",
    )
    digest = F.concat_ws(
        "\n",
        F.concat(F.lit("- Total Revenue: $"), plain_fixed("revenue", 2)),
        F.concat(F.lit("- Total Orders: "), F.col("orders").cast("string")),
        F.concat(F.lit("- Average Order Value: $"), plain_fixed("avg_order_value", 2)),
        F.concat(F.lit("- Total Customers: "), F.col("customers").cast("string")),
        F.concat(F.lit("- Loyalty Members: "), F.col("members").cast("string")),
        F.concat(F.lit("- Average Tip: "), plain_fixed("avg_tip_percent", 1), F.lit("%")),
        F.lit(""),
        F.concat(F.lit("Top selling items: "), F.col("top_items")),
    )
    return row.withColumn("digest", digest)


def as_sections(sections: Mapping[str, DataFrame], position: Mapping[str, str] | None = None) -> DataFrame:
    """Stack report sections into one table: section, store, position, row as JSON.

    ``position`` names, per section, a column that orders its rows (a rank
    or a sequence); other sections get no position.
    """
    position = position or {}
    out = None
    for name, df in sections.items():
        store = F.col("location_id") if "location_id" in df.columns else F.lit(None).cast("string")
        pos = F.col(position[name]).cast("int") if name in position else F.lit(None).cast("int")
        part = df.select(
            F.lit(name).alias("section"),
            store.alias("location_id"),
            pos.alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out
