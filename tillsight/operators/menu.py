"""Menu analysis: dishes ordered together, name history, and modifiers per dish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import money_sum, sum0
from tillsight.operators.typing import ROW_ID, item_lines, modifier_lines


def menu_pairs(items: DataFrame) -> DataFrame:
    """Dishes that share an order, and how much more often than by chance.

    ``items`` has order_id and menu_item_id; rows without a dish are left out.
    Orders with the same dishes are counted first and paired once, so common
    orders cost no more than rare ones.
    """
    baskets = (
        items.where(F.col("menu_item_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("menu_item_id")).alias("dishes"))
        .groupBy("dishes")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    pairs = (
        baskets.select("baskets", "dishes", F.posexplode("dishes").alias("at", "item_a"))
        .select("baskets", "item_a", F.explode(F.slice("dishes", F.col("at") + 2, F.size("dishes"))).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("orders_together"))
    )
    dishes = baskets.select("baskets", F.explode("dishes").alias("item")).groupBy("item").agg(F.sum("baskets").alias("orders"))
    total = baskets.select(F.sum("baskets")).scalar().cast("double")
    return (
        pairs.join(dishes.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a")
        .join(dishes.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b")
        .select(
            "item_a",
            "item_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") / total).alias("support"),
            (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def menu_item_history(items: DataFrame) -> DataFrame:
    """Each dish's names with the dates between which they held.

    ``items`` are item export rows of loadable days. A day's name is that of the
    first line in the last store that sold the dish; a version lasts until the
    day before the next one begins, and the newest has no end.
    """
    names = (
        item_lines(items)
        .where(F.col("menu_item_id").isNotNull() & F.col("menu_item_name").isNotNull())
        .groupBy("menu_item_id", "business_date")
        .agg(F.max_by("menu_item_name", F.struct("location_id", -F.col("line_no"))).alias("menu_item_name"))
    )
    # One row per dish and day: a window never holds more rows than the calendar has days.
    by_day = Window.partitionBy("menu_item_id").orderBy("business_date")
    before = F.lag("menu_item_name").over(by_day)
    changes = names.withColumn("_new", ~F.col("menu_item_name").eqNullSafe(before)).where("_new")
    return changes.select(
        "menu_item_id",
        F.row_number().over(by_day).alias("version"),
        "menu_item_name",
        F.col("business_date").alias("effective_from"),
        F.date_sub(F.lead("business_date").over(by_day), 1).alias("effective_to"),
    )


def modifier_attach_rate(items: DataFrame, modifiers: DataFrame, menu: DataFrame) -> DataFrame:
    """Share of each dish's selections that carry a modifier, and the modifiers' revenue.

    ``items`` is the item fact, ``modifiers`` the modifier export, ``menu`` the
    menu-item dimension. Copies of an export line count once. Items without a
    menu id are reported together under a null id.
    """
    place = ["item_selection_id", "location_id", "business_date"]
    carried = (
        modifier_lines(modifiers.dropDuplicates(list(ROW_ID)))
        .groupBy(*place)
        .agg(money_sum("price_delta").alias("_revenue"), F.lit(1).alias("_carries"))
    )
    per_item = (
        items.select("menu_item_id", *place)
        .join(carried, place, "left")
        .groupBy("menu_item_id")
        .agg(
            F.count(F.lit(1)).alias("selections"),
            sum0("_carries", "bigint").alias("with_modifier"),
            money_sum("_revenue").alias("modifier_revenue"),
        )
    )
    names = menu.select(F.col("menu_item_id").alias("_id"), "menu_item_name")
    return per_item.join(names, F.col("menu_item_id").eqNullSafe(F.col("_id")), "left").select(
        "menu_item_id",
        "menu_item_name",
        "selections",
        "with_modifier",
        (F.col("with_modifier") / F.col("selections")).alias("attach_rate"),
        "modifier_revenue",
    )
