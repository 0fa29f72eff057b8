"""A report of revenue per day that follows deliveries of new and corrected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_side
from tessera.sources.tables import write_table


def deliver_orders(orders: DataFrame, delivery: int, lines: DataFrame, report: str, folder: str) -> None:
    """Take the ``orders`` of one ``delivery`` into table ``report``.

    The report has ``order_date``, ``orders`` and ``revenue`` of the orders whose status is
    exactly ``complete``.  Where several deliveries hold an order, the one with the highest
    number counts, in whatever order they come.  Repeated orders and ``lines`` count once.

    Two tables next to the report keep what it is made of: ``<report>_orders`` has what each
    delivery said of an order, ``<report>_changes`` what it added to each day and took back.
    So only delivered orders are summed, and the days come from the stored changes.  The
    changes are written last: a delivery that stopped before is simply made again, and one
    that is there already changes nothing.  ``folder`` holds the tables' files.
    """
    spark = orders.sparkSession
    seen, changes = f"{report}_orders", f"{report}_changes"
    taken = spark.catalog.tableExists(changes) and not spark.table(changes).where(
        F.col("delivery") == delivery).isEmpty()
    if not taken:
        told = _told(orders, lines).withColumn("delivery", F.lit(delivery).cast("long")).checkpoint()
        earlier = told.limit(0)
        if spark.catalog.tableExists(seen):
            ids, _ = bounded_side(told.select("order_id"), freeze=False)
            earlier = spark.table(seen).where(F.col("delivery") != delivery).join(ids, "order_id", "left_semi")
        counted = earlier.groupBy("order_id").agg(F.max(F.struct("delivery", "order_date", "cents")).alias("old"))
        changed = told.join(counted, "order_id", "left").where("old IS NULL OR old.delivery < delivery")
        added = changed.select("order_date", "cents", F.lit(1).alias("orders"))
        withdrawn = changed.select("old.order_date", (-F.col("old.cents")).alias("cents"), F.lit(-1).alias("orders"))
        by_day = (
            added.union(withdrawn).where("cents IS NOT NULL")
            .groupBy("order_date").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
        )
        # A row without a date marks the delivery as taken, even if it changes nothing.
        mark = spark.range(1).select(F.lit(None).cast("date").alias("order_date"),
                                     F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("cents"))
        by_day = by_day.union(mark).withColumn("delivery", F.lit(delivery).cast("long")).checkpoint()
        write_table(told, seen, "append", path=f"{folder}/orders")
        write_table(by_day.coalesce(1), changes, "append", path=f"{folder}/changes")
    days = (
        spark.table(changes).where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(F.sum("orders").alias("orders"), (F.sum("cents") / 100).alias("revenue"))
        .where("orders > 0")
    )
    write_table(days.coalesce(1), report, path=f"{folder}/report")


def _told(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order once, with its date and, if it is complete, its revenue in cents."""
    headers = orders.dropDuplicates(["order_id"]).select("order_id", "order_date", "order_status")
    cents = F.col("quantity") * F.round(F.col("unit_price") * 100).cast("long")
    sums = (
        lines.dropDuplicates(["order_id", "order_item_id"])
        .join(headers.where("order_status = 'complete'").select("order_id"), "order_id", "left_semi")
        .groupBy("order_id").agg(F.sum(cents).alias("cents"))
    )
    complete = F.when(F.col("order_status") == "complete", F.coalesce("cents", F.lit(0)))
    return headers.join(sums, "order_id", "left").select("order_id", "order_date", complete.alias("cents"))
