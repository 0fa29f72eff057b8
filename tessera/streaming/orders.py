"""Running order counts, and order lines matched with their orders, from message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.sources.tables import write_table


def start_hourly_orders(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    table: str,
    folder: str,
    *,
    once: bool = True,
) -> StreamingQuery:
    """Count the orders in ``source_dir`` per hour and channel into ``table``.

    Messages may be replayed at any distance, so the ids of all counted orders stay
    in the query's state, which is spread over the executors and kept, like the
    counts, under ``folder``.  Each batch replaces the table with all counts so far; a
    batch that is repeated after a stop writes the same again.  With ``once`` the
    query reads what is there and stops.
    """
    orders = spark.readStream.schema(schema).parquet(source_dir)
    past_hour = F.make_dt_interval(
        mins=F.minute("order_ts"), secs=F.expr("extract(SECOND FROM order_ts)")
    )
    counts = (
        orders.select("order_id", "channel", (F.col("order_ts") - past_hour).alias("hour"))
        .dropDuplicates(["order_id"])
        .groupBy("hour", "channel")
        .agg(F.count(F.lit(1)).alias("orders"))
    )

    return keep_whole_table(counts, table, folder, once=once)


def keep_whole_table(
    result: DataFrame, table: str, folder: str, *, once: bool = True
) -> StreamingQuery:
    """Start a stream whose ``table`` always holds the whole ``result`` so far.

    Table and progress are kept under ``folder``.  A batch that is repeated after a stop
    writes the same table again.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table, path=f"{folder}/rows")

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(keep)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_line_matches(
    orders: DataFrame, lines: DataFrame, table: str, folder: str, *, once: bool = True
) -> StreamingQuery:
    """Write each order line to ``table`` with its order, once both streams have brought them.

    ``orders`` and ``lines`` are streams that may bring either side first, at any distance,
    and repeat it at any time.  So both sides stay in the query's state, spread over the
    executors by ``order_id``; the first copy of an order or line counts.  Lines are
    written exactly once, also after a stop: table and progress are kept under ``folder``.
    """
    headers = orders.dropDuplicates(["order_id"]).select(
        F.col("order_id").alias("__order"), "order_date", "customer_id", "order_status"
    )
    matched = (
        lines.dropDuplicates(["order_item_id"])
        .join(headers, F.col("order_id") == F.col("__order"))
        .select("order_item_id", "order_id", "order_date", "customer_id", "order_status",
                "product_id", "quantity", "unit_price")
    )
    writer = (
        matched.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{folder}/progress")
        .option("path", f"{folder}/rows")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.toTable(table)
