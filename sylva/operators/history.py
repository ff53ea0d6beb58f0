"""What was known about a merchant before each of its transactions.

A merchant's records are cut into days, and each day also sees the records of the
day before, so a busy merchant spreads over many tasks while every 24-hour window
stays within one.  Such a window is the start of its own day and the end of the day
before.  Both are running totals, so a day takes time in proportion to its records,
and nothing is subtracted, so no amount disturbs a window that it is not in.  What
lies further back comes from one summed-up row per merchant and day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.time import MICROS_PER_DAY, epoch_micros
from sylva.functions.wire import TRAIN


def merchant_history(records: DataFrame) -> DataFrame:
    """Four values per record from its merchant's strictly earlier records.

    ``n_24h`` and ``mean_amount_24h`` (of the first feature) look at most 24
    hours back, ``seconds_since_previous`` and ``fraud_rate`` (of training
    records) have no limit.  Records at the same moment don't see each other.
    With no records to draw on, the count is 0 and the other values are NULL.
    """
    rows = records.select(
        "record_id", "merchant_id", epoch_micros(records, "event_time").alias("t"), F.col("features")[0].alias("amount"),
        F.when(F.col("purpose") == TRAIN, F.col("label")).alias("fraud"),
    ).withColumn("day", F.floor(F.col("t") / MICROS_PER_DAY))
    seen = rows.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("day", F.col("day") + F.col("later"))
    # In the day after its own, a record stands at the last moment that still sees it.
    seen = seen.withColumn("t", F.col("t") + F.col("later") * MICROS_PER_DAY)
    one_day = Window.partitionBy("merchant_id", "day")
    before = one_day.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    in_sight = one_day.orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def own(column: str) -> Column:
        return F.when(F.col("later") == 0, F.col(column))

    def last_24h(total: Callable[[Column], Column], column: str) -> Column:
        day_before = F.when(F.col("later") == 1, F.col(column))
        return F.coalesce(total(own(column)).over(before), F.lit(0)) + F.coalesce(total(day_before).over(in_sight), F.lit(0))

    recent = seen.select(
        "record_id", "merchant_id", "day", "t", "later", last_24h(F.count, "t").alias("n_24h"),
        F.try_divide(last_24h(F.sum, "amount"), last_24h(F.count, "amount")).alias("mean_amount_24h"),
        F.max(own("t")).over(before).alias("previous"),
        F.count(own("fraud")).over(before).alias("n"), F.coalesce(F.sum(own("fraud")).over(before), F.lit(0)).alias("frauds"),
    ).where("later = 0")
    earlier_days = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("merchant_id", "day").agg(F.max("t").alias("t"), F.count("fraud").alias("n"), F.sum("fraud").alias("frauds"))
    days = days.select(
        "merchant_id", "day", F.max("t").over(earlier_days).alias("t_before"),
        *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in ("n", "frauds")],
    )
    return recent.join(days, ["merchant_id", "day"]).select(
        "record_id", "merchant_id", "n_24h", "mean_amount_24h",
        ((F.col("t") - F.greatest("previous", "t_before")) / 1e6).alias("seconds_since_previous"),
        F.try_divide(F.col("frauds") + F.col("frauds_before"), F.col("n") + F.col("n_before")).alias("fraud_rate"),
    )
