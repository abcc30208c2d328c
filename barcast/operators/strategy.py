"""What following daily direction calls would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null
from barcast.operators.bars import by_symbol


def signal_returns(signals: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Per symbol and model: return of holding the share only on days called up, and of always holding it.

    ``adjusted`` holds bars with adjusted closes; those without one above 0 are left out. A call at a
    probability of 0.5 or more holds the share from that day's close to the next. ``max_drawdown`` is the
    greatest fall of the strategy's value below its highest so far, starting from 1. Costs are not counted.
    """
    steps = adjusted.where("close > 0").select(
        "symbol", F.to_date("date").alias("date"), (F.lead("close").over(by_symbol()) / F.col("close")).alias("growth"))
    calls = (signals.select("symbol", "model", F.to_date("date").alias("date"), nan_to_null("prob_up").alias("prob_up"))
             .groupBy("symbol", "model", "date").agg(F.max("prob_up").alias("prob_up")).where("prob_up is not null"))
    so_far = (Window.partitionBy("symbol", "model").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = F.col("prob_up") >= 0.5
    path = (calls.join(steps.where("growth is not null"), ["symbol", "date"])
            .withColumn("earned", F.when(held, F.col("growth")).otherwise(1.0))
            .withColumn("value", F.product("earned").over(so_far))
            .withColumn("peak", F.greatest(F.lit(1.0), F.max("value").over(so_far))))
    return path.groupBy("symbol", "model").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(held).alias("days_held"),
        (F.product("earned") - 1).alias("strategy_return"), (F.product("growth") - 1).alias("hold_return"),
        F.max(1 - F.col("value") / F.col("peak")).alias("max_drawdown"))
