"""Daily revenue forecast per channel from the daily sales table.

A weekday-seasonal level model, fitted with aggregates only: the level is the
mean daily revenue of the last ``level_days`` days (days without sales count
as zero), each weekday gets the ratio of its mean to the overall mean over the
last ``season_weeks`` weeks, and the forecast for a day is level times its
weekday's factor. The band is the forecast plus or minus ``z`` residual
standard deviations of the same model on the season window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_revenue_forecast(daily: DataFrame, horizon: int = 28, level_days: int = 28,
                           season_weeks: int = 12, z: float = 1.96,
                           as_of: dt.date | None = None) -> DataFrame:
    """Forecast the ``horizon`` days after ``as_of`` (default: the last sales date)."""
    end = F.lit(as_of) if as_of else daily.agg(F.max("order_date")).scalar()
    history_days = season_weeks * 7
    channels = daily.select("order_channel").distinct()
    spine = channels.select(
        "order_channel",
        F.explode(F.sequence(F.date_sub(end, history_days - 1), end)).alias("order_date"),
    )
    revenue = daily.select("order_date", "order_channel", F.col("gross_revenue").cast("double").alias("revenue"))
    history = spine.join(revenue, ["order_channel", "order_date"], "left").withColumns({
        "revenue": F.coalesce(F.col("revenue"), F.lit(0.0)),
        "weekday": F.dayofweek("order_date"),
        "age": F.datediff(end, F.col("order_date")),
    })
    level = history.groupBy("order_channel").agg(
        F.avg(F.when(F.col("age") < level_days, F.col("revenue"))).alias("level"),
        F.avg("revenue").alias("season_mean"),
    )
    weekday = history.groupBy("order_channel", "weekday").agg(F.avg("revenue").alias("weekday_mean"))
    factors = weekday.join(level, "order_channel").select(
        "order_channel", "weekday", "level",
        F.coalesce(F.try_divide(F.col("weekday_mean"), F.col("season_mean")), F.lit(1.0)).alias("factor"),
    )
    fitted = history.join(factors, ["order_channel", "weekday"])
    spread = fitted.groupBy("order_channel").agg(
        F.coalesce(F.stddev_samp(F.col("revenue") - F.col("level") * F.col("factor")), F.lit(0.0)).alias("sigma")
    )
    future = channels.select(
        "order_channel", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date")
    ).withColumns({"weekday": F.dayofweek("forecast_date"), "horizon_day": F.datediff("forecast_date", end)})
    point = F.col("level") * F.col("factor")
    return future.join(factors, ["order_channel", "weekday"]).join(spread, "order_channel").select(
        "order_channel", "forecast_date", "horizon_day",
        F.round(point, 2).alias("forecast_revenue"),
        F.round(F.greatest(point - z * F.col("sigma"), F.lit(0.0)), 2).alias("lower"),
        F.round(point + z * F.col("sigma"), 2).alias("upper"),
    )
