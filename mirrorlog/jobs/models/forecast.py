"""Forecast sync load from each feed's daily and weekly seasonality."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    hour,
    lit,
    median,
    to_date,
    try_divide,
    when,
)

from mirrorlog.functions.envelope import LSN
from mirrorlog.functions.times import timestamp_ntz_literal
from mirrorlog.jobs.chain import HIGH_VOLUME_TABLES, ChainDataset
from mirrorlog.jobs.monitoring.volume import hourly_volume


def seasonal_forecast(hourly_volumes: DataFrame, forecast_from: datetime) -> DataFrame:
    """Forecast each feed's hourly `volume` from `forecast_from` onwards, training only on earlier hours.

    The forecast is the weekday's median total times the hour's median share of the daily total. Medians make
    it robust to past bulk updates and outages. The windows hold one row per calendar hour.
    """
    is_training = col("hour_start") < timestamp_ntz_literal(forecast_from)

    def window_by(date_part: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy("feed", date_part("hour_start"))

    return (
        hourly_volumes.repartition("feed")
        .withColumn("past_volume", when(is_training, col("volume")))
        .withColumn("day_total", F.sum("past_volume").over(window_by(to_date)))
        .withColumn("usual_total", median("day_total").over(window_by(dayofweek)))
        .withColumn(
            "usual_share",
            median(try_divide("past_volume", "day_total")).over(window_by(hour)),
        )
        .filter(~is_training)
        .selectExpr(
            "feed",
            "hour_start",
            "volume AS actual_volume",
            "coalesce(usual_total * usual_share, 0) AS forecast_volume",
        )
    )


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    training_days: int = 23,
) -> DataFrame:
    """Return forecast and actual hourly transaction counts per high-volume feed for the week after training."""
    chain = ChainDataset(spark, data_dir)
    transactions = (
        chain.feeds(HIGH_VOLUME_TABLES, LSN).distinct().withColumn("volume", lit(1))
    )
    hourly_volumes = hourly_volume(chain, transactions, start, training_days + 7)
    return seasonal_forecast(hourly_volumes, start + timedelta(days=training_days))
