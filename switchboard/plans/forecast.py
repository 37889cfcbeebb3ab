"""Daily contacts to expect on each channel, to plan staffing.

A channel's forecast is its present level times a factor for the day of the week. The
level is a mean over all days so far in which a day counts half as much as one
``HALF_LIFE`` days later, so growth shows soon. The factor is the channel's own, drawn
towards that of all channels as if ``PRIOR`` more contacts had followed that one: a
channel with few contacts has no weekly pattern that could be told from chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.plans.contacts import latest_contacts

HALF_LIFE = 60
PRIOR = 100
FIRST_DAY, LAST_DAY, HORIZON = dt.date(2024, 1, 1), dt.date(2024, 12, 3), 28


def forecast(daily: DataFrame, first: dt.date, last: dt.date, horizon: int) -> DataFrame:
    """(channel_id, day, forecast) for the ``horizon`` days after ``last``.

    ``daily`` holds (channel_id, day, contacts); days without contacts may be missing, and
    those outside ``first`` to ``last`` are not used. Channels without contacts on these
    days have no forecast.
    """
    n_days = (last - first).days + 1
    on = [sum((first + dt.timedelta(k)).weekday() == w for k in range(n_days)) for w in range(7)]
    days_like = F.get(F.array(*map(F.lit, on)), F.col("weekday"))
    age = F.datediff(F.lit(last), "day")
    seen = daily.where(F.col("day").between(F.lit(first), F.lit(last))).withColumn("recent", F.col("contacts") * F.pow(F.lit(0.5), age / HALF_LIFE))
    # A row for each channel and day of the week, however many contacts there are.
    sums = seen.groupBy("channel_id", F.weekday("day").alias("weekday")).agg(F.sum("contacts").alias("n"), F.sum("recent").alias("recent"))
    channels = sums.groupBy("channel_id").agg(F.sum("n").alias("all"), (F.sum("recent") / sum(0.5 ** (k / HALF_LIFE) for k in range(n_days))).alias("level"))
    week = sums.groupBy("weekday").agg(F.sum("n").alias("n_week"))
    total = sums.agg(F.sum("n").alias("total"))
    common = F.try_divide(F.coalesce("n_week", F.lit(0)) * n_days, F.col("total") * days_like)
    own = F.col("all") * days_like / n_days  # contacts to expect if all days were alike
    factor = (F.coalesce("n", F.lit(0)) + PRIOR * F.coalesce(common, F.lit(1.0))) / (own + PRIOR)
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(1)), F.lit(last + dt.timedelta(horizon)))).alias("day")
    return channels.select("*", ahead).withColumn("weekday", F.weekday("day")) \
        .join(sums.select("channel_id", "weekday", "n"), ["channel_id", "weekday"], "left").join(F.broadcast(week), "weekday", "left") \
        .join(F.broadcast(total)).select("channel_id", "day", (F.col("level") * factor).alias("forecast"))


def contact_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and actual contacts of each channel for the last four weeks of 2024."""
    daily = latest_contacts(spark, tables_dir).where("channel_id IS NOT NULL AND started_at IS NOT NULL") \
        .groupBy(F.col("channel_id").cast("bigint").alias("channel_id"), F.to_date(F.col("started_at").cast("timestamp")).alias("day")).agg(F.count("*").alias("contacts"))
    return forecast(daily, FIRST_DAY, LAST_DAY, HORIZON).join(daily, ["channel_id", "day"], "left") \
        .select("channel_id", "day", "forecast", F.coalesce("contacts", F.lit(0)).cast("bigint").alias("actual"))
