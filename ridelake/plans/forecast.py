"""Daily trips per pickup zone and service, forecast from earlier trips.

Trips are first counted per day, which leaves a small table at any volume.  Each zone's
series is then smoothed by a model of its own.  A model says how fast old days lose weight
and how far days of the week differ; every zone tries all of them on its last months and
weighs them by how well they would have done.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions import calendar_date
from ridelake.plans.facts import build_fact_trips
from ridelake.plans.services import GREEN, YELLOW
from ridelake.plans.staging import stage_trips
from ridelake.plans.zones import build_dim_zones
from ridelake.session import written

FIRST_DAY = "2019-12-01"
DAYS = 28
SERIES = ["service_type", "pickup_locationid"]
# A year of whole weeks; days before it tell nothing about the coming month.
MOST_HISTORY = 364
# Days after which a day counts half, and how much of a weekday's own mean is used.
HALF_LIVES = (14, 28, 56, 112, 364)
WEEKDAY_SHARES = (0.0, 0.5, 1.0)
TRIALS = 5
# The higher, the more the best models count.
SHARPNESS = 8


def smoothed(history: np.ndarray) -> np.ndarray:
    """The forecasts of every model for the days after ``history`` (oldest day first): models x 28."""
    age = np.arange(len(history), 0, -1)
    found = []
    for half_life in HALF_LIVES:
        weight = 0.5 ** (age / half_life)
        level = np.average(history, weights=weight)
        same_day = [(age - 7 + day) % 7 == 0 for day in range(7)]
        week = np.array([np.average(history[same], weights=weight[same]) if same.any() else level for same in same_day])
        found += [np.tile(level + share * (week - level), DAYS // 7) for share in WEEKDAY_SHARES]
    return np.array(found)


def forecast(history: np.ndarray) -> np.ndarray:
    """Trips of the 28 days after ``history``.

    The models are tried on up to five earlier months, each with the days before it.
    Without a month to try them on, all count alike; without any history there are no trips.
    """
    if not len(history):
        return np.zeros(DAYS)
    starts = [len(history) - DAYS * back for back in range(1, TRIALS + 1) if len(history) - DAYS * back >= DAYS]
    errors = sum((((smoothed(history[:start]) - history[start:start + DAYS]) ** 2).sum(axis=1) for start in starts),
                 np.zeros(len(HALF_LIVES) * len(WEEKDAY_SHARES)))
    weights = ((errors.min() + 1e-9) / (errors + 1e-9)) ** SHARPNESS
    return np.average(smoothed(history), axis=0, weights=weights)


def forecast_trips(trips: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """Actual and predicted trips of the 28 days from ``first_day`` on, per service and pickup zone.

    ``trips`` needs the columns of ``fact_trips``.  Only series with a trip before that day
    are forecast, and only from trips before it.  A service's history starts with the day
    before which it has a two-hundredth of its trips of that year, so that single stray
    dates don't count as months without trips.
    """
    start = F.lit(dt.date.fromisoformat(first_day))
    counts = written(trips.where("pickup_datetime IS NOT NULL")
                     .groupBy(*SERIES, calendar_date("pickup_datetime").alias("pickup_date"))
                     .agg(F.count("*").alias("trips")), "daily-trips")
    before = counts.where(F.col("pickup_date") < start).withColumn("age", F.datediff(start, "pickup_date"))
    known = F.when(F.col("age") <= MOST_HISTORY, F.col("age"))
    length = before.groupBy("service_type").agg(
        F.coalesce(F.percentile(known, F.lit(0.995), F.col("trips")).cast("int"), F.lit(0)).alias("length"))

    def predict(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in groups:
            rows = []
            for service, zone, ages, trips, length in batch.itertuples(index=False):
                history = np.zeros(MOST_HISTORY + 1)
                recent = np.asarray(ages) <= MOST_HISTORY
                history[np.asarray(ages)[recent]] = np.asarray(trips)[recent]
                rows.append((service, zone, forecast(history[length:0:-1])))
            yield pd.DataFrame(rows, columns=[*SERIES, "predicted"])

    # One row per series, with as many entries as it has days.
    series = before.groupBy(*SERIES).agg(F.collect_list("age").alias("ages"), F.collect_list("trips").alias("trips"))
    predicted = (series.join(F.broadcast(length), "service_type")
                 .mapInPandas(predict, "service_type string, pickup_locationid int, predicted array<double>")
                 .select(*SERIES, F.posexplode("predicted").alias("day", "predicted_trips"))
                 .withColumn("pickup_date", F.date_add(start, F.col("day"))))
    return (predicted.join(counts, [*SERIES, "pickup_date"], "left")
            .select(*SERIES, "pickup_date", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), "predicted_trips"))


def forecast_zone_demand(spark: SparkSession, tables_dir: str, first_day: str = FIRST_DAY) -> DataFrame:
    """Forecast and actual daily trips of green and yellow taxis per pickup zone."""
    staged = [stage_trips(tables.read_table(spark, tables_dir, service.table), service) for service in (GREEN, YELLOW)]
    return forecast_trips(build_fact_trips(*staged, build_dim_zones(tables.read_table(spark, tables_dir, tables.ZONES))), first_day)
