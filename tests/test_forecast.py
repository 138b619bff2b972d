"""Demand forecasts: laws, quality against the last month's mean, and no look at later trips."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from conftest import data_root, duck_rows
from ridelake.plans.facts import FACT_TRIPS_SQL
from ridelake.plans.forecast import DAYS, forecast, forecast_trips, forecast_zone_demand

FIRST = dt.date(2019, 12, 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_errors_stay_close_to_those_of_the_last_months_mean(spark, size):
    folder = os.path.join(data_root(), size)
    rows = forecast_zone_demand(spark, folder).collect()
    counts = {(service, zone, day): n for service, zone, day, n in duck_rows(folder, f"""
        SELECT service_type, pickup_locationid, CAST(pickup_datetime AS DATE), count(*) FROM ({FACT_TRIPS_SQL}) GROUP BY ALL""")}
    series = {key[:2] for key in counts if key[2] < FIRST}
    days = [FIRST + dt.timedelta(days=i) for i in range(DAYS)]
    assert sorted(row[:3] for row in rows) == sorted((*key, day) for key in series for day in days)
    assert all(row.trips == counts.get(row[:3], 0) for row in rows)
    assert all(0 <= row.predicted_trips < float("inf") for row in rows)
    mean = {key: sum(counts.get((*key, FIRST - dt.timedelta(days=i)), 0) for i in range(1, 29)) / 28 for key in series}
    error = sum((row.predicted_trips - row.trips) ** 2 for row in rows)
    assert error <= 1.1 * sum((mean[row[:2]] - row.trips) ** 2 for row in rows)


def test_later_trips_change_no_forecast(spark):
    start = dt.datetime(2019, 9, 1, 12)
    trips = [("Green", 5, start + dt.timedelta(hours=7 * i)) for i in range(300)]
    trips += [("Yellow", 5, dt.datetime(2008, 1, 1)), ("Yellow", None, start), ("Yellow", 7, None)]
    later = [("Green", 5, dt.datetime(2019, 12, 1))] * 50 + [("Green", 6, dt.datetime(2019, 12, 3))]
    predicted = []
    for rows in (trips, [row for row in trips if not row[2] or row[2].date() < FIRST] + later):
        frame = spark.createDataFrame(rows, "service_type string, pickup_locationid int, pickup_datetime timestamp_ntz")
        found = forecast_trips(frame).collect()
        predicted.append(sorted(((r[0], r[1] or 0, r[2], r[4]) for r in found)))
    assert predicted[0] == predicted[1] and len(predicted[0]) == 3 * DAYS


def test_weekly_patterns_and_new_levels_are_learnt():
    week = np.array([10, 10, 10, 10, 10, 40, 50.0])
    assert np.allclose(forecast(np.tile(week, 30)), np.tile(week, 4), atol=0.5)
    jump = forecast(np.concatenate([np.full(150, 5.0), np.full(150, 50.0)]))
    assert (jump > 35).all()
    assert forecast(np.empty(0)).tolist() == [0] * DAYS and forecast(np.array([3.0])).tolist() == [3] * DAYS
