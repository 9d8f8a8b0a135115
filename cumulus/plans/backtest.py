"""Backtest of temperature forecasts, each week with a model that knows only earlier weeks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.plans.training import TS, known_readings, stored_and_first
from cumulus.sources.tables import stage

# Added to the squares of the weights, so that few or equal examples still give a model.
RIDGE = 1.0


def _inputs() -> list[Column]:
    """What the model sees: the last reading, how it differs from the day before, and the time of day."""
    gap = F.least(F.lit(1.0), (F.unix_micros(TS) - F.unix_micros("last_observation_ts")) / F.lit(86_400e6))
    day = F.coalesce(F.col("day_temperature_celsius").cast("double") - F.col("last"), F.lit(0.0))
    angle = (F.unix_seconds(TS) % 86_400) * F.lit(2 * np.pi / 86_400)
    return [F.lit(1.0), F.col("last") / 10, day, day * gap, gap, F.sin(angle), F.cos(angle)]


def _week(at: str) -> Column:
    return F.date_trunc("week", at).cast("date")


def _fit(sums: np.ndarray, size: int) -> list[float]:
    """Least-squares weights from the summed products of inputs and change."""
    products = np.zeros((size + 1, size + 1))
    products[np.triu_indices(size + 1)] = sums
    inputs = products[:size, :size]
    inputs = inputs + np.triu(inputs, 1).T + RIDGE * np.eye(size)
    return np.linalg.solve(inputs, products[:size, size]).tolist()


def forecast_backtest(raw: DataFrame) -> DataFrame:
    """Mean error per week of forecasts one hour ahead, beside that of repeating the last known reading.

    The model is a linear regression of the change since the last known reading.  A week's model learns from
    the first copy of each observation fetched before the week began, so later corrections stay unknown to it.
    The regression needs only sums over its examples.  They are taken once per week of arrival and added up
    over the weeks, which trains every week's model in one pass; the driver holds one row of sums per week.
    The first week with forecasts only serves for training and is left out.  A week without any earlier
    example repeats the last reading.
    """
    known = known_readings(raw, stored_and_first).where("last_temperature_celsius is not null")
    known = known.withColumn("last", F.col("last_temperature_celsius").cast("double"))
    inputs = _inputs()
    rows = stage(known.select(TS, "temperature_celsius", "last", "first_temperature", "first_known", F.array(*inputs).alias("x")), "forecasts")

    values = [F.col("x")[k] for k in range(len(inputs))] + [F.col("first_temperature").cast("double") - F.col("last")]
    products = [F.sum(a * b) for i, a in enumerate(values) for b in values[i:]]
    sums = rows.groupBy(_week("first_known").alias("week")).agg(F.array(*products).alias("sums")).collect()
    tests = rows.where("temperature_celsius is not null").withColumn("week_start", _week(TS))
    weeks = sorted(r.week_start for r in tests.select("week_start").distinct().collect())
    models = []
    for week in weeks[1:]:
        earlier = [r.sums for r in sums if r.week < week]
        weights = _fit(np.sum(earlier, axis=0), len(inputs)) if earlier else [0.0] * len(inputs)
        models.append((week, weights))
    models = raw.sparkSession.createDataFrame(models, "week_start date, weights array<double>")

    change = sum(F.col("x")[k] * F.col("weights")[k] for k in range(len(inputs)))
    target = F.col("temperature_celsius").cast("double")
    return (
        tests.join(F.broadcast(models), "week_start")  # one row per week
        .groupBy("week_start")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(target - F.col("last"))).alias("baseline_error"),
            F.avg(F.abs(target - F.col("last") - change)).alias("model_error"),
        )
    )
