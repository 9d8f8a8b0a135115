"""Learned views of the observations: a next-hour forecast and climate clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.plans.analytics import HOUR_US, interpolated_hourly_temperature
from cumulus.plans.gold import daily_stats
from cumulus.sources.tables import stage


def hourly_pairs(silver: DataFrame) -> DataFrame:
    """(city, hour, temperature now, temperature one hour later) from the hourly series.

    The last hour of a city has no later temperature (null).
    """
    hourly = interpolated_hourly_temperature(silver, ahead=True)
    return hourly.select("city_id", "hour", F.col("temperature_celsius").alias("t0"), F.col("next_temperature_celsius").alias("t1"), F.hour("hour").alias("hour_of_day"))


def _split(obs: DataFrame, holdout_share: float) -> int:
    """The instant (microseconds) from which hours that have a next one are held out."""
    us = F.unix_micros("source_observation_ts")
    hours = obs.groupBy("city_id").agg(F.ceil(F.min(us) / F.lit(HOUR_US)).alias("first"), F.floor(F.max(us) / F.lit(HOUR_US)).alias("last"))
    span = hours.where("first < last").agg(F.min("first").alias("lo"), F.max(F.col("last") - 1).alias("hi")).first()
    if span["lo"] is None:
        return 0
    lo, hi = int(span["lo"]) * HOUR_US, int(span["hi"]) * HOUR_US
    return int(lo + (1.0 - holdout_share) * (hi - lo))


def temperature_forecast_next_hour(silver: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Forecast each city's temperature one hour after its last hourly value.

    The model is persistence plus the city's mean change for that hour of day
    (a learned diurnal cycle), fitted with grouped aggregates.  It is scored
    on the last ``holdout_share`` of the time span, after fitting on the rest,
    against plain persistence; the forecast itself uses a fit on all pairs.

    The hourly series is gone through once: the squared errors of held-out hours follow
    from the count, mean and variance of their changes.
    """
    obs = stage(silver.where("city_id is not null and temperature_celsius is not null").select("city_id", "source_observation_ts", "temperature_celsius"), "observations")
    split = _split(obs, holdout_share)
    change = F.col("t1") - F.col("t0")
    early = F.unix_micros("hour") < split
    train, test = F.when(early, change), F.when(~early, change)
    fitted = hourly_pairs(obs).groupBy("city_id", "hour_of_day").agg(
        F.max("hour").alias("last_hour"),
        F.max_by("t0", "hour").alias("last"),
        F.coalesce(F.avg(change), F.lit(0.0)).alias("delta"),
        F.count(train).alias("trained"),
        F.coalesce(F.avg(train), F.lit(0.0)).alias("learned"),
        F.count(test).alias("tested"),
        F.avg(test).alias("mean"),
        F.var_pop(test).alias("variance"),
    )

    def rmse(predicted: Column) -> Column:
        squares = F.col("tested") * (F.pow(predicted - F.col("mean"), F.lit(2.0)) + F.col("variance"))
        return F.sqrt(F.sum(squares) / F.nullif(F.sum("tested"), F.lit(0)))

    newest = F.max_by(F.struct("last", "delta"), "last_hour")
    found = fitted.groupBy("city_id").agg(
        F.max("last_hour").alias("last_hour"),
        newest.alias("newest"),
        F.sum("trained").alias("train_pairs"),
        F.sum("tested").alias("holdout_pairs"),
        rmse(F.col("learned")).alias("holdout_rmse"),
        rmse(F.lit(0.0)).alias("persistence_rmse"),
    )
    return found.select(
        "city_id",
        "last_hour",
        (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        F.col("newest.last").alias("last_temperature_celsius"),
        (F.col("newest.last") + F.col("newest.delta")).alias("forecast_temperature_celsius"),
        "train_pairs",
        "holdout_pairs",
        "holdout_rmse",
        "persistence_rmse",
    )


def city_climate_features(silver: DataFrame) -> DataFrame:
    """Per city: mean temperature, mean daily range and mean humidity."""
    # Two summaries read these rows, so they are computed once.
    silver = stage(
        silver.where("city_id is not null and temperature_celsius is not null").select(
            "city_id", "source_observation_ts", "city_name", "country_code", "temperature_celsius", "humidity_percent"
        ),
        "observations",
    )
    daily = daily_stats(silver)
    ranges = daily.groupBy("city_id").agg(
        F.avg((F.col("max_temperature_celsius") - F.col("min_temperature_celsius")).cast("double")).alias(
            "avg_daily_range_celsius"
        )
    )
    means = (
        silver.groupBy("city_id")
        .agg(
            F.avg(F.col("temperature_celsius").cast("double")).alias("avg_temperature_celsius"),
            F.avg(F.col("humidity_percent").cast("double")).alias("avg_humidity_percent"),
        )
    )
    return means.join(ranges, "city_id").dropna()


def city_climate_clusters(silver: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Cities grouped into ``k`` climate types by k-means on standardised features.

    Spark ML runs Lloyd's iterations as distributed aggregations; only the
    ``k`` centres travel to the driver.
    """
    # One row per city, which counting, scaling, clustering and the result all read.
    features = stage(city_climate_features(silver), "features")
    cols = ["avg_temperature_celsius", "avg_daily_range_celsius", "avg_humidity_percent"]
    n = features.count()
    k = max(1, min(k, n))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    if n == 0:
        return features.withColumn("cluster", F.lit(None).cast("int")).withColumn(
            "distance_to_centre", F.lit(None).cast("double")
        )
    # Seeded k-means samples rows by partition and position, so give it the
    # same layout on every run: hash-partitioned by city, sorted within.
    parts = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features = features.repartition(parts, "city_id").sortWithinPartitions("city_id")
    model = pipeline.fit(features)
    assigned = model.transform(features)
    centres = model.stages[-1].clusterCenters()
    spark = features.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, _c array<double>"
    )
    x = vector_to_array("_x")
    dist = F.sqrt(F.aggregate(F.zip_with(x, F.col("_c"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    # k centres: a bounded, tiny side of the join.
    return (
        assigned.join(F.broadcast(centre_df), "cluster")
        .select("city_id", F.col("cluster").cast("int").alias("cluster"), *cols, dist.alias("distance_to_centre"))
    )
