"""Readings that depart from their device's usual temperatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def device_profiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: ``readings, median_tmp, mad_tmp`` learnt from history.

    The median and the median absolute deviation are robust to the outliers
    being looked for.  Both are mergeable quantile summaries, so a device with
    a large share of readings aggregates partially on every task.
    """
    med = history.where(F.col("tmp").isNotNull()).groupBy("deviceId").agg(
        F.count("tmp").alias("readings"),
        F.percentile_approx("tmp", 0.5, accuracy).cast("double").alias("median_tmp"),
    )
    spread = (
        history.where(F.col("tmp").isNotNull())
        .join(med.select("deviceId", "median_tmp"), "deviceId")
        .groupBy("deviceId")
        .agg(F.percentile_approx(F.abs(F.col("tmp").cast("double") - F.col("median_tmp")), 0.5, accuracy)
             .alias("mad_tmp"))
    )
    return med.join(spread, "deviceId")


def flag_anomalies(readings: DataFrame, profiles: DataFrame, threshold: float = 6.0,
                   min_history: int = 30, floor: float = 0.5) -> DataFrame:
    """Readings whose robust z-score ``|tmp - median| / (1.4826 * MAD)`` exceeds ``threshold``.

    Devices with fewer than ``min_history`` readings are scored against the
    median and spread of the devices with more, or of all if none has.  ``floor``
    bounds the spread from below so a device with constant readings does not
    flag every small change.  Returns the reading columns plus
    ``median_tmp, mad_tmp, score``.
    """
    known = F.col("readings") >= min_history

    def usual(column: str) -> Column:
        return F.coalesce(F.median(F.when(known, F.col(column))), F.median(column))

    fleet = {c: profiles.select(usual(c)).scalar() for c in ("median_tmp", "mad_tmp")}
    profiles = profiles.select("deviceId", *[F.when(known, F.col(c)).otherwise(v).alias(c) for c, v in fleet.items()])
    scale = F.greatest(F.col("mad_tmp") * F.lit(1.4826), F.lit(floor))
    scored = (
        readings.where(F.col("tmp").isNotNull())
        .join(profiles, "deviceId")
        .withColumn("score", F.abs(F.col("tmp").cast("double") - F.col("median_tmp")) / scale)
    )
    return scored.where(F.col("score") > threshold)
