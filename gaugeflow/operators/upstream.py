"""Forecasting a gauge's level from the water that is on its way to it.

One linear model per gauge gives the level's change over the lead time from recent changes at the gauge and at the
gauges up to four steps upstream.  Models are learned from sums of products, so no task holds a gauge's whole series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.series import padded_blocks

HOUR = 3_600_000_000
#: Hours over which recent changes are taken.
SPANS = (3, 6, 12, 24, 48)
#: How far back a level may lie that stands in for a missing one, in hours.
STAND_IN = 3
STEPS_UPSTREAM = 4
#: Share of each gauge's time that may be learned from.
LEARNED_SHARE = (4, 5)


def waters_above(gauges: DataFrame, steps: int = STEPS_UPSTREAM) -> DataFrame:
    """``gauge_id, target_id, step``: every gauge with upstream ones (step 0) and those, up to ``steps`` gauges away."""
    next_one = gauges.where(F.col("downstream_id").isNotNull() & (F.col("downstream_id") != F.col("gauge_id"))).select(
        "gauge_id", F.col("downstream_id").alias("target_id"))
    targets = next_one.select("target_id").distinct()
    found, reached = targets.select(F.col("target_id").alias("gauge_id"), "target_id", F.lit(0).alias("step")), next_one
    for step in range(1, steps + 1):
        found = found.unionByName(reached.withColumn("step", F.lit(step)))
        further = next_one.select(F.col("gauge_id").alias("target_id"), F.col("target_id").alias("further_id"))
        reached = reached.join(further, "target_id").select("gauge_id", F.col("further_id").alias("target_id"))
    return found


def upstream_features(readings: DataFrame, gauges: DataFrame, lead_hours: int = 24) -> DataFrame:
    """Per level of a gauge with others upstream: what is known then (``x``) and the level ``lead_hours`` later (``later_cm``).

    ``x`` holds a constant, the level, and its changes over each of ``SPANS`` here and at every step upstream; unknown
    changes count as none.  ``learn`` marks rows whose later level too lies in the gauge's first four fifths of time,
    ``test`` those after it.
    """
    levels = readings.where(F.col("level_cm").isNotNull()).select("gauge_id", "measured_at", "level_cm")
    margin = dt.timedelta(hours=max(lead_hours, max(SPANS) + STAND_IN))
    blocks = padded_blocks(levels, "measured_at", dt.timedelta(days=60), margin)
    order = Window.partitionBy("gauge_id", "block").orderBy("at")
    level = F.col("level_cm").cast("double")

    def change(hours: int):
        return level - F.last(level).over(order.rangeBetween(-(hours + STAND_IN) * HOUR, -hours * HOUR))

    later = F.max("level_cm").over(order.rangeBetween(lead_hours * HOUR, lead_hours * HOUR))
    known = blocks.select("gauge_id", "at", "level_cm", "own", later.alias("later_cm"),
                          *[change(hours).alias(f"change_{hours}") for hours in SPANS]).where("own")
    own = F.col("step") == 0
    sums = [F.coalesce(F.avg(F.when(F.col("step") == step, F.col(f"change_{hours}"))), F.lit(0.0)).alias(f"x_{step}_{hours}")
            for step in range(STEPS_UPSTREAM + 1) for hours in SPANS]
    # Rows of one target and time meet before they are summed up: a row is far smaller than the sums for all steps.
    flowing = known.join(waters_above(gauges), "gauge_id").select(
        F.col("target_id").alias("gauge_id"), "at", "step", F.when(own, F.col("level_cm")).alias("level_cm"),
        F.when(own, F.col("later_cm")).alias("later_cm"), *[f"change_{hours}" for hours in SPANS])
    together = (flowing.repartition("gauge_id", "at").groupBy("gauge_id", "at").agg(
        F.max("level_cm").alias("level_cm"), F.max("later_cm").alias("later_cm"), *sums)
        .where(F.col("level_cm").isNotNull()))
    spans = levels.groupBy("gauge_id").agg(F.unix_micros(F.min("measured_at")).alias("first"),
                                           F.unix_micros(F.max("measured_at")).alias("last"))
    part, whole = LEARNED_SHARE

    def learned(at):
        return (at - F.col("first")) * whole < (F.col("last") - F.col("first")) * part

    names = [f"x_{step}_{hours}" for step in range(STEPS_UPSTREAM + 1) for hours in SPANS]
    return together.join(spans, "gauge_id").select(
        "gauge_id", "at", "level_cm", "later_cm", F.array(F.lit(1.0), F.col("level_cm").cast("double"), *names).alias("x"),
        (learned(F.col("at") + lead_hours * HOUR) & F.col("later_cm").isNotNull()).alias("learn"),
        (~learned(F.col("at"))).alias("test"))


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of all features and the change, per gauge and batch."""
    for batch in batches:
        for gauge, rows in batch.groupby("gauge_id"):
            table = np.column_stack([np.stack(rows["x"]), rows["change"]])
            sums = (table.T @ table).ravel()
            yield pd.DataFrame({"gauge_id": gauge, "place": np.arange(len(sums)), "total": sums})


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """The weights of one gauge from its sums of products, by least squares with a slight pull towards zero."""
    size = int(len(rows) ** 0.5)
    sums = rows.sort_values("place")["total"].to_numpy().reshape(size, size)
    mean = sums[0] / sums[0, 0]
    spread = sums / sums[0, 0] - np.outer(mean, mean)
    inner = slice(1, size - 1)
    scale = np.sqrt(np.maximum(np.diag(spread)[inner], 0))
    scale[scale < 1e-6] = np.inf  # never changes, so it tells nothing
    pulled = spread[inner, inner] / np.outer(scale, scale) + 1e-3 * np.eye(size - 2)
    weights = np.linalg.solve(pulled, spread[inner, -1] / scale) / scale
    return pd.DataFrame({"gauge_id": rows["gauge_id"].iloc[:1], "weights": [[mean[-1] - mean[inner] @ weights, *weights]]})


def learn_changes(features: DataFrame) -> DataFrame:
    """One model per gauge from the rows marked ``learn``: ``gauge_id, weights``."""
    rows = features.where("learn").select("gauge_id", "x", (F.col("later_cm") - F.col("level_cm")).cast("double").alias("change"))
    sums = rows.mapInPandas(_products, "gauge_id bigint, place int, total double").groupBy("gauge_id", "place").agg(
        F.sum("total").alias("total"))
    return sums.groupBy("gauge_id").applyInPandas(_solve, "gauge_id bigint, weights array<double>")


def forecast_levels(features: DataFrame, models: DataFrame, lead_hours: int = 24) -> DataFrame:
    """The level ``lead_hours`` after each row, beside the level now; a gauge without a model is taken not to change."""
    change = F.aggregate(F.zip_with("x", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)
    return features.join(models, "gauge_id", "left").select(
        "gauge_id", F.timestamp_micros("at").alias("issued_at"), F.timestamp_micros(F.col("at") + lead_hours * HOUR).alias("valid_at"),
        (F.col("level_cm").cast("double") + F.coalesce(change, F.lit(0.0))).alias("predicted_cm"),
        F.col("level_cm").alias("baseline_cm"), F.col("later_cm").alias("observed_cm"))
