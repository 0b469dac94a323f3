"""Hydrological analyses over hourly observed levels: travel time and level forecasting.

Both start from hourly mean levels per station, whose size is bounded by
stations times hours of the period whatever the reading volume.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.reports import LEVEL, select_series
from gaugeflow.operators.series import padded_blocks

#: Largest travel time considered between neighbouring gauges, in hours.
MAX_LAG_HOURS = 48

#: Fewest overlapping hourly rises needed to trust a correlation.
MIN_OVERLAP_HOURS = 24


def hourly_levels(fact: DataFrame) -> DataFrame:
    """Mean observed level per station and UTC hour (``hour`` as epoch hours)."""
    observed = select_series(fact, LEVEL).where(F.col("value_cm").isNotNull())
    hour = F.floor(F.unix_timestamp("measured_at") / 3600).cast("bigint")
    return observed.groupBy("station_id", hour.alias("hour")).agg(F.avg(F.col("value_cm").cast("double")).alias("level"))


def neighbour_pairs(hourly: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Adjacent gauges on each river, upstream first.

    Water runs downhill, so along a river the mean level above the common
    datum falls; gauges ordered by mean level give the upstream-to-downstream
    order, and each gauge is paired with the next one down.  This yields one
    pair per gauge instead of all pairs on a river.
    """
    means = hourly.groupBy("station_id").agg(F.avg("level").alias("mean_level"))
    stations = means.join(dim_station.select("station_id", "code", "river"), "station_id")
    order = Window.partitionBy("river").orderBy(F.col("mean_level").desc(), F.col("code"))
    ranked = stations.withColumn("pos", F.row_number().over(order))
    up = ranked.select("river", F.col("pos"), F.col("station_id").alias("up_id"), F.col("code").alias("upstream_code"))
    down = ranked.select("river", (F.col("pos") - 1).alias("pos"), F.col("station_id").alias("down_id"),
                         F.col("code").alias("downstream_code"))
    return up.join(down, ["river", "pos"]).drop("pos")


LAG_SCHEMA = ("river string, upstream_code string, downstream_code string, lag_hours int, correlation double, "
              "overlap_hours bigint")


def _best_lag(max_lag: int, min_overlap: int):
    def estimate(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        lo, hi = int(pdf["hour"].min()), int(pdf["hour"].max())
        size = hi - lo + 1
        rises = {}
        for role in ("up", "down"):
            part = pdf[pdf["role"] == role]
            series = np.full(size, np.nan)
            series[(part["hour"].to_numpy() - lo).astype(int)] = part["level"].to_numpy()
            rises[role] = np.diff(series, prepend=np.nan)
        best = (None, np.nan, 0)
        for lag in range(-max_lag, max_lag + 1):
            if lag >= 0:
                a, b = rises["up"][: size - lag], rises["down"][lag:]
            else:
                a, b = rises["up"][-lag:], rises["down"][: size + lag]
            ok = ~np.isnan(a) & ~np.isnan(b)
            n = int(ok.sum())
            if n < min_overlap:
                continue
            x, y = a[ok], b[ok]
            if x.std() == 0 or y.std() == 0:
                continue
            r = float(np.corrcoef(x, y)[0, 1])
            if best[0] is None or r > best[1]:
                best = (lag, r, n)
        if best[0] is not None and abs(best[0]) == max_lag:  # the true one may lie beyond
            best = (None, np.nan, best[2])
        return pd.DataFrame([{
            "river": first["river"], "upstream_code": first["upstream_code"],
            "downstream_code": first["downstream_code"], "lag_hours": best[0],
            "correlation": best[1] if best[0] is not None else None, "overlap_hours": best[2]}])
    return estimate


def upstream_lag(fact: DataFrame, dim_station: DataFrame, max_lag: int = MAX_LAG_HOURS,
                 min_overlap: int = MIN_OVERLAP_HOURS) -> DataFrame:
    """Travel time of level changes between neighbouring gauges on a river.

    For each upstream/downstream pair, hour-to-hour level rises of the two
    gauges are correlated at every shift from ``-max_lag`` to ``max_lag``
    hours; the best shift is the travel time (positive: downstream follows).
    A best shift at either end gives NULL, as the true one may lie beyond.
    Hourly series are assembled per pair by Spark and each pair's shifts are
    scored in one pandas task, bounded by the hours of the period.  The
    hourly table is checkpointed, since ordering, pairing and scoring all
    read it.
    """
    hourly = hourly_levels(fact).checkpoint()
    pairs = neighbour_pairs(hourly, dim_station).checkpoint()
    pair_cols = ["river", "upstream_code", "downstream_code"]
    ups = hourly.join(pairs.select(F.col("up_id").alias("station_id"), *pair_cols), "station_id") \
                .withColumn("role", F.lit("up"))
    downs = hourly.join(pairs.select(F.col("down_id").alias("station_id"), *pair_cols), "station_id") \
                  .withColumn("role", F.lit("down"))
    both = ups.unionByName(downs).select(*pair_cols, "role", "hour", "level")
    return both.groupBy(*pair_cols).applyInPandas(_best_lag(max_lag, min_overlap), LAG_SCHEMA)


def forecast_features(hourly: DataFrame, horizon_hours: int = 6, lags: tuple[int, ...] = (1, 2, 3, 6)) -> DataFrame:
    """Per station and hour: recent level changes as features and the change ``horizon_hours`` ahead as label.

    Offsets are found by value (``rangeBetween`` on the hour), so a missing
    hour yields NULL instead of silently using another hour.
    """
    w = Window.partitionBy("station_id").orderBy("hour")

    def at(offset: int):
        return F.max("level").over(w.rangeBetween(offset, offset))

    cols = [(F.col("level") - at(-k)).alias(f"change_{k}h") for k in lags]
    framed = hourly.select("station_id", "hour", "level", *cols, (at(horizon_hours) - F.col("level")).alias("label"))
    return framed.dropna()


def level_forecast_model(fact: DataFrame, dim_station: DataFrame, horizon_hours: int = 6,
                         test_share: float = 0.2) -> DataFrame:
    """Train a linear model of the level change ``horizon_hours`` ahead and score it on later hours.

    Training uses the hours before the ``1 - test_share`` time quantile, the
    test the hours after, so the score is on unseen later observations.  Per
    station: test rows, model RMSE and MAE in cm, the RMSE of persistence
    (no change) and the skill (1 - model RMSE / persistence RMSE).  The
    feature table is checkpointed once; the split, the fit and the scoring
    all read it.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    features = forecast_features(hourly_levels(fact), horizon_hours).checkpoint()
    cutoff = features.agg(F.percentile_approx("hour", 1 - test_share, 10000)).first()[0]
    if cutoff is None:
        return fact.sparkSession.createDataFrame([], FORECAST_SCORE_SCHEMA)
    names = [c for c in features.columns if c.startswith("change_")]
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(features)
    train = assembled.where(F.col("hour") + horizon_hours < cutoff)  # whose labels lie before the test hours too
    test = assembled.where(F.col("hour") >= cutoff)
    if train.isEmpty():
        return fact.sparkSession.createDataFrame([], FORECAST_SCORE_SCHEMA)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(train)
    scored = model.transform(test).withColumn("err", F.col("prediction") - F.col("label"))
    per_station = scored.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.col("err") ** 2)).alias("rmse_cm"),
        F.avg(F.abs("err")).alias("mae_cm"),
        F.sqrt(F.avg(F.col("label") ** 2)).alias("persistence_rmse_cm"))
    return (per_station.join(dim_station.select("station_id", "code"), "station_id")
                       .select("code", F.lit(horizon_hours).alias("horizon_hours"), "test_rows", "rmse_cm", "mae_cm",
                               "persistence_rmse_cm",
                               (1 - F.try_divide(F.col("rmse_cm"), F.col("persistence_rmse_cm"))).alias("skill")))


FORECAST_SCORE_SCHEMA = ("code string, horizon_hours int, test_rows bigint, rmse_cm double, mae_cm double, "
                         "persistence_rmse_cm double, skill double")


def discharge_series(readings: DataFrame, least_pairs: int = 100) -> DataFrame:
    """Each reading's discharge: measured, else derived from the level by the gauge's own rating curve.

    The curve is the least-squares line between the logarithms of level and discharge, over all readings that have
    both above zero.  A gauge with fewer than ``least_pairs`` of them, or with one level only, has none.  Estimates
    beyond the levels that the curve was fitted to are marked ``extrapolated``.  All gauges are fitted in one aggregation.
    """
    level, flow = F.col("level_cm").cast("double"), F.col("discharge_m3s").cast("double")
    pairs = readings.where((F.col("level_cm") > 0) & (F.col("discharge_m3s") > 0))
    curves = pairs.groupBy("gauge_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.min("level_cm").alias("lowest"), F.max("level_cm").alias("highest"),
        F.regr_slope(F.ln(flow), F.ln(level)).alias("slope"), F.regr_intercept(F.ln(flow), F.ln(level)).alias("intercept"))
    curves = curves.where((F.col("pairs") >= least_pairs) & (F.col("lowest") < F.col("highest")))
    derived = F.col("slope").isNotNull() & (F.col("level_cm") > 0)
    source = (F.when(F.col("discharge_m3s").isNotNull(), "measured").when(~F.coalesce(derived, F.lit(False)), "missing")
              .when(F.col("level_cm").between(F.col("lowest"), F.col("highest")), "estimated").otherwise("extrapolated"))
    estimate = F.when(derived, F.exp(F.col("intercept") + F.col("slope") * F.ln(level)))
    return readings.join(curves, "gauge_id", "left").select(
        "gauge_id", "measured_at", F.coalesce(flow, estimate).alias("flow_m3s"), source.alias("source"))


def flood_peaks(readings: DataFrame, min_rise: float = 50) -> DataFrame:
    """Levels that no other exceeds within 48 hours and that rose by ``min_rise`` cm or more: ``gauge_id, peak_at, peak_cm, rise_cm``.

    The rise counts from the lowest level of the 48 hours before.  Of equal levels within 48 hours the first is the peak.
    """
    reach = dt.timedelta(hours=48)
    levels = readings.where(F.col("level_cm").isNotNull()).select("gauge_id", "measured_at", "level_cm")
    blocks = padded_blocks(levels, "measured_at", dt.timedelta(days=60), reach)
    order, micros = Window.partitionBy("gauge_id", "block").orderBy("at"), reach // dt.timedelta(microseconds=1)
    before, after = order.rangeBetween(-micros, -1), order.rangeBetween(1, micros)
    marked = blocks.select(
        "gauge_id", F.col("measured_at").alias("peak_at"), F.col("level_cm").alias("peak_cm"), "own",
        (F.col("level_cm") - F.min("level_cm").over(before)).cast("decimal(18,6)").alias("rise_cm"),
        F.max("level_cm").over(before).alias("highest_before"), F.max("level_cm").over(after).alias("highest_after"))
    highest = (F.col("highest_before") < F.col("peak_cm")) & (F.coalesce("highest_after", "peak_cm") <= F.col("peak_cm"))
    return marked.where(F.col("own") & highest & (F.col("rise_cm") >= min_rise)).select("gauge_id", "peak_at", "peak_cm", "rise_cm")


def flood_waves(readings: DataFrame, gauges: DataFrame, min_rise: float = 50) -> DataFrame:
    """Each flood peak with the first one at the next gauge downstream in the 96 hours from it, if any.

    Peaks meet through spans of 96 hours: the next one lies in the same span or in the one after it.
    """
    span = 96 * 3600
    peaks = flood_peaks(readings, min_rise)
    number = F.floor(F.unix_seconds("peak_at") / span)
    ways = gauges.where(F.col("downstream_id").isNotNull()).select("gauge_id", "downstream_id", "distance_km")
    here = peaks.join(ways, "gauge_id")
    below = peaks.select(F.col("gauge_id").alias("downstream_id"), number.alias("span"), F.col("peak_at").alias("next_peak_at"),
                         F.col("rise_cm").alias("next_rise_cm"))
    asked = here.select("gauge_id", "downstream_id", "peak_at", F.explode(F.array(number, number + 1)).alias("span"))
    ahead = F.unix_micros("next_peak_at") - F.unix_micros("peak_at")
    following = (asked.join(below, ["downstream_id", "span"]).where(ahead.between(0, span * 1_000_000))
                 .groupBy("gauge_id", "peak_at").agg(F.min(F.struct("next_peak_at", "next_rise_cm")).alias("next")))
    hours = (F.unix_micros("next_peak_at") - F.unix_micros("peak_at")) / 3.6e9
    return (here.join(following, ["gauge_id", "peak_at"], "left")
            .select("gauge_id", "peak_at", "peak_cm", "rise_cm", "next.next_peak_at", "next.next_rise_cm", "distance_km")
            .withColumn("travel_hours", hours).withColumn("speed_kmh", F.try_divide("distance_km", "travel_hours"))
            .drop("distance_km"))
