"""Model how fast each table's key advances, to forecast runs and detect anomalies.

The model is ``advance = hours * exp(level + season)``. A table's level is its typical log rate
in keys per hour. The seasonal component is shared by all tables and depends on the weekday, time
of day and interval length. Both are fitted in turn as medians (Tukey's median polish), which
makes them robust to bulk changes.

Logarithms are scaled by 100 and rounded. Medians are then computed from a bounded histogram that
is built before the shuffle, and do not depend on row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    median,
    nvl,
    percentile,
    rint,
    try_subtract,
    weekday,
    when,
    zeroifnull,
)

from rowtide.functions.times import seconds_between, timestamp
from rowtide.operators.cursors import filter_key_cursors
from rowtide.operators.health import build_cursor_timelines
from rowtide.operators.ordered import aggregate_following, previous_row
from rowtide.store.folders import materialize
from rowtide.windows import MAX_CURSOR

# Number of recent runs used to estimate the level for a forecast.
RECENT_RUNS = 12

# The forecast is zero for a table that has not advanced in this many recent runs.
IDLE_RUNS = 2

# A seasonal effect estimated from n runs is shrunk by n / (n + SEASON_PRIOR_RUNS).
SEASON_PRIOR_RUNS = 5

# An anomaly must reach both this robust z-score and this factor above or below the expected value.
ANOMALY_SCORE_THRESHOLD = 3.5
ANOMALY_RATIO_THRESHOLD = 3.0

# Differences of fewer keys than this are treated as noise, regardless of ratio.
ANOMALY_MIN_KEYS = 20

# A run is late after this many typical intervals: three missed runs, with room for jitter.
LATE_INTERVALS = 3.5

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_DEVIATION = 0.1


def compute_key_advances(history: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the key ``advance`` and elapsed ``hours`` for each checkpoint after a table's first.

    A rewound cursor counts as zero advance. ``rate`` is the log of keys per hour scaled by 100,
    or null if there was no advance. ``age`` is 0 for a table's latest checkpoint.
    """
    timelines, checkpoints = build_cursor_timelines(
        materialize(filter_key_cursors(history, tables))
    )
    annotated = timelines.annotate(
        checkpoints,
        previous=previous_row("date_created", "cursor_value"),
        n_after=aggregate_following(F.sum, lit(1)),
    )
    start = col("previous.date_created")
    end = col("date_created")
    old = col("previous.cursor_value")
    new = col("cursor_value")
    hours = seconds_between(start, end).cast("double") / 3600
    advance = when(new > old, nvl(try_subtract(new, old), lit(MAX_CURSOR))).otherwise(0)
    return annotated.filter("previous IS NOT NULL").select(
        "table_name",
        end.alias("saved_at"),
        advance.alias("advance"),
        hours.alias("hours"),
        _scaled_log(advance / hours).alias("rate"),
        _season_slot(start + (end - start) / 2, hours).alias("slot"),
        zeroifnull("n_after").alias("age"),
    )


def forecast_last_advance(
    history: DataFrame, tables: DataFrame, min_checkpoints: int
) -> DataFrame:
    """Backtest the forecast on each table's latest advance, returning predicted and actual values.

    The latest checkpoint is held out to measure accuracy; the forecast uses only its timestamp.
    ``baseline_advance`` is the previous advance, which serves as a naive baseline.
    """
    advances = materialize(compute_key_advances(history, tables))
    age = col("age")

    def get_value_at_age(run_age: int, column: str) -> Column:
        return F.max(when(age == run_age, col(column)))

    recent_runs = advances.filter(age <= max(RECENT_RUNS, min_checkpoints))
    summary = (
        _with_seasonality(recent_runs, learn_from=advances.filter(age > 0))
        .groupBy("table_name")
        .agg(
            get_value_at_age(0, "saved_at").alias("saved_at"),
            get_value_at_age(0, "advance").alias("actual_advance"),
            get_value_at_age(1, "advance").alias("baseline_advance"),
            get_value_at_age(0, "hours").alias("hours"),
            get_value_at_age(0, "season").alias("season"),
            median(when(age.between(1, RECENT_RUNS), expr("rate - season"))).alias(
                "level"
            ),
            F.max(when(age.between(1, IDLE_RUNS), col("advance"))).alias("lately"),
            (count("*") + 1).alias("n_checkpoints"),
        )
        .filter(col("n_checkpoints") >= min_checkpoints)
    )
    cap = expr("IF(max_record_pull > 0, max_record_pull, NULL)")
    forecast = when(col("lately") > 0, least(_expected_advance(), cap)).otherwise(0.0)
    return summary.join(tables, "table_name").select(
        "table_name",
        "saved_at",
        "actual_advance",
        "baseline_advance",
        forecast.alias("predicted_advance"),
    )


def forecast_next_advance(
    history: DataFrame, tables: DataFrame, min_checkpoints: int, run_time: datetime
) -> DataFrame:
    """Return each table's ``predicted_advance`` for an upcoming run at ``run_time``."""
    run_ts = timestamp(run_time)
    placeholders = tables.selectExpr(
        "table_name", "pk AS cursor_name", "0L AS cursor_value"
    )
    prior_history = history.filter(col("date_created") < run_ts)
    extended_history = prior_history.unionByName(
        placeholders.withColumn("date_created", run_ts)
    )
    forecast = forecast_last_advance(extended_history, tables, min_checkpoints + 1)
    return forecast.select("table_name", "predicted_advance")


def unusual_runs(
    history: DataFrame, tables: DataFrame, min_checkpoints: int
) -> DataFrame:
    """Return runs that deviate from their table's baseline, with expected values and a ``finding``.

    * ``bulk_change``: the key advanced much more than expected for the interval.
    * ``stalled_source``: the key advanced much less than expected, or not at all.
    * ``late_run``: the volume is normal, but the interval was much longer than usual.
    * ``too_little_history``: the latest run of a table with fewer than ``min_checkpoints``, which
      has no baseline yet.

    ``score`` is a robust z-score: the distance from the expected advance on a log scale, in the
    table's own robust standard deviations.
    """
    advances = materialize(compute_key_advances(history, tables))
    runs = _with_seasonality(advances, learn_from=advances)
    baselines = materialize(
        _compute_baselines(runs).filter(col("n_checkpoints") >= min_checkpoints)
    )
    advance = col("advance")
    expected = col("expected_advance")
    score = col("score")
    is_outlier = (F.abs(score) >= ANOMALY_SCORE_THRESHOLD) & (
        F.abs(advance - expected) >= ANOMALY_MIN_KEYS
    )
    finding = (
        when(
            is_outlier & (advance >= expected * ANOMALY_RATIO_THRESHOLD), "bulk_change"
        )
        .when(
            is_outlier & (advance <= expected / ANOMALY_RATIO_THRESHOLD),
            "stalled_source",
        )
        .when(col("hours") > col("usual_hours") * LATE_INTERVALS, "late_run")
    )
    metric_cols = ["advance", "expected_advance", "score", "hours", "usual_hours"]
    latest_checkpoints = (
        filter_key_cursors(history, tables)
        .groupBy("table_name")
        .agg(F.max("date_created"))
    )
    insufficient_history = (
        latest_checkpoints.toDF("table_name", "saved_at")
        .join(baselines, "table_name", "left_anti")
        .join(advances.filter("age = 0"), ["table_name", "saved_at"], "left")
        .selectExpr(
            "table_name",
            "saved_at",
            "'too_little_history' AS finding",
            "advance",
            "hours",
        )
    )
    return (
        runs.join(baselines, "table_name")
        .withColumn("expected_advance", _expected_advance())
        .withColumn("score", (log1p(advance) - log1p(expected)) / col("deviation"))
        .select("table_name", "saved_at", finding.alias("finding"), *metric_cols)
        .filter("finding IS NOT NULL")
        .unionByName(insufficient_history, allowMissingColumns=True)
    )


def _compute_baselines(runs: DataFrame) -> DataFrame:
    """Compute each table's median ``level``, ``usual_hours`` and log-rate ``deviation``."""
    quartiles = percentile(expr("rate - season"), [0.25, 0.5, 0.75])
    deviation = (quartiles[2] - quartiles[0]) / 100 / _IQR_PER_STDDEV
    return runs.groupBy("table_name").agg(
        quartiles[1].alias("level"),
        greatest(deviation, lit(_MIN_DEVIATION)).alias("deviation"),
        exp(median(_scaled_log(col("hours"))) / 100).alias("usual_hours"),
        (count("*") + 1).alias("n_checkpoints"),
    )


def _with_seasonality(advances: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add ``season``: the typical offset of rates in a run's slot from their table's level."""
    rates = learn_from.filter("rate IS NOT NULL")
    levels = materialize(rates.groupBy("table_name").agg(median("rate").alias("level")))
    weight = count("*") / (count("*") + SEASON_PRIOR_RUNS)
    season = rint(median(expr("rate - level")) * weight).alias("season")
    seasons = rates.join(levels, "table_name").groupBy("slot").agg(season)
    # Safe to collect and broadcast: there are at most 4 * 7 * 24 slots.
    season_lookup = advances.sparkSession.createDataFrame(
        seasons.toArrow(), seasons.schema
    )
    return advances.join(broadcast(season_lookup), "slot", "left").fillna(0, "season")


def _season_slot(midpoint: Column, hours: Column) -> Column:
    """Bucket an interval by duration, weekday and time of day (coarser for longer intervals)."""
    duration_bucket = (
        when(hours < 2, 0).when(hours < 12, 1).when(hours < 60, 2).otherwise(3)
    )
    resolution = when(hours < 12, 1).when(hours < 60, 12).otherwise(24)
    return (duration_bucket * 7 + weekday(midpoint)) * 24 + floor(
        hour(midpoint) / resolution
    )


def _scaled_log(value: Column) -> Column:
    return rint(log(value) * 100)


def _expected_advance() -> Column:
    return expr("hours * exp((level + season) / 100)")
