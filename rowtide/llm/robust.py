"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is the mean and covariance of the most concentrated subset of a group's points, which
makes it robust to the outliers being detected. It is fitted with concentration steps (Rousseeuw
and Van Driessen, 1999): select the nearest points under the current estimate, then refit. Each
step is one aggregation over all points and shuffles only partial sums.

Input rows have an ``array<double>`` feature vector ``x`` and a non-null grouping key ``group``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, log, when

from rowtide.store.folders import Stage

# Points are aggregated into log-scale bins (shells) of squared distance, each about 3% wide.
_SHELLS_PER_LOG_UNIT = 32

# Ratio of standard deviation to interquartile range for a normal distribution.
_IQR_TO_STDDEV = 0.7413


def fit_estimates(
    points: DataFrame,
    noise_floor: Sequence[float],
    stage: Stage,
    support_fraction: float = 0.75,
    max_steps: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit ``center``, ``precision`` (row-major inverse covariance) and ``log_det`` per group.

    Args:
        noise_floor: Per-dimension deviation that is always considered normal. Its square is added
            to the variance, keeping the covariance invertible when most points are identical.
        support_fraction: Fraction of each group's points used for the estimate.
        tolerance: Stop once no group's log-determinant decreases by more than this.
    """
    n_dims = len(noise_floor)
    # Consistency correction: truncating a normal distribution shrinks variance by a known factor.
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )
    estimates = stage(
        _invert_covariance(_initial_estimates(points, noise_floor), n_dims)
    )
    for step in range(max_steps):
        refined = _concentration_step(
            points, estimates, noise_floor, support_fraction, correction
        )
        estimates = stage(_invert_covariance(refined, n_dims))
        if step and (estimates.agg(F.max("gain")).first()[0] or 0) <= tolerance:
            break
    return estimates.drop("gain")


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` given ``center`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * {_center_offset_sql(i)} * {_center_offset_sql(j)}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return greatest(F.expr(" + ".join(terms)), when(col("center").isNotNull(), 0.0))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the incomplete gamma series."""
    half, shape = value / 2, dof / 2
    log_terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(999)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _initial_estimates(points: DataFrame, noise_floor: Sequence[float]) -> DataFrame:
    """Compute medians and IQR-based variances. Rounding limits the distinct values per group."""
    quartiles = (
        F.expr(
            f"percentile(rint(x[{i}] / {noise / 8}D) * {noise / 8}D, array(.25, .5, .75)) as q{i}"
        )
        for i, noise in enumerate(noise_floor)
    )
    cov_entries = (
        (
            f"pow((q{i}[2] - q{i}[0]) * {_IQR_TO_STDDEV}D, 2) + {noise * noise}D"
            if i == j
            else "0D"
        )
        for i, noise in enumerate(noise_floor)
        for j in range(len(noise_floor))
    )
    center = _array_sql(f"q{i}[1]" for i in range(len(noise_floor)))
    group_quartiles = points.groupBy("group").agg(*quartiles)
    return group_quartiles.selectExpr(
        "group",
        f"{center} as center",
        f"{_array_sql(cov_entries)} as covariance",
        "double(null) as before",
    )


def _concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    noise_floor: Sequence[float],
    support_fraction: float,
    correction: float,
) -> DataFrame:
    """Recompute each group's mean and covariance from its nearest points.

    Bins are included in order of increasing distance. The bin that crosses the support cutoff
    gets a fractional weight, which also handles ties.
    """
    axes = range(len(noise_floor))
    moments = {f"m{i}": f"x[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    distance_bin = floor(
        _SHELLS_PER_LOG_UNIT * log(squared_distance(len(noise_floor)) + 0.01)
    ).alias("shell")
    bin_sums = (
        points.join(estimates, "group")
        .groupBy("group", col("log_det").alias("before"), distance_bin)
        .agg(
            count("*").alias("n"),
            *(F.expr(f"sum({expr}) as {name}") for name, expr in moments.items()),
        )
    )
    preceding_count = "sum(n) over (partition by group order by shell) - n"
    support_count = f"{support_fraction}D * sum(n) over (partition by group)"
    means = (
        bin_sums.selectExpr(
            "*",
            f"least(1D, greatest(0D, ({support_count} - ({preceding_count})) / n)) as part",
        )
        .groupBy("group", "before")
        .agg(
            *(
                F.expr(f"sum(part * {name}) / sum(part * n) as {name}")
                for name in moments
            )
        )
    )
    cov_entries = (
        f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) * {correction}D + {noise_floor[i] ** 2 * (i == j)}D"
        for i in axes
        for j in axes
    )
    center = _array_sql(f"m{i}" for i in axes)
    covariance = _array_sql(cov_entries)
    return means.selectExpr(
        "group", f"{center} as center", f"{covariance} as covariance", "before"
    )


def _invert_covariance(estimates: DataFrame, n_dims: int) -> DataFrame:
    """Invert each covariance with the sweep operator. The pivots' product is the determinant."""
    row = f"int(n div {n_dims})"
    column = f"(n % {n_dims})"
    pivot = f"s.cells[k * {n_dims + 1}]"
    sweep_sql = f"""aggregate(
        sequence(0, {n_dims - 1}),
        named_struct('cells', cast(covariance as array<double>), 'log_det', 0D),
        (s, k) -> named_struct(
            'cells', transform(s.cells, (v, n) -> case
                when {row} = k and {column} = k then -1 / v
                when {row} = k or {column} = k then v / {pivot}
                else v - s.cells[{row} * {n_dims} + k] * s.cells[k * {n_dims} + {column}] / {pivot}
                end),
            'log_det', s.log_det + ln({pivot})))"""
    return estimates.selectExpr(
        "group", "center", "before", f"{sweep_sql} as swept"
    ).selectExpr(
        "group",
        "center",
        "transform(swept.cells, v -> -v) as precision",
        "swept.log_det",
        "before - swept.log_det as gain",
    )


def _center_offset_sql(axis: int) -> str:
    return f"(x[{axis}] - center[{axis}])"


def _array_sql(elements) -> str:
    return f"array({', '.join(elements)})"
