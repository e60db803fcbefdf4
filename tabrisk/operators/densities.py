"""Per-class score distributions: histograms and kernel density estimates."""

import math
import sys
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabrisk.errors import BinCountError
from tabrisk.frames import create_local_df, named, sums, union_all
from tabrisk.functions.literals import literal, map_values, is_in
from tabrisk.operators.profiling import QUARTILES, Histogram, quantiles

DENSITY_POINTS = 200
# Bucketing values to 1/64 of the bandwidth and truncating the kernel at 9 bandwidths keeps the error under 0.1%.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9
# The bin index must fit in an INT when all bins are enumerated.
_MAX_ENUMERATED_BINS = 2**31 - 1


class _BinParams(NamedTuple):
    low: float
    high: float
    width: float
    last_bin: int
    total: int


class _KdeParams(NamedTuple):
    low: float
    high: float
    step: float
    bandwidth: float
    total: int


def _per_class_columns(
    params_type: type[NamedTuple],
    label_col: str,
    class_params: Mapping[str, NamedTuple],
) -> dict[str, Column]:
    """Build one column per field of ``params_type`` that looks up the value for the row's class."""
    return {
        field: map_values(
            label_col,
            {label: params[i] for label, params in class_params.items()},
            otherwise="1",
        )
        for i, field in enumerate(params_type._fields)
    }


def _compute_bin_params(
    histogram: Histogram, interquartile_range: float, include_empty_bins: bool
) -> _BinParams:
    """Choose the finer of the Sturges and Freedman-Diaconis binnings. Constant values get one bin of width 1."""
    low = histogram.bins[0].low
    high = histogram.bins[-1].high
    if low == high:
        return _BinParams(low - 0.5, high + 0.5, 1.0, 0, histogram.n)
    estimated_bins = math.log2(histogram.n) + 1
    fd_width = 2 * interquartile_range / histogram.n ** (1 / 3)
    if include_empty_bins and 0 < fd_width * _MAX_ENUMERATED_BINS < high - low:
        raise BinCountError(
            f"scores from {low} to {high} need over {_MAX_ENUMERATED_BINS} bins of width {fd_width}"
        )
    # Treat a width below the floating-point precision of the scores as zero, as when the quartiles are equal.
    if fd_width > sys.float_info.epsilon * (high - low):
        estimated_bins = max(
            estimated_bins,
            (high - low) * histogram.n ** (1 / 3) / (2 * interquartile_range),
        )
    n_bins = math.ceil(estimated_bins)
    return _BinParams(low, high, (high - low) / n_bins, n_bins - 1, histogram.n)


def density_histogram(
    df: DataFrame,
    score_col: str,
    label_col: str,
    histograms: Mapping[str, Histogram],
    include_empty_bins: bool,
    weight: str = "1",
) -> DataFrame:
    """Compute an equal-width histogram per class, each normalised to an area of 1.

    A confident model has a tiny interquartile range and so arbitrarily many bins; disable ``include_empty_bins`` for it.
    When enabled, a bin count that overflows an INT raises ``BinCountError`` before any bins are generated.
    """
    quartiles = dict(
        zip(histograms, quantiles(list(histograms.values()), QUARTILES[::2]))
    )
    bin_params = {
        label: _compute_bin_params(histograms[label], q3 - q1, include_empty_bins)
        for label, (q1, q3) in quartiles.items()
    }
    param_cols = _per_class_columns(_BinParams, label_col, bin_params)

    # The division can be off by one near a bin edge, so correct the index against the reported edges.
    corrected_bin = f"guess - int({score_col} < low + guess * width) + int({score_col} >= low + (guess + 1) * width)"
    binned_dfs = [
        df.withColumns(param_cols)
        .withColumn("guess", expr(f"floor(({score_col} - low) / width)"))
        .selectExpr(
            label_col, f"least({corrected_bin}, last_bin) AS bin", f"{weight} AS n"
        )
    ]
    if include_empty_bins:
        binned_dfs += [
            df.sparkSession.range(params.last_bin + 1).selectExpr(
                f"{literal(label)} AS {label_col}", "id AS bin", "0 AS n"
            )
            for label, params in bin_params.items()
        ]
    return (
        union_all(binned_dfs)
        .groupBy(label_col, "bin")
        .agg(*sums("n"))
        .withColumns(param_cols)
        .selectExpr(
            label_col,
            "bin",
            "double(low + bin * width) AS bin_lo",
            "double(if(bin = last_bin, high, low + (bin + 1) * width)) AS bin_hi",
            "n",
            "n / (total * width) AS density",
        )
    )


def _compute_kde_params(histogram: Histogram) -> _KdeParams:
    """Compute the evaluation grid and the bandwidth, using Scott's rule with the sample standard deviation."""
    low = histogram.bins[0].low
    high = histogram.bins[-1].high
    sample_std = math.sqrt(histogram.variance * histogram.n / (histogram.n - 1))
    return _KdeParams(
        low,
        high,
        (high - low) / (DENSITY_POINTS - 1),
        sample_std * histogram.n ** (-1 / 5),
        histogram.n,
    )


def kernel_density(
    df: DataFrame,
    score_col: str,
    label_col: str,
    histograms: Mapping[str, Histogram],
    weight: str = "1",
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid for each class with non-zero variance.

    Rows are pre-aggregated into narrow buckets, and each bucket contributes only to points within the kernel radius.
    """
    kde_params = {
        label: _compute_kde_params(histogram)
        for label, histogram in histograms.items()
        if histogram.variance > 0
    }
    param_cols = _per_class_columns(_KdeParams, label_col, kde_params)
    max_index = DENSITY_POINTS - 1
    first_point = f"greatest(0, floor((offset - {_KERNEL_RADIUS} * bandwidth) / step))"
    last_point = (
        f"least({max_index}, ceil((offset + {_KERNEL_RADIUS} * bandwidth) / step))"
    )
    contributions_df = (
        df.filter(is_in(label_col, kde_params))
        .withColumns(param_cols)
        .groupBy(
            label_col,
            expr(f"floor(({score_col} - low) / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(
            *named(
                n=f"sum({weight})",
                offset=f"sum({weight} * ({score_col} - low)) / sum({weight})",
            )
        )
        .withColumns(param_cols)
        .withColumn(
            "point", expr(f"explode(sequence(int({first_point}), int({last_point})))")
        )
        .selectExpr(
            label_col,
            "point",
            "n * exp(-pow((point * step - offset) / bandwidth, 2) / 2) AS mass",
        )
    )
    grid_rows = [
        (label, point, 0.0) for label in kde_params for point in range(DENSITY_POINTS)
    ]
    return (
        contributions_df.unionByName(
            create_local_df(
                df.sparkSession,
                grid_rows,
                f"{label_col} STRING, point INT, mass DOUBLE",
            )
        )
        .groupBy(label_col, "point")
        .agg(*sums("mass"))
        .withColumns(param_cols)
        .selectExpr(
            label_col,
            "point",
            f"double(if(point = {max_index}, high, low + point * step)) AS x",
            "mass / (total * bandwidth * sqrt(2 * pi())) AS density",
        )
    )
