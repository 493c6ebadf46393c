"""Single-pass means and correlations of a few columns, for use in downstream linear algebra."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp

from valuerank.functions.numbers import round_for_comparison


class Moments(NamedTuple):
    """Sample moments. A constant column has scale 0, so its z-scores and correlations are all 0."""

    names: Sequence[str]
    means: np.ndarray
    covariance: np.ndarray
    scales: np.ndarray

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance * np.outer(self.scales, self.scales)

    def standardized(self) -> dict[str, Column]:
        """Return a z-score expression for each column."""
        return {
            name: (col(name) - float(mean)) * float(scale)
            for name, mean, scale in zip(
                self.names, self.means, self.scales, strict=True
            )
        }


def compute_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute the moments of non-null columns. With fewer than two rows, all columns are treated as constant."""
    covariance_expr = array(
        *(array(*(covar_samp(*sorted((a, b))) for b in cols)) for a in cols)
    )
    # Computed values and their variances have floating-point error, so detect constant columns by rounded range.
    ranges_expr = array(
        *(round_for_comparison(F.max(name) - F.min(name)) for name in cols)
    )
    stats = df.agg(array(*map(avg, cols)), covariance_expr, ranges_expr).first()
    means, covariance, ranges = (
        np.nan_to_num(np.array(stat, dtype=float)) for stat in stats
    )
    scales = np.divide(
        1, np.sqrt(covariance.diagonal()), out=np.zeros(len(cols)), where=ranges > 0
    )
    return Moments(cols, means, covariance, scales)
