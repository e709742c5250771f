"""Single-pass least squares regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Relative singular value cutoff below which features are treated as perfectly collinear.
_RANK_TOLERANCE = 1e-12


def linear_fit(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Regress ``target`` on ``features`` with an intercept and return the fitted values. Inputs must be non-null.

    Spark aggregates the means and covariances, leaving a linear system with one row per feature.
    Constant and collinear features are supported, since the fitted values are still unique.
    """
    columns = [*features, target]
    means = ", ".join(f"avg({name})" for name in columns)
    covariances = ", ".join(f"covar_pop({a}, {b})" for a in features for b in columns)
    means, covariances = df.selectExpr(
        f"array({means})", f"array({covariances})"
    ).first()
    if means[-1] is None:
        return lit(None).cast("double")
    covariances = np.reshape(covariances, (len(features), len(columns)))
    stddevs = np.sqrt(covariances.diagonal())
    stddevs[stddevs == 0] = 1
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    coefficients = (
        np.linalg.lstsq(
            correlations, covariances[:, -1] / stddevs, rcond=_RANK_TOLERANCE
        )[0]
        / stddevs
    )
    terms = (
        (col(name) - mean) * coefficient
        for name, mean, coefficient in zip(features, means, coefficients.tolist())
    )
    return sum(terms, lit(means[-1]))
