"""Single-pass ordinary least squares.

Spark aggregates the means and covariances. The remaining linear algebra runs on the driver, on a
matrix whose size depends only on the number of variables, not the number of rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop

from tracklag.functions.measures import varies

# Correlation matrix eigenvalues below this are treated as rounding error and indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances for a set of non-null columns."""

    names: tuple[str, ...]
    n: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, names: Sequence[str]) -> "Moments":
        upper = np.triu_indices(len(names))
        n, means, is_varying, upper_values = df.agg(
            count("*"),
            array(*map(avg, names)),
            array(*map(varies, names)),
            array(
                *(covar_pop(names[i], names[j]) for i, j in zip(*upper, strict=True))
            ),
        ).first()
        covariance = np.zeros((len(names), len(names)))
        if n == 0:
            return cls(tuple(names), 0, np.zeros(len(names)), covariance)
        covariance[upper] = covariance.T[upper] = upper_values
        return cls(
            tuple(names),
            n,
            np.array(means),
            covariance * np.outer(is_varying, is_varying),
        )

    def slopes(self, target: str, terms: Sequence[str]) -> np.ndarray:
        """Return slopes of `target` on `terms`. Constant terms get 0; collinear ones split the effect."""
        inverse, _ = self._inverse(terms)
        return inverse @ self._block(terms, [target])[:, 0]

    def fit(
        self, target: str, terms: Sequence[str]
    ) -> list[tuple[float, float]] | None:
        """Return (coefficient, classical standard error) for the intercept and then each term.

        Return None if the fit is rank-deficient or has no residual degrees of freedom.
        """
        inverse, rank = self._inverse(terms)
        residual_dof = self.n - len(terms) - 1
        if rank < len(terms) or residual_dof < 1:
            return None
        slopes = self.slopes(target, terms)
        term_means = self.means[self._places(terms)]
        intercept = self.means[self.names.index(target)] - slopes @ term_means
        variance, *target_covariances = self._block([target], [target, *terms])[0]
        residual_variance = variance - slopes @ target_covariances
        variance_factors = np.array(
            [1 + term_means @ inverse @ term_means, *np.diag(inverse)]
        )
        std_errors = np.sqrt(
            max(residual_variance, 0.0) / residual_dof * variance_factors
        )
        return list(
            zip([float(intercept), *slopes.tolist()], std_errors.tolist(), strict=True)
        )

    def _places(self, names: Sequence[str]) -> list[int]:
        return [self.names.index(name) for name in names]

    def _block(self, rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
        return self.covariance[np.ix_(self._places(rows), self._places(columns))]

    def _inverse(self, terms: Sequence[str]) -> tuple[np.ndarray, int]:
        """Return the covariance pseudo-inverse and rank for `terms`, with a scale-invariant cutoff."""
        covariance = self._block(terms, terms)
        stddev = np.sqrt(np.diag(covariance))
        stddev = np.where(stddev > 0, stddev, 1.0)
        scale = np.outer(stddev, stddev)
        eigvals, eigvecs = np.linalg.eigh(covariance / scale)
        nonzero = eigvals > _COLLINEARITY_TOLERANCE
        return eigvecs[:, nonzero] / eigvals[nonzero] @ eigvecs[
            :, nonzero
        ].T / scale, int(nonzero.sum())
