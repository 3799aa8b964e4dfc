"""Linear and logistic regression."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import Scratch

# A small ridge penalty keeps weights finite when features are collinear or classes separable.
_REG_PARAM = 1e-4
# Round scores to this many decimals to hide floating-point noise from parallel summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear regression prediction."""
        return F.round(self._sum(), _DECIMALS)

    def probability(self) -> Column:
        """Return the logistic regression probability of the positive class."""
        return F.round(1 / (1 + F.exp(-self._sum())), _DECIMALS)

    def _sum(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_linear(
    df: DataFrame, features: Sequence[str], label_col: str, default: float
) -> LinearModel:
    """Fit least squares in one pass over `df`. If `df` is empty, the model predicts `default`."""
    estimator = LinearRegression(regParam=_REG_PARAM, solver="normal")
    return _fit(
        estimator,
        df,
        features,
        label_col,
        lambda label: default if label is None else label,
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label_col: str) -> LinearModel:
    """Fit logistic regression on a boolean label. Given only one class, the model favours it."""
    estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
    return _fit(
        estimator, df, features, label_col, {None: 0.0, 0.0: -3.0, 1.0: 3.0}.__getitem__
    )


def to_feature_vector(*features: Column | str) -> Column:
    """Assemble numeric columns into the `features` vector column that MLlib expects."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def _fit(
    estimator: Predictor,
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    intercept_fn: Callable[[float | None], float],
) -> LinearModel:
    """Fit `estimator`, or use `intercept_fn` for an intercept-only model if labels do not vary."""
    with Scratch(df.sparkSession) as scratch:
        df = scratch.keep(
            df.select(*features, F.col(label_col).cast("double").alias("label"))
        )
        min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return LinearModel(intercept_fn(min_label), {})
        model = estimator.fit(df.select(to_feature_vector(*features), "label"))
    weights = dict(zip(features, map(float, model.coefficients.toArray()), strict=True))
    return LinearModel(model.intercept, weights)
