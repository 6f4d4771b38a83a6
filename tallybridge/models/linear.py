"""Linear and logistic regression models fitted with MLlib, stored as tables and scored as columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr
from pyspark.sql.types import DoubleType

from tallybridge.sources.frames import table_from_records
from tallybridge.sources.schemas import TEXT, record

COEFFICIENT_PRECISION = 6

_INTERCEPT = "(intercept)"
# The L2 penalty is divided by the total example weight, so it only affects small training sets.
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return the linear prediction as a column expression."""
        terms = [
            f"{coefficient!r}D * {name}"
            for name, coefficient in sorted(self.coefficients.items())
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        """Return the predicted probability, treating the linear prediction as log odds."""
        return F.round(1 / (1 + exp(-self.predict())), COEFFICIENT_PRECISION)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a human-readable DataFrame with one row per term."""
        terms = {_INTERCEPT: self.intercept, **self.coefficients}
        rows = [
            {"term": term, "coefficient": coefficient}
            for term, coefficient in terms.items()
        ]
        return table_from_records(
            spark, rows, record(term=TEXT, coefficient=DoubleType())
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        terms = dict(table.select("term", "coefficient").collect())
        return cls(terms.pop(_INTERCEPT), terms)


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression to examples with a 0/1 ``label`` and a positive ``weight``.

    If the label or all features are constant, return an intercept-only model of the smoothed
    base rate.
    """
    total_weight, positive_weight, varying_features = _summarise_examples(
        examples, features
    )
    if not varying_features:
        return LinearModel(
            round(
                math.log((positive_weight + 1) / (total_weight - positive_weight + 1)),
                COEFFICIENT_PRECISION,
            ),
            {},
        )
    return _fit_glm(examples, varying_features, "binomial", total_weight)


def fit_linear(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a least-squares regression to examples with a ``label`` and a positive ``weight``.

    If the label or all features are constant, return an intercept-only model of the weighted
    mean label, or 0 if there are no examples.
    """
    total_weight, label_sum, varying_features = _summarise_examples(examples, features)
    if not varying_features:
        return LinearModel(
            (
                round(label_sum / total_weight, COEFFICIENT_PRECISION)
                if total_weight
                else 0.0
            ),
            {},
        )
    return _fit_glm(examples, varying_features, "gaussian", total_weight)


def _summarise_examples(
    examples: DataFrame, features: Sequence[str]
) -> tuple[float, float, list[str]]:
    """Return the total weight, the weighted label sum and the non-constant features.

    The feature list is empty if the label is constant.
    """
    total_weight, label_sum, label_varies, *feature_varies = examples.selectExpr(
        "double(zeroifnull(sum(weight)))",
        "double(zeroifnull(sum(weight * label)))",
        *(f"min({name}) < max({name})" for name in ["label", *features]),
    ).first()
    varying_features = [
        name for name, varies in zip(features, feature_varies, strict=True) if varies
    ]
    return total_weight, label_sum, varying_features if label_varies else []


def _fit_glm(
    examples: DataFrame, features: list[str], family: str, total_weight: float
) -> LinearModel:
    training_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_L2_PENALTY / total_weight, tol=1e-4
    )
    model = estimator.fit(training_df)
    coefficients = (
        round(float(value), COEFFICIENT_PRECISION) for value in model.coefficients
    )
    return LinearModel(
        round(model.intercept, COEFFICIENT_PRECISION),
        dict(zip(features, coefficients, strict=True)),
    )
