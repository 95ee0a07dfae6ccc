"""Linear cost model: ordinary least squares of cost on options and attributes.

The fit uses Spark ML's normal-equation solver: executors aggregate the
Gram matrix of the predictors in one pass and the driver solves a system of
about twenty unknowns, so the fit scales with the rows without iterating.
Options enter either as plain numbers or as categories (one indicator per
level but the least frequent); both encodings are in use for quoting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.operators.features import Levels, category_indicators, learn_levels
from quotecraft.sources.tables import literal_table
from quotecraft.spec import DEFAULT_SPEC, QuoteSpec


@dataclass
class CostModel:
    """A fitted cost model together with the encoding of its predictors."""

    terms: list[str]
    model: LinearRegressionModel | None
    levels: Levels | None
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    def design(self) -> list[Column]:
        """Predictor columns in term order, as doubles."""
        cols = []
        if self.levels is not None:
            cols.extend(category_indicators(self.levels, self.categorical))
        cols.extend(F.col(c).cast("double").alias(c) for c in self.numeric)
        return cols

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """(term, coefficient) rows, the intercept first."""
        rows = [("intercept", float(self.model.intercept))]
        rows += [(t, float(c)) for t, c in zip(self.terms, self.model.coefficients.toArray())]
        return literal_table(spark, rows, "term string, coefficient double")

    def predict(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Append the fitted cost, neither rounded nor clipped."""
        return predict_cost(df, self, output)


def _assemble(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(terms), outputCol="features", handleInvalid="error").transform(df)


def design_terms(levels: Levels | None, categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    terms = []
    if levels is not None:
        for c in categorical:
            terms.extend(f"{c}_{v}" for v in levels.order[c][:-1])
    terms.extend(numeric)
    return terms


def fit_cost_model(
    train: DataFrame,
    spec: QuoteSpec = DEFAULT_SPEC,
    categorical: Sequence[str] = (),
    label: str | None = None,
) -> CostModel:
    """Least squares with an intercept and no penalty of cost on the 18 predictors.

    Columns named in ``categorical`` (normally the options) are coded as
    indicators of their learned levels, the least frequent left out; the
    other predictors enter as numbers.
    """
    label = label or spec.cost
    cat = tuple(c for c in spec.options if c in categorical)
    numeric = tuple(c for c in spec.cost_predictors if c not in cat)
    levels = learn_levels(train, cat) if cat else None
    terms = design_terms(levels, cat, numeric)
    proto = CostModel(terms, None, levels, cat, numeric)
    rows = train.select(F.col(label).cast("double").alias("label"), *proto.design())
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        fitIntercept=True,
        regParam=0.0,
        elasticNetParam=0.0,
        solver="normal",
        standardization=True,
    )
    model = lr.fit(_assemble(rows, terms))
    return CostModel(terms, model, levels, cat, numeric)


def predict_cost(df: DataFrame, model: CostModel, output: str = "predicted") -> DataFrame:
    """Score ``df`` with a fitted cost model; every row is kept."""
    design = model.design()
    names = [f"__x{i}" for i in range(len(design))]
    assembled = _assemble(df.select("*", *[c.alias(n) for c, n in zip(design, names)]), names)
    scored = model.model.transform(assembled)
    return scored.withColumnRenamed("prediction", output).drop("features", *names)


def formula_features(
    df: DataFrame, levels: Levels | None, spec: QuoteSpec = DEFAULT_SPEC, categorical: Sequence[str] = ()
) -> DataFrame:
    """(key, label, features array) as the cost formula encodes them; ``levels`` codes ``categorical``."""
    cat = tuple(c for c in spec.options if c in categorical)
    numeric = tuple(c for c in spec.cost_predictors if c not in cat)
    proto = CostModel(design_terms(levels, cat, numeric), None, levels, cat, numeric)
    return df.select(
        spec.key,
        F.col(spec.cost).cast("double").alias("label"),
        F.array(*proto.design()).alias("features"),
    )
