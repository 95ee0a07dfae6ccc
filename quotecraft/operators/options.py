"""Per-option classifiers: one decision tree or random forest per policy option.

The feature stages (state index, state slots, assembler) are fitted once and
shared by the seven targets. Each option's levels are numbered from 0 by
falling frequency in the fitting rows; predictions are decoded back to the
option's own integer levels by position, so scoring is a chain of
``transform`` calls that appends seven columns and keeps every row: no join
lines the predictions up.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.features import Levels, learn_levels, option_feature_stages
from quotecraft.operators.forests import Forest, ForestRows, fit_forests, forest_rows, forest_votes
from quotecraft.spec import DEFAULT_SPEC, QuoteSpec

TREE_SETTINGS = dict(impurity="gini", maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0)


def decision_tree(seed: int = 12456) -> DecisionTreeClassifier:
    """Multiclass tree: Gini, depth 5, 32 bins, 1 row per node, no minimum gain."""
    return DecisionTreeClassifier(seed=seed, **TREE_SETTINGS)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows evenly over ``spark.sql.shuffle.partitions`` tasks before scoring.

    Evaluating seven 200-tree forests costs far more per row than reading
    the row, while adaptive execution sizes partitions by bytes: a small
    customer table would otherwise be coalesced into a single scoring task.
    An explicit partition count is kept as given.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def label_index(column: str, levels: Sequence[int]) -> Column:
    """0-based position of the column's value among ``levels``; null when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(column))
    return F.when(pos > 0, (pos - 1).cast("double"))


def decode(prediction: str, levels: Sequence[int], dtype: str = "int") -> Column:
    """The level at a predicted class index."""
    return F.element_at(F.array(*[F.lit(v) for v in levels]), F.col(prediction).cast("int") + 1).cast(dtype)


@dataclass
class OptionModels:
    """Fitted feature stages and one classifier per option, with each option's class levels."""

    features: PipelineModel
    classifiers: dict[str, DecisionTreeClassificationModel | Forest | RandomForestClassificationModel]
    levels: Levels
    spec: QuoteSpec = field(default_factory=lambda: DEFAULT_SPEC)

    def predict(self, df: DataFrame, prefix: str = "pred_") -> DataFrame:
        """Append ``<prefix><option>`` with each option's predicted level; every row is kept."""
        scored = self.features.transform(spread(df))
        forests = {o: m for o, m in self.classifiers.items() if isinstance(m, (Forest, RandomForestClassificationModel))}
        votes = forest_votes(forests) if forests else {}
        if votes:
            scored = scored.withColumn("_votes", F.struct(*[F.array(*v).alias(o) for o, v in votes.items()]))
        for o, model in self.classifiers.items():
            if o in votes:
                most = F.array_position(f"_votes.{o}", F.array_max(f"_votes.{o}"))
                scored = scored.withColumn("_cls", most - 1)
            else:
                scored = model.transform(scored)
            scored = scored.withColumn(f"{prefix}{o}", decode("_cls", self.levels.order[o])).drop("_cls")
        return scored.drop("features", "stateIndex", "stateVec", "_votes")

    def level_probabilities(self, df: DataFrame, prefix: str = "levels_") -> DataFrame:
        """Append ``<prefix><option>``: an array of ``struct(level, p)`` in the order of the levels."""
        scored = self.features.transform(spread(df))
        levels = {}
        for o, votes in forest_votes(self.classifiers).items():
            order = self.levels.order[o]
            pairs = [F.struct(F.lit(v).alias("level"), (votes[order.index(v)] / sum(votes)).alias("p")) for v in sorted(order)]
            levels[f"{prefix}{o}"] = F.array(*pairs)
        return scored.withColumns(levels).drop("features", "stateIndex", "stateVec")


def fit_feature_stages(train: DataFrame, spec: QuoteSpec = DEFAULT_SPEC) -> PipelineModel:
    """Fit the shared state dictionary and assembler on ``train``."""
    return Pipeline(stages=option_feature_stages(spec)).fit(train)


def _labels(levels: Levels, options: Sequence[str]) -> list[Column]:
    return [label_index(o, levels.order[o]).alias(f"_label_{o}") for o in options]


def _deciding(model):
    """The model with its decisions in ``_cls`` and no other output."""
    return model.setPredictionCol("_cls").setRawPredictionCol("").setProbabilityCol("")


def option_forest_rows(
    features: PipelineModel, train: DataFrame, levels: Levels, options: Sequence[str], spec: QuoteSpec = DEFAULT_SPEC
) -> ForestRows:
    """The rows of ``train`` coded once for the forests of all ``options``."""
    rows = features.transform(train).select(*spec.option_features, "stateIndex", *_labels(levels, options))
    states = features.stages[0].labelsArray[0]
    return forest_rows(rows, spec.option_features, "stateIndex", len(states), [f"_label_{o}" for o in options])


def fit_option_forests(
    rows: ForestRows, options: Sequence[str], levels: Levels, seed: int = 12456, num_trees: int = 200
) -> dict[str, Forest]:
    """Fit the forests of ``options`` together."""
    fitted = fit_forests(rows, {f"_label_{o}": len(levels.order[o]) for o in options}, num_trees, seed)
    return {o: fitted[f"_label_{o}"] for o in options}


def fit_option_tree(labelled: DataFrame, option: str, seed: int = 12456) -> DecisionTreeClassificationModel:
    """Fit one option's tree on rows with ``features`` and ``_label_<option>``; predictions go to ``_cls``."""
    tree = decision_tree(seed).setLabelCol(f"_label_{option}").setFeaturesCol("features")
    return _deciding(tree.fit(labelled.where(F.col(f"_label_{option}").isNotNull())))


def fit_option_models(
    train: DataFrame,
    kind: str = "forest",
    spec: QuoteSpec = DEFAULT_SPEC,
    seed: int = 12456,
    num_trees: int = 200,
    options: Sequence[str] | None = None,
    parallelism: int = 4,
) -> OptionModels:
    """Fit the shared feature stages and one ``tree`` or ``forest`` per option on ``train``.

    The features and all labels are prepared once. Forests grow together; trees
    are fitted ``parallelism`` at a time as concurrent Spark jobs.
    """
    if kind not in ("tree", "forest"):
        raise ValueError(f"unknown classifier kind {kind!r}")
    options = list(options or spec.options)
    levels = learn_levels(train, options)
    features = fit_feature_stages(train, spec)
    if kind == "forest":
        rows = option_forest_rows(features, train, levels, options, spec)
        return OptionModels(features, fit_option_forests(rows, options, levels, seed, num_trees), levels, spec)
    labelled = features.transform(train).select("features", *_labels(levels, options))
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = list(pool.map(lambda o: fit_option_tree(labelled, o, seed), options))
    finally:
        labelled.unpersist()
    return OptionModels(features, dict(zip(options, fitted)), levels, spec)
