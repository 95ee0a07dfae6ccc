"""Option-model jobs: holdout validation, in-sample accuracy, confusion counts
and quoting customers with options and cost.

The customer split is the seeded hash of the key, so a customer's part does
not depend on layout. Option models are fitted per option on shared features;
the cost model is least squares on the predicted options as categories plus
the numeric attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.operators.alternatives import most_probable_combinations
from quotecraft.operators.cost import fit_cost_model, predict_cost
from quotecraft.operators.imputation import fit_class_imputer
from quotecraft.operators.metrics import accuracy_report, confusion_counts
from quotecraft.operators.options import OptionModels, fit_option_models
from quotecraft.operators.sampling import train_valid_split
from quotecraft.plans.common import cleaned_train_history, distinct_history, distinct_profiles
from quotecraft.operators.history import customer_table, history_snapshots
from quotecraft.session import stored, work_dir
from quotecraft.sources.tables import literal_table
from quotecraft.spec import DEFAULT_SPEC, KEY, OPTIONS, ORDER, RISK_PREDICTORS, RISK_TARGET

SPEC = DEFAULT_SPEC
NUM_TREES = 200


def _pairs(prefix: str = "pred_") -> dict[str, tuple[str, str]]:
    return {o: (o, f"{prefix}{o}") for o in OPTIONS}


def holdout_accuracy(customers: DataFrame, kind: str, num_trees: int = NUM_TREES, refit: bool = False) -> DataFrame:
    """Per option: n, accuracy and error rate on the holdout part of the key split.

    Models are fitted on the training part; with ``refit=True`` they are
    fitted on the holdout part itself and scored in-sample, which measures
    fit rather than prediction and is kept for comparison with figures
    computed that way.
    """
    return validate_options(customers, kind, num_trees, refit)[2]


def validate_options(
    customers: DataFrame, kind: str = "tree", num_trees: int = NUM_TREES, refit: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split customers by key, predict every option on both parts and report holdout accuracy.

    Returns (training-part predictions, holdout predictions, report). With
    ``refit=True`` the models are fitted on the holdout part, as an in-sample
    measurement.
    """
    train, holdout = train_valid_split(customers)
    models = fit_option_models(holdout if refit else train, kind, SPEC, num_trees=num_trees)
    train_pred, valid_pred = models.predict(train), models.predict(holdout)
    return train_pred, valid_pred, accuracy_report(valid_pred, _pairs())


def validate_option_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of one decision tree per option, fitted on the 70% part."""
    return holdout_accuracy(distinct_profiles(spark, data_dir, "train"), "tree")


def validate_option_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of one 200-tree random forest per option, fitted on the 70% part."""
    return holdout_accuracy(distinct_profiles(spark, data_dir, "train"), "forest")


def predict_holdout_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven options that forests fitted on the 70% part predict for each other customer."""
    train, holdout = train_valid_split(distinct_profiles(spark, data_dir, "train"))
    models = fit_option_models(train, "forest", SPEC, num_trees=NUM_TREES)
    return _predicted_options(models, holdout).select(KEY, *OPTIONS)


def in_sample_option_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests fitted on the 30% part and scored on that same part: an in-sample accuracy figure."""
    return holdout_accuracy(distinct_profiles(spark, data_dir, "train"), "forest", refit=True)


def option_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout (option, actual, predicted) counts of the forests fitted on the 70% part."""
    train, holdout = train_valid_split(distinct_profiles(spark, data_dir, "train"))
    models = fit_option_models(train, "forest", SPEC, num_trees=NUM_TREES)
    return confusion_counts(models.predict(holdout), _pairs())


def imputed_train_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training history, risk class imputed."""
    history = cleaned_train_history(spark, data_dir)
    imputer = fit_class_imputer(distinct_history(spark, data_dir, "train", [*RISK_PREDICTORS, RISK_TARGET]))
    return imputer.impute(history, flag=None)


def leak_free_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers whose counts leave out the bought quote, risk class imputed."""
    path = f"{work_dir(spark, 'leak_free_customers')}/customers"
    customer_table(imputed_train_history(spark, data_dir), SPEC, include_last=False).write.parquet(path)
    return spark.read.parquet(path)


def validate_options_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of trees on customer rows built from raw histories without the bought quote."""
    return holdout_accuracy(leak_free_customers(spark, data_dir), "tree")


def _predicted_options(models: OptionModels, df: DataFrame) -> DataFrame:
    scored = models.predict(df)
    return scored.select(
        *[c for c in df.columns if c not in OPTIONS], *[F.col(f"pred_{o}").alias(o) for o in OPTIONS]
    )


def quote_options_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options for each test customer from trees fitted on the test table's own options."""
    test = distinct_profiles(spark, data_dir, "test")
    models = fit_option_models(test, "tree", SPEC)
    return _predicted_options(models, test).select(KEY, *OPTIONS)


def quote_table(
    models: OptionModels, customers: DataFrame, stage_dir: str, cost_fit_on: DataFrame | None = None
) -> DataFrame:
    """Predicted options, then cost from the predicted options (as categories) and the attributes.

    The cost model is fitted on ``cost_fit_on`` (its own options and cost) or,
    when not given, on the quoted rows with their predicted options. The
    predicted options are written to ``stage_dir`` once and read back, so the
    forests score each customer once although the cost fit and the pricing
    both read the predictions.
    """
    spark = customers.sparkSession
    path = f"{stage_dir}/predicted_options"
    _predicted_options(models, customers).write.mode("overwrite").parquet(path)
    quoted = spark.read.parquet(path)
    cost_model = fit_cost_model(quoted if cost_fit_on is None else cost_fit_on, SPEC, categorical=OPTIONS)
    priced = predict_cost(quoted, cost_model, output="_quoted_cost")
    return priced.select(KEY, *OPTIONS, F.col("_quoted_cost").alias("cost"))


def quote_options_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest options and linear cost for each test customer, fitted on the test table itself.

    The quotation is also saved as one CSV file with a header below the shared folder.
    """
    from quotecraft.sources.text import write_csv

    test = distinct_profiles(spark, data_dir, "test")
    models = fit_option_models(test, "forest", SPEC, num_trees=NUM_TREES)
    out = work_dir(spark, "quotation")
    quotation = quote_table(models, test, out)
    write_csv(quotation, f"{out}/quotation_csv", single_file=True)
    return quotation


def quote_with_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit forests and the cost model on training customers, then quote the test customers."""
    train = distinct_profiles(spark, data_dir, "train")
    models = fit_option_models(train, "forest", SPEC, num_trees=NUM_TREES)
    test = distinct_profiles(spark, data_dir, "test").drop(*OPTIONS, "cost")
    return quote_table(models, test, work_dir(spark, "trained_quotation"), cost_fit_on=train)


def quote_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three priced choices per test customer: the combinations that the trained forests find most probable."""
    train = distinct_profiles(spark, data_dir, "train")
    test = distinct_profiles(spark, data_dir, "test").drop(*OPTIONS, "cost")
    return priced_alternatives(train, test, k=3, num_trees=NUM_TREES)


def priced_alternatives(train: DataFrame, customers: DataFrame, k: int, num_trees: int) -> DataFrame:
    """The ``k`` most probable combinations for each customer, with rank, probability and cost."""
    models = fit_option_models(train, "forest", SPEC, num_trees=num_trees)
    cost_model = fit_cost_model(train, SPEC, categorical=OPTIONS)
    choices = models.level_probabilities(customers)
    best = most_probable_combinations([F.col(f"levels_{o}") for o in OPTIONS], k)
    # Stored, so the forests score each customer once however the rows are used.
    ranked = stored(choices.select(*customers.columns, best.alias("best")), "alternatives")
    rows = ranked.select("*", F.posexplode("best").alias("at", "choice")).select(
        *customers.columns,
        (F.col("at") + 1).alias("rank"),
        *[F.col("choice.levels")[i].alias(o) for i, o in enumerate(OPTIONS)],
        F.col("choice.p").alias("probability"),
    )
    return predict_cost(rows, cost_model, output="cost").select(KEY, "rank", *OPTIONS, "probability", "cost")


def combination_accuracy_by_position(snapshots: DataFrame, num_trees: int = NUM_TREES) -> DataFrame:
    """How often all seven options are predicted right, by the number of the quote.

    ``snapshots`` are labelled with what was bought and hold the quote's own
    options as ``own_<option>``. Forests are fitted on the training part of the
    customers; ``repeat_accuracy`` is the share of quotes that already were the
    bought combination.
    """
    train, holdout = train_valid_split(snapshots)
    scored = fit_option_models(train, "forest", SPEC, num_trees=num_trees).predict(holdout)

    def share(prefix: str):
        right = F.lit(True)
        for o in OPTIONS:
            right = right & F.col(o).eqNullSafe(F.col(f"{prefix}{o}"))
        return F.avg(right.cast("double"))

    return scored.groupBy(ORDER).agg(
        F.count(F.lit(1)).alias("n"), share("pred_").alias("model_accuracy"), share("own_").alias("repeat_accuracy")
    )


def validate_combinations_by_quotes_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early the whole bought combination can be predicted, against repeating the latest quote."""
    history = imputed_train_history(spark, data_dir)
    own = [F.col(o).alias(f"own_{o}") for o in OPTIONS]
    snapshots = stored(history_snapshots(history.select("*", *own), SPEC, keep=[f"own_{o}" for o in OPTIONS]), "snapshots")
    return combination_accuracy_by_position(snapshots)


def option_forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option, the importance of each feature in the forest fitted on all training customers.

    Features are the eleven numbers, the 22 option-level counts and one slot
    per training state (named ``state=<value>``); each option's importances
    add up to 1. It shows what drives each option's prediction.
    """
    train = distinct_profiles(spark, data_dir, "train")
    models = fit_option_models(train, "forest", SPEC, num_trees=NUM_TREES)
    states = models.features.stages[0].labelsArray[0]
    names = [*SPEC.option_features, *[f"state={s}" for s in states]]
    rows = []
    for o, model in models.classifiers.items():
        imp = model.featureImportances.toArray()
        rows += [(o, i, n, float(v)) for i, (n, v) in enumerate(zip(names, imp))]
    return literal_table(spark, rows, "option string, position int, feature string, importance double")
