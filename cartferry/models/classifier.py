"""Decision tree training and evaluation with a deterministic 80/20 train/test split."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.text import is_sampled
from cartferry.sources.scratch import materialize, resolve_output_path
from cartferry.sources.tables import Journal, parse_schema

log = logging.getLogger(__name__)

TEST_BUCKETS_OF_256 = 51
SCORE_SCHEMA = "label string, metric string, value double, test_rows bigint"

# Maximum label cardinality. Limited because every tree node stores a count per class.
MAX_LABELS = 10_000

# Maximum tree depth supported by Spark.
MAX_TREE_DEPTH = 30

# One in N training rows is held out as a validation set to tune the depth.
VALIDATE_EVERY = 5


def split(key: str, label: Column | str) -> Column:
    """Assign each row to 'unlabelled', 'test' or 'train'. No key is in both train and test."""
    return (
        F.when(F.isnull(label), "unlabelled")
        .when(is_sampled(key, TEST_BUCKETS_OF_256), "test")
        .otherwise("train")
    )


def classify(
    df: DataFrame, label: str, features: Mapping[str, Column], depth: int, min_leaf: int
) -> DataFrame:
    """Fit a decision tree on rows whose ``split`` is 'train' and predict ``label`` for all rows.

    Adds ``predicted``, the most likely class, and ``chances``, a map from class to probability.
    Both are null if the training set is empty. Null features are imputed as -1.
    The maximum depth starts at ``depth`` and doubles while the validation error decreases.
    """
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(-1.0)) for feature in features.values()
    ]
    examples = materialize(df.withColumn("features", F.array(*feature_cols)))
    examples = examples.withColumn("features", array_to_vector(F.col("features")))
    train = examples.filter(F.col("split") == "train")
    label_counts = train.groupBy(label).count().orderBy(F.desc("count"), label)
    classes = [row[label] for row in label_counts.take(MAX_LABELS + 1)]
    if len(classes) > MAX_LABELS:
        raise ValueError(
            f"{label} has over {MAX_LABELS:,} values, too many to learn as classes"
        )
    labels = F.array(*map(F.lit, classes)).cast(f"array<{dict(df.dtypes)[label]}>")

    if len(classes) < 2:
        scored = examples.withColumn("prediction", F.lit(0))
        probabilities = F.when(F.lit(bool(classes)), F.array(F.lit(1.0)))
    else:
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        index = (F.array_position(labels, F.col(label)) - 1).cast("double")
        is_validation = (F.xxhash64(*df.columns) % VALIDATE_EVERY == 0).alias(
            "validates"
        )
        indexed = train.select(
            "features", index.alias("label", metadata=metadata), is_validation
        )
        model = fit_tree(indexed, depth, min_leaf)
        importances = dict(
            zip(features, model.featureImportances.toArray().round(3), strict=True)
        )
        log.info(
            "%s: feature importances %s",
            label,
            {k: float(v) for k, v in importances.items()},
        )
        scored = model.transform(examples)
        probabilities = vector_to_array(F.col("probability"))
    return scored.select(
        *df.columns,
        F.get(labels, F.col("prediction").cast("int")).alias("predicted"),
        F.map_from_arrays(labels, probabilities).alias("chances"),
    )


def fit_tree(
    examples: DataFrame, depth: int, min_leaf: int
) -> DecisionTreeClassificationModel:
    """Tune the depth on the validation rows (``validates``), then fit a tree on all examples."""

    def fit(df: DataFrame, max_depth: int) -> DecisionTreeClassificationModel:
        tree = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=0
        )
        return tree.fit(df)

    def count_validation_errors(max_depth: int) -> int:
        predictions = fit(train, max_depth).transform(examples.filter("validates"))
        return predictions.filter("prediction != label").count()

    train = examples.filter("NOT validates")
    min_errors = 0 if train.isEmpty() else count_validation_errors(depth)
    while min_errors and depth < MAX_TREE_DEPTH:
        next_depth = min(2 * depth, MAX_TREE_DEPTH)
        if (errors := count_validation_errors(next_depth)) >= min_errors:
            break
        depth, min_errors = next_depth, errors
    return fit(examples, depth)


def report_accuracy(
    df: DataFrame, label: str, prediction_col: str, workspace: str | None
) -> None:
    """Log and store the accuracy on the 'test' split."""
    is_correct = (F.col(label) == F.col(prediction_col)).cast("int")
    test_rows, accuracy = (
        df.filter("split = 'test'").agg(F.count("*"), F.avg(is_correct)).first()
    )
    _store_score(df.sparkSession, workspace, label, "accuracy", accuracy, test_rows)


def report_auc(
    df: DataFrame, label: str, score_col: str, workspace: str | None
) -> None:
    """Log and store the ROC AUC on the 'test' split. It is null unless both classes are present."""
    test = df.filter("split = 'test'")
    test_rows, num_classes = test.agg(F.count("*"), F.count_distinct(label)).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label
    )
    auc = evaluator.evaluate(test) if num_classes == 2 else None
    _store_score(df.sparkSession, workspace, label, "area under ROC", auc, test_rows)


def _store_score(
    spark: SparkSession, workspace: str | None, *score: str | float | None
) -> None:
    log.info("%s: %s is %s on %d test rows", *score)
    row = spark.range(1, numPartitions=1).select(*map(F.lit, score))
    scores = Journal(
        spark, resolve_output_path(spark, workspace, "model_scores"), SCORE_SCHEMA
    )
    scores.append(row.toDF(*parse_schema(SCORE_SCHEMA).names))
