"""Suggest classifications for unlabelled objects, using curator-catalogued objects as training data.

The model is a human-readable table of rules that maps each *context* (a combination of feature values, such as
name and medium) to its most frequent classification. Each object is assigned the best-supported matching rule.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

RULES = "classification_rules"
SUGGESTIONS = "classification_suggestions"
ACCURACY = "classification_accuracy"

FEATURES = ("objectname", "medium", "department")

# The feature combinations that define a context. The empty set matches every object.
_FEATURE_SETS = (
    ("objectname", "medium", "department"),
    ("objectname", "medium"),
    ("objectname", "department"),
    ("objectname",),
    ("medium", "department"),
    ("medium",),
    ("department",),
    (),
)

# Hold out every fifth object from training to evaluate the suggestions.
_IS_HELD_OUT = "objectid % 5 = 0"

# Z-score for the Wilson lower bound: the number of standard errors by which a rule's agreement rate is discounted.
_WILSON_Z_SCORE = 3.0

log = logging.getLogger(__name__)


def suggest_classification(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Suggest a classification for the unlabelled and the held-out objects, and store the held-out accuracy."""
    warehouse = warehouse or Warehouse.scratch(spark)
    objects = (
        read_table(spark, data_dir, "raw_objects")
        .where("objectid IS NOT NULL")
        .selectExpr("objectid", *FEATURES, "lower(nullif(classification, '')) AS label")
    )
    is_training = F.expr(f"label IS NOT NULL AND NOT {_IS_HELD_OUT}")
    rules = warehouse.replace(RULES, learn_rules(objects.where(is_training)))
    suggestions = warehouse.replace(
        SUGGESTIONS, with_suggestion(objects.where(~is_training), rules).distinct()
    )
    metrics = warehouse.replace(ACCURACY, measure_accuracy(suggestions)).first()
    log.info(
        "Suggestions for %d held-out objects have an accuracy of %s",
        metrics.held_out,
        metrics.accuracy,
    )
    return suggestions


def learn_rules(training_df: DataFrame) -> DataFrame:
    """Learn one rule per ``context`` in the training data, with its ``suggested`` label and ``confidence`` score."""
    return (
        training_df.groupBy(*FEATURES, "label")
        .count()
        .withColumn("context", F.explode(_build_contexts()))
        .groupBy("context", "label")
        .agg(F.expr("sum(count) AS votes"))
        .groupBy("context")
        .agg(
            F.expr("min_by(label, (-votes, label)) AS suggested"),
            F.expr("max(votes) AS agreeing"),
            F.expr("sum(votes) AS examples"),
        )
        .withColumn(
            "confidence", _wilson_lower_bound(F.col("agreeing"), F.col("examples"))
        )
    )


def with_suggestion(objects: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``suggested`` label. Rules on the object name take priority; the rest are fallbacks for unseen names."""
    featurized = objects.withColumn("features", F.struct(*FEATURES))

    def with_contexts(df: DataFrame) -> DataFrame:
        return df.select("features", "features.*").select(
            "features", F.explode(_build_contexts()).alias("context")
        )

    features = featurized.select("features").distinct()
    matches = lookup_join(
        with_contexts(features),
        rules,
        "context",
        "inner",
        sample_from=with_contexts(featurized),
    )
    priority_sql = "(startswith(context.kind, 'objectname'), confidence, context.kind)"
    best_matches = matches.groupBy("features").agg(
        F.expr(f"max_by(suggested, {priority_sql}) AS suggested")
    )
    return lookup_join(featurized, best_matches, "features").drop("features")


def measure_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the count of labelled suggestions (``held_out``) and the fraction correct (``accuracy``)."""
    return suggestions.selectExpr(
        "count(label) AS held_out", "avg(INT(suggested = label)) AS accuracy"
    )


def _build_contexts() -> Column:
    """Build an array with one context per feature set. ``kind`` distinguishes an excluded feature from a null one."""

    def build_context(feature_set: tuple[str, ...]) -> str:
        fields_sql = ", ".join(
            f"{name if name in feature_set else 'STRING(NULL)'} AS {name}"
            for name in FEATURES
        )
        return f"struct('{' '.join(feature_set)}' AS kind, {fields_sql})"

    return F.expr(f"array({', '.join(map(build_context, _FEATURE_SETS))})")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson score interval's lower bound, which penalises small samples: 2/2 scores below 90/100."""
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes * (1 - successes / trials) + _WILSON_Z_SCORE**2 / 4
    )
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)
