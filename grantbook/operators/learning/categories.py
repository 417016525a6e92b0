"""Suggest document categories using word-based text classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantbook.functions.text import words
from grantbook.operators.lookups.documents import get_latest_versions
from grantbook.plans.joins import build_agg_columns, lookup, mark_found
from grantbook.plans.lineage import materialize, materialize_with_metrics
from grantbook.sources.catalog import Catalog

# Pseudo-count added for each word, distributed according to the category priors.
_SMOOTHING = 5

# A word votes for a category only if it raises that category's probability by more than this.
# Probabilities sum to 1, so a word votes for fewer than ten categories, and stop words for none.
_MIN_GAIN = 0.1


def suggest_categories(catalog: Catalog, num_folds: int = 5) -> DataFrame:
    """Suggest a category for each document and flag whether it matches an existing label.

    Each word votes for the categories that are overrepresented among the documents containing it.
    Documents are split into folds and scored with out-of-fold counts, so a document's own labels
    never leak into its prediction. The model is stored as a DataFrame, so vocabulary size is not
    limited.
    """
    labels, metrics = materialize_with_metrics(
        _get_category_labels(catalog), first="coalesce(min(resource_id), 0)"
    )
    # Put one labelled document in its own fold so that every other fold has training data.
    fold_expr = f"IF(resource_id = {metrics['first']}, {num_folds}, pmod(hash(resource_id), {num_folds})) AS fold"
    text_expr = "concat_ws(' ', title, content)"
    tokens = materialize(
        catalog["resources"]
        .join(
            get_latest_versions(catalog).select("resource_id", "content"),
            "resource_id",
            "left",
        )
        .selectExpr("resource_id", fold_expr, f"explode({words(text_expr)}) AS word")
    )

    category_counts = materialize(
        _count_out_of_fold(labels.selectExpr("*", fold_expr), num_folds)
    )
    priors = category_counts.selectExpr(
        "fold", "category_id", "seen / seen_in_all AS usual"
    )
    gain_expr = f"(seen - seen_in_all * usual) / (seen_in_all + {_SMOOTHING})"
    word_gains = (
        _count_out_of_fold(tokens.join(labels, "resource_id"), num_folds, "word")
        .join(priors, ["fold", "category_id"])
        .selectExpr("fold", "word", "category_id", f"{gain_expr} AS gain")
        .where(f"gain > {_MIN_GAIN}")
    )
    # Cast votes to integers so that the sum does not depend on the order of addition.
    top_voted = (
        lookup(tokens, materialize(word_gains), ["fold", "word"], "inner")
        .groupBy("resource_id", "category_id")
        .agg(F.expr("sum(CAST(gain * gain * 1e6 AS bigint)) AS votes"))
        .groupBy("resource_id")
        .agg(F.expr("max(struct(votes, category_id)).category_id AS voted"))
    )
    most_frequent = category_counts.groupBy("fold").agg(
        F.expr("max(struct(seen, category_id)).category_id AS commonest")
    )
    predictions = (
        lookup(
            catalog["resources"].selectExpr("resource_id", fold_expr),
            most_frequent,
            "fold",
        )
        .join(top_voted, "resource_id", "left")
        .selectExpr("resource_id", "coalesce(voted, commonest) AS category_id")
    )
    flagged = mark_found(
        predictions, labels.select("resource_id").distinct(), "labelled"
    )
    return mark_found(flagged, labels, "agrees").selectExpr(
        "resource_id",
        "labelled",
        "category_id AS suggested_category_id",
        "IF(labelled, agrees, NULL) AS agrees",
    )


def _get_category_labels(catalog: Catalog) -> DataFrame:
    return (
        catalog["resource_terms"]
        .where("kind = 'category'")
        .join(catalog["catalog_terms"], ["term_id", "kind"], "left_semi")
        .join(catalog["resources"], "resource_id", "left_semi")
        .selectExpr("resource_id", "term_id AS category_id")
        .distinct()
    )


def _count_out_of_fold(
    labelled: DataFrame, num_folds: int, *group_cols: str
) -> DataFrame:
    """Compute out-of-fold counts per category (``seen``) and in total (``seen_in_all``)."""
    return (
        labelled.groupBy(*group_cols, "category_id", "fold")
        .count()
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {num_folds}), fold))")
        )
        .groupBy(*group_cols, "fold", "category_id")
        .agg(*build_agg_columns(seen="sum(count)"))
        .withColumn(
            "seen_in_all", F.sum("seen").over(Window.partitionBy(*group_cols, "fold"))
        )
    )
