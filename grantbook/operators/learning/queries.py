"""Entry points that train and apply models on the catalog stored in a folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.learning import (
    categories,
    recommendations,
    revocations,
    segments,
)
from grantbook.sources.catalog import Catalog


def suggest_resource_category(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for each document, based on the labels of other documents."""
    return categories.suggest_categories(Catalog.open(spark, folder))


def recommend_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten documents per employee, based on their colleagues' access grants."""
    return recommendations.recommend(Catalog.open(spark, folder))


def predict_grant_revocation(
    spark: SparkSession, folder: str, score_from: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Estimate the probability that each recent grant is revoked within 30 days."""
    return revocations.score_revocation_risk(Catalog.open(spark, folder), score_from)


def cluster_employee_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster employees into six segments by catalog activity."""
    return segments.assign_activity_segments(Catalog.open(spark, folder))
