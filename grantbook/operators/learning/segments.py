"""Cluster employees into activity segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.concurrency import run_in_parallel
from grantbook.plans.joins import union_all, with_counts
from grantbook.plans.lineage import counted, materialize
from grantbook.sources.catalog import Catalog

# Per-employee counts: metric name -> (source table, employee id column).
_ACTIVITY_METRICS = {
    "owned": ("resources", "owner_id"),
    "grants_made": ("resource_access", "granted_by"),
    "grants_held": ("resource_access", "employee_id"),
    "versions": ("resource_versions", "created_by"),
    "comments": ("resource_comments", "employee_id"),
    "files": ("resource_files", "uploaded_by"),
}


def count_employee_activity(catalog: Catalog) -> DataFrame:
    """Count each employee's documents, grants made and held, versions, comments and files."""
    events = union_all(
        catalog[table].selectExpr(f"{column} AS employee_id", f"{i} AS measure")
        for i, (table, column) in enumerate(_ACTIVITY_METRICS.values())
    )
    counts = {
        name: f"count_if(measure = {i})" for i, name in enumerate(_ACTIVITY_METRICS)
    }
    return with_counts(
        catalog["employees"].select("employee_id"), events, "employee_id", **counts
    )


def assign_activity_segments(
    catalog: Catalog, num_segments: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return activity counts with a ``segment`` assigned by k-means on the log-scaled counts.

    Many employees have identical counts, so the model is fitted on weighted distinct points. It is
    fitted with several seeds, because a single run can converge to a poor local optimum.
    """
    counts = materialize(count_employee_activity(catalog))
    points, num_points = counted(counts.groupBy(*_ACTIVITY_METRICS).count())
    if num_points <= 1:
        return counts.selectExpr("*", "0 AS segment")

    features = array_to_vector(
        F.expr(f"array({', '.join(f'log1p({m})' for m in _ACTIVITY_METRICS)})")
    )
    points = points.withColumn("features", features)
    estimators = [
        KMeans(k=num_segments, weightCol="count", seed=seed, tol=1e-3)
        for seed in range(num_runs)
    ]
    models = run_in_parallel(partial(kmeans.fit, points) for kmeans in estimators)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(counts.withColumn("features", features))
    return predictions.selectExpr(*counts.columns, "prediction AS segment")
