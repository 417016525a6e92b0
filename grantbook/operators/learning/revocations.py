"""Predict which new grants will soon be revoked."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.audit import (
    DATED_ACCESS_ENTRY,
    LOGGED_GRANTEE_ID,
    LOGGED_RESOURCE_ID,
)
from grantbook.functions.times import timestamp
from grantbook.operators.reviews.audit_trail import (
    get_first_grant_entries,
    get_first_revokes,
)
from grantbook.operators.staff import postings
from grantbook.plans.joins import with_counts
from grantbook.plans.lineage import materialize
from grantbook.sources.catalog import Catalog

# Features are small integers (0 if null), so the training set aggregates to a table of counts.
_FEATURES = (
    "performed_by = owner_id",
    "performed_by = manager_id",
    "department_id = owner_department_id",
    "department_id = grantor_department_id",
    "allow_access = 0",
    "owner_id IS NULL",
    "floor(log2(1 + earlier_grants))",
)


def score_revocation_risk(
    catalog: Catalog, score_from: datetime, horizon_days: int = 30
) -> DataFrame:
    """Score grants logged since ``score_from`` by probability of revocation within the horizon.

    To avoid label leakage, the logistic regression is trained only on grants whose horizon ended
    before ``score_from``. ``revoked`` is the observed outcome.
    """
    train_until = score_from - timedelta(days=horizon_days)
    train_filter = f"granted_at < {timestamp(train_until)}"
    grants = _with_features(
        catalog, _label_logged_grants(catalog, horizon_days), train_filter
    )

    # Add one synthetic example per class so the fit is defined even if the log has no revocations.
    synthetic = catalog.spark.range(2).selectExpr(
        f"array_repeat(0D, {len(_FEATURES)}) AS values", "id = 1 AS revoked"
    )
    examples = (
        grants.where(train_filter).select("values", "revoked").unionByName(synthetic)
    )
    examples = materialize(
        examples.groupBy("values", F.expr("int(revoked) AS label")).count()
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(
        examples.withColumn("features", array_to_vector(F.col("values")))
    )

    terms = (
        f"{float(weight)!r}D * values[{i}]"
        for i, weight in enumerate(model.coefficients)
    )
    risk_expr = f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"
    recent = grants.where(f"granted_at >= {timestamp(score_from)}")
    return recent.selectExpr(
        "access_id", "granted_at", "revoked", f"{risk_expr} AS risk"
    )


def _label_logged_grants(catalog: Catalog, horizon_days: int) -> DataFrame:
    entries = catalog["audit_logs"].where(DATED_ACCESS_ENTRY)
    parsed = entries.selectExpr(
        "*",
        f"{LOGGED_RESOURCE_ID} AS resource_id",
        f"{LOGGED_GRANTEE_ID} AS employee_id",
    )
    grants = materialize(
        get_first_grant_entries(parsed, "performed_by", "resource_id", "employee_id")
    )
    within_horizon = (
        f"(revoked_at <= granted_at + INTERVAL {int(horizon_days)} DAYS) IS TRUE"
    )
    with_revokes = grants.join(get_first_revokes(entries, grants), "entity_id", "left")
    return with_revokes.selectExpr(
        "* EXCEPT (revoked_at)", f"{within_horizon} AS revoked"
    )


def _with_features(catalog: Catalog, grants: DataFrame, train_filter: str) -> DataFrame:
    owners = catalog["resources"].select("resource_id", "owner_id")
    owners = owners.join(
        postings(catalog, "owner_id", "owner_department_id"), "owner_id", "left"
    )
    grantees = catalog["employees"].join(
        catalog["departments"], "department_id", "left"
    )
    features = ", ".join(
        f"coalesce(CAST({feature} AS double), 0)" for feature in _FEATURES
    )
    return materialize(
        with_counts(
            grants, grants.where(train_filter), "resource_id", earlier_grants="count(*)"
        )
        .join(owners, "resource_id", "left")
        .join(grantees, "employee_id", "left")
        .join(
            postings(catalog, "performed_by", "grantor_department_id"),
            "performed_by",
            "left",
        )
        .selectExpr(
            "entity_id AS access_id",
            "granted_at",
            "revoked",
            f"array({features}) AS values",
        )
    )
