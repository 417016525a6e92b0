"""Test that models outperform their baselines on held-out data without leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np

from grantbook import Catalog
from grantbook.operators.learning import categories, queries, recommendations, segments
from tests.support.tables import read_tables, collect_dicts, tuples, write_tables


def test_category_suggestions_beat_majority_class_baseline(spark, sample):
    rows = collect_dicts(queries.suggest_resource_category(spark, sample))
    tables = read_tables(sample)
    labels = defaultdict(set)
    category_ids = {
        term["term_id"]
        for term in tables["catalog_terms"]
        if term["kind"] == "category"
    }
    for link in tables["resource_terms"]:
        if link["kind"] == "category" and link["term_id"] in category_ids:
            labels[link["resource_id"]].add(link["term_id"])
    resource_ids = sorted(row["resource_id"] for row in tables["resources"])
    assert sorted(row["resource_id"] for row in rows) == resource_ids
    for resource_id, is_labelled, prediction, is_correct in map(dict.values, rows):
        assert prediction in category_ids
        assert is_labelled == bool(labels[resource_id])
        assert is_correct == (
            prediction in labels[resource_id] if is_labelled else None
        )
    assert np.mean([row["agrees"] for row in rows if row["labelled"]]) > 0.65


def get_suggestions(catalog_of, *documents):
    """Return the suggested category ID for each ``(title, category)`` pair."""
    catalog = catalog_of(
        resources=[(key, title, 1) for key, (title, _) in enumerate(documents)],
        catalog_terms=[(8, "category", "A"), (9, "category", "B")],
        resource_terms=[
            (key, key, "category", c) for key, (_, c) in enumerate(documents) if c
        ],
    )
    suggestions_df = categories.suggest_categories(catalog).orderBy("resource_id")
    return [category for (category,) in tuples(suggestions_df, "suggested_category_id")]


def test_document_label_does_not_leak_into_its_own_prediction(catalog_of):
    assert get_suggestions(catalog_of, ("Счёт", 8), ("Plan", 9)) == [9, 8]
    assert get_suggestions(catalog_of, ("Счёт", 8), ("Plan", None)) == [None, 8]


def test_cyrillic_tokens_are_case_insensitive(catalog_of):
    labelled = [("Счёт", 8)] * 10 + [("Plan", 9)] * 30
    assert get_suggestions(catalog_of, ("СЧЁТ", None), ("Unheard of", None), *labelled)[
        :2
    ] == [8, 9]


def train_test_split(tables):
    """Return training and held-out resource IDs by employee, and owner IDs by resource."""
    owners = {row["resource_id"]: row["owner_id"] for row in tables["resources"]}
    employee_ids = {row["employee_id"] for row in tables["employees"]}
    training = defaultdict(list)
    for _, resource_id, employee_id, *_ in sorted(
        tuple(g.values()) for g in tables["resource_access"]
    ):
        if (
            employee_id in employee_ids
            and owners.get(resource_id, employee_id) != employee_id
        ):
            if resource_id not in training[employee_id]:
                training[employee_id].append(resource_id)
    held_out = {
        employee_id: ids.pop() for employee_id, ids in training.items() if len(ids) > 3
    }
    return training, held_out, owners


def check_recommendations(spark, folder):
    """Validate recommendations and return hit counts for the model and a popularity baseline."""
    training, held_out, owners = train_test_split(read_tables(folder))
    popularity = Counter(
        resource_id for train_ids in training.values() for resource_id in train_ids
    )
    ranked_ids = sorted(
        popularity, key=lambda resource_id: (-popularity[resource_id], resource_id)
    )
    recommended = defaultdict(list)
    for employee_id, position, resource_id, hit in sorted(
        tuples(recommendations.recommend(Catalog.open(spark, folder)))
    ):
        recommended[employee_id].append(resource_id)
        assert (position, hit) == (
            len(recommended[employee_id]),
            resource_id == held_out.get(employee_id),
        )

    model_hits = baseline_hits = 0
    for employee_id, train_ids in training.items():
        candidates = [
            r for r in ranked_ids if r not in train_ids and owners[r] != employee_id
        ]
        assert len(recommended[employee_id]) == len(candidates[:10])
        assert len(set(recommended[employee_id]) & set(candidates)) == len(
            recommended[employee_id]
        )
        model_hits += held_out.get(employee_id) in recommended[employee_id]
        baseline_hits += held_out.get(employee_id) in candidates[:10]
    assert recommended.keys() == training.keys()
    return model_hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample):
    model_hits, baseline_hits = check_recommendations(spark, sample)
    assert model_hits > 1.5 * baseline_hits


def test_recommendations_are_complete_on_edge_cases(spark, crowd, as_on_a_cluster):
    check_recommendations(spark, crowd)


def test_recommendations_without_holdout_exclude_granted_resources(spark, crowd):
    catalog = Catalog.open(spark, crowd)
    recommended_df = recommendations.recommend(catalog, count=3, hold_out=False)
    join_keys = ["employee_id", "resource_id"]
    assert set(tuples(recommended_df, "position")) == {(1,), (2,), (3,)}
    assert recommended_df.join(
        catalog["resource_access"], join_keys, "left_semi"
    ).isEmpty()


def test_revocation_risk_meets_auc_threshold_without_temporal_leakage(
    spark, sample, tmp_path
):
    rows = collect_dicts(queries.predict_grant_revocation(spark, sample))
    eval_rows = [row for row in rows if row["granted_at"] < datetime(2024, 12, 1)]
    pos_scores, neg_scores = (
        np.array([r["risk"] for r in eval_rows if r["revoked"] == v]) for v in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.65
    assert all(0 <= row["risk"] <= 1 for row in rows)

    tables = read_tables(sample)
    event_times = defaultdict(list)
    for entry in tables["audit_logs"]:
        if entry["entity_type"] == "access" and entry["performed_at"]:
            event_times[entry["action_type"], entry["entity_id"]].append(
                entry["performed_at"]
            )
    for access_id, granted_at, was_revoked, _ in map(dict.values, rows):
        assert granted_at == min(event_times["grant", access_id])
        delays = [
            revoked_at - granted_at for revoked_at in event_times["revoke", access_id]
        ]
        assert was_revoked == any(
            timedelta(0) <= delay <= timedelta(30) for delay in delays
        )

    tables["audit_logs"] = [
        row
        for row in tables["audit_logs"]
        if row["action_type"] != "revoke" or str(row["performed_at"]) < "2024-10"
    ]
    censored_df = queries.predict_grant_revocation(
        spark, write_tables(tmp_path, **tables)
    )
    risks = dict(tuples(censored_df, "access_id", "risk"))
    assert all(abs(risks[row["access_id"]] - row["risk"]) < 1e-9 for row in rows)


def test_segments_explain_most_of_the_variance(spark, sample):
    rows = np.array(tuples(queries.cluster_employee_activity(spark, sample)))
    features = np.log1p(rows[:, 1:7])
    labels = rows[:, 7]
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    within_cluster_sse = ((features - centroids[labels]) ** 2).sum()
    assert within_cluster_sse < 0.37 * ((features - features.mean(axis=0)) ** 2).sum()


def test_activity_counts(spark, crowd):
    tables = read_tables(crowd)
    feature_sources = {
        "owned": ("resources", "owner_id"),
        "grants_made": ("resource_access", "granted_by"),
        "grants_held": ("resource_access", "employee_id"),
        "versions": ("resource_versions", "created_by"),
        "comments": ("resource_comments", "employee_id"),
        "files": ("resource_files", "uploaded_by"),
    }
    expected = [
        Counter(row[column] for row in tables[name])
        for name, column in feature_sources.values()
    ]
    counts_df = segments.count_employee_activity(Catalog.open(spark, crowd))
    assert sorted(tuples(counts_df, "employee_id", *feature_sources)) == [
        (key, *(counter[key] for counter in expected)) for key in range(1, 61)
    ]


def test_employees_with_identical_activity_share_a_segment(catalog_of):
    catalog = catalog_of(employees=[(key, "A", "B") for key in range(3)])
    assert len(set(tuples(segments.assign_activity_segments(catalog), "segment"))) == 1
