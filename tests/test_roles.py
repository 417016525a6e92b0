"""Test role mining against brute-force pairwise set comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grantbook.operators.networks import roles
from grantbook.plans.joins import join_in_blocks
from grantbook.plans.lineage import materialize
from tests.support.tables import tuples


def make_grants(access_sets):
    pairs = [
        (resource_id, employee_id)
        for employee_id, ids in access_sets.items()
        for resource_id in ids
    ]
    return [(access_id, *pair, 0) for access_id, pair in enumerate(pairs + pairs[::7])]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_pairs_meeting_jaccard_threshold(
    catalog_of, as_on_a_cluster, threshold
):
    rng = random.Random(2)
    access_sets = {
        employee_id: set(rng.sample(range(11), rng.randint(3, 11)))
        for employee_id in range(120)
    }
    expected = [
        (a, b, len(access_sets[a] & access_sets[b]))
        for a, b in combinations(access_sets, 2)
        if min(len(access_sets[a]), len(access_sets[b])) > 3
        and len(access_sets[a] & access_sets[b])
        >= threshold * len(access_sets[a] | access_sets[b])
    ]
    pairs_df = roles.find_similar_pairs(
        catalog_of(resource_access=make_grants(access_sets)), threshold
    )
    assert sorted(tuples(pairs_df.drop("similarity"))) == expected


def test_large_role_pairs_are_distributed_across_partitions(
    catalog_of, as_on_a_cluster
):
    access_sets = dict.fromkeys(range(2000), {1, 2, 3, 4})
    pairs_df = roles.find_similar_pairs(
        catalog_of(resource_access=make_grants(access_sets))
    )
    partition_sizes = [
        n for _, n in tuples(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000 * 1999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_resources_shared_by_all_roles_generate_no_candidates(spark):
    roles_df = spark.range(2000).selectExpr(
        "id AS role_id",
        "explode(array(-1, -2, -3, -4, id)) AS resource_id",
        "5L AS size",
    )
    assert roles._generate_candidate_pairs(roles_df, Fraction(4, 5)).isEmpty()


def test_roles_sharing_one_team_folder_generate_no_candidates(spark):
    memberships = combinations(range(16), 3)
    rows = [
        (i, 10 * t + d, 30)
        for i, teams in enumerate(memberships)
        for t in teams
        for d in range(10)
    ]
    roles_df = spark.createDataFrame(rows, "role_id long, resource_id long, size long")
    assert roles._generate_candidate_pairs(roles_df, Fraction(4, 5)).isEmpty()


def test_block_join_distributes_skewed_key_without_duplicates(spark, as_on_a_cluster):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, 0, id) key", "IF(key = 0, 2000, 1) n"
    )
    pairs_df = join_in_blocks(df, df.withColumnRenamed("id", "other"), "key", "n")
    stats_df = pairs_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("sum(id * other)")
    )
    _, counts, checksums = zip(*tuples(stats_df))
    assert sum(counts) == 2000**2 + 1000 and max(counts) < sum(counts) / 3
    assert sum(checksums) == sum(range(2000)) ** 2 + sum(
        i * i for i in range(2000, 3000)
    )


def test_block_join_distributes_key_skewed_on_one_side(spark, as_on_a_cluster):
    shared_exprs = ("0 AS key", "40000 AS many", "3 AS few")
    left_df = materialize(spark.range(40_000).selectExpr("id", *shared_exprs))
    right_df = materialize(spark.range(3).selectExpr("id AS other", *shared_exprs))
    pairs_df = join_in_blocks(left_df, right_df, "key", "many", "few")
    stats_df = pairs_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("sum(id * other)")
    )
    _, counts, checksums = zip(*tuples(stats_df))
    assert sum(counts) == 120_000 and max(counts) < sum(counts) / 3
    assert sum(checksums) == 3 * sum(range(40_000))


def test_colliding_fingerprints_do_not_merge_different_sets(catalog_of, monkeypatch):
    original_fingerprint = roles._fingerprint
    monkeypatch.setattr(
        roles, "_fingerprint", lambda n: original_fingerprint(n) if n > 2 else "0L"
    )
    access_sets = {1: {1, 2, 3, 4}, 2: {1, 2, 3, 5}, 3: {1, 2, 3, 5}}
    roles_df = roles.find_identical_roles(
        catalog_of(resource_access=make_grants(access_sets))
    )
    assert sorted(tuples(roles_df)) == [(2, 2, 2, 4), (3, 2, 2, 4)]
