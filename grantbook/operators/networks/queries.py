"""Hierarchy, graph and pattern mining queries over the catalogue in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.networks import hierarchy, roles, sharing, tags
from grantbook.sources.catalog import Catalog


def department_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's root, depth and path, flagging cyclic and orphaned departments."""
    return hierarchy.build_department_paths(Catalog.open(spark, folder))


def department_subtree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up employee, document and grant counts for every department subtree."""
    return hierarchy.compute_subtree_totals(Catalog.open(spark, folder))


def escalation_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the manager to whom each employee's access requests should be escalated."""
    return hierarchy.find_escalation_routes(Catalog.open(spark, folder))


def sharing_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Group employees into circles: connected components of the graph of mutual grants."""
    return sharing.find_sharing_circles(Catalog.open(spark, folder))


def sharing_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score employees by how much others depend on them for access, using PageRank."""
    return sharing.compute_influence(Catalog.open(spark, folder))


def identical_access_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a role for every group of employees with grants on exactly the same documents."""
    return roles.find_identical_roles(Catalog.open(spark, folder))


def similar_access_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all employee pairs whose access sets have a Jaccard similarity of at least 0.8."""
    return roles.find_similar_pairs(Catalog.open(spark, folder))


def tag_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine tag association rules with one or two tags in the antecedent."""
    return tags.mine_association_rules(Catalog.open(spark, folder))
