"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping built on it.

Uses the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008). With shingles sorted rarest first, similar
sets share one of their first few shingles, so only those prefixes are joined. The length and
positional filters are part of the join condition. Candidate pairs are deduplicated, then verified
once each with the suffix filter and an exact overlap count.

Texts assembled from boilerplate paragraphs share even their rarest shingles. The resulting long
posting lists are joined in blocks spread across all tasks, and the bitmap filter (Sandes, Teodoro
and Melo, 2017) prunes most of their pairs inside the join, before the pairs are shuffled or their
sets are fetched.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width is a single shingle, and a text without words matches nothing. Identical sets are deduplicated
into one node before the join, so a group of exact duplicates costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.llm.frames import clean_up_shuffle_files
from grantbook.llm.shingle_sets import SIGNATURE_WORDS, build_shingle_sets
from grantbook.llm.tasks import Columns, map_batches
from grantbook.plans.graphs import connected_components
from grantbook.plans.joins import build_agg_columns, join_in_blocks, lookup
from grantbook.plans.lineage import counted, materialize

_SUFFIX_DEPTH = 3


class Similarities(NamedTuple):
    """The result of a similarity join.

    ``pairs`` holds ``(doc_a, doc_b, jaccard)``, identifying each distinct set by its smallest id.
    ``members`` holds ``(doc_id, representative)`` for every row whose set may have a match.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> Similarities:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``percent``.

    Rows with a null ``doc_id`` are excluded. A large group of near duplicates produces a quadratic
    number of pairs; use :func:`group_near_duplicates` if only the groups are needed.
    """
    join = _SimilarityJoin(docs, width, percent)
    pairs = join.verified(
        _cross_group_candidates(join, join.nodes.selectExpr("node", "node AS group"))
    )
    for side in "ab":
        pairs = pairs.join(
            join.nodes.selectExpr(f"node AS {side}", f"first AS first_{side}"), side
        )
    return Similarities(
        pairs.selectExpr(
            "least(first_a, first_b) AS doc_a",
            "greatest(first_a, first_b) AS doc_b",
            "jaccard",
        ),
        join.members.join(join.nodes, "digest").selectExpr(
            "doc_id", "first AS representative"
        ),
    )


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group near duplicates, returning ``(doc_id, n_shingles, component_id)`` for every row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph,
    or its own id if it has no match. Duplicate rows each get a result. Rows with a null id are
    never matched. Long texts are compared in full, and each set is shuffled as eight bytes per
    shared shingle.

    Pairs within an already known group are redundant and are never enumerated. Each set is first
    compared with one hub per prefix shingle: the set with the highest ``commonness`` in that
    posting list. This merges a large cluster of near duplicates in linear time. The full join then
    runs only between sets that are still in different groups.
    """
    join = _SimilarityJoin(docs, width, percent)
    postings = join.postings(join.prefixes)
    hubs = postings.groupBy("token").agg(
        F.expr("max(struct(commonness, node, size, rest)) AS b")
    )
    probe_postings = postings.selectExpr("token", "struct(node, size, rest) AS a")
    hub_candidates = materialize(
        lookup(probe_postings, hubs, "token", "inner")
        .where(f"a.node != b.node AND {join.filters}")
        .selectExpr("a.node AS a", "b.node AS b")
        .distinct()
    )
    edges = materialize(join.verified(hub_candidates))
    node_hubs = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("hub"))
    groups = lookup(join.nodes.select("node"), node_hubs, "node")
    groups = _merge_groups(
        materialize(groups.selectExpr("node", "coalesce(hub, node) AS group")), edges
    )
    clean_up_shuffle_files(docs.sparkSession)

    unverified_pairs = _cross_group_candidates(join, groups).join(
        hub_candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b"),
        ["a", "b"],
        "left_anti",
    )
    groups = _merge_groups(groups, join.verified(unverified_pairs))

    grouped_nodes = join.nodes.select("node", "digest", "first").join(groups, "node")
    component_ids = grouped_nodes.groupBy("group").agg(
        F.min("first").alias("component_id")
    )
    components = lookup(grouped_nodes, component_ids, "group").select(
        "digest", "component_id"
    )
    columns = ["doc_id", "size AS n_shingles"]
    return (
        join.members.join(components, "digest")
        .selectExpr(*columns, "component_id")
        .union(join.loners.selectExpr(*columns, "doc_id"))
    )


class _SimilarityJoin:
    """Candidate generation and verification over the shingle sets of a corpus.

    ``nodes`` has one row per distinct set that may have a match.
    """

    def __init__(self, docs: DataFrame, width: int, percent: int):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        self.percent = percent
        shingle_sets = materialize(build_shingle_sets(docs, width, percent))
        clean_up_shuffle_files(docs.sparkSession)
        is_eligible = F.expr("digest IS NOT NULL AND doc_id IS NOT NULL")
        min_ids = (
            shingle_sets.where(is_eligible)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        nodes = (
            shingle_sets.withColumnRenamed("doc_id", "first")
            .join(min_ids, ["digest", "first"], "left_semi")
            .dropDuplicates(["digest", "first"])
        )
        self.nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )
        self.members = shingle_sets.where(is_eligible).select(
            "doc_id", "size", "digest"
        )
        self.loners = shingle_sets.where(~is_eligible)
        # Prefix filter: a match must share ``percent`` of the set. Fewer tokens than that follow
        # the prefix, so at least one shared token must be inside it.
        prefix_length = f"size(shared) - ({percent} * size + 99) div 100 + 1"
        self.prefixes = self.nodes.selectExpr(
            "node",
            "size",
            "commonness",
            "size(shared) AS n_shared",
            f"slice(shared, 1, int({prefix_length})) AS prefix",
        )
        length_filter = (
            f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)"
        )
        positional_filter = (
            f"{100 + percent}L * least(a.rest, b.rest) >= {percent} * (a.size + b.size)"
        )
        self.filters = f"{length_filter} AND {positional_filter}"

    @staticmethod
    def postings(prefixes: DataFrame) -> DataFrame:
        """Explode prefixes into one row per ``token``; ``rest`` counts tokens from it onwards."""
        tokens = prefixes.selectExpr("*", "posexplode(prefix) AS (position, token)")
        tokens = tokens.withColumn("rest", F.expr("n_shared - position"))
        return tokens.drop("prefix", "n_shared", "position")

    def candidates(
        self, smaller: DataFrame, larger: DataFrame, *count_columns: str
    ) -> DataFrame:
        """Return node pairs ``a < b`` in different groups that share a token and pass the filters.

        A set needs a larger overlap to match sets of at least its own size, so ``smaller`` can use
        a shorter prefix. The two ``count_columns`` hold each token's posting count on each side.
        """
        percent = self.percent
        indexed = smaller.where(f"{100 + percent}L * rest >= {2 * percent} * size")
        sides = (
            df.selectExpr(
                "token",
                *count_columns,
                f"struct(size, node, rest, group, bits) AS {side}",
            )
            for df, side in ((indexed, "a"), (larger, "b"))
        )
        hamming_distance = " + ".join(
            f"bit_count(a.bits[{i}] ^ b.bits[{i}])" for i in range(SIGNATURE_WORDS)
        )
        return (
            join_in_blocks(*sides, "token", *count_columns)
            .where(f"a.group != b.group AND a < b AND {self.filters}")
            .where(
                f"{100 + percent}L * ({hamming_distance}) <= {100 - percent} * (a.size + b.size)"
            )
            .selectExpr("least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct ``pairs``, returning ``(a, b, jaccard)`` for those meeting the threshold.

        Side ``b`` may be skewed. It is joined last, when the rows are large enough for Spark to
        detect and split the skewed partitions.
        """
        percent = self.percent
        for side in "ab":
            columns = [
                f"node AS {side}",
                f"size AS size_{side}",
                f"shared AS shared_{side}",
            ]
            pairs = pairs.join(self.nodes.selectExpr(*columns), side)

        def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                size_sums = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
                min_overlaps = -(-percent * size_sums // (100 + percent))
                sides = (_token_arrays(batch[f"shared_{side}"]) for side in "ab")
                overlaps = np.fromiter(
                    map(overlap_if_enough, *sides, min_overlaps), np.int64
                )
                is_match = overlaps >= min_overlaps
                jaccard = overlaps / (size_sums - overlaps)
                yield [
                    batch["a"].filter(is_match),
                    batch["b"].filter(is_match),
                    jaccard[is_match],
                ]

        return map_batches(pairs, verify_batches, "a long, b long, jaccard double")


def overlap_if_enough(x: np.ndarray, y: np.ndarray, needed: int) -> int:
    """Return the overlap of two ascending arrays, or 0 if the suffix filter rules out ``needed``.

    If the overlap reaches ``needed``, the first common token is at least ``needed`` positions from
    the end of each array. The prefixes up to there are intersected exactly, and the suffixes only
    if their upper bound covers the remaining overlap.
    """
    if min(len(x), len(y)) < needed:
        return 0
    last_prefix_token = min(x[-needed], y[-needed])
    i = x.searchsorted(last_prefix_token, "right")
    j = y.searchsorted(last_prefix_token, "right")
    prefix_overlap = _overlap(x[:i], y[:j])
    if prefix_overlap + _overlap_bound(x[i:], y[j:], _SUFFIX_DEPTH) < needed:
        return 0
    return prefix_overlap + _overlap(x[i:], y[j:])


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))


def _overlap_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap by recursively splitting both arrays at a pivot.

    The overlap within each half is at most the length of its shorter side.
    """
    if not (depth and len(x) and len(y)):
        return min(len(x), len(y))
    j = len(y) // 2
    i = x.searchsorted(y[j])
    return _overlap_bound(x[:i], y[:j], depth - 1) + _overlap_bound(
        x[i:], y[j:], depth - 1
    )


def _token_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    return (tokens.values.to_numpy() for tokens in column)


def _cross_group_candidates(join: _SimilarityJoin, groups: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs whose nodes are in different ``groups``.

    A token's main group is the group of its posting with the highest ``commonness``. Postings in
    that group are not joined with each other. A posting is dropped if it fails the positional
    filter even against the smallest set in the posting list.
    """
    postings = join.postings(join.prefixes.join(groups, "node"))
    token_aggs = build_agg_columns(
        main="max_by(group, commonness)",
        mixed="min(group) != max(group)",
        smallest="min(size)",
    )
    cross_group_tokens = postings.groupBy("token").agg(*token_aggs).where("mixed")
    positional_filter = (
        f"{100 + join.percent}L * rest >= {join.percent} * (size + smallest)"
    )
    postings = materialize(
        lookup(postings, cross_group_tokens, "token", "inner").where(positional_filter)
    )
    count_aggs = build_agg_columns(
        holders="count(*)", outsiders="count_if(group != main)"
    )
    token_counts = (
        postings.groupBy("token")
        .agg(*count_aggs)
        .where("holders > 1 AND outsiders > 0")
    )
    signatures = join.nodes.select("node", "bits")
    postings = materialize(
        lookup(postings, token_counts, "token", "inner").join(signatures, "node")
    )
    main_postings = postings.where("group = main")
    other_postings = postings.where("group != main")
    return (
        join.candidates(other_postings, postings, "outsiders", "holders")
        .union(join.candidates(main_postings, other_postings, "holders", "outsiders"))
        .distinct()
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the ``groups`` whose nodes are connected by ``edges``, returning ``(node, group)``."""
    for side in "ab":
        edges = edges.join(
            groups.selectExpr(f"node AS {side}", f"group AS group_{side}"), side
        )
    group_edges, n_group_edges = counted(
        edges.where("group_a != group_b")
        .selectExpr("group_a AS a", "group_b AS b")
        .distinct()
    )
    if not n_group_edges:
        return groups
    merged = lookup(
        groups, connected_components(group_edges).toDF("group", "merged"), "group"
    )
    return materialize(merged.selectExpr("node", "coalesce(merged, group) AS group"))
