"""Role mining: find employees with grants on identical or similar sets of documents.

Access sets are represented as rows rather than arrays, so an employee can have any number of grants.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.ratios import ratio_at_least
from grantbook.plans.joins import build_agg_columns, join_in_blocks, lookup
from grantbook.plans.lineage import materialize
from grantbook.plans.ordering import with_row_number
from grantbook.sources.catalog import Catalog

_MEMBERS_PER_BLOCK = 64

# Number of 64-bit words per bitmap signature; enough to distinguish sets of up to ~500 documents.
_SIGNATURE_WORDS = 4


def find_identical_roles(catalog: Catalog, size_threshold: int = 3) -> DataFrame:
    """Find employees with identical access sets of more than ``size_threshold`` documents."""
    return _group_identical_sets(_get_access_pairs(catalog), size_threshold).where(
        "members > 1"
    )


def find_similar_pairs(
    catalog: Catalog, min_similarity: Fraction = Fraction(4, 5), size_threshold: int = 3
) -> DataFrame:
    """Find all employee pairs whose sets have a Jaccard similarity of at least ``min_similarity``.

    Identical sets are deduplicated before comparison and expanded back to employees at the end.
    """
    access_pairs = _get_access_pairs(catalog)
    roles = _group_identical_sets(access_pairs, size_threshold)
    representatives = roles.where("employee_id = role_id")
    role_sets = materialize(
        lookup(access_pairs, representatives, "employee_id", "inner").selectExpr(
            "role_id", "resource_id", "resource_count AS size"
        )
    )
    similar = (
        _generate_candidate_pairs(role_sets, min_similarity)
        .join(role_sets.selectExpr("role_id AS a", "resource_id"), "a")
        .join(
            role_sets.selectExpr("role_id AS b", "resource_id"),
            ["b", "resource_id"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(F.expr("count(*) AS shared"))
        .where(ratio_at_least("shared", "sizes - shared", min_similarity))
    )
    identical = representatives.where("members > 1").selectExpr(
        "role_id AS a",
        "role_id AS b",
        "2 * resource_count AS sizes",
        "resource_count AS shared",
    )
    pairs = _with_members(
        _with_members(similar.unionByName(identical), roles, "a", "x"), roles, "b", "y"
    )
    return pairs.where("a != b OR x < y").selectExpr(
        "least(x, y) AS employee_a",
        "greatest(x, y) AS employee_b",
        "shared AS shared_resources",
        "shared / (sizes - shared) AS similarity",
    )


def _with_members(
    rows: DataFrame, roles: DataFrame, role_col: str, member_col: str
) -> DataFrame:
    """Expand each row to one row per member of the role in ``role_col``, adding ``member_col``.

    The join is salted by hashing members into blocks. The partition count is fixed, because Spark
    sizes partitions by input and would assign a large role's few input rows and many output pairs
    to a single task.
    """
    roles = roles.selectExpr(
        f"role_id AS {role_col}",
        f"employee_id AS {member_col}",
        f"ceil(members / {_MEMBERS_PER_BLOCK}) AS blocks",
    )
    block_counts = roles.where(f"{member_col} = {role_col}").drop(member_col)
    members = roles.selectExpr(
        role_col, member_col, f"pmod(xxhash64({member_col}), blocks) AS block"
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.join(block_counts, role_col)
        .selectExpr("* EXCEPT (blocks)", "explode(sequence(0L, blocks - 1)) AS block")
        .repartition(num_partitions, role_col, "block")
        .join(members, [role_col, "block"])
        .drop("block")
    )


def _get_access_pairs(catalog: Catalog) -> DataFrame:
    return materialize(
        catalog["resource_access"].select("employee_id", "resource_id").distinct()
    )


def _fingerprint(attempt: int) -> str:
    return f"bit_xor(xxhash64(resource_id, {attempt}))"


def _group_identical_sets(access_pairs: DataFrame, size_threshold: int) -> DataFrame:
    """Return ``employee_id``, ``role_id`` (lowest id with the same set), ``members`` and set size.

    Sets are grouped by an order-independent fingerprint, then verified: the group's representative
    must have every document that a member has. On a hash collision, the grouping is retried with a
    longer fingerprint.
    """
    for num_hashes in count(2):
        fingerprint = f"array({', '.join(map(_fingerprint, range(num_hashes)))})"
        access_sets = (
            access_pairs.groupBy("employee_id")
            .agg(*build_agg_columns(resource_count="count(*)", fingerprint=fingerprint))
            .where(f"resource_count > {int(size_threshold)}")
        )
        group_keys = ["resource_count", "fingerprint"]
        groups = access_sets.groupBy(*group_keys).agg(
            *build_agg_columns(role_id="min(employee_id)", members="count(*)")
        )
        roles = lookup(access_sets, groups, group_keys, "inner")
        roles = materialize(
            roles.select("employee_id", "role_id", "members", "resource_count")
        )
        member_access = access_pairs.join(
            roles.where("employee_id != role_id"), "employee_id"
        )
        role_access = access_pairs.withColumnRenamed("employee_id", "role_id")
        if member_access.join(
            role_access, ["role_id", "resource_id"], "left_anti"
        ).isEmpty():
            return roles


def _generate_candidate_pairs(
    role_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return a superset of the similar role pairs ``(a, b)``, with their summed ``sizes``.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
    near duplicate detection", 2008). With each set's documents sorted by ascending frequency, two
    similar sets must share a document in their prefixes. A document granted to nearly everyone
    ranks last and so generates no candidates.

    Candidates must also pass the bitmap filter (Sandes, Teodoro and Melo, 2017). Each document
    flips one bit of its set's signature, so the Hamming distance between two signatures is a lower
    bound on the number of differing documents. This prunes most pairs before they are shuffled.
    """
    # Minimum overlap of two similar sets, as a fraction of their summed sizes.
    min_overlap = min_similarity / (1 + min_similarity)
    frequencies = role_sets.groupBy("resource_id").agg(F.expr("count(*) AS holders"))
    ranked = with_row_number(
        lookup(role_sets, frequencies, "resource_id", "inner"),
        "rank",
        ["role_id"],
        ["holders", "resource_id"],
    )
    # ``rest`` is an upper bound on the overlap if this is the first document in common.
    ranked = ranked.where("holders > 1").selectExpr("*", "size - rank + 1 AS rest")
    prefixes = ranked.where(ratio_at_least("rest", "size", min_similarity))
    probe_prefixes = materialize(
        lookup(prefixes, _compute_signatures(role_sets), "role_id", "inner")
    )
    index_prefixes = probe_prefixes.where(
        ratio_at_least("rest", "size", 2 * min_overlap)
    )
    join_sides = (
        df.selectExpr(
            "resource_id", "holders", f"struct(role_id, size, rest, bits) AS {alias}"
        )
        for df, alias in ((index_prefixes, "x"), (probe_prefixes, "y"))
    )
    hamming_distance = " + ".join(
        f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(_SIGNATURE_WORDS)
    )
    return (
        join_in_blocks(*join_sides, "resource_id", "holders")
        .where("x.size < y.size OR (x.size = y.size AND x.role_id < y.role_id)")
        .where(ratio_at_least("least(x.rest, y.rest)", "x.size + y.size", min_overlap))
        .where(
            ratio_at_least(
                f"x.size + y.size - ({hamming_distance})",
                "x.size + y.size",
                2 * min_overlap,
            )
        )
        .selectExpr("x.role_id AS a", "y.role_id AS b", "x.size + y.size AS sizes")
        .distinct()
    )


def _compute_signatures(role_sets: DataFrame) -> DataFrame:
    bit_positions = role_sets.selectExpr(
        "role_id", f"pmod(hash(resource_id), {64 * _SIGNATURE_WORDS}) AS bit"
    )
    format_word = "bit_xor(IF(bit div 64 = {}, shiftleft(1L, bit % 64), 0))".format
    word_exprs = ", ".join(map(format_word, range(_SIGNATURE_WORDS)))
    return bit_positions.groupBy("role_id").agg(F.expr(f"array({word_exprs}) AS bits"))
