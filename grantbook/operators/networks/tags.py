"""Association rule mining for tag recommendations."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.ratios import ratio_at_least
from grantbook.plans.lineage import materialize
from grantbook.sources.catalog import Catalog


def mine_association_rules(
    catalog: Catalog,
    min_documents: int = 3,
    min_support: Fraction = Fraction(1, 2000),
    min_confidence: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Return rules with one or two antecedent tags, with their support, confidence and lift.

    Uses an Apriori-style level-wise search: only frequent tags form pairs, and only frequent pairs
    are extended. ``FPGrowth`` has no limit on rule length, so a few heavily tagged documents would
    make it generate exponentially many itemsets.
    """
    tag_links = catalog["resource_terms"].where("kind = 'tag'")
    tag_links = materialize(
        tag_links.selectExpr("resource_id", "term_id AS a").distinct()
    )
    document_count = tag_links.select("resource_id").distinct().count()
    is_frequent = (
        f"together >= {max(min_documents, ceil(document_count * min_support))}"
    )

    frequent_tags = materialize(
        tag_links.groupBy("a").agg(F.expr("count(*) AS together")).where(is_frequent)
    )
    # The support threshold bounds the number of frequent tags, and therefore the array sizes.
    # Documents with the same frequent tags are counted as one weighted basket.
    baskets = materialize(
        tag_links.join(frequent_tags, "a", "left_semi")
        .groupBy("resource_id")
        .agg(F.expr("sort_array(collect_list(a)) AS later"))
        .where("size(later) > 1")
        .groupBy("later")
        .agg(F.expr("count(*) AS weight"))
    )
    candidate_pairs = _explode_next_tag(_explode_next_tag(baskets, "a"), "b")
    frequent_pairs = materialize(
        _count_support(candidate_pairs, "a", "b").where(is_frequent)
    )
    candidate_triples = _explode_next_tag(
        candidate_pairs.join(frequent_pairs, ["a", "b"], "left_semi"), "c"
    )
    frequent_triples = _count_support(candidate_triples, "a", "b", "c").where(
        is_frequent
    )

    rules = frequent_pairs.selectExpr(
        "stack(2, array(a), b, array(b), a) AS (given, consequent)", "together"
    ).unionByName(
        frequent_triples.selectExpr(
            "stack(3, array(a, b), c, array(a, c), b, array(b, c), a) AS (given, consequent)",
            "together",
        )
    )
    antecedents = frequent_tags.selectExpr(
        "array(a) AS given", "together AS with_given"
    ).unionByName(
        frequent_pairs.selectExpr("array(a, b) AS given", "together AS with_given")
    )
    return (
        rules.join(antecedents, "given")
        .where(ratio_at_least("together", "with_given", min_confidence))
        .join(
            frequent_tags.selectExpr("a AS consequent", "together AS with_consequent"),
            "consequent",
        )
        .selectExpr(
            "array_join(CAST(given AS array<string>), ',') AS antecedent",
            "consequent",
            "together",
            "together / with_given AS confidence",
            f"(together / with_given) / (with_consequent / {document_count}) AS lift",
        )
    )


def _explode_next_tag(baskets: DataFrame, tag_col: str) -> DataFrame:
    """Explode ``later`` into ``tag_col``, keeping only the subsequent tags in ``later``."""
    return baskets.selectExpr("*", f"posexplode(later) AS (i, {tag_col})").selectExpr(
        "* EXCEPT (later, i)", "slice(later, i + 2, size(later)) AS later"
    )


def _count_support(baskets: DataFrame, *tag_cols: str) -> DataFrame:
    return baskets.groupBy(*tag_cols).agg(F.expr("sum(weight) AS together"))
