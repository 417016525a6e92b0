"""The nine lookups as SQL table functions, for SQL-only clients.

::

    SELECT * FROM search_resources(search_text => 'guide', category_id => 13)
    SELECT * FROM leavers AS l, LATERAL get_shared_resources(employee_id => l.employee_id)

Spark inlines each function, so constant arguments are pushed down to the scans and a lateral call
becomes a join. Results are unordered: sort per-id lists by ``position``, which is pruned if unused,
and search hits by ``created_at``. An unknown employee yields one row with an ``error_code``, so
that one bad id does not fail the whole statement.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grantbook import errors
from grantbook.functions.text import FULL_NAME, matches_pattern, quoted, wildcard_regex
from grantbook.plans.joins import build_agg_columns, union_all


class Routine(NamedTuple):
    """A SQL table function definition.

    In ``body``, ``call.x`` refers to parameter x. ``subject`` is the result's main id column.
    """

    parameters: str
    subject: str
    body: str


_DOCUMENTS_SQL = f"""(
    SELECT resource_id, title, owner_id, {FULL_NAME} AS owner_name, resources.created_at
    FROM resources JOIN employees ON employee_id = owner_id)"""

# The redundant greatest() lets adaptive query execution split the rows of a skewed employee id.
_EMPLOYEE_PREDICATE = "employee_id = greatest(call.employee_id, call.employee_id)"
_UNKNOWN_EMPLOYEE_SQL = """(SELECT call.employee_id AS asked_id)
    LEFT ANTI JOIN employees ON employee_id = asked_id"""
_NOT_FOUND_CODE = quoted(errors.EMPLOYEE_NOT_FOUND.code)


def _position_expr(order_by: str, partition_by: str) -> str:
    return f"bigint(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})) AS position"


def _is_linked_expr(kind: str) -> str:
    return f"""(asked.{kind}_id IS NULL OR asked.anchor = '{kind}' OR EXISTS (
        SELECT 1 FROM resource_terms AS l
        WHERE l.resource_id = d.resource_id AND kind = '{kind}' AND term_id = asked.{kind}_id))"""


# Use each search's most selective id as the join key, so that a batch of searches is not
# cross-joined with the whole catalogue.
_SEARCH_SQL = f"""
    SELECT d.resource_id, title, owner_name, d.created_at
    FROM (
        SELECT *, regexp_extract(pattern, '[^%_]+', 0) AS literal,
            {wildcard_regex("pattern")} AS regex,
            CASE WHEN owner_id IS NOT NULL THEN 'owner' WHEN tag_id IS NOT NULL THEN 'tag'
                 WHEN category_id IS NOT NULL THEN 'category' ELSE 'none' END AS anchor,
            coalesce(owner_id, tag_id, category_id, 0) AS anchor_id
        FROM (
            SELECT nullif(lower(call.search_text), '') AS pattern, call.category_id AS category_id,
                call.tag_id AS tag_id, call.owner_id AS owner_id,
                call.created_from AS created_from, call.created_to AS created_to)
    ) AS asked
    JOIN (
        SELECT 'owner' AS anchor, owner_id AS anchor_id, resource_id FROM resources
        UNION ALL SELECT DISTINCT kind, term_id, resource_id FROM resource_terms
            WHERE kind IN ('category', 'tag')
        UNION ALL SELECT 'none', 0, resource_id FROM resources
    ) AS a ON a.anchor = asked.anchor AND a.anchor_id = asked.anchor_id
    JOIN {_DOCUMENTS_SQL} AS d ON d.resource_id = a.resource_id
    WHERE (asked.created_from IS NULL OR d.created_at >= asked.created_from)
        AND (asked.created_to IS NULL OR d.created_at <= asked.created_to)
        AND {_is_linked_expr("category")} AND {_is_linked_expr("tag")}
        AND (pattern IS NULL OR {matches_pattern("lower(title)", "literal", "regex")} OR EXISTS (
            SELECT 1 FROM resource_versions AS v
            WHERE v.resource_id = d.resource_id
                AND {matches_pattern("lower(content)", "literal", "regex")}))"""

ROUTINES = {
    "get_department_info": Routine(
        "department_id bigint",
        "department_id",
        """SELECT d.department_id, name, employee_id, first_name, last_name
        FROM departments AS d LEFT JOIN employees ON employee_id = manager_id
        WHERE d.department_id = call.department_id""",
    ),
    "get_employees_list": Routine(
        "",
        "employee_id",
        """SELECT employee_id, first_name, last_name, name AS department
        FROM employees JOIN departments USING (department_id)""",
    ),
    "get_employee_details": Routine(
        "employee_id bigint",
        "employee_id",
        f"""SELECT employee_id, string(NULL) AS error_code, first_name, last_name, allow_access,
            department_id, name AS department_name, coalesce(owned, 0) AS resources_count,
            coalesce(held, 0) AS shared_access_count
        FROM employees JOIN departments USING (department_id)
        LEFT JOIN (SELECT owner_id AS employee_id, count(*) AS owned FROM resources GROUP BY 1)
            USING (employee_id)
        LEFT JOIN (SELECT employee_id, count(*) AS held FROM resource_access GROUP BY 1)
            USING (employee_id)
        WHERE employee_id = call.employee_id
        UNION ALL SELECT asked_id, {_NOT_FOUND_CODE}, NULL, NULL, NULL, NULL, NULL, NULL, NULL
        FROM {_UNKNOWN_EMPLOYEE_SQL}""",
    ),
    "get_categories_list": Routine(
        "",
        "category_id",
        """SELECT term_id AS category_id, name, description, coalesce(links, 0) AS resources_count
        FROM catalog_terms
        LEFT JOIN (SELECT kind, term_id, count(*) AS links FROM resource_terms GROUP BY 1, 2)
            USING (kind, term_id)
        WHERE kind = 'category'""",
    ),
    "get_category_resources": Routine(
        "category_id bigint",
        "resource_id",
        f"""SELECT * FROM (
            SELECT term_id AS category_id,
                {_position_expr("created_at DESC NULLS FIRST, resource_id, link_id", "term_id")},
                link_id, resource_id, title, owner_name, created_at
            FROM resource_terms JOIN {_DOCUMENTS_SQL} USING (resource_id)
            WHERE kind = 'category')
        WHERE category_id = call.category_id""",
    ),
    "get_employee_resources": Routine(
        "employee_id bigint",
        "resource_id",
        f"""SELECT * FROM (
            SELECT owner_id AS employee_id,
                {_position_expr("created_at DESC NULLS FIRST, resource_id", "owner_id")},
                string(NULL) AS error_code, resource_id, title, created_at
            FROM {_DOCUMENTS_SQL})
        WHERE {_EMPLOYEE_PREDICATE}
        UNION ALL SELECT asked_id, 0, {_NOT_FOUND_CODE}, NULL, NULL, NULL FROM {_UNKNOWN_EMPLOYEE_SQL}""",
    ),
    "get_shared_resources": Routine(
        "employee_id bigint",
        "resource_id",
        f"""SELECT * FROM (
            SELECT employee_id,
                {_position_expr("granted_at DESC NULLS FIRST, access_id", "employee_id")},
                string(NULL) AS error_code, resource_id, title, owner_name, granted_at,
                is_manager_granted
            FROM resource_access LEFT SEMI JOIN employees USING (employee_id)
            JOIN {_DOCUMENTS_SQL} USING (resource_id))
        WHERE {_EMPLOYEE_PREDICATE}
        UNION ALL SELECT asked_id, 0, {_NOT_FOUND_CODE}, NULL, NULL, NULL, NULL, NULL
        FROM {_UNKNOWN_EMPLOYEE_SQL}""",
    ),
    "get_resource_versions": Routine(
        "resource_id bigint",
        "version_id",
        f"""SELECT * FROM (
            SELECT resource_id, {_position_expr("version_number DESC, version_id", "resource_id")},
                version_id, title, version_number, v.created_at, {FULL_NAME} AS created_by
            FROM resource_versions AS v JOIN employees ON employee_id = v.created_by)
        WHERE resource_id = call.resource_id""",
    ),
    "search_resources": Routine(
        """search_text string DEFAULT NULL, category_id bigint DEFAULT NULL,
        tag_id bigint DEFAULT NULL, owner_id bigint DEFAULT NULL,
        created_from timestamp_ntz DEFAULT NULL, created_to timestamp_ntz DEFAULT NULL""",
        "resource_id",
        _SEARCH_SQL,
    ),
}

_EMPLOYEE_IDS_SQL = "SELECT employee_id FROM employees"
_CATEGORY_IDS_SQL = "SELECT term_id FROM catalog_terms WHERE kind = 'category'"

# Routine name -> (query for the input ids, call arguments). Unlisted routines are called once.
_CONTROL_CALLS = {
    "get_department_info": (
        "SELECT department_id FROM departments",
        "department_id => id",
    ),
    "get_employee_details": (_EMPLOYEE_IDS_SQL, "employee_id => id"),
    "get_employee_resources": (_EMPLOYEE_IDS_SQL, "employee_id => id"),
    "get_shared_resources": (_EMPLOYEE_IDS_SQL, "employee_id => id"),
    "get_resource_versions": ("SELECT resource_id FROM resources", "resource_id => id"),
    "get_category_resources": (_CATEGORY_IDS_SQL, "category_id => id"),
    "search_resources": (
        _CATEGORY_IDS_SQL,
        "category_id => id, search_text => 'guide'",
    ),
}


def register_routines(spark: SparkSession) -> None:
    """Create the temporary functions, which read from views named after the catalogue tables."""
    for name, (parameters, _, body) in ROUTINES.items():
        create_clause = (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE"
        )
        spark.sql(f"{create_clause} RETURN {body.replace('call.', f'{name}.')}")


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Call each registered routine for every id and return the row count and id range per call."""
    results = []
    for name, routine in ROUTINES.items():
        ids_sql, arguments = _CONTROL_CALLS.get(name, ("SELECT 0L", None))
        calls_sql = f"({ids_sql}) AS calls(id)"
        key_columns = f"'{name}' AS lookup, id AS argument_id"
        no_args_sql = f"(SELECT 0L AS id, * FROM {name}())"
        source_sql = (
            f"{calls_sql}, LATERAL {name}({arguments})" if arguments else no_args_sql
        )
        statement = f"""SELECT {key_columns}, true AS is_row, {routine.subject} AS subject FROM {source_sql}
            UNION ALL SELECT {key_columns}, NULL, NULL FROM {calls_sql}"""
        results.append(spark.sql(statement))
    agg_columns = build_agg_columns(
        row_count="count(is_row)", lowest_id="min(subject)", highest_id="max(subject)"
    )
    return union_all(results).groupBy("lookup", "argument_id").agg(*agg_columns)
