"""Procedures for access grants and restrictions.

An employee's manager is the head of their own department; heads of parent departments have no
permissions. A restriction ``(employee, restricted)`` blocks grants to ``employee`` that are made by
``restricted``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook import errors
from grantbook.functions.audit import GRANT_DETAILS
from grantbook.operators.changes.procedure import (
    Audit,
    Delete,
    Insert,
    Update,
    procedure,
)
from grantbook.operators.changes.timeline import MatchSpec, Timeline
from grantbook.operators.integrity.rules import (
    ACCEPTED,
    Rule,
    classify_first_wins,
    classify_requests,
    mark_key_taken,
)
from grantbook.plans.lineage import materialize

# Audit log message templates.
ACCESS_REVOKED_DETAILS = "access revoked"
RESTRICTION_ADDED_DETAILS = "added restriction for employee {target_id}"
RESTRICTION_REMOVED_DETAILS = "access restriction removed"

GRANT_RULES = [
    Rule("resource_exists", errors.RESOURCE_NOT_FOUND),
    Rule("owner_exists", errors.OWNER_NOT_FOUND),
    Rule("grantee_exists", errors.EMPLOYEE_NOT_FOUND),
    Rule("actor_exists", errors.GRANTOR_NOT_FOUND),
    Rule(
        "actor_id = stored_owner_id OR is_manager_granted = 1", errors.NO_RIGHT_TO_GRANT
    ),
    Rule("NOT allow_access <=> 0", errors.OPTED_OUT),
    Rule("NOT restricts_actor OR is_manager_granted = 1", errors.GRANTOR_RESTRICTED),
    Rule("NOT (holds_grant OR taken)", errors.ALREADY_GRANTED),
]

_IS_GRANTEE_OR_MANAGER = "actor_id IN (employee_id, grantee_manager_id)"
_IS_MANAGER_IF_REQUIRED = "NOT manager_flag <=> 1 OR actor_id = grantee_manager_id"

# Requests for the same pair conflict only if its restriction was not removed between them.
_RESTRICTION_CONFLICT_KEY = ["employee_id", "target_id", "times_lifted"]


def enrich_grant_requests(state: Timeline, requests: DataFrame) -> DataFrame:
    """Add the columns required by ``GRANT_RULES`` to grant requests, except for ``taken``."""
    enriched_df = state.find(
        requests,
        "resources",
        "resource_id",
        "resource_exists",
        stored_owner_id="owner_id",
    )
    enriched_df = state.find(enriched_df, "employees", "owner_id", "owner_exists")
    enriched_df = state.find(enriched_df, "employees", "actor_id", "actor_exists")
    enriched_df = state.find_employee(
        enriched_df, "employee_id", "grantee", allow_access="allow_access"
    )
    enriched_df = state.refresh(enriched_df, "employees", "allow_access")
    restriction_match = MatchSpec(
        "access_restrictions", "employee_id", restricted_employee_id="actor_id"
    )
    enriched_df = state.any_row(enriched_df, "restricts_actor", restriction_match)
    grant_match = MatchSpec("resource_access", "resource_id", "employee_id")
    enriched_df = state.any_row(enriched_df, "holds_grant", grant_match)
    return enriched_df.selectExpr(
        "*", "IF(actor_id = grantee_manager_id, 1, 0) AS is_manager_granted"
    )


@procedure(
    arguments=["resource_id", "owner_id", "employee_id", "actor_id"],
    effects=[
        Insert(
            "resource_access",
            "resource_id",
            "employee_id",
            "is_manager_granted",
            granted_by="actor_id",
        ),
        Audit("grant", "access", "new_id", GRANT_DETAILS, by="actor_id"),
    ],
    rivalry=["resource_id", "employee_id"],
)
def grant_resource_access(state: Timeline, requests: DataFrame) -> DataFrame:
    """Grant ``employee_id`` access to a resource if requested by its owner or the grantee's manager.

    The request's ``owner_id`` must exist, but permissions are checked against the stored owner. A
    manager can override a restriction, but not an opt-out.
    """
    enriched_df = enrich_grant_requests(state, requests)
    return classify_first_wins(enriched_df, ["resource_id", "employee_id"], GRANT_RULES)


def _with_grant(state: Timeline, requests: DataFrame) -> DataFrame:
    enriched_df = state.find(
        requests,
        "resource_access",
        "access_id",
        "grant_exists",
        resource_id="resource_id",
        employee_id="employee_id",
        granted_by="granted_by",
        manager_flag="is_manager_granted",
    )
    return state.find_employee(enriched_df, "employee_id", "grantee")


@procedure(
    arguments=["access_id", "actor_id"],
    effects=[
        Delete("resource_access", "access_id"),
        Audit("revoke", "access", "access_id", ACCESS_REVOKED_DETAILS, by="actor_id"),
    ],
    subject="access_id",
    rivalry=["access_id"],
)
def revoke_resource_access(state: Timeline, requests: DataFrame) -> DataFrame:
    """Revoke a grant if requested by its grantor, its grantee or the grantee's manager.

    A grant made by a manager can be revoked only by the grantee's current manager.
    """
    enriched_df = state.find(
        _with_grant(state, requests), "employees", "actor_id", "actor_exists"
    )
    rules = [
        Rule("grant_exists AND NOT taken", errors.NO_DATA_FOUND),
        Rule(
            f"actor_id = granted_by OR {_IS_GRANTEE_OR_MANAGER}",
            errors.NO_RIGHT_TO_REVOKE,
        ),
        Rule(_IS_MANAGER_IF_REQUIRED, errors.MANAGER_MUST_REVOKE),
        Rule("actor_exists", errors.FK_PARENT_MISSING),
    ]
    return classify_first_wins(enriched_df, ["access_id"], rules)


@procedure(
    arguments=["access_id", "actor_id"],
    effects=[Delete("resource_access", "access_id")],
    subject="access_id",
    rivalry=["access_id"],
)
def revoke_granted_access(state: Timeline, requests: DataFrame) -> DataFrame:
    """Like ``revoke_resource_access``, but authorizes the resource owner instead of the grantor.

    Writes no audit log entry.
    """
    enriched_df = _with_grant(state, requests)
    enriched_df = state.find(
        enriched_df, "resources", "resource_id", "resource_exists", owner_id="owner_id"
    )
    rules = [
        Rule("grant_exists AND NOT taken", errors.GRANT_NOT_FOUND),
        Rule(
            f"actor_id = owner_id OR {_IS_GRANTEE_OR_MANAGER}",
            errors.NO_RIGHT_TO_WITHDRAW,
        ),
        Rule(_IS_MANAGER_IF_REQUIRED, errors.MANAGER_MUST_WITHDRAW),
    ]
    return classify_first_wins(enriched_df, ["access_id"], rules)


def _with_restriction_state(state: Timeline, requests: DataFrame) -> DataFrame:
    pair_match = MatchSpec(
        "access_restrictions", "employee_id", restricted_employee_id="target_id"
    )
    return state.deletes_before(
        state.any_row(requests, "restricted", pair_match), "times_lifted", pair_match
    )


@procedure(
    arguments=["employee_id", "target_id"],
    effects=[
        Insert(
            "access_restrictions", "employee_id", restricted_employee_id="target_id"
        ),
        Audit(
            "add", "restriction", "new_id", RESTRICTION_ADDED_DETAILS, by="employee_id"
        ),
    ],
    rivalry=["employee_id", "target_id"],
)
def add_access_restriction(state: Timeline, requests: DataFrame) -> DataFrame:
    """Block future grants from ``target_id`` to ``employee_id``. Existing grants are unaffected."""
    enriched_df = state.find(requests, "employees", "employee_id", "employee_exists")
    enriched_df = state.find(enriched_df, "employees", "target_id", "target_exists")
    rules = [
        Rule("employee_exists", errors.EMPLOYEE_NOT_FOUND),
        Rule("target_exists", errors.RESTRICTED_EMPLOYEE_NOT_FOUND),
        Rule("NOT (restricted OR taken)", errors.ALREADY_RESTRICTED),
    ]
    return classify_first_wins(
        _with_restriction_state(state, enriched_df), _RESTRICTION_CONFLICT_KEY, rules
    )


@procedure(
    arguments=["restriction_id", "actor_id"],
    effects=[
        Delete("access_restrictions", "restriction_id"),
        Audit(
            "remove",
            "restriction",
            "restriction_id",
            RESTRICTION_REMOVED_DETAILS,
            by="actor_id",
        ),
    ],
    subject="restriction_id",
    rivalry=["restriction_id"],
)
def remove_access_restriction(state: Timeline, requests: DataFrame) -> DataFrame:
    """Delete a restriction if requested by the employee who created it."""
    enriched_df = state.find(
        requests,
        "access_restrictions",
        "restriction_id",
        "restriction_exists",
        employee_id="employee_id",
        restricted_employee_id="restricted_employee_id",
    )
    rules = [
        Rule("restriction_exists AND NOT taken", errors.NO_DATA_FOUND),
        Rule("actor_id = employee_id", errors.NOT_RESTRICTION_OWNER),
    ]
    return classify_first_wins(enriched_df, ["restriction_id"], rules)


_DELETE_RESTRICTION = Delete(
    "access_restrictions",
    "employee_id",
    restricted_employee_id="target_id",
    when="target_id IS NOT NULL AND NOT switches_on",
)


@procedure(
    arguments=["employee_id", "target_id", "flag <=> 1 AS switches_on"],
    effects=[
        Insert(
            "access_restrictions",
            "employee_id",
            restricted_employee_id="target_id",
            when="effect = 'added'",
        ),
        _DELETE_RESTRICTION,
        Update(
            "employees",
            "employee_id",
            allow_access="IF(switches_on, 0, 1)",
            when="target_id IS NULL",
        ),
    ],
    subject="IF(effect = 'added', new_id, NULL)",
    rivalry=["employee_id", "target_id"],
)
def restrict_access(state: Timeline, requests: DataFrame) -> DataFrame:
    """Enable (``flag`` 1) or disable a restriction on ``target_id``, or on everyone if it is null.

    Requests are idempotent, and ``effect`` reports the outcome. Employees cannot restrict their own
    manager. Writes no audit log entry.
    """
    enriched_df = state.find_employee(requests, "employee_id", "employee")
    enriched_df = state.find(enriched_df, "employees", "target_id", "target_exists")
    rules = [
        Rule("employee_exists", errors.RESTRICTOR_NOT_FOUND),
        Rule("target_id IS NULL OR target_exists", errors.TARGET_NOT_FOUND),
        Rule("(target_id = employee_manager_id) IS NOT TRUE", errors.TARGET_IS_MANAGER),
    ]
    classified_df = materialize(classify_requests(enriched_df, rules))

    # Removals do not depend on the pair's state, so they can be added to the timeline first.
    state.include(_DELETE_RESTRICTION, classified_df)
    insert_condition = f"{ACCEPTED} AND switches_on AND NOT restricted"
    return mark_key_taken(
        _with_restriction_state(state, classified_df),
        _RESTRICTION_CONFLICT_KEY,
        insert_condition,
    ).selectExpr(
        "*",
        """CASE WHEN target_id IS NULL THEN IF(switches_on, 'opted_out', 'opted_in')
                WHEN switches_on = (restricted OR taken) THEN 'unchanged'
                ELSE IF(switches_on, 'added', 'lifted') END AS effect""",
    )
