"""Procedures for departments and employees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook import errors
from grantbook.functions.text import format_template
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
    build_column_rules,
    first_failure_expr,
)
from grantbook.schema import get_referencing_keys

# Audit log message templates.
ROOT_DEPARTMENT_ADDED_DETAILS = "added new department: {name}"
CHILD_DEPARTMENT_ADDED_DETAILS = (
    "added child department: {name} to parent {department_id}"
)
EMPLOYEE_ADDED_DETAILS = "added new employee: {first_name} {last_name}"
EMPLOYEE_REMOVED_DETAILS = "employee removed"
SETTING_UPDATED_DETAILS = "access setting updated to: {flag}"


@procedure(
    arguments=["name", "manager_id"],
    effects=[
        Insert("departments", "name", "manager_id"),
        Audit("add", "department", "new_id", ROOT_DEPARTMENT_ADDED_DETAILS),
    ],
    rivalry=["request_id"],
)
def add_department(state: Timeline, requests: DataFrame) -> DataFrame:
    """Add a root department. The manager is not validated, because they may be added later."""
    return classify_requests(requests, build_column_rules("departments", "name"))


@procedure(
    arguments=["name", "manager_id", "department_id"],
    effects=[
        Insert("departments", "name", "manager_id", parent_id="department_id"),
        Audit("add", "department", "new_id", CHILD_DEPARTMENT_ADDED_DETAILS),
    ],
    rivalry=["request_id"],
)
def add_child_department(state: Timeline, requests: DataFrame) -> DataFrame:
    """Add a child department under the existing ``department_id``."""
    enriched = state.find(requests, "departments", "department_id", "parent_exists")
    rules = [
        Rule("parent_exists", errors.PARENT_NOT_FOUND),
        *build_column_rules("departments", "name"),
    ]
    return classify_requests(enriched, rules)


@procedure(
    arguments=["first_name", "last_name", "department_id"],
    effects=[
        Insert("employees", "first_name", "last_name", "department_id"),
        Audit("add", "employee", "new_id", EMPLOYEE_ADDED_DETAILS),
    ],
    rivalry=["request_id"],
)
def add_employee(state: Timeline, requests: DataFrame) -> DataFrame:
    """Add an employee to an existing department. New employees accept grants by default."""
    enriched = state.find(requests, "departments", "department_id", "department_exists")
    rules = [
        Rule("department_exists", errors.DEPARTMENT_NOT_FOUND),
        *build_column_rules("employees", "first_name", "last_name"),
    ]
    return classify_requests(enriched, rules)


@procedure(
    arguments=["employee_id"],
    effects=[
        Delete("employees", "employee_id"),
        Audit("delete", "employee", "employee_id", EMPLOYEE_REMOVED_DETAILS),
    ],
    subject="employee_id",
    rivalry=["employee_id"],
)
def remove_employee(state: Timeline, requests: DataFrame) -> DataFrame:
    """Delete an employee who is neither a manager nor referenced by any row, even an audit row."""
    child_specs = [
        MatchSpec(key.child, **{key.column: "employee_id"})
        for key in get_referencing_keys("employees")
    ]
    enriched = state.find(requests, "employees", "employee_id", "employee_exists")
    enriched = state.any_row(
        enriched, "is_manager", MatchSpec("departments", manager_id="employee_id")
    )
    enriched = state.any_row(enriched, "left_traces", *child_specs)
    rules = [
        Rule("employee_exists AND NOT taken", errors.EMPLOYEE_NOT_FOUND),
        Rule("NOT is_manager", errors.IS_MANAGER),
        Rule("NOT left_traces", errors.FK_CHILD_EXISTS),
    ]
    return classify_first_wins(enriched, ["employee_id"], rules)


@procedure(
    arguments=["employee_id", "flag"],
    effects=[
        Update("employees", "employee_id", allow_access="flag"),
        Audit("update", "employee", "employee_id", SETTING_UPDATED_DETAILS),
    ],
    subject="employee_id",
    rivalry=["request_id"],
)
def update_access_setting(state: Timeline, requests: DataFrame) -> DataFrame:
    """Store an employee's ``allow_access`` flag as given. Only a value of 0 blocks grants."""
    enriched = state.find(requests, "employees", "employee_id", "employee_exists")
    rules = [
        Rule("employee_exists", errors.EMPLOYEE_NOT_FOUND),
        *build_column_rules("employees", allow_access="flag"),
    ]
    return classify_requests(enriched, rules)


@procedure(
    arguments=["employee_id", "department_id"],
    effects=[Update("employees", "employee_id", "department_id")],
    subject="employee_id",
    runs_alone=True,
)
def update_employee(state: Timeline, requests: DataFrame) -> DataFrame:
    """Set or clear an employee's department. Updating an unknown employee is a no-op."""
    enriched = state.find(requests, "departments", "department_id", "department_exists")
    rules = [
        Rule("department_id IS NULL OR department_exists", errors.FK_PARENT_MISSING)
    ]
    return classify_requests(enriched, rules)


_EMPLOYEE_ACCEPTED = "employee_error IS NULL"


@procedure(
    arguments=["name", "department_id", "first_name", "last_name"],
    effects=[
        Insert("departments", "name", parent_id="department_id"),
        Insert(
            "employees",
            "first_name",
            "last_name",
            department_id="new_id",
            new_id="new_employee_id",
            when=_EMPLOYEE_ACCEPTED,
        ),
        Audit("add", "department", "new_id", "{department_details}"),
        Audit(
            "add",
            "employee",
            "new_employee_id",
            EMPLOYEE_ADDED_DETAILS,
            when=_EMPLOYEE_ACCEPTED,
        ),
    ],
)
def open_department(state: Timeline, requests: DataFrame) -> DataFrame:
    """Add a root or child department and its first employee.

    If the employee is invalid, the department is still added and ``employee_error`` has the reason.
    """
    enriched = state.find(requests, "departments", "department_id", "parent_exists")
    rules = [
        Rule("department_id IS NULL OR parent_exists", errors.PARENT_NOT_FOUND),
        *build_column_rules("departments", "name"),
    ]
    employee_error_expr = first_failure_expr(
        build_column_rules("employees", "first_name", "last_name")
    )
    details_expr = f"IF(department_id IS NULL, {format_template(ROOT_DEPARTMENT_ADDED_DETAILS)}, {format_template(CHILD_DEPARTMENT_ADDED_DETAILS)})"
    return classify_requests(enriched, rules).selectExpr(
        "*",
        f"IF({ACCEPTED}, {employee_error_expr}, NULL) AS employee_error",
        f"{details_expr} AS department_details",
    )
