"""Table definitions for the catalogue: columns, limits, defaults and foreign keys.

Parquet enforces none of these, so they are declared here as metadata. Readers take their schemas
from this module, and the integrity operators turn the constraints into checks.
"""

from __future__ import annotations

from dataclasses import dataclass

FLAG_LIMIT = 9

_BODY_COLUMNS = ("content", "comment_text")


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``max_length`` is in characters and may be a SQL expression over the row. ``parent`` names the
    table that a foreign key references.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | str | None = None
    default: int | None = None
    parent: str | None = None
    also_equal: tuple[str, ...] = ()

    @property
    def is_bulky(self) -> bool:
        """Whether the column holds binary data or body text of unbounded size."""
        return self.type == "binary" or self.name in _BODY_COLUMNS

    def within_limit(self, expr: str) -> str | None:
        """Return a SQL predicate that checks ``expr`` against the column's limit, if it has one."""
        if self.max_length is not None:
            return f"coalesce(char_length({expr}) <= {self.max_length}, true)"
        if self.type == "int":
            return f"coalesce({expr} BETWEEN -{FLAG_LIMIT} AND {FLAG_LIMIT}, true)"
        return None


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to a ``parent`` row that also matches on ``also_equal``."""

    child: str
    column: str
    parent: str
    also_equal: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``created_column`` is timestamped on insert. A supplied value is kept unless ``restamps`` is set.
    """

    name: str
    fields: tuple[Field, ...]
    created_column: str | None = None
    restamps: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.name, field.name, field.parent, field.also_equal)
            for field in self.fields
            if field.parent
        ]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _bigint_field(name: str, *, required: bool = True) -> Field:
    return Field(name, "bigint", required)


def _link(name: str, parent: str, *, required: bool = True) -> Field:
    return Field(name, "bigint", required, parent=parent)


def _string_field(
    name: str, max_length: int | str | None = None, *, required: bool = True
) -> Field:
    return Field(name, "string", required, max_length)


def _flag_field(name: str, default: int) -> Field:
    return Field(name, "int", default=default)


def _timestamp_field(name: str) -> Field:
    return Field(name, "timestamp_ntz")


# In dependency order: parent tables come before their children.
_STORED_TABLES = (
    Table(
        "departments",
        (
            _bigint_field("department_id"),
            _string_field("name", 100),
            _bigint_field("manager_id", required=False),
            _link("parent_id", "departments", required=False),
        ),
    ),
    Table(
        "employees",
        (
            _bigint_field("employee_id"),
            _string_field("first_name", 50),
            _string_field("last_name", 50),
            _link("department_id", "departments", required=False),
            _flag_field("allow_access", default=1),
            _timestamp_field("created_at"),
            _timestamp_field("updated_at"),
        ),
        created_column="created_at",
        restamps=True,
    ),
    Table(
        "resources",
        (
            _bigint_field("resource_id"),
            _string_field("title", 255),
            _link("owner_id", "employees"),
            _timestamp_field("created_at"),
            _timestamp_field("updated_at"),
        ),
        created_column="created_at",
        restamps=True,
    ),
    Table(
        "resource_access",
        (
            _bigint_field("access_id"),
            _link("resource_id", "resources"),
            _link("employee_id", "employees"),
            _link("granted_by", "employees"),
            _timestamp_field("granted_at"),
            _flag_field("is_manager_granted", default=0),
        ),
        created_column="granted_at",
    ),
    Table(
        "access_restrictions",
        (
            _bigint_field("restriction_id"),
            _link("employee_id", "employees"),
            _link("restricted_employee_id", "employees"),
            _timestamp_field("created_at"),
        ),
        created_column="created_at",
    ),
    Table(
        "resource_versions",
        (
            _bigint_field("version_id"),
            _link("resource_id", "resources"),
            _string_field("title", 255),
            _string_field("content", required=False),
            _bigint_field("version_number"),
            _timestamp_field("created_at"),
            _link("created_by", "employees"),
        ),
        created_column="created_at",
    ),
    Table(
        "catalog_terms",
        (
            _bigint_field("term_id"),
            _string_field("kind"),
            _string_field("name", "IF(kind = 'tag', 50, 100)"),
            _string_field("description", 500, required=False),
        ),
    ),
    Table(
        "resource_terms",
        (
            _bigint_field("link_id"),
            _link("resource_id", "resources"),
            _string_field("kind"),
            Field(
                "term_id", "bigint", True, parent="catalog_terms", also_equal=("kind",)
            ),
            _timestamp_field("assigned_at"),
            _link("assigned_by", "employees"),
        ),
        created_column="assigned_at",
    ),
    Table(
        "resource_comments",
        (
            _bigint_field("comment_id"),
            _link("resource_id", "resources"),
            _link("employee_id", "employees"),
            _string_field("comment_text"),
            _timestamp_field("created_at"),
            _timestamp_field("updated_at"),
        ),
        created_column="created_at",
        restamps=True,
    ),
    Table(
        "resource_files",
        (
            _bigint_field("file_id"),
            _link("resource_id", "resources"),
            _string_field("file_name", 255),
            _bigint_field("file_size"),
            _string_field("file_type", 100, required=False),
            Field("file_content", "binary"),
            _timestamp_field("uploaded_at"),
            _link("uploaded_by", "employees"),
        ),
        created_column="uploaded_at",
    ),
    Table(
        "audit_logs",
        (
            _bigint_field("log_id"),
            _string_field("action_type", 50),
            _string_field("entity_type", 50),
            _bigint_field("entity_id", required=False),
            _link("performed_by", "employees", required=False),
            _timestamp_field("performed_at"),
            _string_field("details", 4000, required=False),
        ),
        created_column="performed_at",
    ),
)

TABLES = {table.name: table for table in _STORED_TABLES}
FOREIGN_KEYS = [key for table in _STORED_TABLES for key in table.foreign_keys]

# One row per delivered client request. Arguments that an operation does not use are null.
REQUESTS_DDL = """
    request_id bigint, request_ts timestamp_ntz, operation string,
    actor_id bigint, employee_id bigint, target_id bigint, owner_id bigint, manager_id bigint,
    department_id bigint, resource_id bigint, category_id bigint, tag_id bigint,
    access_id bigint, restriction_id bigint, link_id bigint, comment_id bigint, flag int,
    name string, first_name string, last_name string, title string, body string,
    search_text string, file_size bigint, file_type string, file_content binary,
    created_from timestamp_ntz, created_to timestamp_ntz, row_ts timestamp_ntz
"""

# A chained request may set ``<argument>_ref`` to use the id generated by another request.
# REFERENCES maps each argument to the operations allowed for the referenced request.
_ADD_EMPLOYEE_OPERATIONS = ("add_employee",)
REFERENCES = {
    "actor_id": _ADD_EMPLOYEE_OPERATIONS,
    "employee_id": _ADD_EMPLOYEE_OPERATIONS,
    "target_id": _ADD_EMPLOYEE_OPERATIONS,
    "owner_id": _ADD_EMPLOYEE_OPERATIONS,
    "manager_id": _ADD_EMPLOYEE_OPERATIONS,
    "department_id": ("add_department", "add_child_department"),
    "resource_id": ("add_resource",),
    "category_id": ("create_category",),
    "tag_id": ("create_tag",),
    "access_id": ("grant_resource_access",),
    "restriction_id": ("add_access_restriction", "restrict_access"),
    "link_id": ("add_resource_category", "add_tag_to_resource"),
    "comment_id": ("add_comment",),
}
CHAINED_REQUESTS_DDL = ", ".join(
    [REQUESTS_DDL, *(f"{name}_ref bigint" for name in REFERENCES)]
)

# One row per processed request. For an accepted request, entity_id identifies the affected row.
OUTCOMES_DDL = """
    request_id bigint, operation string, accepted boolean, error_code string,
    error_message string, entity_id bigint
"""


def get_referencing_keys(parent: str) -> list[ForeignKey]:
    """Return the foreign keys that reference table ``parent``."""
    return [key for key in FOREIGN_KEYS if key.parent == parent]
