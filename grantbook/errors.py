"""Error codes and messages for rejected requests. Clients depend on these values."""

from __future__ import annotations

from typing import NamedTuple


class ErrorCode(NamedTuple):
    code: str
    message: str


class RequestRefused(Exception):
    """Raised by single-id lookups. Bulk operators return the error as a row instead."""

    def __init__(self, error: ErrorCode):
        super().__init__(f"{error.code}: {error.message}")
        self.refusal = error


# Business rule violations, ordered by code.
DEPARTMENT_NOT_FOUND = ErrorCode("-20001", "department not found")
EMPLOYEE_NOT_FOUND = ErrorCode("-20002", "employee not found")
OWNER_NOT_FOUND = ErrorCode("-20002", "owner not found")
GRANTOR_NOT_FOUND = ErrorCode("-20002", "grantor not found")
RESTRICTED_EMPLOYEE_NOT_FOUND = ErrorCode("-20002", "restricted employee not found")
IS_MANAGER = ErrorCode("-20003", "cannot remove department manager")
RESOURCE_NOT_FOUND = ErrorCode("-20004", "resource not found")
NOT_OWNER = ErrorCode("-20005", "only resource owner can delete it")
NO_RIGHT_TO_GRANT = ErrorCode("-20006", "only owner or manager can grant access")
OPTED_OUT = ErrorCode("-20007", "employee does not allow access")
GRANTOR_RESTRICTED = ErrorCode("-20008", "employee restricted access for this user")
ALREADY_GRANTED = ErrorCode("-20009", "access already granted")
NO_RIGHT_TO_REVOKE = ErrorCode("-20010", "no rights to revoke this access")
MANAGER_MUST_REVOKE = ErrorCode(
    "-20011", "only manager can revoke manager-granted access"
)
ALREADY_RESTRICTED = ErrorCode("-20012", "restriction already exists")
NOT_RESTRICTION_OWNER = ErrorCode("-20013", "only restriction owner can remove it")
PARENT_NOT_FOUND = ErrorCode("-20014", "parent department not found")
CATEGORY_NOT_FOUND = ErrorCode("-20015", "category not found")
ALREADY_CATEGORIZED = ErrorCode("-20016", "resource already has this category")
NO_ACCESS = ErrorCode("-20017", "no access to resource")
NOT_AUTHOR = ErrorCode("-20018", "only comment author can edit it")
TAG_NOT_FOUND = ErrorCode("-20019", "tag not found")
ALREADY_TAGGED = ErrorCode("-20020", "tag already added to resource")
TAG_EXISTS = ErrorCode("-20021", "tag already exists")
CATEGORY_IN_USE = ErrorCode("-20022", "category is in use and cannot be deleted")
RESTRICTOR_NOT_FOUND = ErrorCode("-20030", "employee not found")
TARGET_NOT_FOUND = ErrorCode("-20031", "employee to restrict not found")
TARGET_IS_MANAGER = ErrorCode("-20032", "cannot restrict your own manager")
GRANT_NOT_FOUND = ErrorCode("-20033", "access record not found")
NO_RIGHT_TO_WITHDRAW = ErrorCode("-20034", "insufficient rights to revoke access")
MANAGER_MUST_WITHDRAW = ErrorCode(
    "-20035", "granted by a manager, only a manager can revoke it"
)

# Errors in chained requests, which take an argument from an earlier request.
BAD_REFERENCE = ErrorCode(
    "BAD_REFERENCE", "a reference names no earlier call that adds such a row"
)

# Table constraint violations.
NO_DATA_FOUND = ErrorCode("NO_DATA_FOUND", "no such row")
NOT_NULL = ErrorCode("NOT_NULL", "a required value is missing")
VALUE_TOO_LARGE = ErrorCode(
    "VALUE_TOO_LARGE", "a value exceeds the limit of its column"
)
DUPLICATE_KEY = ErrorCode("DUPLICATE_KEY", "the key is already in use")
FK_PARENT_MISSING = ErrorCode("FK_PARENT_MISSING", "a foreign key names no row")
FK_CHILD_EXISTS = ErrorCode("FK_CHILD_EXISTS", "other rows still point to this one")
