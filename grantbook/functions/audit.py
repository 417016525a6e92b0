"""The audit log message template for grants, and expressions to parse it."""

from __future__ import annotations

from grantbook.functions.text import quoted

GRANT_DETAILS = "access granted to resource {resource_id} for employee {employee_id}"

# Grant and revoke entries with the id and timestamp needed to reconstruct a grant's history.
DATED_ACCESS_ENTRY = (
    "entity_type = 'access' AND action_type IN ('grant', 'revoke')"
    " AND entity_id IS NOT NULL AND performed_at IS NOT NULL"
)

_ID = "([0-9]{1,18})"
_GRANT_PATTERN = quoted(
    rf"\A{GRANT_DETAILS.format(resource_id=_ID, employee_id=_ID)}\z"
)

# Ids parsed from a grant entry's details; null if the text is missing or malformed.
LOGGED_RESOURCE_ID = f"try_cast(regexp_extract(details, {_GRANT_PATTERN}, 1) AS bigint)"
LOGGED_GRANTEE_ID = f"try_cast(regexp_extract(details, {_GRANT_PATTERN}, 2) AS bigint)"
