"""Generate a random catalogue with a small key space so that rows and requests often conflict.

All names, texts and malformed log lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.support.serial import INSERT_TARGETS
from tests.support.tables import SCHEMAS

# Daylight saving time in Central Europe skips from 02:00 to 03:00 on this day.
_DST_TRANSITION = datetime(2024, 3, 31, 2, 0)

_WORDS = [
    "Guide",
    "guide",
    "ПЛАН",
    "план",
    "50%",
    "a_b",
    "a\\b",
    "x\ny",
    "café",
    "(q.*)",
    "🙂",
]

# Operation -> (relative frequency, arguments).
_OPERATIONS = {
    "add_department": (1, "name manager_id"),
    "add_child_department": (1, "name manager_id department_id"),
    "open_department": (2, "name department_id first_name last_name"),
    "add_employee": (2, "first_name last_name department_id"),
    "remove_employee": (6, "employee_id"),
    "update_access_setting": (3, "employee_id flag"),
    "grant_resource_access": (12, "resource_id owner_id employee_id actor_id"),
    "revoke_resource_access": (4, "access_id actor_id"),
    "revoke_granted_access": (4, "access_id actor_id"),
    "add_access_restriction": (4, "employee_id target_id"),
    "remove_access_restriction": (3, "restriction_id actor_id"),
    "restrict_access": (9, "employee_id flag target_id"),
    "add_resource": (1, "title owner_id"),
    "publish_document": (4, "title owner_id body category_id name"),
    "remove_resource": (5, "resource_id actor_id"),
    "create_resource_version": (2, "resource_id title body actor_id"),
    "add_comment": (4, "resource_id actor_id body"),
    "update_comment": (2, "comment_id actor_id body"),
    "attach_file": (2, "resource_id name file_size file_type file_content actor_id"),
    "create_category": (1, "name body"),
    "update_category": (2, "category_id name body"),
    "delete_category": (2, "category_id"),
    "create_tag": (2, "name"),
    "add_resource_category": (3, "resource_id category_id actor_id"),
    "add_tag_to_resource": (2, "resource_id tag_id actor_id"),
    "remove_resource_category": (4, "link_id actor_id"),
    "get_employee_details": (2, "employee_id"),
    "get_employee_resources": (2, "employee_id"),
    "get_shared_resources": (2, "employee_id"),
    "can_manage_access": (2, "employee_id target_id"),
    "search_resources": (6, "actor_id search_text"),
    "insert_employee": (3, "employee_id first_name last_name department_id row_ts"),
    "insert_grant": (3, "access_id resource_id employee_id actor_id flag row_ts"),
    "update_employee": (2, "employee_id department_id"),
    "delete_grant": (1, ""),
    "ADD_COMMENT": (1, "resource_id actor_id body"),
}
_OPTIONAL_ARGUMENTS = {
    "search_resources": "category_id tag_id owner_id created_from created_to",
    "delete_grant": "access_id resource_id employee_id",
}


class _RandomDataGenerator(random.Random):
    def one(self, *choices):
        return self.choice(choices)

    def key(self, count):
        """Return a random id, skewed towards the first three and occasionally nonexistent."""
        return (
            self.randint(1, 3) if self.random() < 0.45 else self.randint(1, count + 2)
        )

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def person(self):
        return self.key(60)

    def document(self):
        return self.key(40)

    def text(self, max_words=2):
        return " ".join(self.choices(_WORDS, k=self.randint(1, max_words)))

    def unchecked_text(self, length_limit):
        edge_case = self.one(
            None,
            "",
            " ",
            "я" * length_limit,
            "🙂" * length_limit,
            "я" * (length_limit + 1),
        )
        return edge_case if self.random() < 0.3 else self.text(1)

    def flag(self):
        return self.one(0, 0, 1, 1, 1, 1, None, 2)

    def time(self):
        days = self.one(0, 0, 0, 1, 30, -90, -400)
        offset = timedelta(days=days, minutes=15 * self.randint(-6, 6))
        return self.rarely(_DST_TRANSITION + offset, None)


def generate_tables(seed, requests=900):
    """Generate all twelve tables as lists of dicts, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = {
        name: [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in _stored(rng).items()
    }
    journal = [
        _generate_request(rng, tables, 3 * i + rng.randint(0, 2))
        for i in range(requests)
    ]
    journal += rng.choices(journal, k=requests // 10)
    rng.shuffle(journal)
    return {**tables, "requests": journal}


def generate_chained_requests(seed, tables, count=1500):
    """Generate random change requests in which many ids are references to recent requests.

    Request ids are odd numbers. A few references point to a later request or to one with the
    wrong operation type.
    """
    rng = _RandomDataGenerator(seed)
    request_ids_by_column = {}
    requests = []
    for i in range(count):
        request = _generate_request(rng, tables, 2 * i + 1)
        for column in _OPERATIONS[request["operation"]][1].split():
            if column in request_ids_by_column and rng.random() < 0.6:
                request[f"{column}_ref"] = rng.rarely(
                    rng.choice(request_ids_by_column[column][-2:]), 2 * i + 1, 7
                )
        for column in INSERT_TARGETS.get(request["operation"], ("", ""))[1].split():
            request_ids_by_column.setdefault(column, []).append(request["request_id"])
        requests.append(request)
    return requests + requests[::20]


def _stored(rng):
    def make_rows(count, make_fields):
        return [(key, *make_fields()) for key in range(1, count + 1)]

    def make_name():
        return rng.one("Ann", "Ann B", "Иван", "B Cole", "Cole", " cole")

    resources = make_rows(40, lambda: (rng.text(), rng.key(20), rng.time(), None))

    def make_grant():
        resource_id = rng.document()
        owner_id = resources[min(resource_id, 40) - 1][2]
        grantor_id = rng.one(owner_id, rng.person())
        return (
            resource_id,
            rng.person(),
            grantor_id,
            rng.time(),
            rng.one(0, 0, 0, 1, None, 2, 10),
        )

    def make_resource_term():
        term_type = rng.one("category", "tag", "tag")
        term_id = rng.key(8) + rng.rarely(0 if term_type == "category" else 10, 0, 10)
        return rng.key(12), term_type, term_id, rng.time(), rng.person()

    def make_audit_entry():
        access_id, resource_id, grantee_id, grantor_id, *_ = rng.choice(grants)
        message = f"access granted to resource {resource_id} for employee {grantee_id}"
        return (
            rng.one("grant", "grant", "revoke", "add"),
            rng.rarely("access", "tag"),
            rng.rarely(access_id, None, 900, 901, 1),
            rng.rarely(min(grantor_id, 20), None, 70),
            rng.time(),
            rng.rarely(message, None, message[:30], message + "\n", message + "0" * 18),
        )

    grants = make_rows(110, make_grant)
    grants += [
        (200 + 10 * e + r, r, e, 1, None, 0) for e in (4, 5, 6) for r in range(1, 9)
    ]
    return {
        "departments": make_rows(
            12,
            lambda: (
                rng.rarely(rng.text(1), "d" * 101),
                rng.rarely(rng.key(10), None, 99),
                rng.one(None, rng.key(12), rng.key(12), rng.randint(1, 14)),
            ),
        ),
        "employees": make_rows(
            60,
            lambda: (
                make_name(),
                make_name(),
                rng.rarely(rng.key(12), None),
                rng.flag(),
                rng.time(),
                None,
            ),
        ),
        "resources": [*resources[:-1], (40, "Guide", 77, None, None)],
        "resource_access": grants,
        "access_restrictions": make_rows(
            25, lambda: (rng.person(), rng.person(), rng.time())
        ),
        "resource_versions": make_rows(
            50,
            lambda: (
                rng.rarely(rng.key(8), 99),
                rng.text(1),
                rng.rarely(rng.text(4), None, ""),
                rng.randint(-1, 5),
                rng.time(),
                rng.rarely(rng.key(15), 99),
            ),
        ),
        "catalog_terms": [
            (key, "category" if key <= 10 else "tag", rng.one(*_WORDS[:5]), None)
            for key in range(1, 20)
        ],
        "resource_terms": make_rows(70, make_resource_term),
        "resource_comments": make_rows(
            30, lambda: (rng.key(8), rng.key(15), rng.text(), rng.time(), rng.time())
        ),
        "resource_files": make_rows(
            20,
            lambda: (
                rng.rarely(rng.key(8), 99),
                rng.text(),
                rng.one(-1, 0, 2, 5 * 10**9),
                rng.one(None, "", " ", "text/csv", " TEXT/csv ", "\ttext/csv"),
                rng.one(None, b"", b"\x00\xff"),
                rng.time(),
                rng.key(15),
            ),
        ),
        "audit_logs": make_rows(160, make_audit_entry),
    }


def _generate_request(rng, tables, request_id):
    weights = [weight for weight, _ in _OPERATIONS.values()]
    operation = rng.choices(list(_OPERATIONS), weights)[0]
    resource = tables["resources"][rng.key(38) - 1]
    grant = rng.choice(tables["resource_access"][: rng.one(8, 110)])
    restriction = rng.choice(tables["access_restrictions"])
    comment = rng.choice(tables["resource_comments"][:6])
    grant_owner_id = tables["resources"][min(grant["resource_id"], 40) - 1]["owner_id"]
    likely_actor_id = {
        "revoke_resource_access": rng.one(grant["granted_by"], grant["employee_id"]),
        "revoke_granted_access": rng.one(grant_owner_id, grant["employee_id"]),
        "remove_access_restriction": restriction["employee_id"],
        "update_comment": comment["employee_id"],
    }.get(operation, resource["owner_id"])
    ids = {
        "actor_id": rng.one(likely_actor_id, likely_actor_id, rng.person()),
        "employee_id": rng.person(),
        "target_id": rng.person(),
        "owner_id": rng.person(),
        "manager_id": rng.person(),
        "department_id": rng.key(12),
        "resource_id": rng.rarely(resource["resource_id"], 99),
        "category_id": rng.key(10),
        "tag_id": rng.key(10) + 9,
        "access_id": grant["access_id"],
        "restriction_id": restriction["restriction_id"],
        "link_id": rng.randint(1, 72),
        "comment_id": comment["comment_id"],
    }
    if operation == "remove_employee":
        ids["employee_id"] = rng.randint(1, 62)
    if operation.startswith("insert_"):
        primary_key = "employee_id" if operation == "insert_employee" else "access_id"
        ids[primary_key] = rng.one(None, None, 1, 500, 500, 501)
    values = {
        **{name: value if rng.random() < 0.95 else None for name, value in ids.items()},
        "flag": rng.rarely(rng.flag(), 10, -9, -(2**31)),
        "name": rng.unchecked_text(rng.one(50, 100, 255)),
        "first_name": rng.unchecked_text(50),
        "last_name": rng.unchecked_text(50),
        "title": rng.unchecked_text(255),
        "body": rng.unchecked_text(500),
        "search_text": rng.one(None, "", "%", "___", "x_y", "g%план", "_ 🙂", *_WORDS),
        "file_size": rng.rarely(7, None, -1),
        "file_type": rng.unchecked_text(100),
        "file_content": rng.one(None, b"", b"\x00\xff"),
        "created_from": rng.time(),
        "created_to": rng.time(),
        "row_ts": rng.one(None, rng.time()),
    }
    if operation == "restrict_access" and rng.random() < 0.25:
        values["target_id"] = None
    argument_names = _OPERATIONS[operation][1].split()
    argument_names += [
        name
        for name in _OPTIONAL_ARGUMENTS.get(operation, "").split()
        if rng.random() < 0.3
    ]
    return {
        **dict.fromkeys(SCHEMAS["requests"].names),
        **{name: values[name] for name in argument_names},
        "request_id": request_id,
        "request_ts": datetime(2025, 1, 1) + timedelta(minutes=rng.randint(0, 500)),
        "operation": operation,
    }
