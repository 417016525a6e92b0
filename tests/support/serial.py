"""In-memory reference implementation of the change procedures. Batch results must match it."""

from types import SimpleNamespace

from grantbook.schema import TABLES, get_referencing_keys

# Client-facing message per error code. Code -20002 has several, overridden where it is raised.
ERROR_MESSAGES = {
    "-20001": "department not found",
    "-20002": "employee not found",
    "-20003": "cannot remove department manager",
    "-20004": "resource not found",
    "-20005": "only resource owner can delete it",
    "-20006": "only owner or manager can grant access",
    "-20007": "employee does not allow access",
    "-20008": "employee restricted access for this user",
    "-20009": "access already granted",
    "-20010": "no rights to revoke this access",
    "-20011": "only manager can revoke manager-granted access",
    "-20012": "restriction already exists",
    "-20013": "only restriction owner can remove it",
    "-20014": "parent department not found",
    "-20015": "category not found",
    "-20016": "resource already has this category",
    "-20017": "no access to resource",
    "-20018": "only comment author can edit it",
    "-20019": "tag not found",
    "-20020": "tag already added to resource",
    "-20021": "tag already exists",
    "-20022": "category is in use and cannot be deleted",
    "-20030": "employee not found",
    "-20031": "employee to restrict not found",
    "-20032": "cannot restrict your own manager",
    "-20033": "access record not found",
    "-20034": "insufficient rights to revoke access",
    "-20035": "granted by a manager, only a manager can revoke it",
    "BAD_REFERENCE": "a reference names no earlier call that adds such a row",
    "NO_DATA_FOUND": "no such row",
    "NOT_NULL": "a required value is missing",
    "VALUE_TOO_LARGE": "a value exceeds the limit of its column",
    "FK_PARENT_MISSING": "a foreign key names no row",
    "FK_CHILD_EXISTS": "other rows still point to this one",
}

# Operation -> (table in which each request reserves an id, arguments that can reference that id).
INSERT_TARGETS = {
    "add_department": ("departments", "department_id"),
    "add_child_department": ("departments", "department_id"),
    "add_employee": ("employees", "actor_id employee_id target_id owner_id manager_id"),
    "add_resource": ("resources", "resource_id"),
    "grant_resource_access": ("resource_access", "access_id"),
    "add_access_restriction": ("access_restrictions", "restriction_id"),
    "restrict_access": ("access_restrictions", "restriction_id"),
    "create_resource_version": ("resource_versions", ""),
    "create_category": ("catalog_terms", "category_id"),
    "create_tag": ("catalog_terms", "tag_id"),
    "add_resource_category": ("resource_terms", "link_id"),
    "add_tag_to_resource": ("resource_terms", "link_id"),
    "add_comment": ("resource_comments", "comment_id"),
    "attach_file": ("resource_files", ""),
}
_UNLOGGED_OPERATIONS = ("restrict_access", "revoke_granted_access")


class _RequestRejected(Exception):
    pass


def _require(condition, code, message=None):
    if not condition:
        raise _RequestRejected(code, message or ERROR_MESSAGES[code])


def _check_column_constraints(*required, limits=()):
    _require(all(value is not None for value in required), "NOT_NULL")
    _require(all(len(text or "") <= limit for text, limit in limits), "VALUE_TOO_LARGE")


class SerialCatalog:
    """In-memory catalog that applies requests one at a time.

    Each request reserves the next id of every table it may insert into, even if it is rejected.
    Unless ``chained`` is true, ids resolve only to rows that existed before the replay.
    """

    def __init__(self, tables, chained=True):
        self.tables = {name: [dict(row) for row in tables[name]] for name in TABLES}
        self.last_ids = {
            name: max((row[table.key] for row in tables[name]), default=0)
            for name, table in TABLES.items()
        }
        self.error_codes = {}
        self.messages = {}
        self.reserved = {}
        self._highest_nameable = None if chained else dict(self.last_ids)
        self._call = None

    def replay(self, requests, operations):
        requests_by_id = {
            row["request_id"]: row for row in requests if row["operation"] in operations
        }
        for _, row in sorted(requests_by_id.items()):
            self.apply(row)
        return self

    def apply(self, row):
        request_id = row["request_id"]
        operation = row["operation"]
        self.last_ids["audit_logs"] += operation not in _UNLOGGED_OPERATIONS
        if operation in INSERT_TARGETS:
            table, arguments = INSERT_TARGETS[operation]
            self.last_ids[table] += 1
            for name in arguments.split():
                self.reserved[request_id, name] = self.last_ids[table]
        self._call = SimpleNamespace(
            **{k: None if v == "" else v for k, v in row.items()}
        )
        self.error_codes[request_id] = self.messages[request_id] = None
        try:
            for name, ref in row.items():
                if name.endswith("_ref") and ref is not None:
                    name = name.removesuffix("_ref")
                    _require(
                        ref < request_id and (ref, name) in self.reserved,
                        "BAD_REFERENCE",
                    )
                    setattr(self._call, name, self.reserved[ref, name])
            getattr(self, operation)(self._call)
        except _RequestRejected as exc:
            self.error_codes[request_id], self.messages[request_id] = exc.args

    def _all(self, table, **values):
        if None in values.values():
            return []
        return [row for row in self.tables[table] if values.items() <= row.items()]

    def _get(self, table, key, **values):
        if (
            self._highest_nameable
            and key is not None
            and key > self._highest_nameable[table]
        ):
            return {}
        return next(iter(self._all(table, **{TABLES[table].key: key}, **values)), {})

    def _person(self, employee_id):
        return self._get("employees", employee_id)

    def _manages(self, actor_id, employee_id):
        department = self._get(
            "departments", self._person(employee_id).get("department_id")
        )
        return actor_id is not None and department.get("manager_id") == actor_id

    def _has_children(self, table, key, excluded_table=None):
        foreign_keys = (
            fk for fk in get_referencing_keys(table) if fk.child != excluded_table
        )
        return any(self._all(fk.child, **{fk.column: key}) for fk in foreign_keys)

    def _insert(self, table, **values):
        schema = TABLES[table]
        row = (
            dict.fromkeys(schema.columns) | values | {schema.key: self.last_ids[table]}
        )
        if schema.created_column:
            row[schema.created_column] = self._call.request_ts
        self.tables[table].append(row)
        return row[schema.key]

    def _delete(self, table, **values):
        for row in self._all(table, **values):
            self.tables[table].remove(row)

    def _log(self, event_type, entity_id, details, performed_by=None):
        action, entity = event_type.split()
        entry = {"action_type": action, "entity_type": entity, "entity_id": entity_id}
        self._insert("audit_logs", **entry, performed_by=performed_by, details=details)

    def add_department(self, req):
        _check_column_constraints(req.name, limits=[(req.name, 100)])
        key = self._insert("departments", name=req.name, manager_id=req.manager_id)
        self._log("add department", key, f"added new department: {req.name}")

    def add_child_department(self, req):
        parent_id = req.department_id
        _require(self._get("departments", parent_id), "-20014")
        _check_column_constraints(req.name, limits=[(req.name, 100)])
        key = self._insert(
            "departments", name=req.name, manager_id=req.manager_id, parent_id=parent_id
        )
        self._log(
            "add department",
            key,
            f"added child department: {req.name} to parent {parent_id}",
        )

    def add_employee(self, req):
        _require(self._get("departments", req.department_id), "-20001")
        _check_column_constraints(
            req.first_name,
            req.last_name,
            limits=[(req.first_name, 50), (req.last_name, 50)],
        )
        names = {"first_name": req.first_name, "last_name": req.last_name}
        key = self._insert(
            "employees", **names, department_id=req.department_id, allow_access=1
        )
        self._log(
            "add employee", key, f"added new employee: {req.first_name} {req.last_name}"
        )

    def remove_employee(self, req):
        _require(self._person(req.employee_id), "-20002")
        _require(not self._all("departments", manager_id=req.employee_id), "-20003")
        _require(
            not self._has_children("employees", req.employee_id), "FK_CHILD_EXISTS"
        )
        self._delete("employees", employee_id=req.employee_id)
        self._log("delete employee", req.employee_id, "employee removed")

    def update_access_setting(self, req):
        _require(employee := self._person(req.employee_id), "-20002")
        _require(abs(req.flag or 0) <= 9, "VALUE_TOO_LARGE")
        employee.update(allow_access=req.flag, updated_at=req.request_ts)
        flag_text = "" if req.flag is None else req.flag
        self._log(
            "update employee",
            req.employee_id,
            f"access setting updated to: {flag_text}",
        )

    def grant_resource_access(self, req):
        grant_key = {"resource_id": req.resource_id, "employee_id": req.employee_id}
        is_manager = self._manages(req.actor_id, req.employee_id)
        _require(resource := self._get("resources", req.resource_id), "-20004")
        _require(self._person(req.owner_id), "-20002", "owner not found")
        _require(self._person(req.employee_id), "-20002")
        _require(self._person(req.actor_id), "-20002", "grantor not found")
        _require(is_manager or req.actor_id == resource["owner_id"], "-20006")
        _require(self._person(req.employee_id)["allow_access"] != 0, "-20007")
        _require(
            is_manager or not self._restricts(req.employee_id, req.actor_id), "-20008"
        )
        _require(not self._all("resource_access", **grant_key), "-20009")
        key = self._insert(
            "resource_access",
            **grant_key,
            granted_by=req.actor_id,
            is_manager_granted=int(is_manager),
        )
        details = f"access granted to resource {req.resource_id} for employee {req.employee_id}"
        self._log("grant access", key, details, req.actor_id)

    def _may_revoke(
        self, req, grant, authorized_id, unauthorized_code, manager_only_code
    ):
        if not self._manages(req.actor_id, grant["employee_id"]):
            _require(
                req.actor_id in {authorized_id, grant["employee_id"]} - {None},
                unauthorized_code,
            )
            _require(grant["is_manager_granted"] != 1, manager_only_code)

    def revoke_resource_access(self, req):
        _require(grant := self._get("resource_access", req.access_id), "NO_DATA_FOUND")
        self._may_revoke(req, grant, grant["granted_by"], "-20010", "-20011")
        _require(self._person(req.actor_id), "FK_PARENT_MISSING")
        self._delete("resource_access", access_id=req.access_id)
        self._log("revoke access", req.access_id, "access revoked", req.actor_id)

    def revoke_granted_access(self, req):
        _require(grant := self._get("resource_access", req.access_id), "-20033")
        owner_id = self._get("resources", grant["resource_id"]).get("owner_id")
        self._may_revoke(req, grant, owner_id, "-20034", "-20035")
        self._delete("resource_access", access_id=req.access_id)

    def _restricts(self, employee_id, target_id):
        return self._all(
            "access_restrictions",
            employee_id=employee_id,
            restricted_employee_id=target_id,
        )

    def add_access_restriction(self, req):
        _require(self._person(req.employee_id), "-20002")
        _require(self._person(req.target_id), "-20002", "restricted employee not found")
        _require(not self._restricts(req.employee_id, req.target_id), "-20012")
        restriction = {
            "employee_id": req.employee_id,
            "restricted_employee_id": req.target_id,
        }
        key = self._insert("access_restrictions", **restriction)
        details = f"added restriction for employee {req.target_id}"
        self._log("add restriction", key, details, req.employee_id)

    def remove_access_restriction(self, req):
        _require(
            restriction := self._get("access_restrictions", req.restriction_id),
            "NO_DATA_FOUND",
        )
        _require(req.actor_id == restriction["employee_id"], "-20013")
        self._delete("access_restrictions", restriction_id=req.restriction_id)
        self._log(
            "remove restriction",
            req.restriction_id,
            "access restriction removed",
            req.actor_id,
        )

    def restrict_access(self, req):
        _require(employee := self._person(req.employee_id), "-20030")
        if req.target_id is None:
            employee.update(allow_access=int(req.flag != 1), updated_at=req.request_ts)
            return
        _require(self._person(req.target_id), "-20031")
        _require(not self._manages(req.target_id, req.employee_id), "-20032")
        restriction = {
            "employee_id": req.employee_id,
            "restricted_employee_id": req.target_id,
        }
        if req.flag != 1:
            self._delete("access_restrictions", **restriction)
        elif not self._all("access_restrictions", **restriction):
            self._insert("access_restrictions", **restriction)

    def add_resource(self, req):
        _require(self._person(req.owner_id), "-20002", "owner not found")
        _check_column_constraints(req.title, limits=[(req.title, 255)])
        key = self._insert("resources", title=req.title, owner_id=req.owner_id)
        self._log("add resource", key, f"added new resource: {req.title}", req.owner_id)

    def remove_resource(self, req):
        key = req.resource_id
        _require(resource := self._get("resources", key), "-20004")
        _require(req.actor_id == resource["owner_id"], "-20005")
        _require(
            not self._has_children("resources", key, "resource_access"),
            "FK_CHILD_EXISTS",
        )
        for table in ("resources", "resource_access"):
            self._delete(table, resource_id=key)
        self._log("delete resource", key, "resource removed", req.actor_id)

    def create_resource_version(self, req):
        _require(resource := self._get("resources", req.resource_id), "-20004")
        _check_column_constraints(req.title, req.actor_id, limits=[(req.title, 255)])
        _require(self._person(req.actor_id), "FK_PARENT_MISSING")
        history = self._all("resource_versions", resource_id=req.resource_id)
        version_number = max((row["version_number"] for row in history), default=0) + 1
        version = {
            "title": req.title,
            "content": req.body,
            "version_number": version_number,
        }
        version |= {"resource_id": req.resource_id, "created_by": req.actor_id}
        self._insert("resource_versions", **version)
        resource.update(title=req.title, updated_at=req.request_ts)
        self._log(
            "version resource",
            req.resource_id,
            f"created new version {version_number}",
            req.actor_id,
        )

    def _need_access(self, req):
        owned_resource = self._get("resources", req.resource_id, owner_id=req.actor_id)
        grants = self._all(
            "resource_access", resource_id=req.resource_id, employee_id=req.actor_id
        )
        _require(owned_resource or grants, "-20017")

    def add_comment(self, req):
        self._need_access(req)
        _check_column_constraints(req.body)
        comment = {
            "resource_id": req.resource_id,
            "employee_id": req.actor_id,
            "comment_text": req.body,
        }
        key = self._insert("resource_comments", **comment)
        self._log(
            "add comment",
            key,
            f"added comment to resource {req.resource_id}",
            req.actor_id,
        )

    def update_comment(self, req):
        _require(
            comment := self._get("resource_comments", req.comment_id), "NO_DATA_FOUND"
        )
        _require(req.actor_id == comment["employee_id"], "-20018")
        _check_column_constraints(req.body)
        comment.update(comment_text=req.body, updated_at=req.request_ts)
        self._log("update comment", req.comment_id, "comment updated", req.actor_id)

    def attach_file(self, req):
        self._need_access(req)
        _check_column_constraints(
            req.name, req.file_size, limits=[(req.name, 255), (req.file_type, 100)]
        )
        fields = {
            n: getattr(req, n)
            for n in ("resource_id", "file_size", "file_type", "file_content")
        }
        key = self._insert(
            "resource_files", **fields, file_name=req.name, uploaded_by=req.actor_id
        )
        self._log(
            "attach file",
            key,
            f"attached file to resource {req.resource_id}",
            req.actor_id,
        )

    def create_category(self, req):
        _check_column_constraints(req.name, limits=[(req.name, 100), (req.body, 500)])
        key = self._insert(
            "catalog_terms", kind="category", name=req.name, description=req.body
        )
        self._log("create category", key, f"created new category: {req.name}")

    def update_category(self, req):
        if category := self._get("catalog_terms", req.category_id, kind="category"):
            _check_column_constraints(
                req.name, limits=[(req.name, 100), (req.body, 500)]
            )
            category.update(name=req.name, description=req.body)
        self._log("update category", req.category_id, "category updated")

    def delete_category(self, req):
        _require(
            not self._all("resource_terms", kind="category", term_id=req.category_id),
            "-20022",
        )
        self._delete("catalog_terms", kind="category", term_id=req.category_id)
        self._log("delete category", req.category_id, "category deleted")

    def _link(self, req, kind, term_id, not_found_code, duplicate_code):
        link = {"resource_id": req.resource_id, "kind": kind, "term_id": term_id}
        _require(self._get("catalog_terms", term_id, kind=kind), not_found_code)
        _require(not self._all("resource_terms", **link), duplicate_code)
        _check_column_constraints(req.resource_id, req.actor_id)
        _require(self._get("resources", req.resource_id), "FK_PARENT_MISSING")
        _require(self._person(req.actor_id), "FK_PARENT_MISSING")
        self._insert("resource_terms", **link, assigned_by=req.actor_id)
        self._log(
            f"add {kind}",
            term_id,
            f"added {kind} to resource {req.resource_id}",
            req.actor_id,
        )

    def add_resource_category(self, req):
        self._link(req, "category", req.category_id, "-20015", "-20016")

    def add_tag_to_resource(self, req):
        self._link(req, "tag", req.tag_id, "-20019", "-20020")

    def remove_resource_category(self, req):
        _require(
            link := self._get("resource_terms", req.link_id, kind="category"),
            "NO_DATA_FOUND",
        )
        _require(
            req.actor_id is None or self._person(req.actor_id), "FK_PARENT_MISSING"
        )
        self._delete("resource_terms", link_id=req.link_id)
        details = f"removed category from resource {link['resource_id']}"
        self._log("remove category", link["term_id"], details, req.actor_id)

    def create_tag(self, req):
        existing_names = {
            tag["name"].lower() for tag in self._all("catalog_terms", kind="tag")
        }
        _require(req.name is None or req.name.lower() not in existing_names, "-20021")
        _check_column_constraints(req.name, limits=[(req.name, 50)])
        key = self._insert("catalog_terms", kind="tag", name=req.name)
        self._log("create tag", key, f"created new tag: {req.name}")
