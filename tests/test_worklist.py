"""Tests that, after its first pass, a batch re-evaluates only requests a change can affect."""

from collections import defaultdict

import pytest

from grantbook import Catalog, read_requests
from grantbook.operators.changes import access, content, organisation
from grantbook.operators.changes.batch import apply_requests
from grantbook.operators.changes.worklist import Worklist
from tests.support.tables import make_request, tuples, write_tables
from tests.test_batches import assert_matches_serial

STAFF = [(key, "A", "B") for key in range(1, 200)]


def make_grant_request(request_id, employee_id, resource_id=1):
    grant_key = {"resource_id": resource_id, "employee_id": employee_id}
    return make_request(
        request_id, "grant_resource_access", **grant_key, owner_id=1, actor_id=1
    )


def make_comment_request(request_id, actor_id):
    return make_request(
        request_id, "add_comment", resource_id=1, actor_id=actor_id, body="Hm"
    )


@pytest.fixture
def judged_again(spark, tmp_path, monkeypatch):
    """Return a function that applies a batch and checks it against serial execution.

    The function returns the re-evaluated request IDs, grouped by operation.
    """
    reevaluated_ids = defaultdict(set)
    original_select = Worklist.select

    def select_and_record(self, requests):
        selected_df = original_select(self, requests)
        reevaluated_ids[self.procedure.operation].update(
            i for (i,) in tuples(selected_df, "request_id")
        )
        return selected_df

    def apply_batch(stages, **tables):
        folder = write_tables(tmp_path, employees=STAFF, **tables)
        batch = apply_requests(
            Catalog.open(spark, folder), read_requests(spark, folder), *stages
        )
        assert_matches_serial(batch.catalog, folder, stages)
        return reevaluated_ids

    monkeypatch.setattr(Worklist, "select", select_and_record)
    return apply_batch


def test_reverted_removal_reevaluates_only_later_and_conflicting_grants(judged_again):
    requests = [
        make_grant_request(1, 2),
        make_grant_request(2, 2, resource_id=3),
        make_request(3, "remove_employee", employee_id=2),
    ]
    requests += [
        make_grant_request(4, 2, resource_id=2),
        make_grant_request(5, 2),
        make_request(6, "remove_employee", employee_id=3),
    ]
    reevaluated_ids = judged_again(
        [organisation.remove_employee, access.grant_resource_access],
        resources=[(key, "Plan", 1) for key in (1, 2, 3)],
        requests=requests + [make_grant_request(10 + i, i) for i in range(3, 199)],
    )
    assert reevaluated_ids == {
        "remove_employee": {3},
        "grant_resource_access": {1, 4, 5},
    }


def test_revoke_by_id_reevaluates_only_dependent_comments(judged_again):
    revoke_request = make_request(
        500, "revoke_resource_access", access_id=1007, actor_id=1
    )
    reevaluated_ids = judged_again(
        [content.add_comment, access.revoke_resource_access],
        resources=[(1, "Plan", 1)],
        resource_access=[(1000 + i, 1, i, 1) for i in range(2, 199)],
        requests=[
            revoke_request,
            *(
                make_comment_request(start + i, i)
                for start in (0, 600)
                for i in range(2, 199)
            ),
        ],
    )
    assert reevaluated_ids == {"add_comment": {607}}
