"""A hash-partitioned index of grants that avoids a full table scan in each micro-batch."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from grantbook.plans.lineage import scratch_scope
from grantbook.sources.catalog import Catalog
from grantbook.sources.layouts import partition_for_keyed_reads
from grantbook.sources.output import OutputFolder

_PAIR_KEY = ("resource_id", "employee_id")


class GrantPairIndex:
    """The distinct ``(resource_id, employee_id)`` pairs of the stored grants, hash-partitioned.

    The index is stored under the stream's ``output`` and rebuilt only if the grant files have
    changed. Both ids are hashed, so a widely shared resource does not cause partition skew.
    A small batch lists and reads at most one partition per request.
    """

    def __init__(self, catalog: Catalog, output: str):
        grants = catalog["resource_access"]
        files_hash = hashlib.sha256(
            "\n".join(sorted(grants.inputFiles())).encode()
        ).hexdigest()
        version = {
            "files": files_hash,
            "rows": grants.count(),
            "layout": "hash folders",
        }
        index = OutputFolder(catalog.spark, f"{output}/held_pairs")
        if index.latest is None or index.latest.notes["version"] != version:
            with scratch_scope():
                pairs, layout = partition_for_keyed_reads(
                    grants.select(*_PAIR_KEY).distinct(), _PAIR_KEY
                )
                metadata = {"version": version}
                index.commit(
                    replace={"pairs": pairs}, layouts={"pairs": layout}, notes=metadata
                )
        self._catalog, self._copy = catalog, index.latest

    def catalog_for(self, keys: DataFrame) -> Catalog:
        """Return the catalog with grants pruned to the index partitions that may hold ``keys``.

        These grants have only their key columns populated, so use them only for existence checks.
        """
        pairs = self._copy.near("pairs", keys.toDF(*_PAIR_KEY)).read("pairs")
        empty_grants = self._catalog["resource_access"].limit(0)
        grants = empty_grants.unionByName(pairs, allowMissingColumns=True)
        return self._catalog.with_table("resource_access", grants)
