"""Copy-on-write updates and deletes that rewrite only the affected files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.files import path_of
from grantbook.plans.bloom import narrowed
from grantbook.plans.joins import union_all
from grantbook.plans.lineage import counted
from grantbook.sources.output import Manifest

# Up to this many keys are pushed down as a scan filter, so Parquet statistics can skip most files.
MAX_PUSHED_KEYS = 32


class Edit(NamedTuple):
    """A row-level ``change`` that affects only the rows matching ``keys``."""

    keys: DataFrame
    change: Callable[[DataFrame], DataFrame]


def apply_edits(df: DataFrame, edits: Sequence[Edit]) -> DataFrame:
    return reduce(lambda acc, edit: edit.change(acc), edits, df)


def touched_files(stored: Manifest, name: str, edits: Sequence[Edit]) -> set[str]:
    """Return the files of table ``name`` that ``edits`` may change. Only key columns are read.

    If a row matches an edit only because an earlier edit changed it, its file is already included.
    """
    files = stored.files(name)
    if len(files) <= 1:
        return (
            files if files and not all(edit.keys.isEmpty() for edit in edits) else set()
        )
    df = stored.read(name).selectExpr("*", "_metadata.file_path AS _file")
    matched_files_df = union_all(
        _filter_by_keys(df, edit.keys).select("_file") for edit in edits
    )
    # Safe to collect: at most one row per file, and the driver already holds the file list.
    return {path_of(uri) for (uri,) in matched_files_df.distinct().collect()}


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    keys_df, key_count = counted(keys_df.distinct())
    if key_count > MAX_PUSHED_KEYS:
        return narrowed(df, keys_df, key_count).join(
            keys_df, keys_df.columns, "left_semi"
        )
    # Use equality predicates, as Spark would push down a long IN list as a single min/max range.
    key_predicates = (
        [F.col(name) == key[name] for name in keys_df.columns]
        for key in keys_df.collect()
    )
    return df.where(
        reduce(
            or_,
            (reduce(and_, predicates) for predicates in key_predicates),
            F.lit(False),
        )
    )
