"""Helpers for writing small Parquet tables and reading results back as plain Python values."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

import grantbook
from grantbook.cli import ENTRY_POINTS
from grantbook.schema import CHAINED_REQUESTS_DDL, REQUESTS_DDL, TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_schema(ddl):
    return pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )


SCHEMAS = {name: _arrow_schema(table.ddl) for name, table in TABLES.items()}
SCHEMAS["requests"] = _arrow_schema(REQUESTS_DDL)

SQL = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(grantbook.__file__).parent.rglob("*.sql"))
    if path.stem in ENTRY_POINTS
}

NOW = datetime(2025, 1, 1)


def make_request(request_id, operation, **arguments):
    """Build one row of the request journal."""
    return {
        "request_id": request_id,
        "request_ts": NOW,
        "operation": operation,
        **arguments,
    }


def write_table(path, table_name, rows):
    """Write rows (dicts or tuples of the leading columns) to Parquet. Omitted columns are null."""
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, without=(), **tables):
    """Write an export and return its folder. Unspecified tables are written empty."""
    for name in SCHEMAS.keys() - set(without):
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_chained_requests(folder, rows):
    """Write requests that may reference earlier ones, and return them with all schema columns."""
    table = pa.Table.from_pylist(rows, _arrow_schema(CHAINED_REQUESTS_DDL))
    pq.write_table(table, f"{folder}/chained_requests.parquet")
    return table.to_pylist()


def read_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def tuples(frame, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def collect_dicts(frame):
    return [row.asDict() for row in frame.collect()]


def to_multiset(rows):
    """Convert rows to a multiset so comparisons ignore row order and floating-point error."""
    return Counter(
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, (list, bytes, bytearray)) else value


def run_sql(folder, statement):
    """Run a DuckDB statement against an export and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()
