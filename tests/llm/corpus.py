"""Small synthetic corpora for the tests."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa

from grantbook import llm
from tests.support.tables import tuples

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "words",
    "lines",
    "version",
    "row",
    "size",
    "score",
    "part",
    "key",
    "ids",
    "toxic",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r",
    "x",
    "1 2 3",
    "é É 😀\x00",
    "日本語 の 文",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return text.translate(_TO_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, num_words, alphabet="abcdefghijklmnopqrst"):
    """Generate random words. Texts from different seeds share no word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def with_edge_case_rows(texts):
    """Assign ids to ``texts`` and the edge cases, then append a duplicate row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def make_documents_df(spark, rows, *extra_columns):
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, extra and clashing columns."""
    types = {"doc_id": pa.int64()} | dict.fromkeys(
        ["text", *extra_columns, *CLASHING_COLUMNS], pa.string()
    )
    records = [
        dict.fromkeys(CLASHING_COLUMNS, "clash") | dict(zip(types, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, pa.schema(types))
    return spark.createDataFrame(table).repartition(3)


def by_id(df, *columns):
    return {row[0]: row[1:] for row in tuples(df, "doc_id", *columns)}


def run_sql(folder, query_name):
    """Run the SQL for ``query_name`` in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        statement = (Path(llm.__file__).parent / "sql" / f"{query_name}.sql").read_text(
            encoding="utf-8"
        )
        return connection.sql(statement).fetchall()
