"""Helpers for testing with small synthetic corpora."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from slatewright.llm.statements import get_job_sql
from tests.support import create_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    """variant finding block digest data shard group lane words start verdict host rule
    source spans piece_id length score part tree""".split()
)


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def add_conflicting_columns(df):
    names = [name for name in [*CLASHING_NAMES, "odd.name"] if name not in df.columns]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows with extra columns to expose name collisions."""
    return add_conflicting_columns(create_df(spark, "doc_id bigint, text string", rows))


def read_table_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in _read(data_dir, table).select(columns).to_pylist()
    ]


def run_reference_sql(data_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(get_job_sql(job)))


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        keyword for keyword in ("Python", "Pandas", "Arrow", "RDD") if keyword in plan
    ]


def _read(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet")
