"""Tests for analyses that read stored output from ingestion, lineup search or a previous run."""

import numpy as np
import pyarrow as pa
from slatewright.plans import styles
from slatewright.statements import get_job_sql
from tests import plain
from tests.made_up_rows import played
from tests.support import day, rows_of
from tests.test_styles import assert_good_archetypes


def replace_tables(connection, **queries):
    for name, sql in queries.items():
        connection.execute(f"CREATE TABLE new_{name} AS {sql}")
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM new_{name}")
    return connection


def test_archetypes_from_merged_history_form_compact_clusters(spark, rough_data):
    result = rows_of(styles.pages_to_archetypes(spark, rough_data))
    assert any(row[3] for row in result)
    assert all((row[4][-1] > 15) == row[5] == (row[6] >= 0) for row in result)
    profiles, labels = map(
        np.array, zip(*((row[4], row[6]) for row in result if row[5]))
    )
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    mean, axes = plain.compute_principal_axes(unit_vectors)
    assert_good_archetypes((unit_vectors - mean) @ axes.T, labels)
