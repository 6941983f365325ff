"""Staging of intermediate results to free shuffle disk space between an operator's steps."""

from pyspark.sql import DataFrame

from slatewright.session import materialize_as_parquet, shuffle_cleanup


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared storage and release the upstream shuffle files.

    Those files are never read again, but Spark would otherwise keep them until garbage collection.
    """
    with shuffle_cleanup(rows.sparkSession):
        return materialize_as_parquet(rows)
