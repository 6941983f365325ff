"""DuckDB SQL reference implementations of some corpus jobs, for validation on small datasets."""

from importlib.resources import files


def get_job_sql(name: str) -> str:
    """Return the reference SQL for the named job with its default arguments."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
