"""DuckDB SQL reference implementations of the jobs, over views named after the input tables.

The queries live in the `sql` folders next to the jobs. They are written for clarity, share no code
with the jobs, and are used to validate them on small datasets. `{{name}}` inlines another SQL file.
"""

import re
from importlib.resources import files


def get_job_sql(name: str) -> str:
    """Return the self-contained reference SQL for a job with its default arguments."""
    for package in ("plans", "streaming"):
        sql_file = files("slatewright") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: f"(\n{get_job_sql(match[1])})", template
            )
    raise KeyError(f"There is no SQL for {name}.")
