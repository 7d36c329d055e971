"""Reference DuckDB SQL statements that define the jobs' expected output from the input tables.

The statements are written for clarity, not scale, and the tests compare each job with its
statement. In a SQL file, `${name}` expands to the statement in `name.sql` as a subquery.
"""

import re
from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_statement(match[1])})", template
    )


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Model fitting and approximate jobs have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()
