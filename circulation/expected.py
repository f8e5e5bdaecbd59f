"""Reference DuckDB SQL for each job's expected output.

The `.sql` file next to a job defines the result of its `run_*` function with default arguments,
favouring clarity over performance. Tests compare the two results; jobs never run this SQL.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_expected_sql(name: str) -> str:
    """Load `NAME.sql`, recursively replacing each `{{OTHER}}` with `OTHER.sql` as a subquery."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
