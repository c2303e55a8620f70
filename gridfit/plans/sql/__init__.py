"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each ``<name>.sql`` computes the job of the same name over views named like the input
tables. A file may use ``{{part}}`` to splice in the shared subquery ``_part.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + load_sql("_" + m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def all_sql() -> dict[str, str]:
    return {name: load_sql(name) for name in available()}
