"""Reference SQL (DuckDB dialect) stating what several report jobs return.

Each file is written from the report's definition, independently of the Spark
code, over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / name).read_text(encoding="utf-8")
