"""Load the reference SQL for each query, written in DuckDB's dialect over views of the sources.

The SQL implements the definitions directly, without the Spark plans' scalability optimizations,
so it serves as an independent check. A ``-- uses: a, b`` line declares a file's dependencies.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statement(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Load the named SQL file as one runnable statement, with its dependencies inlined as CTEs."""
    paths = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
