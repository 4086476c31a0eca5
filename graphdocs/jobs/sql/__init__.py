"""What each job returns, stated as plain DuckDB SQL over the dataset's tables.

These statements are the jobs' executable definitions, written for clarity and not for scale; the
tests compare the two. A statement may use any other file here or in ``shared`` as if it were a view.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}


def list_sql_jobs() -> list[str]:
    """The jobs whose result SQL can state."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_sql_query(name: str) -> str:
    """The statement called ``name``, made self-contained by a WITH clause of all that it uses."""
    views: dict[str, str] = {}

    def include(view: str) -> None:
        if view in _SQL_FILES and view not in views:
            text = _SQL_FILES[view].read_text(encoding="utf-8")
            for used in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
                include(used)
            views[view] = f"{view} AS (\n{text})"

    include(name)
    return "WITH " + ",\n".join(views.values()) + f"\nSELECT * FROM {name}"
