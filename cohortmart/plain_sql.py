"""Plain DuckDB statements of what the queries compute, which the tests compare them with.

Each lies in the `sql` folder beside its query's code, is written for clarity and not for scale,
and spells out the default settings. It reads the raw tables by name, and other statements that
it lists in a `-- uses:` line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

SQL_DIRS = tuple(sorted(Path(__file__).parent.glob("*/sql")))


def load_sql(name: str, folders: Iterable[Path] = (), **given: str) -> str:
    """The statement of that name, made self-contained.

    Args:
        folders: Further folders of statements.
        given: Statements to use in place of the files of the same names.
    """
    paths = {
        path.stem: path
        for folder in (*SQL_DIRS, *folders)
        for path in folder.glob("*.sql")
    }
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = given[part] if part in given else paths[part].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", text, flags=re.MULTILINE):
            for used in line.split(", "):
                include(used)
        parts.setdefault(part, re.sub(r"^--.*\n", "", text, flags=re.MULTILINE))

    include(name)
    definitions = ",\n".join(f"{part} AS (\n{text}\n)" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
