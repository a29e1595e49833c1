"""DuckDB SQL that states what some operators return, used to test them.

Each file is named for the result it computes and runs over views named
after the raw tables.  Rates are rounded half up with integer arithmetic so
both engines agree exactly.
"""

from __future__ import annotations

import re
from importlib import resources


def check_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder.

    A file may build on another one by naming it as ``{{other}}``; the
    placeholder is replaced by the other file's query in parentheses.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + check_sql(m.group(1)).strip() + ")", text)


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
