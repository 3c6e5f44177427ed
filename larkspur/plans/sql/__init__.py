"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file holds the final SELECT of one job.  The shared layer
of delivered rows is a CTE list in ``extract_layer.sql``; the raw tables are
expected as views named after them, cleansed rows as views whose names start
with ``s_``, and the gold star as views whose names start with ``g_``.  Tests compare the Spark jobs with these statements over the
same tables.
"""

from __future__ import annotations

import re
from importlib import resources

# Each shared layer and how the names of its tables start.
_LAYERS = {"extract_layer": "e_"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def with_layers(body: str) -> str:
    """A complete statement: the shared layer CTEs that ``body`` uses, then ``body``."""
    used = [_read(layer).strip().rstrip(",") for layer, start in _LAYERS.items() if re.search(rf"\b{start}", body)]
    return ("WITH\n" + ",\n".join(used) + "\n" if used else "") + body.strip()


def over_raw_tables(statements: dict[str, str]) -> dict[str, str]:
    """Those of ``statements`` that need no cleansed rows and no gold tables."""
    return {name: sql for name, sql in statements.items() if not re.search(r"\b[gs]_\w+", sql)}


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        name = entry.name
        if not name.endswith(".sql"):
            continue
        stem = name[:-4]
        if stem in _LAYERS:
            continue
        out[stem] = with_layers(entry.read_text())
    return dict(sorted(out.items()))
