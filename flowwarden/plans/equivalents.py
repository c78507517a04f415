"""Load the DuckDB reference SQL that defines a query's result independently of its Spark code."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

from flowwarden.schema import FEATURE_COLUMNS, MESSAGE_FIELDS

_SHARED_SQL_DIR = Path(__file__).parent / "shared"


def load_equivalent_sql(query: Callable) -> str | None:
    """Render the ``.sql`` template next to a query, or return None if there is none.

    ``${name}`` expands to the common table expressions in ``shared/name.sql``, ``${features}`` to
    the list of feature columns, and ``${fields}`` to a table of the declared fields.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _render_template(path) if path.exists() else None


def _render_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {name: _resolve_fragment(name) for name in template.get_identifiers()}
    )


def _resolve_fragment(name: str) -> str:
    if name == "features":
        return ", ".join(FEATURE_COLUMNS)
    if name == "fields":
        rows = ", ".join(
            f"({index}, '{field.source_name}', '{field.column}', '{field.sql_type}')"
            for index, field in enumerate(MESSAGE_FIELDS)
        )
        return f"fields(feature_no, source_name, feature, sql_type) AS (VALUES {rows})"
    return _render_template(_SHARED_SQL_DIR / f"{name}.sql")
