"""Reference SQL shipped with the package, used by the tests as a second opinion.

Each reference query is written for DuckDB over the five raw sources registered as
views under their own names. A query file holds only its final SELECT; it is run
after the shared layer definitions in `operators/layers.sql`.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "clientele.operators"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def layer_prelude() -> str:
    """`WITH` and the layer definitions, ready for a final SELECT to follow."""
    body = "\n".join(line for line in _read("layers.sql").splitlines() if not line.lstrip().startswith("--"))
    return f"WITH {body}\n"


def query_body(name: str) -> str:
    """The final SELECT of one query."""
    return _read(name + ".sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL of one query: the layer definitions, then its SELECT."""
    return layer_prelude() + query_body(name)
