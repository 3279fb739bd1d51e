"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the result it computes and reads the shop tables as
views under their own names.  The test suite runs them with DuckDB over the
same exports and compares the Spark job's rows with theirs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The SQL for ``name``; ``{kept_views}`` expands to the view-ingest rule."""
    return _read(name).replace("{kept_views}", _read("_kept_views").strip())


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
