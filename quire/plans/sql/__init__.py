"""Reference SQL of the analyses, one file per analysis, for checking results.

Each file is a standalone DuckDB query over the application's tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of analysis ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
