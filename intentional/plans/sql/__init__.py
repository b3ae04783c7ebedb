"""Reference SQL for queries whose result plain SQL can state.

Each ``NAME.sql`` file is DuckDB SQL over the tables registered as views
under their own names; tests run it next to the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
