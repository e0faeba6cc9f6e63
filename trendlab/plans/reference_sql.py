"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<job>.sql`` beside the job modules reads the input tables as views
named after them and computes the job's result the plain way (for example
with the literal row-level join the joined-row jobs avoid).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("trendlab.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("trendlab.plans").iterdir() if p.name.endswith(".sql"))
