"""DuckDB SQL stating what some jobs return.

Each ``<query>.sql`` file here computes the same rows as the job of that
name over the stored tables, registered as views under their table names.
The tests compare the jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
