"""DuckDB SQL stating the results of queries that plain SQL can express."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL over the raw tables registered as views under their names."""
    folder = resources.files("tallyhouse.plans").joinpath("sql")
    out = {}
    if folder.is_dir():
        for f in folder.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
