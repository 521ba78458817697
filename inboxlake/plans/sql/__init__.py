"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file each.

Each file reads the source tables as views named after them (``campaign_sync``,
``activity_sync``, ...) and is used by the tests to check the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
