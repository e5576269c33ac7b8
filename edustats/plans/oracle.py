"""Expected-result SQL for the census jobs, one ``.sql`` file per job beside this module.

Each file states, in DuckDB SQL over views named after the census tables,
what the job of the same name returns for its default parameters. They are
written independently of the Spark plans and serve as their test oracle.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load_sql(name) for name in sql_names()}
