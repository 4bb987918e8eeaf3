"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``.sql`` file here computes one result from the workload's tables,
registered as views under their table names. The tests run these files in
DuckDB and compare them with the Spark jobs. The files named in ``SHARED``
are common table expression bodies that the others refer to.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


# Shared common table expressions, in dependency order.
SHARED = ["rsvp_validation", "rsvp_flat", "rsvp_latest", "rsvp_keywords", "rsvp_archive", "rsvp_archive_keywords"]


def with_shared(name: str) -> str:
    """``<name>.sql`` preceded by the shared expressions it may refer to."""
    ctes = ",\n".join(f"{cte} AS (\n{load(cte)}\n)" for cte in SHARED)
    return f"WITH {ctes}\nSELECT * FROM (\n{load(name)}\n)"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED)
