"""SQL statements stating what the jobs return, one ``.sql`` file per job in ``plans/sql``.

The statements read the tables as views under their own names and run in
DuckDB; the tests compare each job's rows with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    folder = resources.files("flightsift.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
