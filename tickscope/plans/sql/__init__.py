"""DuckDB SQL stating what the named queries return, used to cross-check them.

Each ``<query>.sql`` file is one statement over the stored tables registered as
views under their own names. A line ``-- include: <part>`` pulls in a shared
prelude (``<part>.sql``) that decodes ticks or alerts the same way the Spark
operators do.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``name``, with its includes expanded."""
    out = []
    for line in (HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include:"):
            out.append(load(line.split(":", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of the queries that have a cross-check statement."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
