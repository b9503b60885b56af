"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job.

Each file runs over views named after the input tables.  Files whose names
start with an underscore hold shared common table expressions; a job file
names the ones it builds on in a first line ``-- with: _a, _b``, and they are
placed in front of it as one ``WITH`` clause.  Tests compare each Spark job
with its SQL on small tables.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def job_sql(text: str) -> str:
    """A job file with its shared fragments expanded into one statement."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    parts = [p.strip() for p in first[len("-- with:"):].split(",") if p.strip()]
    ctes = ",\n".join(_read(f"{p}.sql").strip() for p in parts)
    body = rest.lstrip()
    joiner = "\n" if body.startswith(",") else "\n"
    return f"WITH {ctes}{joiner}{body}"


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = job_sql(entry.read_text())
    return dict(sorted(out.items()))
