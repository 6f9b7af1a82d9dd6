"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file states, over views named after the stored tables
(``readings``, ``deployments``, ``upload_lines``, ``exposure_labels``), what
the job of the same name in ``loggerlab.plans.catalog`` returns with its
default parameters. The tests run them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
