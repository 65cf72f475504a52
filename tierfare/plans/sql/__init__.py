"""Reference SQL for queries whose result SQL can state exactly.

Each file computes the same rows as the job of the same name, over the input
tables registered as views under their own names.  The tests run these
statements in DuckDB and compare the results with the Spark jobs.  A file
may embed a shared statement by writing its name in double braces, such as
{{priced}} for every parcel line with its pricing; the files named in
BUILDING_BLOCKS are such shared statements and have no job of their own.
"""

from __future__ import annotations

import re
from importlib import resources

BUILDING_BLOCKS = ("priced", "prior_priced", "current_state", "regioned")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Text of the reference SQL named after a job, with its blocks embedded."""
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), _text(name))


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    names = (p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
    return sorted(n for n in names if n not in BUILDING_BLOCKS)
