"""Registry for looking up jobs and their SQL definitions by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

TOPICS = (
    "loading",
    "report",
    "segments",
    "customers",
    "coupons",
    "design",
    "effects",
    "monitoring",
    "baskets",
    "live",
    "targeting",
    "exploration",
)


def get_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in topic order."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(job: Job) -> str | None:
    """Return the DuckDB query that defines a job's result, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    """Read a SQL file, recursively replacing each ``{{name}}`` placeholder with the shared fragment of that name."""
    shared_sql_dir = Path(__file__).with_name("shared_sql")
    template = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _render_sql_template(shared_sql_dir / f"{match[1]}.sql"),
        template,
    )
