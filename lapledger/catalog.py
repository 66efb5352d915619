"""Job registry. A job is a public function whose first two parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from lapledger.plans import study
from lapledger.plans.champion import inputs as champion_inputs
from lapledger.plans.champion import models as champion_models
from lapledger.plans.champion import published as champion_published
from lapledger.plans.champion import selection
from lapledger.plans.constructors import exploration as constructor_exploration
from lapledger.plans.constructors import refresh
from lapledger.plans.constructors import tables as constructor_tables
from lapledger.plans.drivers import exploration as driver_exploration
from lapledger.plans.drivers import late_merge
from lapledger.plans.drivers import tables as driver_tables
from lapledger.plans.exchange import archive, ingest, listings, upsert
from lapledger.plans.forecasts import baselines, diagnostics, forests, preparation
from lapledger.plans.records import audits, counts
from lapledger.plans.second_place import inputs as second_place_inputs
from lapledger.plans.second_place import models as second_place_models
from lapledger.plans.second_place import published as second_place_published
from lapledger.streaming import results, standings, timing

Job = Callable[..., DataFrame]


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS_BY_AREA = {
    "Files in and out": discover_jobs([archive, ingest, upsert, listings]),
    "Audits and counts of the records": discover_jobs([audits, counts]),
    "Driver tables": discover_jobs([driver_tables, late_merge, driver_exploration]),
    "Constructor tables": discover_jobs(
        [constructor_tables, refresh, constructor_exploration]
    ),
    "Champion models": discover_jobs(
        [champion_inputs, champion_models, selection, champion_published]
    ),
    "Second-place model": discover_jobs(
        [second_place_inputs, second_place_models, second_place_published]
    ),
    "Race forecasts": discover_jobs([preparation, baselines, forests, diagnostics]),
    "The whole study": discover_jobs([study]),
    "Streams": discover_jobs([results, standings, timing]),
}

JOBS = {name: job for jobs in JOBS_BY_AREA.values() for name, job in jobs.items()}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
