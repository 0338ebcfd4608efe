"""Registry for looking up plans by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ballotmill.jobs import (
    audits,
    digitizing,
    loading,
    maps,
    mending,
    models,
    rankings,
    scans,
    streams,
    tally_files,
    turnout,
    validation,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions listed in each job module's `PLANS`, keyed by name."""
    modules = (scans, digitizing, validation, mending, tally_files, loading)
    modules += (turnout, rankings, maps, audits, models, streams)
    return {plan.__name__: plan for module in modules for plan in module.PLANS}
