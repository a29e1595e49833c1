"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.plans import batch, commerce, enrich, experiments, growth, modeling, outreach, pacing, publishing, quality, streams
from ownerpulse.sources import clean_copies, loading

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    found: dict[str, Job] = {"load_raw_tables": loading.load_raw_tables, "clean_raw_tables": clean_copies.clean_raw_tables}
    for module in (growth, commerce, experiments, quality, modeling, enrich, batch, streams, pacing, outreach, publishing):
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
            ):
                found[name] = fn
    return dict(sorted(found.items()))
