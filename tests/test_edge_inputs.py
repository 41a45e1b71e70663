"""Every job runs on an empty month and on a month of a single trip."""

from __future__ import annotations

import tempfile

import pytest

from fareflow import jobs, schemas
from fareflow.sources.readers import TripTables


def _dataset(spark, sf0001, rows: int) -> str:
    """A data folder whose trip tables hold the first ``rows`` trips of the smallest tables."""
    folder = tempfile.mkdtemp(prefix=f"edge-{rows}-")
    tables = TripTables(spark, sf0001)
    green = tables.green_raw().orderBy(*schemas.GREEN_RAW_SCHEMA.fieldNames()).limit(rows)
    yellow = tables.yellow_raw().orderBy(*schemas.YELLOW_RAW_SCHEMA.fieldNames()).limit(rows)
    green.coalesce(1).write.parquet(f"{folder}/green_trip_records.parquet")
    yellow.coalesce(1).write.parquet(f"{folder}/yellow_trip_records.parquet")
    tables.gazetteer().coalesce(1).write.parquet(f"{folder}/zone_gazetteer.parquet")
    tables.location_cache().coalesce(1).write.parquet(f"{folder}/location_cache.parquet")
    return folder


@pytest.mark.parametrize("rows", [0, 1])
def test_every_job_runs_on_tiny_months(spark, sf0001, fresh_store, rows):
    folder = _dataset(spark, sf0001, rows)
    failures = {}
    for name, job in sorted(jobs.job_names().items()):
        try:
            job(spark, folder).write.format("noop").mode("overwrite").save()
        except Exception as err:  # collect every failing job before failing the test
            failures[name] = f"{type(err).__name__}: {str(err)[:300]}"
    assert not failures, failures
