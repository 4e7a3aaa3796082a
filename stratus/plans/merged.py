"""Jobs that combine the archive, the report feed and the exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators import merging
from stratus.operators import observations as obs
from stratus.operators import reports as R
from stratus.operators.observations import complete
from stratus.plans.exports import consolidate_exports
from stratus.plans.preparation import observations_once, write_table
from stratus.plans.reports import feed_observations
from stratus.session import new_work_dir
from stratus.sources.tables import read_reports, read_stations, read_wide_tables

#: The sources of an observation, the most trusted first.
SOURCES = ("feed", "archive", "exports")


def export_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records repeated across exported CSV files, with the files they occur in."""
    return merging.repeated_records(consolidate_exports(spark, base_dir))


def merge_observation_sources(spark: SparkSession, base_dir: str, order: tuple[str, ...] = SOURCES, path: str | None = None) -> DataFrame:
    """Write one observation dataset from all sources, a row per station and time, and return the written table."""
    exports = consolidate_exports(spark, base_dir).where(complete(S.OBSERVATION_COLUMNS, S.NUMERIC_OBSERVATION_COLUMNS))
    rows = {"feed": feed_observations(spark, base_dir), "archive": observations_once(spark, base_dir), "exports": exports}
    merged = merging.merge_sources({name: rows[name] for name in order})
    return write_table(merged, path or new_work_dir(spark, "merged-observations") + "/dataset")


def fill_missing_measures(spark: SparkSession, base_dir: str, hours: int = 3, path: str | None = None) -> DataFrame:
    """Write the observations with the archive rows that the stations' nearest reports complete, and return the table.

    Rows without gaps are the observation dataset as it stands. Only the few with
    gaps are looked up; they are written first, as the lookup reads them twice.
    """
    folder = new_work_dir(spark, "filled-observations")
    attached = obs.attach_station(obs.align_measures(read_wide_tables(spark, base_dir)), read_stations(spark, base_dir))
    gaps = write_table(attached.where(merging.has_gaps()), f"{folder}/gaps")
    filled = merging.fill_gaps(gaps, R.current_observations(read_reports(spark, base_dir)), hours)
    whole = observations_once(spark, base_dir).select(*S.OBSERVATION_COLUMNS, F.array().cast("array<string>").alias("filled"))
    return write_table(whole.unionByName(filled), path or f"{folder}/dataset")
