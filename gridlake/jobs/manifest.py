"""Track processed files in a manifest so that each run reads only new or modified files.

A file is recorded only after it is fully processed. An unrecorded file may still have been partially
loaded by an interrupted run or another tool, so loaders also check the target table for its rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.jobs.tables import FILE_LOADS, FILE_MANIFEST
from gridlake.sources.lakehouse import LOAD_ID_COLUMN, Lakehouse, Table
from gridlake.sources.landing import LandingFolder

# Processing stages of a file, in order. Each stage implies the earlier ones are complete.
LOAD_STAGES = ("raw", "curated")

_FILE_KEY = ["file_path", "size", "modified_micros"]


def get_pending_files(
    lake: Lakehouse,
    landing: LandingFolder,
    stage: str,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Return `landing.files` for files not yet processed through `stage`, or modified since processing."""
    processed = lake.read(FILE_MANIFEST).filter(
        F.col("reach").isin(*LOAD_STAGES[LOAD_STAGES.index(stage) :])
    )
    listing = landing.listing() if listing is None else listing
    return landing.files(listing.join(processed, _FILE_KEY, "left_anti"))


def record_processed_files(lake: Lakehouse, files: DataFrame, stage: str) -> None:
    lake.write_load(FILE_MANIFEST, files.withColumn("reach", F.lit(stage)))


def read_rows_by_source_file(
    lake: Lakehouse, table: Table, df: DataFrame
) -> DataFrame | None:
    """Return the rows of `table` whose `source_file` appears in `df`, or None if there are none.

    Each load's source files are indexed once, and only loads containing a matching file are read.
    """
    if not (load_ids := lake.loads(table)):
        return None
    table_name = F.lit(f"{table.layer}.{table.name}")

    def collect_load_ids(index_df: DataFrame) -> set[str]:
        return {
            row[0]
            for row in index_df.filter(F.col("table_name") == table_name)
            .select("table_load")
            .distinct()
            .collect()
        }

    if unindexed_ids := load_ids - collect_load_ids(lake.read(FILE_LOADS)):
        new_entries = (
            lake.history(table)
            .filter(F.col(LOAD_ID_COLUMN).isin(unindexed_ids))
            .select("source_file", LOAD_ID_COLUMN)
            .distinct()
        )
        lake.write_load(
            FILE_LOADS,
            new_entries.withColumns(
                {"table_name": table_name, "table_load": F.col(LOAD_ID_COLUMN)}
            ),
        )
    source_files = df.select("source_file").distinct()
    if not (
        matching_ids := load_ids
        & collect_load_ids(
            lake.read(FILE_LOADS).join(source_files, "source_file", "left_semi")
        )
    ):
        return None
    existing = lake.history(table).filter(F.col(LOAD_ID_COLUMN).isin(matching_ids))
    return existing.join(source_files, "source_file", "left_semi").select(
        *table.schema.names
    )
