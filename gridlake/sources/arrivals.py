"""A streaming source that lists the files in a landing folder.

Spark's built-in file source ignores modified files and folders whose names start with `_` or `.`.
This source instead emits the folder's full listing whenever anything in it changes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from gridlake.runtime.tasks import register_pickle_by_value
from gridlake.sources.file_tasks import (
    LISTING_SCHEMA,
    files_in,
    compute_listing_digest,
    list_top_folders,
)

register_pickle_by_value(__name__)


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    spark.dataSource.register(LandingArrivalsDataSource)
    return (
        spark.readStream.format(LandingArrivalsDataSource.name())
        .option("root", root)
        .load()
    )


class LandingArrivalsDataSource(DataSource):
    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ArrivalReader(self.options["root"])


class _ArrivalReader(DataSourceStreamReader):
    def __init__(self, root: str):
        self.root = root

    def initialOffset(self) -> dict:
        return {"state": ""}

    def latestOffset(self) -> dict:
        return {"state": compute_listing_digest(self.root)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(folder) for folder in list_top_folders(self.root)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield files_in(self.root, partition.value)
