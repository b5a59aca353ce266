"""The landing folder: power and demand CSV files with header rows, awaiting ingestion.

Executors list the folder and read each file's first bytes. Spark's readers are then given explicit
paths to the selected files, so no file is skipped because of its age or its folder's name.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.csv_fields import CSV_OPTIONS, split_fields, split_records
from gridlake.functions.market_time import instant_to_utc
from gridlake.functions.values import with_pushdown_barrier
from gridlake.runtime import storage
from gridlake.runtime.tasks import repartition_across_cores
from gridlake.sources import file_tasks
from gridlake.sources.datasets import Dataset, dataset_of, expected_header, per_dataset

_BYTE_ORDER_MARK = "\ufeff"
# Read each line after the header as a single field. This works because a line can't contain a carriage return.
_WHOLE_LINE_CSV_OPTIONS = {"header": True, "sep": "\r", "quote": ""}


class LandingFolder:
    """A folder on shared storage, accessible to every executor. File paths are relative to it.

    A file's landing time is its modification time. Copying a folder resets those, so `arrivals`
    (`file_path`, `landed_utc`) can override them. Each line is one record unless `multiline`
    is set, which lets quoted fields span lines but makes files non-splittable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        arrivals: DataFrame | None = None,
        multiline: bool = False,
    ):
        self.spark = spark
        self.root = storage.make_folder(spark, str(root))
        self.arrivals = arrivals
        self.multiline = multiline

    def existing(self, paths_df: DataFrame) -> DataFrame:
        """Return each `file_path` in `paths_df` that currently exists, including empty files."""
        return storage.materialize(self.listing_of(paths_df).select("file_path"))

    def write(self, files_df: DataFrame, records_df: DataFrame) -> DataFrame:
        """Write each `file_path` in `files_df` in full and return the `row_count` per file.

        `records_df` has `file_path`, `dataset` and the dataset's columns. Records are written with
        the dataset's header and column order. A file with no records is left empty.
        """
        line = per_dataset(
            lambda dataset: F.to_csv(F.struct(*dataset.columns), CSV_OPTIONS)
        )
        df = records_df.unionByName(
            files_df.select("file_path"), allowMissingColumns=True
        )
        sort_columns = [
            column for column in records_df.columns if column != "file_path"
        ]
        return self.write_lines(df, line, sort_columns, expected_header())

    def write_lines(
        self,
        df: DataFrame,
        line: Column,
        sort_columns: list[str],
        header: Column | None = None,
    ) -> DataFrame:
        """Write one `line` per row to the row's `file_path`, distributing the files across tasks."""
        header = F.lit(None).cast("string") if header is None else header
        lines_df = (
            df.repartition("file_path")
            .sortWithinPartitions(F.xxhash64("file_path"), "file_path", *sort_columns)
            .select("file_path", header.alias("header"), line.alias("line_text"))
        )
        write_partition = partial(file_tasks.write_files, self.root)
        written_df = storage.materialize(
            lines_df.mapInArrow(write_partition, "file_path string, row_count bigint")
        )
        sample_row = written_df.first()
        if sample_row and not storage.exists(
            self.spark, f"{self.root}/{sample_row.file_path}"
        ):
            raise RuntimeError(
                f"{self.root} is not shared: what executors write there can't be seen from here"
            )
        return written_df

    def listing(self) -> DataFrame:
        """List every file's `file_path`, `size` and `modified_micros`, parallelised by top-level folder."""
        top_folders_df = self.spark.range(0, 1, 1, 1).mapInArrow(
            partial(file_tasks.list_top, self.root), "folder string"
        )
        return repartition_across_cores(top_folders_df, "folder").mapInArrow(
            partial(file_tasks.list_files, self.root), file_tasks.LISTING_SCHEMA
        )

    def listing_of(self, paths_df: DataFrame) -> DataFrame:
        """Return the `listing` for the given distinct `file_path`s. The cost is independent of folder size."""
        return paths_df.select("file_path").mapInArrow(
            partial(file_tasks.look_up, self.root), file_tasks.LISTING_SCHEMA
        )

    def files(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Return the non-empty power and demand files in `listing_df`, which defaults to the whole folder.

        Adds `dataset`, `landed_utc` and `accepted`, which is true if the first line is exactly the expected header.
        """
        listing_df = self.listing() if listing_df is None else listing_df
        candidates_df = listing_df.withColumn(
            "dataset", dataset_of("file_path")
        ).filter("dataset IS NOT NULL AND size > 0")
        output_schema = candidates_df.withColumn(
            "first_bytes", F.lit(b"")
        ).schema.toNullable()
        files_df = candidates_df.mapInArrow(
            partial(file_tasks.add_first_bytes, self.root), output_schema
        )
        landed_utc = instant_to_utc(F.timestamp_micros("modified_micros"))
        if self.arrivals is not None:
            latest_arrivals_df = self.arrivals.groupBy("file_path").agg(
                F.max("landed_utc").alias("stated")
            )
            files_df = files_df.join(latest_arrivals_df, "file_path", "left")
            landed_utc = F.coalesce("stated", landed_utc)
        first_line = F.regexp_extract(
            F.col("first_bytes").cast("string"), r"\A[^\r\n]*", 0
        )
        return storage.materialize(
            files_df.select(
                *candidates_df.columns,
                landed_utc.alias("landed_utc"),
                (first_line == expected_header()).alias("accepted"),
                first_line.startswith(_BYTE_ORDER_MARK).alias("has_byte_order_mark"),
            )
        )

    def rows(self, dataset: Dataset, files_df: DataFrame | None = None) -> DataFrame:
        """Read one raw row per data line, tagged with its source file. Only the dataset's accepted files are opened.

        Fields are mapped by position, so a file with an unexpected header yields no rows.
        """
        files_df = self.files() if files_df is None else files_df
        accepted_df = files_df.filter(
            F.col("accepted") & (F.col("dataset") == dataset.name)
        )
        if self.multiline:
            contents_df = self._read(
                self.spark.read.format("text").option("wholetext", True), accepted_df
            )
            lines_df = contents_df.select(
                "file_path",
                F.posexplode(split_records("value")).alias("place", "value"),
            )
            lines_df = lines_df.filter("place > 0")
        else:
            lines_df = self._read(
                self.spark.read.format("csv").options(**_WHOLE_LINE_CSV_OPTIONS),
                accepted_df,
            )
        return (
            lines_df.filter(F.col("value").rlike(r"\S"))
            .select(
                "file_path",
                with_pushdown_barrier(split_fields("value")).alias("fields"),
            )
            .select(
                *dataset.typed_fields("fields"), F.col("file_path").alias("source_file")
            )
            .join(
                accepted_df.selectExpr("file_path AS source_file", "landed_utc"),
                "source_file",
                "left",
            )
            .select(*dataset.columns, "source_file", "landed_utc")
        )

    def numbered_lines(self) -> DataFrame:
        """Return all lines in the audit input format: `file_path`, 1-based `line_no` and `line_text`."""
        files_df = self.files()
        lines_df = self._read(self.spark.read.format("text"), files_df)
        lines_df = storage.materialize(
            lines_df.withColumn("line_id", F.monotonically_increasing_id())
        )
        block_keys = ["file_path", "block_start"]
        blocks_df = (
            lines_df.groupBy(*block_keys)
            .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
            .withColumn(
                "last_no",
                F.sum("lines").over(
                    Window.partitionBy("file_path").orderBy("block_start")
                ),
            )
            .join(files_df, "file_path")
        )
        line_no = F.expr("int(last_no - (last_id - line_id))")
        # Restore the byte order mark: Spark's reader strips it, but it causes a load to reject the file.
        bom = F.when(F.col("has_byte_order_mark") & (line_no == 1), _BYTE_ORDER_MARK)
        return lines_df.join(blocks_df, block_keys).select(
            "file_path",
            line_no.alias("line_no"),
            F.concat_ws("", bom, "value").alias("line_text"),
        )

    def _read(self, reader: DataFrameReader, files_df: DataFrame) -> DataFrame:
        """Read the files in `files_df` as one text column. As in any file scan, the paths go through the driver."""
        path_rows = files_df.select("file_path").collect()
        paths = [
            storage.escape_glob(f"{self.root}/{file_path}")
            for (file_path,) in path_rows
        ]
        uri = F.col("_metadata.file_path")
        relative_uri = F.substr(
            uri, F.length(F.substring_index(uri, "/", self.root.count("/") + 1)) + 2
        )
        return reader.load(paths, schema="value string").select(
            _decode_uri(relative_uri).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            "value",
        )


def _decode_uri(uri_part: Column) -> Column:
    """Decode a percent-encoded path from Spark. Unlike in form encoding, `+` is a literal plus sign."""
    decoded = F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
    return F.when(uri_part.contains("%"), decoded).otherwise(uri_part)
