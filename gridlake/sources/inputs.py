"""Input table readers with explicit schemas. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

SERIES_TYPE = """array<struct<
    metric: string,
    results: array<struct<result_name: string, points: array<struct<ts: string, reading: double>>>>
>>"""

SCHEMAS = {
    "power_readings": """
        interval_text string, network_region string, fueltech string, power double,
        source_file string, landed_utc timestamp_ntz""",
    "demand_readings": """
        interval_text string, network_region string, demand double, demand_gross double,
        source_file string, landed_utc timestamp_ntz""",
    "fueltechs": "fueltech string, fueltech_group string",
    "ingest_requests": """
        request_id bigint, network_code string, run_kind string, requested_utc timestamp_ntz,
        range_start timestamp_ntz, range_end timestamp_ntz, max_days int""",
    "api_responses": f"""
        response_id bigint, network_code string, dataset string, date_start timestamp_ntz,
        date_end timestamp_ntz, fetched_utc timestamp_ntz, http_status int, series {SERIES_TYPE}""",
    "landed_lines": "file_path string, line_no int, line_text string, landed_utc timestamp_ntz",
    "weather_obs": """
        station_id bigint, observed_utc timestamp_ntz, received_utc timestamp_ntz, temp_c double,
        cloud_pct double, irradiance_wm2 double, network_region string, lon double, lat double""",
    "installations": """
        postcode string, technology string, install_month date, release_date date,
        capacity_kw double, installs int, edition int, source_file string""",
    "boundaries": "boundary_id bigint, layer string, edition int, area_code string, wkt string",
    "postcode_crosswalk": "old_postcode string, new_postcode string, weight double",
    "dwelling_blocks": "block_id bigint, postcode string, lon double, lat double, dwellings int",
    "run_log": """
        notebook_name string, start_time timestamp_ntz, end_time timestamp_ntz, rows_in bigint,
        rows_out bigint, status string""",
    "network_regions": "network_region string, network_code string",
}

# By default, the file stream source ignores files a week older than the latest file it has seen.
_MAX_FILE_AGE = f"{365 * 10_000}d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` using the schema of table `name`.

    A backlog is processed in micro-batches of about `batch_bytes`, each of which is checkpointed.
    Files are read regardless of their age on arrival.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(folder)
