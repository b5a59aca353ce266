"""Definitions of all lakehouse tables. Curated tables have a comment on every column."""

from gridlake.functions.rings import RINGS_TYPE
from gridlake.sources.datasets import DATASETS, DEMAND, POWER, Dataset
from gridlake.sources.inputs import SCHEMAS
from gridlake.sources.lakehouse import Table

RAW = {
    POWER: Table(
        "bronze",
        "region_power",
        "Generation by region and fuel, one row per landed line. Rooftop solar is its own fuel.",
        SCHEMAS["power_readings"],
    ),
    DEMAND: Table(
        "bronze",
        "region_demand",
        "Grid demand, and gross demand with rooftop solar, by region, one row per landed line.",
        SCHEMAS["demand_readings"],
    ),
}

REFUSED_FILES = Table(
    "bronze",
    "file_refusals",
    "Landed files that a load refused because their first line is not their dataset's header.",
    "file_path string, dataset string, landed_utc timestamp_ntz",
)

FILE_MANIFEST = Table(
    "bronze",
    "file_manifest",
    "Landed files that have been dealt with in full, and how far their rows were carried.",
    "file_path string, size bigint, modified_micros bigint, reach string COMMENT 'raw or curated'",
)

FILE_LOADS = Table(
    "bronze",
    "file_loads",
    "The loads of the raw and quarantine tables that hold rows of each landed file.",
    "table_name string, table_load string, source_file string",
)


def _define_cleaned_table(dataset: Dataset) -> Table:
    columns = [
        *(f"{column} string" for column in dataset.series),
        "market_time timestamp_ntz, interval_utc timestamp_ntz",
        *(f"{measure} double" for measure in dataset.measures),
        "source_file string",
        "versions bigint COMMENT 'Raw rows of the reading at the last full build; null if revised since'",
        "landed_utc timestamp_ntz",
    ]
    comment = f"The current version of every {dataset.name} reading, at its own grain."
    # The final tiebreaker prefers the row with non-null `versions`, so replays are idempotent.
    order_by = (*dataset.precedence, "versions")
    return Table(
        "silver",
        f"region_{dataset.name}",
        comment,
        ", ".join(columns),
        "market_time",
        dataset.key,
        order_by,
    )


CLEANED = {dataset: _define_cleaned_table(dataset) for dataset in DATASETS}

QUARANTINE = {
    dataset: Table(
        "silver",
        f"{dataset.name}_quarantine",
        f"Raw {dataset.name} rows without a readable time or a named series.",
        f"{RAW[dataset].columns}, reason string",
    )
    for dataset in DATASETS
}

OBSERVATIONS = Table(
    "silver",
    "station_weather",
    "The current observation of every station and time, with impossible values blanked.",
    """station_id bigint, observed_utc timestamp_ntz, market_time timestamp_ntz, temp_c double,
    cloud_pct double, irradiance_wm2 double, network_region string, versions bigint, lon double,
    lat double""",
    dated_by="market_time",
)

STATIONS = Table(
    "silver",
    "station_position",
    "Where each weather station stood at its latest located observation.",
    "station_id bigint, station_lon double, station_lat double",
)

INSTALLATIONS = Table(
    "silver",
    "postcode_installations",
    "The latest figure on small-scale systems per postcode, technology and month.",
    """postcode string, technology string, install_month date, capacity_kw double, installs int,
    edition int, release_date date, releases bigint,
    provisional boolean COMMENT 'Approvals for the month are still coming in'""",
)

INSTALLATION_QUARANTINE = Table(
    "silver",
    "installation_quarantine",
    "Installation rows without a postcode or a month.",
    f"{SCHEMAS['installations']}, reason string",
)

BOUNDARIES = Table(
    "silver",
    "area_boundary",
    "The latest valid outline of every postcode and region, per edition.",
    f"""layer string, edition int, area_code string, boundary_id bigint, polygons int, holes int,
    min_lon double, min_lat double, max_lon double, max_lat double, area_km2 double,
    rings {RINGS_TYPE} COMMENT 'Outer rings run counter-clockwise, holes clockwise'""",
)

BOUNDARY_QUARANTINE = Table(
    "silver",
    "boundary_quarantine",
    "Boundary rows with invalid geometry or without a code.",
    f"{SCHEMAS['boundaries']}, reason string",
)

RUN_LOG = Table(
    "gold",
    "run_log",
    "One row per run of a job, whether it succeeded or failed.",
    """notebook_name string COMMENT 'The job that ran',
    start_time timestamp_ntz COMMENT 'When the run began, in UTC',
    end_time timestamp_ntz COMMENT 'When the run ended, in UTC',
    rows_in bigint COMMENT 'Rows read, as far as the run got',
    rows_out bigint COMMENT 'Rows written, as far as the run got',
    status string COMMENT 'success or failed'""",
)

_REGION_DAY_DDL = """network_region string COMMENT 'Market region',
    market_day date COMMENT 'Day in market time, UTC+10'"""

MINIMUM_DEMAND = Table(
    "gold",
    "region_day_minimum_demand",
    "Each region's lowest daytime demand per day, with the rooftop solar and weather of that hour.",
    f"""{_REGION_DAY_DDL},
    min_hour int COMMENT 'Hour of day, 10 to 15, with the lowest demand; the earliest on ties',
    demand_mw double COMMENT 'Demand drawn from the grid in that hour',
    demand_gross_mw double COMMENT 'Demand in that hour including what rooftop solar supplied',
    suppression_mw double COMMENT 'Gross demand less grid demand',
    suppression_share double COMMENT 'Suppression over gross demand; above 1 if demand is negative',
    rooftop_mw double COMMENT 'Rooftop solar power in that hour, without solar farms',
    temp_c double COMMENT 'Mean temperature at the stations of the region in that hour',
    cloud_pct double COMMENT 'Mean cloud cover at those stations, 0 to 100',
    irradiance_wm2 double COMMENT 'Mean sunshine at those stations'""",
    dated_by="market_day",
    key=("market_day", "network_region"),
)

DAILY_ENERGY = Table(
    "gold",
    "region_day_energy",
    "Energy drawn and generated in each region per day.",
    f"""{_REGION_DAY_DDL},
    demand_hours bigint COMMENT 'Hours with a demand reading; below 24 the sums are incomplete',
    demand_mwh double COMMENT 'Energy drawn from the grid',
    demand_gross_mwh double COMMENT 'Energy used, including what rooftop solar supplied',
    rooftop_mwh double COMMENT 'Energy from rooftop solar, without solar farms',
    generation_mwh double COMMENT 'Energy from all fuels, less what charged batteries',
    min_daytime_demand_mw double COMMENT 'Lowest hourly grid demand in hours 10 to 15'""",
    dated_by="market_day",
    key=("market_day", "network_region"),
)

POSTCODE_CAPACITY = Table(
    "gold",
    "postcode_month_capacity",
    "Small-scale capacity added in each postcode per technology and month.",
    """postcode string COMMENT 'Postcode as written in the release, of either boundary edition',
    technology string COMMENT 'solar, battery, wind or hydro',
    install_month date COMMENT 'First day of the month of installation',
    added_kw double COMMENT 'Capacity installed in the month',
    trailing_year_kw double COMMENT 'Capacity installed in the month and the eleven before it',
    cumulative_kw double COMMENT 'Capacity installed up to the end of the month',
    cumulative_installs bigint COMMENT 'Systems installed up to the end of the month',
    provisional boolean COMMENT 'The month still undercounts; leave it out of trends'""",
)

SOLAR_LAYER = Table(
    "gold",
    "postcode_cell_solar",
    "Each postcode's rooftop solar capacity spread over the 2 km cells that it overlaps.",
    """postcode string COMMENT 'Postcode of the current boundary edition',
    ix int COMMENT 'Column of the cell on the equal-area grid',
    iy int COMMENT 'Row of the cell on the equal-area grid',
    overlap_km2 double COMMENT 'Area of the postcode inside the cell',
    dwellings bigint COMMENT 'Census dwellings with this postcode in the cell',
    solar_kw double COMMENT 'The part of the postcode capacity placed in the cell',
    basis string COMMENT 'What the capacity was spread by: dwellings, or area if there are none'""",
)

UNPLACED_SOLAR = Table(
    "gold",
    "postcode_unplaced_solar",
    "Solar capacity that is missing from the solar layer because its postcode has no shape.",
    """postcode string COMMENT 'A retired or mail-only postcode, or one with no valid outline',
    capacity_kw double COMMENT 'Its rooftop solar capacity'""",
)

HEX_SOLAR_LAYER = Table(
    "gold",
    "postcode_hex_solar",
    "Each postcode's rooftop solar capacity spread over the H3 cells that it overlaps.",
    """postcode string COMMENT 'Postcode of the current boundary edition',
    h3_cell string COMMENT 'H3 index in hexadecimal',
    overlap_km2 double COMMENT 'Area of the postcode inside the cell',
    dwellings bigint COMMENT 'Census dwellings with this postcode in the cell',
    solar_kw double COMMENT 'The part of the postcode capacity placed in the cell',
    basis string COMMENT 'What the capacity was spread by: dwellings, or area if there are none'""",
)

HEX_SUPPRESSION = Table(
    "gold",
    "hex_region_suppression",
    "Where rooftop solar hides demand at each region's lowest daytime hour, by H3 cell.",
    """h3_cell string COMMENT 'H3 index in hexadecimal',
    network_region string COMMENT 'Market region; null for a cell that no region reaches',
    solar_kw double COMMENT 'The part of the capacity of the cell that lies in the region',
    region_solar_kw double COMMENT 'The capacity of all cells of the region',
    worst_hour timestamp_ntz COMMENT 'The daytime hour of lowest demand in the region, in market time',
    region_demand_mw double COMMENT 'Demand drawn from the grid in the region in that hour',
    attributed_mw double COMMENT 'The suppression of that hour times the share of the cell in the capacity'""",
)

HEX_WEATHER = Table(
    "gold",
    "hex_hour_weather",
    "Hourly weather at the centre of each H3 cell, weighted from its three nearest stations.",
    """h3_cell string COMMENT 'H3 index in hexadecimal',
    market_hour timestamp_ntz COMMENT 'Start of the hour in market time, UTC+10',
    stations bigint COMMENT 'How many of the three stations had any value',
    temp_c double COMMENT 'Temperature',
    cloud_pct double COMMENT 'Cloud cover, 0 to 100',
    irradiance_wm2 double COMMENT 'Sunshine'""",
    dated_by="market_hour",
)

BACKFILL_REQUESTS = Table(
    "gold",
    "network_backfill_requests",
    "The days to fetch again because a power series still has a gap on them, as backfill requests.",
    """request_id bigint COMMENT 'A hash of the network and the range',
    network_code string COMMENT 'The network to ask for',
    run_kind string COMMENT 'Always backfill',
    range_start timestamp_ntz COMMENT 'The first midnight of the range, in market time',
    range_end timestamp_ntz COMMENT 'The midnight after its last day',
    max_days int COMMENT 'The longest range that the service answers'""",
)

ALL = (
    *RAW.values(),
    *CLEANED.values(),
    *QUARANTINE.values(),
    REFUSED_FILES,
    FILE_MANIFEST,
    FILE_LOADS,
    OBSERVATIONS,
    STATIONS,
    INSTALLATIONS,
    INSTALLATION_QUARANTINE,
    BOUNDARIES,
    BOUNDARY_QUARANTINE,
    RUN_LOG,
    MINIMUM_DEMAND,
    DAILY_ENERGY,
    POSTCODE_CAPACITY,
    SOLAR_LAYER,
    UNPLACED_SOLAR,
    HEX_SOLAR_LAYER,
    HEX_SUPPRESSION,
    HEX_WEATHER,
    BACKFILL_REQUESTS,
)
