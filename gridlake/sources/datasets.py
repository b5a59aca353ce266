"""Definitions of the power and demand datasets, including their file naming conventions and headers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.csv_fields import to_number
from gridlake.functions.values import ColumnOrName, non_empty


@dataclass(frozen=True)
class Dataset:
    """A dataset of readings: `series` columns identify the time series and `values` columns hold megawatts."""

    name: str
    file_prefix: str
    series: tuple[str, ...]
    values: tuple[str, ...]

    @property
    def header_names(self) -> tuple[str, ...]:
        return ("interval", *self.series, *self.values)

    @property
    def header(self) -> str:
        return ",".join(self.header_names)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return ("interval_text", *self.series)

    @property
    def columns(self) -> tuple[str, ...]:
        """Raw table column names, in CSV field order."""
        return (*self.text_columns, *self.values)

    @property
    def key(self) -> tuple[str, ...]:
        """The unique key of a cleaned reading. Time comes first because it is the most selective column."""
        return ("market_time", *self.series)

    @property
    def measures(self) -> tuple[str, ...]:
        """Value column names in the cleaned tables, including the unit suffix."""
        return tuple(f"{value}_mw" for value in self.values)

    @property
    def precedence(self) -> tuple[str, ...]:
        """Ordering columns for deduplication. The version of a reading that sorts highest is current."""
        return ("landed_utc", "source_file", *self.measures)

    def typed_fields(self, fields: ColumnOrName) -> list[Column]:
        """Parse a field array into raw columns by position. Missing or empty fields and invalid numbers become null."""
        return [
            (to_number if column in self.values else non_empty)(
                F.get(fields, index)
            ).alias(column)
            for index, column in enumerate(self.columns)
        ]


# File name prefixes and column names of landed files.
POWER = Dataset(
    "power", "power_region_fueltech", ("network_region", "fueltech"), ("power",)
)
DEMAND = Dataset(
    "demand", "demand_region", ("network_region",), ("demand", "demand_gross")
)
DATASETS = (POWER, DEMAND)

# The ordered union of both datasets' columns.
ALL_COLUMNS = tuple(dict.fromkeys(POWER.columns + DEMAND.columns))

# Grouping and join keys for readings.
REGION_KEY = ["network_region"]
REGION_HOUR_KEY = ["network_region", "market_hour"]
REGION_DAY_KEY = ["network_region", "market_day"]

# The market's fueltech codes for rooftop and utility-scale solar.
ROOFTOP = "solar_rooftop"
UTILITY_SOLAR = "solar_utility"


def dataset_of(file_path: ColumnOrName) -> Column:
    """Infer the dataset name from the file name, ignoring its folder. Return null for unrecognised files."""
    file_name = F.substring_index(file_path, "/", -1)
    candidates = [
        F.when(file_name.startswith(f"{d.file_prefix}_"), d.name) for d in DATASETS
    ]
    return F.when(file_name.endswith(".csv"), F.coalesce(*candidates))


def per_dataset(value_fn: Callable[[Dataset], Column | str | int]) -> Column:
    """Return a column with the result of `value_fn` for the dataset named in each row's `dataset` column."""
    return F.coalesce(
        *(F.when(F.col("dataset") == d.name, value_fn(d)) for d in DATASETS)
    )


def expected_header() -> Column:
    """Return the expected CSV header for each row's `dataset`."""
    return per_dataset(lambda dataset: dataset.header)
