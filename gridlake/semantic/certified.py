"""Certified metrics over the curated tables, and the grains at which they are published.

Metrics are aggregate expressions, so at every grain a ratio is a ratio of sums, never an average of ratios.
"""

from dataclasses import dataclass

from gridlake.jobs import tables
from gridlake.sources.lakehouse import Table


@dataclass(frozen=True)
class Field:
    """A dimension or metric, with its name, SQL expression over a curated table and description."""

    name: str
    sql: str
    meaning: str


@dataclass(frozen=True)
class MetricView:
    """Metrics over one curated table, grouped by a set of dimensions."""

    name: str
    comment: str
    source: Table
    dimensions: tuple[Field, ...]
    metrics: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.dimensions + self.metrics


REGION = Field("network_region", "network_region", "Market region")
MONTH = Field(
    "market_month",
    "trunc(market_day, 'month')",
    "First day of the month, in market time",
)
CLOUD_BAND = Field(
    "sky",
    """CASE WHEN cloud_pct < 25 THEN 'clear' WHEN cloud_pct < 75 THEN 'mixed'
        WHEN cloud_pct >= 75 THEN 'overcast' END""",
    "Cloud at the minimum: clear below 25%, overcast from 75%, else mixed; null without weather",
)
TEMPERATURE_BAND = Field(
    "warmth",
    "CASE WHEN temp_c < 15 THEN 'cold' WHEN temp_c < 25 THEN 'mild' WHEN temp_c >= 25 THEN 'hot' END",
    "Temperature at the minimum: cold below 15 C, hot from 25 C, else mild; null without weather",
)
DAY_TYPE = Field(
    "day_type",
    "if(weekday(market_day) >= 5, 'weekend', 'weekday')",
    "weekday or weekend",
)
POSTCODE = Field("postcode", "postcode", "Postcode as written in the release")
TECHNOLOGY = Field("technology", "technology", "solar, battery, wind or hydro")
YEAR = Field(
    "install_year",
    "trunc(install_month, 'year')",
    "First day of the year of installation",
)

MINIMUM_METRICS = (
    Field("days", "count(*)", "Region days with a daytime demand reading"),
    Field("lowest_demand_mw", "min(demand_mw)", "The lowest daytime demand"),
    Field(
        "lowest_day",
        "min(struct(demand_mw, market_day)).market_day",
        "The first day with that demand",
    ),
    Field("mean_minimum_mw", "avg(demand_mw)", "The mean of the daily minimums"),
    Field(
        "negative_days",
        "count_if(demand_mw < 0)",
        "Days on which rooftops supplied more than was used",
    ),
    Field(
        "suppression_share",
        "try_divide(sum(suppression_mw), sum(demand_gross_mw))",
        "The share of gross demand hidden from the grid at the daily minimums",
    ),
)

ENERGY_METRICS = (
    Field("demand_mwh", "sum(demand_mwh)", "Energy drawn from the grid"),
    Field(
        "rooftop_mwh",
        "sum(rooftop_mwh)",
        "Energy from rooftop solar, without solar farms",
    ),
    Field(
        "rooftop_share",
        "try_divide(sum(rooftop_mwh), sum(generation_mwh))",
        "Rooftop solar as a share of all generation",
    ),
    Field(
        "completeness",
        "avg(demand_hours) / 24",
        "The share of hours that have a demand reading",
    ),
)

CAPACITY_METRICS = (
    Field(
        "installed_kw",
        "sum(added_kw)",
        "Capacity reported so far; recent months undercount",
    ),
    Field(
        "settled_kw",
        "if(bool_or(provisional), NULL, sum(added_kw))",
        "The same, but null if any month still undercounts. Use this for trends",
    ),
)

VIEWS = (
    MetricView(
        "region_minimum_metrics",
        "Minimum daytime demand per region.",
        tables.MINIMUM_DEMAND,
        (REGION,),
        MINIMUM_METRICS,
    ),
    MetricView(
        "region_month_minimum_metrics",
        "Minimum daytime demand per region and month.",
        tables.MINIMUM_DEMAND,
        (REGION, MONTH),
        MINIMUM_METRICS,
    ),
    MetricView(
        "weather_minimum_metrics",
        "Minimum daytime demand by the weather at that hour.",
        tables.MINIMUM_DEMAND,
        (CLOUD_BAND, TEMPERATURE_BAND),
        MINIMUM_METRICS,
    ),
    MetricView(
        "day_type_minimum_metrics",
        "Minimum daytime demand per region on weekdays and weekends.",
        tables.MINIMUM_DEMAND,
        (REGION, DAY_TYPE),
        MINIMUM_METRICS,
    ),
    MetricView(
        "region_month_energy_metrics",
        "Energy per region and month.",
        tables.DAILY_ENERGY,
        (REGION, MONTH),
        ENERGY_METRICS,
    ),
    MetricView(
        "postcode_capacity_metrics",
        "Small-scale capacity per postcode and technology.",
        tables.POSTCODE_CAPACITY,
        (POSTCODE, TECHNOLOGY),
        CAPACITY_METRICS,
    ),
    MetricView(
        "year_capacity_metrics",
        "Small-scale capacity added per technology and year.",
        tables.POSTCODE_CAPACITY,
        (TECHNOLOGY, YEAR),
        CAPACITY_METRICS,
    ),
)
