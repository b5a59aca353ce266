"""Join rooftop power to demand from the same data pull, across two feeds that arrive independently."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.cleaning import readings
from gridlake.jobs.revision import IncrementalUpdate
from gridlake.metrics.demand import with_suppression
from gridlake.operators.selection import null_safe_anti_join, union_by_name
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import DEMAND, POWER, ROOFTOP
from gridlake.sources.lakehouse import Lakehouse, Table
from gridlake.streaming import batches

# Files from the same pull land within this many minutes of each other.
PULL_TOLERANCE_MINUTES = 10

_VERSION_COLUMNS = [
    "market_time",
    "network_region",
    "dataset",
    "landed_utc",
    *POWER.measures,
    *DEMAND.measures,
]

SEEN_VERSIONS = Table(
    "silver",
    "region_feed_versions",
    "Every distinct version of a rooftop or demand reading that the feeds have delivered.",
    """market_time timestamp_ntz, network_region string, dataset string, landed_utc timestamp_ntz,
    power_mw double, demand_mw double, demand_gross_mw double,
    first_load string COMMENT 'The batch that first delivered it'""",
    dated_by="market_time",
)

PAIRS = Table(
    "silver",
    "region_rooftop_demand",
    "Rooftop power beside the demand of the same region, instant and pull, revisions included.",
    """network_region string, market_time timestamp_ntz, power_landed_utc timestamp_ntz,
    demand_landed_utc timestamp_ntz, rooftop_mw double, demand_mw double, suppression_mw double""",
)


def start_pairing(
    lake: Lakehouse,
    power_feed: DataFrame,
    demand_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each matched pair to `PAIRS` once, in the batch where its second record arrives.

    Spark's stream-stream join would have to keep every row in executor state indefinitely, or else
    drop matches when a feed falls behind its watermark.
    """
    rooftop = readings.get_valid_rows(
        power_feed.filter(F.col("fueltech") == ROOFTOP), POWER
    )
    combined = union_by_name(
        [
            rooftop.withColumn("dataset", F.lit(POWER.name)),
            readings.get_valid_rows(demand_feed, DEMAND).withColumn(
                "dataset", F.lit(DEMAND.name)
            ),
        ]
    )
    return batches.start(
        combined.select(*_VERSION_COLUMNS),
        lake,
        "pairing",
        partial(pair_batch, lake),
        every,
    )


def pair_batch(lake: Lakehouse, versions: DataFrame, load_id: str) -> None:
    """Record the versions first seen in this batch, and write the pairs that include at least one of them."""
    versions = materialize(versions.distinct().withColumn("first_load", F.lit(load_id)))
    update = IncrementalUpdate(lake, versions)
    previous_versions = update.stored(SEEN_VERSIONS).filter(
        F.col("first_load") != load_id
    )
    lake.write_load(
        SEEN_VERSIONS,
        null_safe_anti_join(versions, previous_versions, _VERSION_COLUMNS),
        load_id,
    )
    pairs = _join_within_pull(update.stored(SEEN_VERSIONS))
    lake.write_load(
        PAIRS, pairs.filter(F.greatest("power_load", "demand_load") == load_id), load_id
    )


def _join_within_pull(versions: DataFrame) -> DataFrame:
    """Join power and demand versions that landed within the pull tolerance. The join key includes a
    landing-time bucket to avoid comparing every combination of a reading's versions."""
    tolerance = f"INTERVAL {PULL_TOLERANCE_MINUTES} MINUTES"

    def to_bucket(time_expr: str) -> str:
        return (
            f"({time_expr} - TIMESTAMP_NTZ '0000-01-01 00:00:00') div ({tolerance} * 2)"
        )

    power = versions.filter(F.col("dataset") == POWER.name).selectExpr(
        "market_time",
        "network_region",
        f"explode(array({to_bucket(f'landed_utc - {tolerance}')}, {to_bucket(f'landed_utc + {tolerance}')})) AS slot",
        "landed_utc AS power_landed_utc",
        "power_mw AS rooftop_mw",
        "first_load AS power_load",
    )
    demand = with_suppression(
        versions.filter(F.col("dataset") == DEMAND.name)
    ).selectExpr(
        "market_time",
        "network_region",
        f"{to_bucket('landed_utc')} AS slot",
        "landed_utc AS demand_landed_utc",
        "demand_mw",
        "suppression_mw",
        "first_load AS demand_load",
    )
    return power.join(demand, ["market_time", "network_region", "slot"]).filter(
        f"abs(power_landed_utc - demand_landed_utc) <= {tolerance}"
    )
