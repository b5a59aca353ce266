"""Clients for the market data API, either live or replaying saved responses.

A request specifies a network, a dataset and a market time range. A response is a row of the
`api_responses` table: the request, its fetch time, the HTTP status and the nested series.
"""

import json
import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import register_pickle_by_value
from gridlake.sources.inputs import SCHEMAS

register_pickle_by_value(__name__)

REQUEST_KEY = ("network_code", "dataset", "date_start", "date_end")
HTTP_OK = 200
NO_RESPONSE_STATUS = 0

# The metrics and groupings to request. Power is grouped by fuel rather than fuel group, because the
# group merges rooftop solar with solar farms.
DATASET_REQUEST_PARAMS = {
    "power": {"metrics": ("power",), "grouping": ("network_region", "fueltech")},
    "demand": {"metrics": ("demand", "demand_gross"), "grouping": ("network_region",)},
}


class MarketService(Protocol):
    def replies(self, requests_df: DataFrame) -> DataFrame:
        """Return responses to the requests. May include failed, duplicate and unrequested responses."""


@dataclass(frozen=True)
class SavedReplies:
    """Replays saved responses without calling the API."""

    responses: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> "SavedReplies":
        """Read responses stored as Parquet, JSON Lines or ORC using the declared nested schema."""
        return cls(
            spark.read.load(
                str(path), file_format, SCHEMAS["api_responses"], mode="FAILFAST"
            )
        )

    def replies(self, requests_df: DataFrame) -> DataFrame:
        return self.responses


@dataclass(frozen=True)
class LiveService:
    """Calls `fetch` on the executors, with at most `connections` concurrent requests.

    `fetch` takes the keywords `network_code`, `date_start`, `date_end`, `interval`, `metrics` and
    `grouping`, and returns an HTTP status and the series as nested lists and dicts. A point's
    `ts` is either a string or a datetime, which is serialised to ISO 8601 with its own offset.

    `fetch` should load its credentials on the executor to keep them out of query plans and tables.
    If it raises an `OSError`, such as a timeout, only that request fails. A retried task
    resends its requests.
    """

    fetch: Callable[..., tuple[int, list | None]]
    interval: str = "1h"
    connections: int = 4
    pause_seconds: float = 1.0

    def replies(self, requests_df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS["api_responses"])
        requests_with_id_df = requests_df.select(
            F.xxhash64(*REQUEST_KEY).alias("response_id"), *REQUEST_KEY
        )
        fetch_partition = partial(
            _fetch_responses,
            self.fetch,
            self.interval,
            self.pause_seconds,
            to_arrow_schema(schema),
        )
        # Materialize eagerly so that downstream actions don't call the API again.
        return materialize(
            requests_with_id_df.repartition(self.connections).mapInArrow(
                fetch_partition, schema
            )
        )


def _fetch_responses(
    fetch: Callable,
    interval: str,
    pause_seconds: float,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    requests = (request for batch in batches for request in batch.to_pylist())
    for index, request in enumerate(requests):
        if index:
            time.sleep(pause_seconds)
        params = {
            name: request[name] for name in REQUEST_KEY if name != "dataset"
        } | DATASET_REQUEST_PARAMS[request["dataset"]]
        try:
            status, series = fetch(**params, interval=interval)
        except OSError as error:
            logging.getLogger(__name__).warning("no reply to %s: %s", request, error)
            status, series = NO_RESPONSE_STATUS, None
        series = json.loads(json.dumps(series, default=datetime.isoformat))
        fetched_utc = datetime.now(UTC).replace(tzinfo=None)
        response = {
            **request,
            "fetched_utc": fetched_utc,
            "http_status": status,
            "series": series,
        }
        yield pa.RecordBatch.from_pylist([response], schema)
