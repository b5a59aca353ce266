"""Small synthetic input tables for tests, with a high proportion of edge cases.

Values come from short lists, so ties and duplicates are common. Timestamps span a year boundary and the
DST transitions of the test session's time zone, and coordinates straddle the equator and prime meridian.
"""

import math
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake.sources.inputs import SCHEMAS
from tests.support import INFINITY, NAN, make_arrow_table, parse_datetime

REGIONS = ["R1", "R2", "r2", "Ré 3"]
FUELS = ["solar_rooftop", "solar_utility", "battery", "kite"]
POSTCODES = [f"{number:04d}" for number in range(12)]
DAYS = [
    parse_datetime(day)
    for day in ("2024-03-09", "2024-03-10", "2024-03-11", "2024-03-31", "2024-04-01")
] + [
    parse_datetime(day)
    for day in (
        "2024-11-03",
        "2024-12-31",
        "2025-01-01",
        "2025-01-02",
        "2025-03-09",
        "2025-03-10",
    )
]
HOURS = [day + timedelta(hours=hour) for day in DAYS for hour in range(24)]
LANDING_TIMES = [
    parse_datetime("2025-03-10 16:30") + timedelta(minutes=minutes)
    for minutes in (-900, -11, -10, 0)
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "interval",
    "2025-02-29T10:00:00",
    "2024-03-10T24:00:00",
    "2024-03-10 10:00:00",
    "2024-03-10T10:00:00+18:01",
    "2024-03-10T10:00:00.5",
    " 2024-03-10T10:00:00",
    "2024-03-10T10:00:00z",
]
LABELS = {
    "power": ["R1|wind", "R1|solar_rooftop", 'R,"2"| a|b', "|", "R1"],
    "demand": ["R1", " R,2", ""],
}
HEADERS = {
    "power_region_fueltech": [
        "interval,network_region,fueltech,power",
        "fueltech,interval,network_region,power",
        "interval,network_region,power",
        '"interval",network_region,fueltech,power,power',
    ],
    "demand_region": [
        "interval,network_region,demand,demand_gross",
        "interval,network_region,demand_gross,demand",
        "interval,network_region,Demand",
        "",
    ],
}


class EdgeCaseTables:
    """Seeded test data generator. Each public method produces the rows of the table it is named after."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice

    def _mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return (
            self._pick(edge_cases)
            if self._random.random() < edge_case_rate
            else default
        )

    def _text(self, time: datetime) -> str | None:
        offsets = {
            "+10:00": 0,
            "": 0,
            "Z": -600,
            "+09:30": -30,
            "-00:30": -630,
            "-18:00": -1680,
            "+18:00": 480,
        }
        offset = self._pick(list(offsets))
        return self._mostly(
            (time + timedelta(minutes=offsets[offset])).isoformat() + offset,
            MALFORMED_TIMESTAMPS,
            0.03,
        )

    def _megawatts(self, edge_case_rate: float = 0.1) -> float | None:
        return self._mostly(
            self._random.randint(-2, 12) * 12.5,
            [None, NAN, INFINITY, -INFINITY],
            edge_case_rate,
        )

    def _versions(self, counts: list[int]):
        for hour in HOURS:
            for _ in range(self._pick(counts)):
                time = hour + timedelta(minutes=self._mostly(0, [5, 30], 0.3))
                yield self._text(time), self._pick(["a.csv", "B.csv"]), self._pick(
                    LANDING_TIMES
                )

    def power_readings(self):
        for region, fuel in product(REGIONS[:3], FUELS):
            for raw_timestamp, *file_metadata in self._versions([0, 1, 1, 2, 3]):
                series_key = (
                    self._mostly(name, [None, ""], 0.02) for name in (region, fuel)
                )
                yield raw_timestamp, *series_key, self._megawatts(), *file_metadata
        yield "", "R1", "", NAN, "N0/recent/power_region_fueltech_loaded.csv", LANDING_TIMES[
            0
        ]

    def demand_readings(self):
        for region, counts in zip(
            REGIONS, ([2, 4], [2, 3], [0, 1, 1], [0, 0, 0, 1]), strict=True
        ):
            for raw_timestamp, *file_metadata in self._versions(counts):
                region_name = self._mostly(region, [None, ""], 0.02)
                yield raw_timestamp, region_name, self._megawatts(
                    0.03
                ), self._megawatts(), *file_metadata

    def fueltechs(self):
        return [
            ("solar_rooftop", "solar"),
            ("solar_utility", "solar"),
            ("battery", "unmapped"),
        ]

    def _ranges(self):
        starts = [DAYS[0], DAYS[0] + timedelta(hours=6), DAYS[1], DAYS[2]]
        recent_end = parse_datetime("2024-03-10 02:00")
        return [(start, start + timedelta(days=1)) for start in starts] + [
            (recent_end - timedelta(days=7), recent_end)
        ]

    def ingest_requests(self):
        bounds = [
            None,
            DAYS[0],
            DAYS[0] + timedelta(hours=6),
            DAYS[2] + timedelta(days=1),
            DAYS[5],
        ]
        backfill_requests = [
            (
                network,
                "backfill",
                LANDING_TIMES[0],
                start,
                end,
                self._pick([1, 1, 1, None, 0, -1, 7]),
            )
            for network, start, end in product(["N0", "N1", "N 2+%"], bounds, bounds)
        ]
        recent_requests = [
            (network, "recent", parse_datetime(time), None, None, None)
            for network in ("N0", "N1", "N 2+%", "silent")
            for time in (
                "2024-03-09 16:30:07",
                "2024-03-09 16:30:07.5",
                "2024-03-09 16:59:59",
            )
        ]
        return [
            (request_id, *request)
            for request_id, request in enumerate(backfill_requests + recent_requests)
        ]

    def _series(self, dataset: str):
        def inject_missing(items: list):
            return self._mostly(
                [self._mostly(item, [None]) for item in items], [None, []], 0.08
            )

        def make_result(metric: str | None):
            default_name = (
                f"{metric}_{self._pick(LABELS.get(dataset, LABELS['demand']))}"
            )
            name = self._mostly(
                default_name, [None, "demand_gross_R1", "Power_R1|wind"], 0.2
            )
            points = [
                {
                    "ts": self._text(self._pick(HOURS[9:12])),
                    "reading": self._megawatts(),
                }
                for _ in range(8)
            ]
            return {"result_name": name, "points": inject_missing(points)}

        metrics = (
            ["power", "energy", None]
            if dataset == "power"
            else ["demand_gross", "demand", "demand", "price"]
        )
        return inject_missing(
            [
                {
                    "metric": name,
                    "results": inject_missing([make_result(name) for _ in range(3)]),
                }
                for name in metrics
            ]
        )

    def api_responses(self):
        calls = product(
            ["N0", "N1", "N 2+%"],
            ["power", "demand", "price"],
            self._ranges(),
            range(2),
        )
        for response_id, (network, dataset, bounds, _) in enumerate(calls, -20):
            status = self._mostly(200, [429, 500], 0.3)
            yield response_id, network, dataset, *bounds, self._pick(
                LANDING_TIMES[:2]
            ), status, self._series(dataset)

    def _line(self, prefix: str) -> str | None:
        raw_numbers = [
            "1.5",
            "-2",
            "+3.",
            ".5",
            "1E2",
            "",
            "nan",
            "Infinity",
            "1d",
            " 1",
            '"4"',
            '"1,5"',
            "0x1",
        ]
        fuel_or_demand = self._pick(
            FUELS if prefix.startswith("power") else raw_numbers
        )
        region = self._mostly(self._pick(REGIONS), ["", '""', '"R,1"', " R1"], 0.2)
        fields = [
            self._text(self._pick(HOURS[8:17])) or "",
            region,
            fuel_or_demand,
            self._pick(raw_numbers),
            "extra",
        ]
        csv_line = ",".join(fields[: self._mostly(4, [1, 2, 3, 5], 0.2)])
        return self._mostly(
            csv_line,
            [None, "", " \t", ",,,", "#note", HEADERS[prefix][0], 'x,"cut, short'],
        )

    def landed_lines(self):
        date_ranges = [
            "20240309_20240310",
            "20240310_20240311",
            "20240305_20240312",
            "20240401_20240402",
            "20240230_20240301",
            "20240402_20240401",
        ]
        for network, prefix, date_range in product(
            ["N0", "N 2+%", "deep/er"], HEADERS, date_ranges
        ):
            path = f"{network}/backfill/{prefix}_{date_range}.csv{self._mostly('', ['.tmp'], 0.15)}"
            header = self._mostly(HEADERS[prefix][0], [*HEADERS[prefix][1:], None], 0.4)
            lines = list(
                enumerate([header, *(self._line(prefix) for _ in range(25))], 1)
            )
            for line_number, text in self._mostly(
                lines, [[(0, None)], lines[:1], [(2, header), *lines[2:]]], 0.2
            ):
                yield path, line_number, text, self._pick(
                    LANDING_TIMES[: 1 + len(path) % 4]
                )
        loaded_file_lines = [
            HEADERS["power_region_fueltech"][0],
            ",R1,,",
            ",R1,,1",
            ",R1,,1",
        ]
        for line_number, text in enumerate(loaded_file_lines, 1):
            yield "N0/recent/power_region_fueltech_loaded.csv", line_number, text, LANDING_TIMES[
                3
            ]

    def weather_obs(self):
        locations = [
            (0.05, 0.05),
            (0.05, 0.05),
            (-0.2, 0.11),
            (0.3, -0.21),
            (179.9, 60.0),
            (-999.0, 0.0),
            (None, NAN),
        ]
        for (station_id, location), hour in product(enumerate(locations), HOURS):
            for _ in range(self._pick([0, 1, 1, 1, 2])):
                observed_utc = hour + timedelta(
                    hours=-10, minutes=self._mostly(0, [30])
                )
                received_utc = observed_utc + timedelta(
                    hours=self._pick([-1, 1, 1, 24, 25, 900])
                )
                measurements = (
                    self._mostly(
                        float(self._pick(choices)), [None, NAN, -999.0, 1501.0]
                    )
                    for choices in (
                        [-60, -0.1, 0, 14, 25, 60],
                        [0, 25, 99, 100],
                        [0, 300, 800, 1500],
                    )
                )
                region = self._mostly(REGIONS[station_id % 3], [None, "R1"])
                yield station_id, observed_utc, received_utc, *measurements, region, *self._mostly(
                    location, [(None, 1.0)]
                )

    def installations(self):
        months = [date(2023, month, 1) for month in (1, 2, 12)] + [
            date(2024, month, 17) for month in (1, 2, 3, 12)
        ]
        releases = [
            date(2023, 3, 15),
            date(2024, 1, 31),
            date(2024, 3, 1),
            date(2025, 3, 15),
        ]
        for postcode, technology, month in product(
            [*POSTCODES, "0", None], ["solar", "battery", "wind"], [*months, None]
        ):
            for _ in range(self._pick([0, 0, 1, 3])):
                capacity_kw = self._mostly(
                    self._pick([0.0, 20.0, 300.0]), [None, NAN, -5.0], 0.2
                )
                edition = self._pick([2016, 2021, 2021, 2011])
                yield postcode, technology, month, self._pick(
                    releases
                ), capacity_kw, self._pick([None, 1, 4]), edition, "all.csv"

    def _star(self, lon: float, lat: float, max_radius: float) -> str:
        angles = [(i + self._random.random() * 0.8) * math.pi / 4.5 for i in range(9)]
        radii = [max_radius * self._random.uniform(0.5, 1) for _ in angles]
        points = [
            f"{lon + radius * math.cos(angle):.5f} {lat + radius * math.sin(angle):.5f}"
            for angle, radius in zip(angles, radii, strict=True)
        ]
        return (
            f"({', '.join([*points, points[-1], points[0]][:: self._pick([1, -1])])})"
        )

    def _place(self, postcode: str) -> tuple[float, float]:
        return int(postcode) % 4 * 0.08 - 0.12, int(postcode) // 4 * 0.08 - 0.08

    def boundaries(self):
        rows = []
        for edition, postcode in product((2016, 2021, 2021), POSTCODES[1:]):
            (lon, lat), max_radius = self._place(postcode), self._pick(
                [0.002, 0.05, 0.12]
            )
            exterior = self._star(lon, lat, max_radius)
            hole = self._star(lon, lat, max_radius / 4)
            exclave = self._star(lon + 0.4, lat, 0.02)
            wkt_variants = [
                f"POLYGON({exterior})",
                f"polygon ( {exterior} ,\n{hole})",
                f"MULTIPOLYGON (({exterior}, {hole}), ({exclave}))",
            ]
            rows.append(
                (
                    "postcode",
                    edition,
                    self._mostly(postcode, [None]),
                    self._pick(wkt_variants),
                )
            )
        invalid_wkts = [
            None,
            "POLYGON EMPTY",
            "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))",
            "POLYGON ((0 0, 1 0, 1 1))",
        ]
        rows += [
            ("postcode", 2021, postcode, wkt)
            for postcode, wkt in zip(POSTCODES, invalid_wkts, strict=False)
        ]
        polygon_with_hole = "POLYGON ((0 -0.1, 0.2 -0.1, 0.2 0.1, 0 0.1, 0 -0.1), (0.05 0, 0.1 0, 0.1 0.05, 0.05 0))"
        rows += [
            ("postcode", 2021, "0", "POLYGON ((0 0, 0.3 0, 0.3 0.3, 0 0.3, 0 0))"),
            ("region", 2021, "R1", polygon_with_hole),
            (
                "region",
                2021,
                "R2",
                "POLYGON ((0 -0.1, -0.2 -0.1, -0.2 0.1, 0 0.1, 0 -0.1))",
            ),
            ("region", 2021, "r2", f"POLYGON ({self._star(0.1, 0.1, 0.15)})"),
            ("region", 2021, "far", f"POLYGON ({self._star(-70, 45, 0.1)})"),
            ("region", 2016, "Ré 3", f"POLYGON ({self._star(0, 0, 0.1)})"),
        ]
        return [(boundary_id, *row) for boundary_id, row in enumerate(rows)]

    def postcode_crosswalk(self):
        weights = [None, NAN, 0.0, -1.0, 0.2, 0.5, 1.0, 3.0]
        return [
            (self._pick(POSTCODES), self._pick([*POSTCODES, None]), self._pick(weights))
            for _ in range(28)
        ]

    def dwelling_blocks(self):
        edge_case_coords = [
            (None, 0.0),
            (-999.0, -999.0),
            (NAN, NAN),
            (0.0, 0.03),
            (0.2, 0.1),
            (0.1, 0.02),
            (0.07, 0.0),
        ]
        for block_id in range(300):
            postcode = self._pick(POSTCODES[:9])
            coords = [
                round(self._random.gauss(coord, 0.03), 5)
                for coord in self._place(postcode)
            ]
            dwellings = self._pick([None, -3, 0, 7, 40])
            yield block_id, self._mostly(postcode, [None]), *self._mostly(
                coords, edge_case_coords, 0.15
            ), dwellings

    def network_regions(self):
        return [("R1", "N0"), ("r2", "N0"), ("Ré 3", "N0"), ("silent", "N1")]

    def run_log(self):
        for _ in range(200):
            start = self._pick(DAYS) + timedelta(hours=1)
            job = self._pick(["load", "clean", "doomed"])
            end = start + timedelta(seconds=self._pick([0.25, 7200]))
            status = self._pick(["failed", "Success"] + ["success"] * (job != "doomed"))
            yield job, start, end, self._pick([0, 5]), self._pick([0, 5]), status


def write(folder: Path, seed: int = 1) -> str:
    """Write all tables as Parquet. Requires an active Spark session to parse their DDL schemas."""
    tables = EdgeCaseTables(seed)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            make_arrow_table(schema, getattr(tables, name)()),
            folder / f"{name}.parquet",
        )
    return str(folder)
