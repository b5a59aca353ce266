"""Python reference implementations of the spatial queries, run against the same input tables."""

from collections import Counter, defaultdict
from functools import cached_property
from itertools import product
from statistics import fmean

from gridlake.plans import statements
from tests import plain_geometry as geometry
from tests.support import connect_duckdb


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def summed(pairs) -> dict:
    return {key: sum(values) for key, values in group_by_key(pairs).items()}


def safe_divide(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def centre(cell: tuple[int, int], side: float = 2.0) -> geometry.Point:
    return (cell[0] + 0.5) * side, (cell[1] + 0.5) * side


class SpatialReferenceQueries:
    """Reference queries. Each public method produces the expected rows for the query of the same name."""

    def __init__(self, data_dir):
        self._tables = connect_duckdb(data_dir)

    def _sql(self, statement: str) -> list[tuple]:
        return self._tables.sql(statements.prepend_ctes(statement)).fetchall()

    @cached_property
    def _judged(self) -> list[tuple]:
        rows = self._sql("SELECT * FROM boundaries ORDER BY boundary_id")
        return [(*row, geometry.validate_wkt(row[4])) for row in rows]

    @cached_property
    def _latest(self) -> dict[tuple, tuple]:
        return {
            (layer, edition, code): (boundary_id, wkt)
            for boundary_id, layer, edition, code, wkt, status in self._judged
            if status == "valid" and code is not None
        }

    def _shapes(self, layer: str, edition: int = 2021) -> dict[str, geometry.Shape]:
        return {
            key[2]: geometry.to_shape(wkt)
            for key, (_, wkt) in self._latest.items()
            if key[:2] == (layer, edition)
        }

    def _pieces_of(self, layer: str, side: float = 2.0) -> dict[tuple, float]:
        return {
            (code, cell): km2
            for code, shape in self._shapes(layer).items()
            for cell, km2 in geometry.compute_cell_overlaps(shape, side).items()
        }

    @cached_property
    def _pieces(self) -> dict[tuple, float]:
        return self._pieces_of("postcode")

    @cached_property
    def _centre_inside(self) -> dict[tuple, bool]:
        shapes = self._shapes("postcode")
        return {
            (code, cell): bool(is_inside)
            for code, cells in group_by_key(self._pieces).items()
            for cell, is_inside in zip(
                cells,
                geometry.contains(shapes[code], [*map(centre, cells)]),
                strict=True,
            )
        }

    @cached_property
    def _capacity(self) -> dict[str, float]:
        return dict(
            self._sql(
                """SELECT postcode, round(sum(capacity_kw), 6) FROM current_figures
            WHERE technology = 'solar' AND capacity_kw IS NOT NULL GROUP BY ALL"""
            )
        )

    @cached_property
    def _blocks(self) -> list[tuple]:
        rows = self._sql(
            """SELECT postcode, if(dwellings > 0, dwellings, 0), abs(lon) <= 180 AND abs(lat) <= 90, lon, lat
            FROM dwelling_blocks"""
        )
        return [
            (code, dwellings, geometry.project(lon, lat) if has_valid_coords else None)
            for code, dwellings, has_valid_coords, lon, lat in rows
        ]

    @cached_property
    def _layer(self) -> dict[tuple, tuple]:
        dwellings = summed(
            ((code, (point[0] // 2, point[1] // 2)), count)
            for code, count, point in self._blocks
            if point
        )
        piece_km2 = {
            piece: km2
            for piece, km2 in self._pieces.items()
            if piece[0] in self._capacity
        }
        total_dwellings = summed(
            (piece[0], dwellings.get(piece, 0)) for piece in piece_km2
        )
        total_km2 = summed((piece[0], km2) for piece, km2 in piece_km2.items())
        layer = {}
        for (code, cell), km2 in piece_km2.items():
            count, kw_by_area = (
                dwellings.get((code, cell), 0),
                self._capacity[code] * km2 / total_km2[code],
            )
            kw = (
                self._capacity[code] * count / total_dwellings[code]
                if total_dwellings[code]
                else kw_by_area
            )
            layer[code, cell] = (
                km2,
                count,
                kw,
                "dwellings" if total_dwellings[code] else "area",
                kw_by_area,
            )
        return layer

    @cached_property
    def _cell_kw(self) -> dict[tuple, float]:
        return summed((cell, row[2]) for (_, cell), row in self._layer.items())

    @cached_property
    def _region_cell_kw(self) -> list[tuple]:
        regions_by_cell = group_by_key(
            (cell, (region, km2))
            for (region, cell), km2 in self._pieces_of("region").items()
        )
        rows = []
        for cell, kw in self._cell_kw.items():
            overlaps = regions_by_cell.get(cell, [(None, 1.0)])
            rows += [
                (region, cell, kw * km2 / sum(overlap[1] for overlap in overlaps))
                for region, km2 in overlaps
            ]
        return rows

    @cached_property
    def _stations(self) -> dict[int, geometry.Point]:
        return {row[0]: row[1:] for row in self._sql("SELECT * FROM station_positions")}

    def validate_polygons(self):
        return [(*row[:4], row[5]) for row in self._judged]

    def silver_boundaries_build(self):
        for key, (boundary_id, wkt) in self._latest.items():
            rings = geometry.parse_wkt(wkt)
            sign_counts = Counter(sign for sign, _ in rings)
            bbox = map(float, geometry.bounds(rings))
            yield (
                *key,
                boundary_id,
                sign_counts[1],
                sign_counts[-1],
                *bbox,
                geometry.area(geometry.to_shape(wkt)),
            )

    def unmatched_postcodes(self):
        linked_codes = {
            row[0] for row in self._sql("SELECT old_postcode FROM crosswalk_links")
        }
        codes_with_dwellings = {
            code for code, dwellings, _ in self._blocks if dwellings
        }
        totals_sql = "SELECT edition, postcode, count(*), sum(capacity_kw) FROM current_figures GROUP BY ALL"
        for edition, code, *totals in self._sql(totals_sql):
            problems = {
                "no_shape": ("postcode", edition, code) not in self._latest,
                "no_link": edition == 2016 and code not in linked_codes,
                "no_dwellings": edition == 2021 and code not in codes_with_dwellings,
            }
            yield from (
                (edition, code, problem, *totals)
                for problem, detected in problems.items()
                if detected
            )

    def polygons_to_cells(self):
        for (code, cell), km2 in self._pieces.items():
            yield (
                code,
                *cell,
                km2,
                abs(km2 - 4) <= 1e-6,
                self._centre_inside[code, cell],
            )

    def compact_cells(self):
        blocks = group_by_key(
            ((code, level, ix >> level, iy >> level), km2)
            for (code, (ix, iy)), km2 in self._pieces.items()
            for level in range(6)
        )
        complete_blocks = {
            block for block, areas in blocks.items() if len(areas) == 4 ** block[1]
        }
        for code, level, ix, iy in complete_blocks:
            if (code, level + 1, ix >> 1, iy >> 1) not in complete_blocks:
                yield (code, level, ix, iy, sum(blocks[code, level, ix, iy]))

    def cell_resolution_study(self):
        total_km2 = sum(map(geometry.area, self._shapes("postcode").values()))
        for level in range(5):
            side = 2.0 * 2**level
            pieces = self._pieces_of("postcode", side)
            cells_per_code, codes_per_cell = (
                Counter(piece[index] for piece in pieces).values() for index in (0, 1)
            )
            n_shared_cells = sum(n > 1 for n in codes_per_cell)
            n_single_cell_codes = sum(n == 1 for n in cells_per_code)
            yield (
                level,
                len(pieces),
                len(codes_per_cell),
                n_shared_cells,
                n_single_cell_codes,
                max(cells_per_code),
                len(pieces) * side**2 / total_km2,
            )

    def _overlaps(self, left: dict, right: dict):
        bboxes = [
            [(code, geometry.bounds(shape)) for code, shape in side.items()]
            for side in (left, right)
        ]
        for (a, bbox_a), (b, bbox_b) in product(*bboxes):
            if (
                bbox_a[0] < bbox_b[2]
                and bbox_b[0] < bbox_a[2]
                and bbox_a[1] < bbox_b[3]
                and bbox_b[1] < bbox_a[3]
            ):
                km2 = geometry.intersection_area(left[a], right[b])
                if km2 > 0.001:
                    yield a, b, km2, km2 / geometry.area(left[a]), km2 / geometry.area(
                        right[b]
                    )

    def edition_overlay_crosswalk(self):
        return self._overlaps(self._shapes("postcode", 2016), self._shapes("postcode"))

    def postcode_region_overlay(self):
        for code, region, km2, share, _ in self._overlaps(
            self._shapes("postcode"), self._shapes("region")
        ):
            yield code, region, km2, share, (
                self._capacity[code] * share if code in self._capacity else None
            )

    def dwellings_by_region(self):
        points = [point for _, _, point in self._blocks if point]
        region_by_point = {}
        for region, shape in sorted(self._shapes("region").items(), reverse=True):
            inside_mask = geometry.contains(shape, points)
            region_by_point.update(
                (point, region)
                for point, is_inside in zip(points, inside_mask, strict=True)
                if is_inside
            )
        totals = summed((code, dwellings) for code, dwellings, _ in self._blocks)
        groups = group_by_key(
            ((code, region_by_point.get(point)), dwellings)
            for code, dwellings, point in self._blocks
        )
        for (code, region), dwellings in groups.items():
            yield code, region, len(dwellings), sum(dwellings), safe_divide(
                sum(dwellings), totals[code]
            )

    def postcode_suppression_hotspots(self):
        capacity_by_region = group_by_key(
            (region, (round(self._capacity[code] * share, 6), code))
            for code, region, _, _, share in self.dwellings_by_region()
            if code in self._capacity and share
        )
        min_demand_sql = """SELECT network_region, market_hour, demand_mw, suppression_mw FROM hourly_demand
            WHERE hour(market_hour) BETWEEN 10 AND 15 AND suppression_mw IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY network_region ORDER BY demand_mw, market_hour) = 1"""
        for region, hour, demand, suppression in self._sql(min_demand_sql):
            ranked = sorted(
                (-kw, code) for kw, code in capacity_by_region.get(region, []) if kw > 0
            )
            for rank, (kw, code) in enumerate(ranked[:10], 1):
                share = kw / sum(other_kw for other_kw, _ in ranked)
                yield region, rank, code, -kw, share, hour, demand, suppression * share

    def rooftop_yield_monthly(self):
        shares = group_by_key(
            (row[1], (row[0], row[4])) for row in self.dwellings_by_region() if row[4]
        )
        solar_sql = """SELECT postcode, install_month, capacity_kw FROM current_figures
            WHERE technology = 'solar' AND capacity_kw IS NOT NULL"""
        installations_by_code = group_by_key(
            (row[0], row[1:]) for row in self._sql(solar_sql)
        )
        monthly_sql = """SELECT network_region, date_trunc('month', market_hour)::DATE AS first_day, count(*),
                sum(power_mw), date_diff('month', first_day, (SELECT max(release_date) FROM installations)) <= 12
            FROM hourly_power WHERE fueltech = 'solar_rooftop' AND power_mw IS NOT NULL GROUP BY 1, 2"""
        for region, month, hours, mwh, is_provisional in self._sql(monthly_sql):
            installed_mw = sum(
                kw * share / 1000
                for code, share in shares.get(region, [])
                for install_month, kw in installations_by_code.get(code, [])
                if install_month <= month
            )
            yield region, month, hours, mwh, installed_mw, safe_divide(
                mwh / hours, installed_mw
            ), is_provisional

    def spatial_layer_build(self):
        return [(code, *cell, *row[:4]) for (code, cell), row in self._layer.items()]

    def areal_interpolate(self):
        for cell, rows in group_by_key(
            (cell, row) for (_, cell), row in self._layer.items()
        ).items():
            km2, kw_by_dwellings, kw_by_area = (
                sum(row[index] for row in rows) for index in (0, 2, 4)
            )
            yield (
                *cell,
                len(rows),
                km2,
                kw_by_area,
                kw_by_dwellings,
                kw_by_area - kw_by_dwellings,
            )

    def rollup_cells(self):
        blocks = group_by_key(
            ((level, piece[1][0] >> level, piece[1][1] >> level), piece)
            for piece in self._layer
            for level in range(6)
        )
        for block, pieces in blocks.items():
            sums = (
                sum(self._layer[piece][index] for piece in pieces)
                for index in (2, 1, 0)
            )
            yield (
                *block,
                *sums,
                len({cell for _, cell in pieces}),
                len({code for code, _ in pieces}),
            )

    def cells_to_region(self):
        mw_by_region = summed(
            (region, kw / 1000) for region, _, kw in self._region_cell_kw
        )
        daytime_sql = """SELECT network_region, min(demand_mw), max(suppression_mw) FROM hourly_demand
            WHERE hour(market_hour) BETWEEN 10 AND 15 GROUP BY ALL"""
        extremes = {row[0]: row[1:] for row in self._sql(daytime_sql)}
        for region in [*self._shapes("region"), None]:
            (min_demand, max_suppression), mw = extremes.get(
                region, (None, None)
            ), mw_by_region.get(region, 0.0)
            yield region, mw, min_demand, max_suppression, safe_divide(
                max_suppression, mw
            )

    def spatial_invariants(self):
        pieces_by_code = group_by_key((piece[0], piece) for piece in self._layer)
        for code, shape in self._shapes("postcode").items():
            if code in self._capacity:
                code_pieces, kw, km2 = (
                    pieces_by_code.get(code, []),
                    self._capacity[code],
                    geometry.area(shape),
                )
                allocated_kw = sum(self._layer[piece][2] for piece in code_pieces)
                covered_km2 = sum(
                    self._pieces[piece]
                    for piece in code_pieces
                    if self._centre_inside[piece]
                )
                yield code, kw, allocated_kw, abs(kw - allocated_kw) <= 1e-3, len(
                    code_pieces
                ), 0, km2, covered_km2, covered_km2 >= 0.9 * km2

    def solar_hotspot_clusters(self):
        hotspots = {
            cell: kw for cell, kw in self._cell_kw.items() if round(kw, 6) >= 50
        }
        neighbour_pairs = (
            ((x, y), (x + dx, y + dy))
            for x, y in hotspots
            for dx, dy in product((-1, 0, 1), repeat=2)
        )
        codes_by_cell = group_by_key((cell, code) for code, cell in self._layer)
        for cluster in geometry.find_connected_components(
            hotspots, (pair for pair in neighbour_pairs if pair[1] in hotspots)
        ):
            capacities = [hotspots[cell] for cell in cluster]
            postcodes = {code for cell in cluster for code in codes_by_cell[cell]}
            yield (
                *min(cluster),
                len(cluster),
                sum(capacities),
                max(capacities),
                len(postcodes),
            )

    def postcode_change_groups(self):
        links = [
            ((2016, old), (2021, new))
            for old, new, _ in self._sql("SELECT * FROM crosswalk_links")
        ]
        for group in geometry.find_connected_components(
            {member for link in links for member in link}, links
        ):
            editions = Counter(edition for edition, _ in group)
            change_type = [["one_to_one", "split"], ["merged", "redrawn"]][
                editions[2016] > 1
            ][editions[2021] > 1]
            _, group_id = min(group)
            yield from (
                (*member, group_id, editions[2016], editions[2021], change_type)
                for member in group
            )

    def mass_preserving_smoothing(self):
        piece_km2 = {
            piece: area
            for piece, area in self._pieces.items()
            if self._capacity.get(piece[0], 0) > 0
        }
        cell_km2 = summed((cell, area) for (_, cell), area in piece_km2.items())

        def allocate_capacity(weights: dict) -> dict:
            totals = summed((code, weight) for (code, _), weight in weights.items())
            return {
                piece: self._capacity[piece[0]] * w / totals[piece[0]]
                for piece, w in weights.items()
            }

        initial_kw = kw = allocate_capacity(piece_km2)
        for _ in range(10):
            density = summed(
                (cell, value / cell_km2[cell]) for (_, cell), value in kw.items()
            )
            smoothed = {
                (x, y): fmean(
                    density[cell]
                    for cell in ((x, y), (x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1))
                    if cell in density
                )
                for x, y in density
            }
            kw = allocate_capacity(
                {piece: area * smoothed[piece[1]] for piece, area in piece_km2.items()}
            )
        return [
            (code, *cell, initial_kw[code, cell], kw[code, cell])
            for code, cell in piece_km2
        ]

    def nearest_stations(self):
        for cell in {cell for _, cell in self._pieces}:
            neighbours = geometry.nearest(
                geometry.unproject(*centre(cell)), self._stations, 3
            )
            yield from (
                (*cell, rank, station, km)
                for rank, (km, station) in enumerate(neighbours, 1)
            )

    def idw_interpolate(self):
        hourly_sql = """SELECT station_id, date_trunc('hour', market_time), avg(temp_c)
            FROM current_observations WHERE temp_c IS NOT NULL GROUP BY ALL"""
        temps = group_by_key((row[0], row[1:]) for row in self._sql(hourly_sql))
        for cell in {cell for _, cell in self._pieces_of("postcode", 32.0)}:
            neighbours = geometry.nearest(
                geometry.unproject(*centre(cell, 32.0)), self._stations, 3
            )
            readings_by_hour = group_by_key(
                (hour, (km, temp))
                for km, station in neighbours
                for hour, temp in temps.get(station, [])
            )
            for hour, readings in readings_by_hour.items():
                weighted = [(temp, 1.0) for km, temp in readings if km <= 0.001] or [
                    (temp, km**-2) for km, temp in readings
                ]
                yield (*cell, hour, len(readings), fmean(*zip(*weighted, strict=True)))

    def solar_weighted_region_weather(self):
        weights = summed(
            ((r, (x >> 4, y >> 4)), kw)
            for r, (x, y), kw in self._region_cell_kw
            if r is not None
        )
        weights_by_cell = group_by_key(
            (cell, (region, kw)) for (region, cell), kw in weights.items() if kw > 0
        )
        hourly_sql = "SELECT network_region, market_hour, demand_mw, suppression_mw FROM hourly_demand"
        demand = {row[:2]: row[2:] for row in self._sql(hourly_sql)}
        weighted = group_by_key(
            ((region, hour), (temp, kw))
            for ix, iy, hour, _, temp in self.idw_interpolate()
            for region, kw in weights_by_cell.get((ix, iy), [])
        )
        for key, values in weighted.items():
            temps, capacities = zip(*values, strict=True)
            yield (
                *key,
                len(values),
                sum(capacities),
                fmean(temps, capacities),
                *demand.get(key, (None, None)),
            )


QUERIES = sorted(
    name for name in vars(SpatialReferenceQueries) if not name.startswith("_")
)
