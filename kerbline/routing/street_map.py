"""Combines the gazetteer and street graphs to route between named places or zones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from kerbline.functions.text import format_path
from kerbline.operators.enrichment import build_zone_places
from kerbline.operators.skew import salted_join
from kerbline.routing.geocoding import REGION_SUFFIX, Geocoder
from kerbline.routing.nearest import NodeIndex
from kerbline.routing.network import (
    DRIVE,
    GRAPH_COLUMNS,
    JOURNEY_KEY,
    MM_PER_METRE,
    junctions,
    street_segments,
)
from kerbline.routing.paths import ROUTES_PER_JOURNEY, k_shortest_paths
from kerbline.routing.tiles import MAX_TILE_EDGES, partition_into_tiles
from kerbline.session import run_concurrently
from kerbline.storage import materialize

ROLES = ("origin", "destination")

_REQUEST_COLUMNS = ("request_id", "requested_at", "area")


def explode_request_endpoints(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and unpivot to one row per endpoint, with its ``role`` and ``text``."""
    distinct_requests = requests.select(*_REQUEST_COLUMNS, *ROLES).distinct()
    return distinct_requests.unpivot(
        list(_REQUEST_COLUMNS), list(ROLES), "role", "text"
    )


@dataclass(frozen=True)
class MapOptions:
    """The network type, optional place name suffix and maximum number of edges per tile."""

    network_type: str = DRIVE
    suffix: str = REGION_SUFFIX
    tile_edges: int = MAX_TILE_EDGES


DEFAULT_MAP_OPTIONS = MapOptions()


class StreetMap:
    """Street ``segments``, their tiled ``graph`` and a geocoder, reusable across searches.

    ``area`` filters the streets, and ``only`` filters place names as in :class:`Geocoder`.
    ``carry`` lists segment columns to retain in addition to those required for routing.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        gazetteer: DataFrame,
        options: MapOptions = DEFAULT_MAP_OPTIONS,
        *,
        area: str | None = None,
        only: DataFrame | None = None,
        carry: Sequence[str] = (),
    ):
        spark = nodes.sparkSession
        segments = street_segments(nodes, edges, options.network_type, area)
        self.options = options
        self.segments, self._geocoder = run_concurrently(
            spark,
            lambda: materialize(segments.select(*GRAPH_COLUMNS, *carry)),
            lambda: Geocoder(gazetteer, options.suffix, only),
        )
        self.graph, self._junctions = run_concurrently(
            spark,
            lambda: partition_into_tiles(self.segments, tile_edges=options.tile_edges),
            lambda: NodeIndex(junctions(self.segments), within="area"),
        )

    def snap_requests(self, requests: DataFrame) -> DataFrame:
        """Materialize each distinct request with its ``origin_node`` and ``destination_node``.

        A node is null if its text cannot be geocoded or the request's area has no streets.
        """
        geocoded = self._geocoder.locate(explode_request_endpoints(requests), "text")
        endpoints = materialize(
            geocoded.select(*_REQUEST_COLUMNS, "role", "lat", "lon")
        )
        nearest = {
            role: F.min(when(col("role") == role, col("candidate"))) for role in ROLES
        }
        node_cols = (
            candidate["node_id"].alias(f"{role}_node")
            for role, candidate in nearest.items()
        )
        all_requests = endpoints.filter(col("role") == ROLES[0]).select(
            *_REQUEST_COLUMNS
        )
        candidates = self._junctions.candidates(endpoints).unionByName(
            all_requests, allowMissingColumns=True
        )
        return materialize(candidates.groupBy(*_REQUEST_COLUMNS).agg(*node_cols))

    def snap_zones(self, zones: DataFrame, aliases: DataFrame, area: str) -> DataFrame:
        """Materialize the nearest ``node_id`` in ``area`` for each zone with a geocoded place.

        A zone with several places is represented by the one with the lowest place id.
        """
        places = self._geocoder.locate(build_zone_places(zones, aliases), "place")
        zone_points = places.groupBy("zone_id").agg(
            lit(area).alias("area"),
            min_by("lat", "place_id").alias("lat"),
            min_by("lon", "place_id").alias("lon"),
        )
        snapped = self._junctions.snap(materialize(zone_points))
        return materialize(snapped.select("zone_id", "area", "node_id"))

    def routes(self, journeys: DataFrame, k: int = ROUTES_PER_JOURNEY) -> DataFrame:
        """Return ``k_shortest_paths`` with ``length_m`` and the nodes as a ``path`` string."""
        return k_shortest_paths(self.graph, journeys, k).withColumns(
            {"length_m": col("cost") / MM_PER_METRE, "path": format_path("nodes")}
        )

    def with_routes(self, df: DataFrame, k: int = ROUTES_PER_JOURNEY) -> DataFrame:
        """Join ``df`` to its :meth:`routes` on the journey key, searching each journey once."""
        return salted_join(df, self.routes(df, k), JOURNEY_KEY, df.columns)
