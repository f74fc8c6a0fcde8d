"""Geocoding of free-text place names to coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from kerbline.functions.text import normalize_place_name
from kerbline.operators.cleaning import drop_incomplete
from kerbline.operators.skew import salted_join
from kerbline.storage import materialize

# The state and country that users often append to a place name.
REGION_SUFFIX = ", Tarnmark, Ovrenia"


class Geocoder:
    """A gazetteer index, materialized once and reused across lookups.

    Matching ignores case, leading and trailing spaces, and a trailing ``suffix``. Entries without
    coordinates are dropped, and duplicate names resolve to the lowest id. To look up only a few
    names, list them in the ``place`` column of ``only`` to avoid shuffling the whole gazetteer.
    """

    def __init__(
        self,
        gazetteer: DataFrame,
        suffix: str = REGION_SUFFIX,
        only: DataFrame | None = None,
    ):
        self._suffix = suffix
        entries = self._with_key(drop_incomplete(gazetteer, ["lat", "lon"]), "place")
        if only is not None:
            entries = entries.join(
                self._with_key(only, "place"), "place_key", "left_semi"
            )
        index = entries.groupBy("place_key").agg(
            F.min("place_id").alias("place_id"),
            min_by("lat", "place_id").alias("lat"),
            min_by("lon", "place_id").alias("lon"),
        )
        self._index = materialize(index).filter(col("place_key") != "")

    def locate(self, df: DataFrame, place_col: str) -> DataFrame:
        """Add ``place_id``, ``lat`` and ``lon`` for ``place_col``; nulls if empty or unmatched."""
        keyed_df = self._with_key(df, place_col)
        geocoded_df = salted_join(
            keyed_df, self._index, ["place_key"], df.columns, "left"
        )
        return geocoded_df.drop("place_key")

    def _with_key(self, df: DataFrame, place_col: str) -> DataFrame:
        return df.withColumn("place_key", normalize_place_name(place_col, self._suffix))
