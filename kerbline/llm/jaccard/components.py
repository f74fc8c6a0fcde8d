"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from kerbline.operators.skew import count_per_key, salted_join
from kerbline.storage import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its component's minimum ``root``, given edges from IDs to lower roots.

    The minimum ID of each component has no output row. The edge count never grows, and the number
    of iterations grows only logarithmically with component size.
    """
    edges = materialize(edges.filter("root < id").select("id", "root").distinct())
    while not _is_star_forest(edges):
        min_roots = count_per_key(edges, ["id"], F.min("root").alias("lowest"))
        new_id = when(col("root") == col("lowest"), col("id")).otherwise(col("root"))
        small_star = salted_join(edges, min_roots, ["id"], ["root"], counts=min_roots)
        small_star = small_star.select(new_id.alias("id"), col("lowest").alias("root"))
        small_star = materialize(small_star, replaces=edges)
        parents = small_star.groupBy(col("id").alias("root")).agg(
            F.min("root").alias("above")
        )
        large_star = salted_join(small_star, parents, ["root"], ["id"], "left")
        large_star = large_star.select("id", coalesce("above", "root").alias("root"))
        edges = materialize(large_star.distinct(), replaces=small_star)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ID has exactly one root and no root has a root of its own."""
    nodes = edges.select("id").union(edges.select("root").distinct())
    return count_per_key(nodes, ["id"]).filter("n_rows > 1").count() == 0
