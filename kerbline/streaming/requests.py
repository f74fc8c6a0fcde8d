"""Streaming job that computes routes for incoming route requests."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from kerbline.operators.cleaning import drop_by_id
from kerbline.routing.paths import ROUTES_PER_JOURNEY
from kerbline.routing.street_map import StreetMap
from kerbline.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from kerbline.sources.stored_table import StoredTable
from kerbline.streaming.feeds import AVAILABLE_NOW, TriggerOptions
from kerbline.streaming.sinks import RunningStream, start_foreach_batch

ROUTE_RESPONSES = build_schema(request_id=LONG, rank=INT, length_m=DOUBLE, path=TEXT)

_ID_RANGE_BITS = 5


def _id_range_filter(batch_df: DataFrame) -> Column:
    """Build a predicate of a few narrow ranges that cover the batch's request IDs.

    An outlying ID, such as a late duplicate, gets its own range.
    """
    min_max_exprs = F.min("request_id"), F.max("request_id")
    min_id, max_id = batch_df.agg(*min_max_exprs).fillna(0).first()
    shift = max((max_id - min_id).bit_length() - _ID_RANGE_BITS, 0)
    id_ranges = (
        batch_df.groupBy(shiftright("request_id", shift)).agg(*min_max_exprs).collect()
    )
    predicates = (col("request_id").between(low, high) for _, low, high in id_ranges)
    return reduce(or_, predicates, lit(False))


def start_routing(
    requests: DataFrame,
    street_map: StreetMap,
    out_dir: str,
    trigger_options: TriggerOptions = AVAILABLE_NOW,
    k: int = ROUTES_PER_JOURNEY,
) -> RunningStream:
    """Deduplicate incoming requests and append the ``k`` shortest routes for each to a table.

    The output table doubles as the deduplication state. It is filtered to the batch's ID ranges,
    so Parquet min/max statistics can skip files that cannot contain those IDs.
    """
    table = StoredTable.create(
        requests.sparkSession, f"{out_dir}/table", ROUTE_RESPONSES
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_responses = table.read().filter(_id_range_filter(batch_df))
        new_requests = street_map.snap_requests(
            drop_by_id(batch_df, existing_responses, "request_id")
        )
        table.append(
            street_map.with_routes(new_requests, k).select(ROUTE_RESPONSES.names),
            batch_id,
            ["request_id"],
        )

    query = start_foreach_batch(
        requests,
        process_batch,
        out_dir,
        trigger_options,
        lambda batch_df: batch_df.distinct(),
    )
    return RunningStream(query, table.read)
