"""A versioned Parquet table with atomic partition replacement."""

import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod
from pyspark.sql.types import StructType

from kerbline.errors import InputError
from kerbline.storage import (
    exists,
    folder_size_bytes,
    list_names,
    read_json_record,
    remove_temp_folder,
    create_small_dataframe,
    write_json_record,
)

_FILES_PER_TASK = 16
# Target sort size per task in a keyed merge: tens of megabytes once the rows are decompressed.
_NEW_ROWS_PER_TASK = 250_000
_STORED_BYTES_PER_TASK = 2 * 2**20
PARTS_PER_COMPACTION = 8
VERSIONS_KEPT = 32


class StoredTable:
    """A table of named partitions (``parts``), such as months, each in its own Parquet directory.

    A commit writes new directories and then a small version manifest listing the current directory
    of every partition. Readers see the previous snapshot until the manifest appears, so a job can
    safely stop at any point. Nothing is overwritten. A table has one writer at a time, which
    deletes the directories it wrote once they have been unused for ``VERSIONS_KEPT`` versions.

    Streaming writers pass a ``batch_id`` with each write. Batches that are already committed are
    skipped, which makes replay after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last_used: dict[str, int] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> "StoredTable":
        """Open the table at ``path``, creating an empty one if it does not exist."""
        table = cls(spark, path)
        if table._lacks(0):
            table._publish(
                {"number": 0, "batch_id": -1, "schema": schema.jsonValue(), "parts": {}}
            )
        return table

    def parts(self) -> list[str]:
        """Return the sorted partition names in the current version."""
        return sorted(self._version()["parts"])

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._version()["batch_id"]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        manifest = self._version()
        part_dirs = manifest["parts"]
        selected_parts = (
            part_dirs.keys() if parts is None else part_dirs.keys() & set(parts)
        )
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(
            *(f"{self.path}/{part_dirs[part]}" for part in sorted(selected_parts))
        )

    def put(self, part: str, rows: DataFrame, batch_id: int | None = None) -> None:
        """Create or replace one partition with ``rows``, leaving the others unchanged."""
        if not self.holds_batch(batch_id):
            self._commit({part: self._write(rows)}, batch_id)

    def append(
        self, rows: DataFrame, batch_id: int, sort_by: Sequence[str] = ()
    ) -> None:
        """Append a micro-batch as a new partition, then :meth:`compact` the batch partitions."""
        self.put(f"batch-{batch_id}", rows, batch_id)
        self.compact("batch", sort_by)

    def compact(self, kind: str, sort_by: Sequence[str] = ()) -> None:
        """Run tiered compaction on partitions named ``<kind>-...``, merging eight per level.

        A million batches leave at most 49 partitions, and no row is rewritten more than six times.
        Sorting the compacted partitions enables data skipping on read.
        """
        for level in count():
            level_parts = [
                part
                for part in self.parts()
                if part.startswith(f"{kind}{level or ''}-")
            ]
            if len(level_parts) < PARTS_PER_COMPACTION:
                return
            level_df = self.read(level_parts)
            output_dir = self._write(
                level_df.orderBy(*sort_by) if sort_by else level_df.hint("rebalance")
            )
            compacted_part = f"{kind}{level + 1}-{self._version()['number']}"
            self._commit(
                dict.fromkeys(level_parts) | {compacted_part: output_dir}, None
            )

    def merge(
        self,
        rows: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[..., DataFrame],
        batch_id: int | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn`` of the union of existing and new rows.

        ``partition_expr`` gives each row's partition name, using letters, digits and hyphens.
        Partitions without new rows are neither read nor written, so cost scales with the batch
        rather than the table. ``merge_fn`` may move rows to partitions that do not exist yet.
        ``rows`` is scanned twice.

        Passing the ``key`` that ``merge_fn`` groups by avoids one of the two shuffles when merging
        many partitions. Rows are then shuffled directly to the task that writes them, so the key
        must not be heavily skewed. ``merge_fn`` receives a ``within`` argument listing the columns
        that it must preserve and group by first.
        """
        if self.holds_batch(batch_id):
            return
        new_row_counts = count_rows_per_partition(rows, partition_expr)
        union_df = self.read(new_row_counts).unionByName(rows)
        if len(new_row_counts) <= _FILES_PER_TASK:
            merged_df = merge_fn(union_df).withColumn("part", partition_expr)
        elif key:
            repartitioned_df = self._deal_to_tasks(
                union_df.withColumn("part", partition_expr), new_row_counts, key
            )
            merged_df = merge_fn(repartitioned_df, within=["part", "_task"]).drop(
                "_task"
            )
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            merged_df = (
                merge_fn(union_df)
                .withColumn("part", partition_expr)
                .hint("rebalance", "part")
            )
        output_dir = self._write(merged_df, "part")
        dir_names = list_names(self.spark, f"{self.path}/{output_dir}")
        new_part_dirs = {
            name.removeprefix("part="): f"{output_dir}/{name}" for name in dir_names
        }
        self._commit(dict.fromkeys(new_row_counts) | new_part_dirs, batch_id)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for manual cleanup."""
        referenced_dirs = _referenced_dir_names(self._version())
        dir_names = list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in dir_names
            if name not in referenced_dirs
        ]

    def _deal_to_tasks(
        self, rows: DataFrame, new_row_counts: dict[str, int], key: Sequence[str]
    ) -> DataFrame:
        """Allocate tasks to each ``part`` by size, then hash-partition its keys by ``_task``."""
        part_dirs = self._version()["parts"]
        allocations = []
        total_tasks = 0
        for part, row_count in new_row_counts.items():
            estimated_tasks = row_count / _NEW_ROWS_PER_TASK
            if part_dir := part_dirs.get(part):
                estimated_tasks += (
                    folder_size_bytes(self.spark, f"{self.path}/{part_dir}")
                    / _STORED_BYTES_PER_TASK
                )
            allocations.append(
                {
                    "part": part,
                    "_first": total_tasks,
                    "_tasks": math.ceil(estimated_tasks),
                }
            )
            total_tasks += math.ceil(estimated_tasks)
        # Safe to broadcast: one row per partition, regardless of partition size.
        allocations = create_small_dataframe(
            self.spark, allocations, "part string, _first int, _tasks int"
        )
        task_id = col("_first") + pmod(F.hash(*key), "_tasks")
        assigned_df = rows.join(broadcast(allocations), "part").select(
            *rows.columns, task_id.alias("_task")
        )
        return assigned_df.repartitionById(total_tasks, "_task")

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        dir_name = uuid.uuid4().hex
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/data/{dir_name}")
        self._last_used[dir_name] = 0
        return f"data/{dir_name}"

    def _version(self) -> dict:
        # Version numbers are contiguous, so exponential search finds the latest in a few probes.
        upper_bound = next(2**power for power in count() if self._lacks(2**power))
        num_versions = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )
        if not num_versions:
            raise InputError(f"{self.path} is not a stored table")
        return read_json_record(self.spark, self._file(num_versions - 1))

    def _file(self, number: int) -> str:
        return f"{self.path}/versions/{number}.json"

    def _lacks(self, number: int) -> bool:
        return not exists(self.spark, self._file(number))

    def _commit(self, changes: dict[str, str | None], batch_id: int | None) -> None:
        manifest = self._version()
        manifest["number"] += 1
        manifest["parts"] = {
            part: part_dir
            for part, part_dir in (manifest["parts"] | changes).items()
            if part_dir
        }
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        self._publish(manifest)
        self._expire(manifest)

    def _expire(self, manifest: dict) -> None:
        referenced_dirs = _referenced_dir_names(manifest)
        for dir_name, last_used_version in list(self._last_used.items()):
            if dir_name in referenced_dirs:
                self._last_used[dir_name] = manifest["number"]
            elif manifest["number"] - last_used_version > VERSIONS_KEPT:
                remove_temp_folder(self.spark, f"{self.path}/data/{dir_name}")
                del self._last_used[dir_name]

    def _publish(self, manifest: dict) -> None:
        write_json_record(self.spark, self._file(manifest["number"]), manifest)


def _referenced_dir_names(manifest: dict) -> set[str]:
    return {part_dir.split("/")[1] for part_dir in manifest["parts"].values()}


def count_rows_per_partition(rows: DataFrame, partition_expr: Column) -> dict[str, int]:
    """Return the row count for each table partition present in ``rows``."""
    return dict(rows.groupBy(partition_expr).count().collect())
