from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, substring

from kerbline import storage
from kerbline.errors import InputError, ConfigurationError
from kerbline.session import run_concurrently
from kerbline.sources import stored_table
from kerbline.sources.stored_table import StoredTable
from tests.support import assert_rows_equal


def first_letter():
    return substring("key", 1, 1)


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_counts_df(spark, **counts_by_key):
    records = ({"key": key, "n": count} for key, count in counts_by_key.items())
    return storage.create_small_dataframe(spark, records, "key string, n bigint")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    counts_table = StoredTable.create(
        spark, str(tmp_path), make_counts_df(spark).schema
    )
    assert counts_table.read().isEmpty()
    counts_table.merge(
        make_counts_df(spark, a1=1, b1=1), first_letter(), add_up, batch_id=0
    )
    return counts_table


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = get_table_dir(storage.materialize(spark.range(3)))
    with storage.scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_table_dir(storage.materialize(spark.range(3)))
        )
        assert scoped_dir.exists()
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_materialize_deletes_replaced_table_only_if_scratch(spark, tmp_path):
    saved_df = storage.save(spark.range(3), str(tmp_path))
    first_df = storage.materialize(saved_df, replaces=saved_df)
    second_df = storage.materialize(first_df, replaces=first_df)
    assert get_table_dir(saved_df).exists() and not get_table_dir(first_df).exists()
    assert second_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_json_record_is_never_overwritten(spark, tmp_path):
    storage.write_json_record(spark, f"{tmp_path}/a.json", {"town": "Éastly"})
    with pytest.raises(ConfigurationError, match="another job"):
        storage.write_json_record(spark, f"{tmp_path}/a.json", {})
    assert storage.read_json_record(spark, f"{tmp_path}/a.json") == {"town": "Éastly"}
    assert storage.list_names(spark, str(tmp_path)) == ["a.json"]


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["b"]).inputFiles()
    table.merge(make_counts_df(spark, a1=2, c1=5), first_letter(), add_up, batch_id=1)
    assert_rows_equal(table.read(), [("a1", 3), ("b1", 1), ("c1", 5)])
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_every_commit_is_visible_to_new_reader(spark, table):
    for value in range(1, 9):
        table.put("a", make_counts_df(spark, a1=value))
        assert_rows_equal(StoredTable(spark, table.path).read(["a"]), [("a1", value)])


def test_batch_replay_is_idempotent(spark, table):
    table.merge(make_counts_df(spark, a1=1, b1=1), first_letter(), add_up, batch_id=0)
    table.append(make_counts_df(spark, z=1), batch_id=0)
    assert_rows_equal(table.read(), [("a1", 1), ("b1", 1)])


def test_failed_merge_leaves_table_unchanged(spark, table):
    def fail(rows):
        return rows.withColumn("n", raise_error("power cut").cast("long"))

    with pytest.raises(Exception, match="power cut"):
        table.merge(make_counts_df(spark, a1=2), first_letter(), fail, batch_id=1)
    assert_rows_equal(table.read(), [("a1", 1), ("b1", 1)])
    assert not table.holds_batch(1)


def test_replaced_directories_are_listed_as_unused_but_retained(spark, table):
    snapshot_df = table.read()
    assert table.unused_folders() == []
    table.merge(make_counts_df(spark, a1=1, b1=1), first_letter(), add_up)
    assert len(table.unused_folders()) == 1
    assert_rows_equal(snapshot_df, [("a1", 1), ("b1", 1)])


def test_compaction_and_retention_bound_directory_count(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "PARTS_PER_COMPACTION", 3)
    monkeypatch.setattr(stored_table, "VERSIONS_KEPT", 2)
    previous_run_dir = get_table_dir(table.read())
    writer = StoredTable(spark, table.path)
    writer.merge(
        make_counts_df(spark, a1=0, b1=0), first_letter(), lambda rows: rows.limit(0)
    )
    for batch_id in range(1, 28):
        writer.append(
            make_counts_df(spark, z=batch_id), batch_id, sort_by=["n"] * (batch_id % 2)
        )
        assert len(writer.parts()) <= 6
        # Both retained versions replace at most three directories each; one more is from the previous run.
        assert len(writer.unused_folders()) <= 2 * 3 + 1
    assert len(writer.parts()) == 1 and previous_run_dir.exists()
    assert_rows_equal(writer.read(), (("z", batch_id) for batch_id in range(1, 28)))


def test_reading_plain_directory_as_stored_table_raises(spark, tmp_path):
    with pytest.raises(InputError, match="not a stored table"):
        StoredTable(spark, str(tmp_path)).read()
