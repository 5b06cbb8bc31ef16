"""Tests for storage backends, scratch tables and incrementally written batch tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tallybook.sinks.tables import replace_table
from tallybook.storage import scratch
from tallybook.storage.batch_tables import AppendTable, KeyedTable
from tallybook.storage.files import (
    ARROW_SCHEMES,
    ArrowStorage,
    HadoopStorage,
    get_storage,
)
from tallybook.storage.paths import Address, safe_join, qualify_path
from tallybook.storage.scratch import materialize, scratch_scope, shared_folder
from tests.support import to_multiset, get_physical_plan, remote, session_settings


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value bigint")


def test_paths_resolve_consistently_for_spark_and_tasks(spark):
    assert qualify_path(spark, "a b/") == f"file:{Path.cwd()}/a b"
    assert qualify_path(spark, "s3a://bucket/x") == "s3a://bucket/x"
    assert (
        qualify_path(spark, "wasbs://box@host//a/./b/../c/") == "wasbs://box@host/a/c"
    )
    assert Address.of("file:///data/50%20.csv").path == "/data/50%20.csv"
    assert safe_join("/out", "/../a//./b..c/") == "/out/%2E%2E/a/b..c"


def test_arrow_storage_is_used_only_for_configured_schemes(spark):
    assert isinstance(get_storage(spark, "file:/data"), ArrowStorage)
    assert isinstance(get_storage(spark, remote("/data")), HadoopStorage)
    with session_settings(spark, {ARROW_SCHEMES: "hdfs,s3a"}):
        assert isinstance(get_storage(spark, "s3a://bucket/data"), ArrowStorage)
        assert isinstance(get_storage(spark, "file:/data"), HadoopStorage)


def test_storage_backends_list_and_move_files_consistently(spark, tmp_path, address):
    root = qualify_path(spark, address(tmp_path))
    storage = get_storage(spark, root)
    storage.write(f"{root}/a b/50%20.csv", b"new")
    storage.write(f"{root}/c/_old", b"old")
    storage.move(f"{root}/a b/50%20.csv", f"{root}/c/_old")
    storage.move(f"{root}/c", f"{root}/d/e")
    assert (tmp_path / "d/e/_old").read_bytes() == b"new"
    assert sorted(storage.entries(root)) == [("a b", True), ("d", True)]
    assert list(storage.entries(f"{root}/d/e")) == [("_old", False)]
    assert storage.names(f"{root}/c") == storage.names(f"{root}/d/e/_old") == []
    assert [storage.is_file(f"{root}/{name}") for name in ("d", "d/e/_old", "x")] == [
        False,
        True,
        False,
    ]
    with storage.staging(root) as staging_dir:
        storage.write(f"{staging_dir}/x")
    assert not storage.exists(staging_dir)


def test_replace_table_supports_hadoop_only_file_system(spark, tmp_path):
    for value in (1, 2, 3):
        assert to_multiset(
            replace_table(
                create_key_value_df(spark, ("a", value)), remote(tmp_path / "t")
            )
        ) == to_multiset([("a", value)])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["t", "t.earlier"]
    assert len(list((tmp_path / "t.earlier").iterdir())) == 2


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(create_key_value_df(spark, ("a", 1)))
    with scratch_scope():
        file, *_ = materialize(outer_df).inputFiles()
        scratch_dir = Path(Address.of(file).path).parent
        assert scratch_dir.is_relative_to(Address.of(shared_folder(spark)).path)
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert outer_df.count() == 1


def test_shared_folder_supports_hadoop_only_file_system(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: "viewfs://cluster/shared")
    with session_settings(
        spark, {"fs.viewfs.mounttable.cluster.link./shared": tmp_path.as_uri()}
    ), scratch_scope():
        result_df = scratch.materialize_result(
            lambda: materialize(create_key_value_df(spark, ("a", 1)))
        )
        assert to_multiset(result_df) == to_multiset([("a", 1)])
        assert len(list((tmp_path / "tallybook").iterdir())) == 1
    assert list((tmp_path / "tallybook").iterdir()) == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_append_is_idempotent_and_rejects_out_of_order_batches(
    spark, tmp_path, address
):
    table = AppendTable(spark, address(tmp_path))
    with pytest.raises(LookupError):
        table.read()
    for batch_id, key in [(0, "a"), (2, "b"), (2, "again"), (0, "again")]:
        table.append(batch_id, create_key_value_df(spark, (key, batch_id)))
    assert to_multiset(AppendTable(spark, str(tmp_path)).read()) == to_multiset(
        [("a", 0), ("b", 2)]
    )
    assert to_multiset(table.read(before=2)) == to_multiset([("a", 0)])
    with pytest.raises(ValueError, match="comes after"):
        table.append(1, create_key_value_df(spark))


def test_merge_is_null_safe_and_compaction_preserves_results(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_id in range(5):
        changes_df = create_key_value_df(
            spark,
            (None, 1),
            (f"new{batch_id}", None),
            ("new0", 1) if batch_id else ("x", 7),
        )
        table.merge(batch_id, changes_df, {"value": F.sum})
    table.merge(3, create_key_value_df(spark, (None, 100)), {"value": F.sum})

    null_value_rows = [(f"new{batch_id}", None) for batch_id in range(1, 5)]
    assert to_multiset(table.read()) == to_multiset(
        [(None, 5), ("x", 7), ("new0", 4), *null_value_rows]
    )
    assert to_multiset(table.read(before=2)) == to_multiset(
        [(None, 2), ("x", 7), ("new0", 1), null_value_rows[0]]
    )
    assert table.versions().count() == table.read().count()


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(0, create_key_value_df(spark, ("a", 1)))
    create_key_value_df(spark, ("a", 999)).write.parquet(
        str(tmp_path / "rows-00000001")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            1,
            create_key_value_df(spark, ("a", 2)).withColumn(
                "value", raise_error("lost").cast("long")
            ),
        )
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    table.merge(1, create_key_value_df(spark, ("a", 2)), {"value": F.sum})
    assert to_multiset(table.read()) == to_multiset([("a", 3)])


def test_small_lookup_on_indexed_table_uses_predicate_pushdown(
    spark, tmp_path, many_small_partitions
):
    table = KeyedTable(spark, str(tmp_path), ["key"], indexed=True)
    table.upsert(0, spark.range(20_000).selectExpr("string(id) AS key", "id AS value"))
    table.merge(1, create_key_value_df(spark, ("7", 1), (None, 2)), {"value": F.sum})
    matched_df = table.lookup(
        create_key_value_df(spark, ("7", 0), (None, 0), ("unknown", 0))
    )
    assert to_multiset(matched_df) == to_multiset([("7", 8), (None, 2)])
    assert "PushedFilters: [In(_part" in get_physical_plan(matched_df)

    # Parquet dictionary filtering skips row groups without the requested `_part` values,
    # and each value appears in only one row group.
    part_ids_per_file = [
        set(pq.read_table(file)["_part"].to_pylist())
        for file in (tmp_path / "rows-00000000").glob("*.parquet")
    ]
    assert len(part_ids_per_file) == 13 and sum(map(len, part_ids_per_file)) == len(
        set().union(*part_ids_per_file)
    )
