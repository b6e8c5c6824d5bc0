"""Tests for Parquet tables, the catalog and file import/export."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import to_multiset, make_df, stop_before_commit
from touchline import Warehouse
from touchline.operators.lineage import delete_checkpoints, materialize
from touchline.sources import files
from touchline.sources.folders import WORK_DIR_VARIABLE, Folder, get_shared_folder
from touchline.sources.running import MergeOnReadTable
from touchline.sources.tables import TableExistsError

SEASON_SCHEMA = {"season_id": "bigint", "name": "string"}


def rows(spark, *values):
    return make_df(spark, SEASON_SCHEMA, values)


def read_by_path_and_name(table):
    """Return the table's rows, asserting that reads by path and by catalog name agree."""
    stored_rows = to_multiset(table.read())
    assert stored_rows == to_multiset(
        table.spark.table(table.name), *table.read().columns
    )
    return stored_rows


@pytest.mark.parametrize("partition_by", [None, "season_id"])
def test_append_resolves_columns_by_name_and_replace_overwrites_data_and_schema(
    spark, warehouse, partition_by
):
    table = warehouse.table("names", "raw", partition_by)
    assert table.write(rows(spark, (1, "a"), (1, "a"))).rows == 2
    table.write(
        make_df(spark, {"name": "string", "season_id": "int"}, [("b", 2), ("c", None)])
    )
    table.write(make_df(spark, {"season_id": "bigint"}, [(1,)]))
    assert read_by_path_and_name(table) == {
        (1, "a"): 2,
        (2, "b"): 1,
        (None, "c"): 1,
        (1, None): 1,
    }
    with pytest.raises(ValueError, match="no columns"):
        table.write(rows(spark, (1, "a")).selectExpr("*", "1 AS extra"))

    table.write(
        table.read()
        .filter("name = 'b'")
        .selectExpr("length(name) AS size", "season_id"),
        "replace",
    )
    assert read_by_path_and_name(table) == {(1, 2): 1}
    table.write(table.read().selectExpr("size", "7L AS season_id"), "replace")
    assert read_by_path_and_name(table) == {(1, 7): 1}
    assert len(table.unused_folders()) == 4


def test_fail_mode_creates_empty_table_and_raises_if_it_exists(spark, warehouse):
    table = warehouse.raw("names")
    assert table.write(rows(spark), "fail").rows == 0
    with pytest.raises(TableExistsError):
        table.write(rows(spark, (1, "a")), "fail")
    with pytest.raises(ValueError, match="if_exists"):
        table.write(rows(spark, (1, "a")), "merge")
    assert not read_by_path_and_name(table)


def test_failed_and_interrupted_writes_preserve_existing_rows(spark, warehouse):
    table = warehouse.table("names", "marts")
    table.replace(rows(spark, (1, "old")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(0, 4, 1, 4).selectExpr(
                "IF(id = 3, raise_error('broken'), 'x') AS name"
            )
        )
    with stop_before_commit("names"):
        table.append(rows(spark, (2, "lost")))
    assert read_by_path_and_name(table) == {(1, "old"): 1}
    for _ in range(2):
        table.append_once(rows(spark, (3, "new")), "third")
    assert read_by_path_and_name(table) == {(1, "old"): 1, (3, "new"): 1}


def test_small_appends_do_not_trigger_compaction_of_large_table(spark, warehouse):
    table = warehouse.table("numbers")
    table.append_each([spark.range(100_000), *[spark.range(1)] * 3], "part")
    assert table.read().count() == warehouse.read(
        "numbers"
    ).count() == 100_003 and not table.is_fragmented(2)
    table.append(spark.range(60_000))
    assert table.is_fragmented(2) and not table.is_fragmented(6)


def test_layer_names_are_trimmed_and_default_to_staging(warehouse):
    assert warehouse.qualified("x", "  marts ") == f"{warehouse.prefix}marts.x"
    assert warehouse.qualified("x") == f"{warehouse.prefix}staging.x"
    with pytest.raises(ValueError, match="letters"):
        warehouse.qualified("x", "../raw")


def test_reopen_registers_stored_tables(spark, warehouse):
    warehouse.raw("names").append(rows(spark, (1, "a")))
    warehouse.publish_table(rows(spark, (2, "b")), "names", "marts")
    reopened = Warehouse(spark, warehouse.root, f"again_{warehouse.prefix}").reopen()
    assert to_multiset(reopened.read("names", "raw"), *SEASON_SCHEMA) == {(1, "a"): 1}
    assert to_multiset(reopened.read("names", "marts")) == {(2, "b"): 1}


def test_reopen_restores_latest_view_definitions(spark, warehouse, caplog):
    for name in ("names", "reshaped"):
        warehouse.raw(name).append(rows(spark, (1, "a")))
        warehouse.publish_view(
            f"SELECT name FROM {warehouse.qualified(name, 'raw')}", name
        )
    for select_expr in ("name", "upper(name)", "upper(name)"):
        warehouse.publish_view(
            f"SELECT {select_expr} AS shown FROM {warehouse.qualified('names')}",
            "on_a_view",
            "marts",
        )
    warehouse.raw("names").append(rows(spark, (2, "b")))
    warehouse.raw("reshaped").replace(rows(spark).withColumnRenamed("name", "title"))

    reopened = Warehouse(spark, warehouse.root, f"again_{warehouse.prefix}").reopen()
    reopened.publish_view("SELECT 1", "on_a_view", "marts", replace=False)
    reopened.raw("names").append(rows(spark, (3, "c")))
    assert to_multiset(reopened.read("on_a_view", "marts")) == {
        ("A",): 1,
        ("B",): 1,
        ("C",): 1,
    }
    assert (
        reopened.kind("names") == "view"
        and "staging/reshaped no longer fits" in caplog.text
    )
    assert (
        len(
            Folder(spark, warehouse.state_folder("views")).glob(
                "marts/on_a_view/*.json"
            )
        )
        == 2
    )


def test_publish_does_not_overwrite_unowned_tables_with_same_name(spark, warehouse):
    rows(spark, (1, "theirs")).write.saveAsTable(warehouse.qualified("managed"))
    warehouse.publish_table(rows(spark, (1, "theirs")), "external")
    other_warehouse = Warehouse(spark, f"{warehouse.root}-other", warehouse.prefix)
    for name in ("managed", "external"):
        with pytest.raises(ValueError, match="left alone"):
            other_warehouse.publish_table(spark.range(1), name)
        assert to_multiset(warehouse.read(name)) == {(1, "theirs"): 1}


def test_merge_on_read_table_is_unchanged_by_compaction_and_replayed_batches(
    spark, warehouse
):
    table = MergeOnReadTable(
        warehouse, "sums", "marts", "SELECT sum(id) AS id FROM pieces", compact_after=2
    )
    for batch_id in (1, 2, 3, 3, 1, 4):
        table.add(spark.range(batch_id, batch_id + 1), f"step_{batch_id}")
    assert (
        to_multiset(table.read())
        == to_multiset(warehouse.read("sums", "marts"))
        == {(10,): 1}
    )
    assert len(table.pieces.live_batches()) == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster(monkeypatch):
    def make_stub_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    monkeypatch.setenv(WORK_DIR_VARIABLE, "/work")
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))
    assert get_shared_folder(make_stub_session("local[2]", {})) == "/work"
    monkeypatch.delenv(WORK_DIR_VARIABLE)
    assert (
        get_shared_folder(
            make_stub_session("local[2]", {"spark.sql.warehouse.dir": "file:/tables"})
        )
        == "file:/tables"
    )


def test_only_checkpoints_from_current_run_can_be_deleted(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        delete_checkpoints(spark.read.parquet(str(checkpoint_dir)))
    assert checkpoint_dir.exists()
    delete_checkpoints(materialized_df)
    assert not checkpoint_dir.exists()


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    fragments = [
        "",
        "a",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "𝔘",
        "null",
        "\0",
        "\ufeff",
        "\u2028",
    ]
    texts = sorted({a + b + c for a in fragments for b in fragments for c in fragments})
    schema = {"first": "string", "at": "timestamp_ntz", "last": "string"}
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    files.write_csv(
        make_df(spark, schema, [(text, timestamp, text) for text in texts]),
        str(tmp_path / "out"),
        300,
    )
    round_trip_df = files.read_csv(spark, str(tmp_path / "out"), schema)
    assert to_multiset(round_trip_df) == Counter(
        (text or None, timestamp, text or None) for text in texts
    )
    file_contents = [path.read_text() for path in (tmp_path / "out").glob("*.csv")]
    assert all(text.startswith("first,at,last\n") for text in file_contents)
    assert any('\n"a""a",' in text for text in file_contents)


@pytest.mark.parametrize("schema", [None, SEASON_SCHEMA])
def test_parquet_folders_are_unioned_by_column_name(spark, tmp_path, schema):
    rows(spark, (1, "a"), (1, "b")).drop("name").write.parquet(str(tmp_path / "1"))
    rows(spark, (2, "")).select("name", "season_id").write.parquet(str(tmp_path / "2"))
    unioned_df = files.read_parquet_folders(
        spark, [str(tmp_path / "1"), str(tmp_path / "2")], schema
    )
    assert to_multiset(unioned_df, *SEASON_SCHEMA) == {(1, None): 2, (2, ""): 1}
