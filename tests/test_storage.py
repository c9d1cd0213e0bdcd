"""Test that table writes are atomic and enforce the schema."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import asc

from tests.support import assert_same_rows, create_df, stopping_at_commit
from tillhouse import handover
from tillhouse.operators.changes import compute_changeset
from tillhouse.session import run_in_parallel
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.schema_guard import SchemaChangeError
from tillhouse.storage.scratch import materialize, releasing_scratch, new_scratch_path
from tillhouse.storage.table import Table

SCHEMA = "id long, name string"
INITIAL_ROWS = [(1, "a"), (2, "b"), (3, None)]


@pytest.fixture
def people(spark, warehouse):
    return warehouse.table("silver", "people", ["id"]).replace(
        create_df(spark, INITIAL_ROWS, SCHEMA), mark=1
    )


def diff_against_rows(table, rows):
    return compute_changeset(table.read(), create_df(table.spark, rows, SCHEMA), ["id"])


def test_revise_applies_updates_inserts_deletes_and_reinserts(spark, people):
    for rows in (
        [(1, "A"), (3, None), (4, "d")],
        [(1, "A"), (2, "back"), (3, None)],
        [],
    ):
        people.revise(diff_against_rows(people, rows))
        assert_same_rows(Table(spark, people.path).read(), rows)


def test_filtered_read_excludes_rows_replaced_by_merge(spark, people):
    people.merge(create_df(spark, [(1, "z"), (3, "a")], SCHEMA))
    assert_same_rows(
        people.read(within=create_df(spark, [("a",)], "name string")), [(3, "a")]
    )
    assert_same_rows(people.read(where="name = 'a'"), [(3, "a")])


@pytest.mark.usefixtures("narrow_key_ranges")
def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    rows = [(key, "old") for key in (-30, 1, 2, 30, 2**62 + 100)]
    table = Table(spark, str(tmp_path / "it's here"), ["id"], ranged=True).replace(
        create_df(spark, rows, SCHEMA)
    )
    active_before = set(table.folders)
    unused_before = set(table.unused_folders())
    table.merge(create_df(spark, [(2, "new"), (60, "new")], SCHEMA))
    assert_same_rows(table.read(), (dict(rows) | {2: "new", 60: "new"}).items())
    assert [
        Path(folder).parent.name for folder in active_before - set(table.folders)
    ] == ["key_range=0"]
    assert set(table.unused_folders()) - unused_before == active_before - set(
        table.folders
    )


def test_revise_moves_row_between_partitions_and_drops_empty_partition(
    spark, warehouse
):
    table = warehouse.table(
        "silver", "named", ["id"], {"initial": "coalesce(name, 'none')"}
    )
    table.replace(create_df(spark, INITIAL_ROWS, SCHEMA)).revise(
        diff_against_rows(table, [(1, "b"), *INITIAL_ROWS[1:]])
    )
    assert table.partitions == {"initial=b", "initial=none"}
    assert_same_rows(table.read_partitions(["initial=b"]), [(1, "b"), (2, "b")])


def test_read_revisions_combines_batches_without_table_scan(people, monkeypatch):
    for rows in (
        [(1, "A"), (2, "b"), (3, None), (4, "d"), (5, "e")],
        [(1, "AA"), (3, None), (4, "d")],
    ):
        handover.commit_revision_batch(people, diff_against_rows(people, rows))
    revisions_df = handover.read_revisions_since(people, 0, ["id"])
    assert_same_rows(
        revisions_df,
        [
            (1, (1, "a"), (1, "AA")),
            (2, (2, "b"), None),
            (4, None, (4, "d")),
            (5, None, None),
        ],
    )
    assert not any("/data/" in file for file in revisions_df.inputFiles())
    assert_same_rows(
        handover.read_revisions_since(people, 1, ["id"]).filter("id = 1"),
        [(1, (1, "A"), (1, "AA"))],
    )
    assert handover.read_revisions_since(people, 2, ["id"]).isEmpty()

    monkeypatch.setattr(handover, "BATCHES_KEPT", 1)
    handover.commit_revision_batch(people, diff_against_rows(people, []))
    assert (
        handover.read_revisions_since(people, 1, ["id"]) is None
        and len(handover.list_unused_revision_dirs(people)) == 2
    )


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("landing", "groups", partition_by={"id": "id"}).append(
        create_df(spark, 2 * INITIAL_ROWS, SCHEMA)
    )
    table.replace_partitions(
        {"id=1", "id=2"}, create_df(spark, [(1, "x"), (1, "x"), (1, "y")], SCHEMA)
    )
    assert_same_rows(table.read(), [(1, "x"), (1, "x"), (1, "y"), (3, None), (3, None)])


def test_snapshot_is_isolated_from_later_writes(spark, people):
    snapshot = people.held()
    people.replace(create_df(spark, [], SCHEMA), mark=2)
    assert_same_rows(snapshot.read(), INITIAL_ROWS)
    assert snapshot.progress == {"mark": 1}


def test_publish_json_overwrites_pointer_when_plain_rename_fails(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "current.json")
    fs.publish_json(path, {"mark": 1})
    fs._system = Mock(wraps=fs._system, **{"rename.return_value": False})
    fs.publish_json(path, {"mark": 2})
    assert fs.read_json(path) == {"mark": 2}


def test_failed_write_leaves_rows_and_progress_unchanged(spark, people):
    failing_df = spark.range(4).selectExpr(
        "id", "IF(id = 3, raise_error('broken input'), 'x') AS name"
    )
    with pytest.raises(Exception, match="broken input"):
        people.replace(failing_df, mark=2)
    with stopping_at_commit("people"):
        people.merge(create_df(spark, [(1, "lost")], SCHEMA), mark=3)
    reopened = Table(spark, people.path)
    assert_same_rows(reopened.read(), INITIAL_ROWS)
    assert reopened.progress == {"mark": 1}


def test_merge_rejects_schema_changes_but_allows_reordered_columns(spark, people):
    with pytest.raises(
        SchemaChangeError,
        match=r"new \['label'\], missing \['name'\], retyped \['id'\]",
    ):
        people.merge(create_df(spark, [(1, "A")], "id int, label string"))
    assert not people.unused_folders()
    people.merge(create_df(spark, [("A", 1)], "name string, id long"))
    assert_same_rows(people.read(), [(1, "A"), *INITIAL_ROWS[1:]])


def test_partition_filter_prunes_other_partitions(spark, warehouse):
    table = warehouse.table("bronze", "divided", ["id"], {"parity": "id % 2"}).replace(
        create_df(spark, INITIAL_ROWS, SCHEMA)
    )
    table.merge(create_df(spark, [(3, "c")], SCHEMA))
    # Corrupt the other partition's files so that any attempt to read them fails.
    for file in Path(table.path).glob("data/parity=0/*/*.parquet"):
        file.write_bytes(b"not Parquet")
    assert_same_rows(table.read(where="parity = 1"), [(1, "a"), (3, "c")])


def test_invalid_table_operations_raise(spark, warehouse, people):
    with pytest.raises(FileNotFoundError):
        warehouse.table("gold", "absent").read()
    with pytest.raises(ValueError, match="merged into"):
        people.append(create_df(spark, INITIAL_ROWS, SCHEMA))


def test_run_log_records_every_attempt(warehouse):
    assert warehouse.run_log().isEmpty()
    run_time = datetime(2026, 1, 1, 2)
    warehouse.record("job", run_time, succeeded=False)
    warehouse.record("job", run_time, succeeded=True)
    attempts = (
        warehouse.run_log().orderBy(asc("recorded_at")).drop("recorded_at").collect()
    )
    assert attempts == [("job", run_time, "failed"), ("job", run_time, "succeeded")]


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert new_scratch_path(mock_spark).startswith(
        "hdfs://shared/checkpoints/tillhouse/"
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)


def test_job_cleans_up_only_its_own_scratch_dirs(spark):
    def check_files_exist(*dfs) -> list[bool]:
        return [
            HadoopFileSystem(spark, file).exists(file)
            for file in (df.inputFiles()[0] for df in dfs)
        ]

    existing_df = materialize(spark.range(1))
    with releasing_scratch(spark):
        with releasing_scratch(spark, keep_last=True):
            intermediate_dfs = run_in_parallel(
                spark, materialize, [existing_df, existing_df]
            )
            result_df = materialize(intermediate_dfs[0].union(intermediate_dfs[1]))
        assert check_files_exist(*intermediate_dfs, result_df) == [False, False, True]
    assert check_files_exist(existing_df, result_df) == [True, False]
