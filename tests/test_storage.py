"""Tests for warehouse tables, batch tables, catalog registration and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from solvelake import runtime
from solvelake.sources import files
from solvelake.sources.batches import BatchLog, MergeOnReadTable
from solvelake.sources.tables import split_by_arrival, read_table
from solvelake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_executed_plan, create_df

PEOPLE = [("ada", 1), ("Ada", 2), ("x' OR '1'='1", 3), (None, 4), ("ada", 1)]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    store = Warehouse(spark, str(tmp_path))
    store.replace("people", create_df(spark, "username string, n int", PEOPLE))
    return store


def test_fetch_rows_applies_optional_filter_and_projection(warehouse):
    assert_same_rows(warehouse.fetch_rows("people", "", []), PEOPLE)
    assert_same_rows(warehouse.fetch_rows("people", "x' OR '1'='1", ["n"]), [(3,)])
    user_df = warehouse.fetch_rows("people", "ada", ["n", "username"])
    assert_same_rows(user_df, [(1, "ada"), (1, "ada")])
    assert "EqualTo(username,ada)" in get_executed_plan(user_df)


@pytest.mark.parametrize(
    ("table", "columns"),
    [("nobody", None), ("../people", None), ("people", ["n; DROP"]), ("people", ["*"])],
)
def test_fetch_rows_rejects_unknown_tables_and_columns(warehouse, table, columns):
    with pytest.raises(ValueError):
        warehouse.fetch_rows(table, columns=columns)


def test_sql_resolves_table_names_without_leaking_temp_views(spark, warehouse):
    query = "WITH big AS (SELECT * FROM People WHERE n > 1) SELECT n, '{x}' FROM big ORDER BY n DESC -- newest first"
    assert warehouse.sql(query).collect() == [(4, "{x}"), (3, "{x}"), (2, "{x}")]
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]


def test_tables_can_be_registered_in_the_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="registered")
    warehouse.replace("numbers", spark.range(9).toDF("old"))
    warehouse.replace("numbers", spark.range(2))
    warehouse.append("numbers", spark.range(1))
    assert_same_rows(spark.table("registered.numbers").select("id"), [(0,), (0,), (1,)])


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.write(spark.range(2), 0)
    with pytest.raises(Exception, match="disk full"):
        log.write(
            spark.range(9).selectExpr("if(id > 7, raise_error('disk full'), id) AS id"),
            1,
        )
    assert (log.next_batch(), log.read().count()) == (1, 2)
    for _ in range(2):
        log.write(spark.range(5, 6), 1)
    assert_same_rows(log.read(), [(0,), (1,), (5,)])


def test_merge_on_read_table_handles_upserts_deletes_replays_and_compaction(
    spark, tmp_path
):
    table = MergeOnReadTable(
        spark, str(tmp_path), "key string, n int", ["key"], compact_every=2
    )
    batches = [
        ({"a": 0, "b": 0, None: 0}, []),
        ({"a": 1}, ["b"]),
        ({"b": 2}, [None]),
        ({"c": 3}, []),
        ({}, ["a"]),
    ]
    expected_states = [{}]
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        changes_df = create_df(
            spark, "key string, n int", (upserts | dict.fromkeys(deleted_keys)).items()
        )
        for _ in range(2 if batch_id == 1 else 1):
            table.upsert(changes_df, batch_id, delete_if=col("n").isNull())
        expected_states.append(
            {
                key: n
                for key, n in (expected_states[-1] | upserts).items()
                if key not in deleted_keys
            }
        )
    for batch_id, expected in enumerate(expected_states):
        assert dict(table.read(before=batch_id).collect()) == expected


def test_split_by_arrival_assigns_each_row_to_exactly_one_batch(spark, awkward):
    submissions_df = read_table(spark, awkward, "submissions")
    batches = [
        batch_df.collect()
        for batch_df in split_by_arrival(submissions_df, "submissions", 3)
    ]
    assert all(batches)
    assert max(row.received_at for row in batches[0]) < min(
        row.received_at for row in batches[1]
    )
    assert_same_rows(sum(batches, []), submissions_df.collect())


def test_append_casts_rows_to_table_schema(spark, warehouse):
    warehouse.append("people", create_df(spark, "username int, N string", [(7, "8")]))
    assert_same_rows(warehouse.table("people"), [*PEOPLE, ("7", 8)])


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    with runtime.ScratchSpace(spark, "numbers") as scratch:
        scratch_df = scratch.stage(spark.range(3), "passing")
        retained_df = runtime.stage(scratch_df, "lasting")
    assert not any(files.exists(spark, path) for path in scratch_df.inputFiles())
    assert retained_df.count() == 3


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in runtime.stage(spark.range(3), "numbers").inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="spark://somewhere:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
