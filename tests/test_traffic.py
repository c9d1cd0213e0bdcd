"""Test that loads and updates keep shuffle and write volume low, even when tables are too large to auto-broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, assert_same_rows, create_df
from tillhouse.analytics import products
from tillhouse.analytics.sql import CATEGORY_MONTHLY_SALES
from tillhouse.bronze.archive import archive_old_rows, read_tier
from tillhouse.bronze.tables import Bronze
from tillhouse.dataset import AS_OF, Dataset
from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.handover import commit_revision_batch, read_revisions_since
from tillhouse.models import sql as model_sql
from tillhouse.operators import latest, membership
from tillhouse.plans import queries as plans
from tillhouse.plans import sql as plans_sql
from tillhouse.storage import sizes
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats every table as large."""
    monkeypatch.setattr(sizes, "LARGE_ABOVE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    return session


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, *options):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_path


@pytest.fixture
def ranked(monkeypatch):
    """Capture the DataFrames that ``latest_rows`` shuffles to deduplicate a stored table."""
    captured_dfs = []
    original_latest_rows = latest.latest_rows

    def capture_versions(versions, keys):
        captured_dfs.append(versions)
        return original_latest_rows(versions, keys)

    monkeypatch.setattr(latest, "latest_rows", capture_versions)
    return captured_dfs


def get_shuffle_columns(df, capsys) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("broadcast_words", [0, 100])
@pytest.mark.parametrize("columns", [["id"], ["id", "kind"], ["kind", "id"]])
def test_bitmap_membership_matches_semi_and_anti_joins(
    large, monkeypatch, columns, broadcast_words
):
    monkeypatch.setattr(membership, "BROADCAST_WORDS", broadcast_words)
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**32, 2**63 - 1]
    df = create_df(
        large,
        2 * [(key, kind) for key in ids for kind in ("a", "b", None)],
        "id long, kind string",
    )
    key_rows = [
        (None, "a"),
        (-(2**63), "a"),
        (-1, "a"),
        (0, None),
        (63, "a"),
        (63, "a"),
        (2**63 - 1, "a"),
    ]
    keys_df = create_df(large, key_rows, df.schema).select(*columns)
    flagged_rows = membership.marked(df, keys_df, "listed").collect()
    for how, is_member in (("semi", True), ("anti", False)):
        expected_df = df.join(keys_df, columns, how).select(*df.columns)
        assert_same_rows(
            [row[:2] for row in flagged_rows if row.listed is is_member], expected_df
        )


def test_merge_does_not_shuffle_existing_rows(large, tmp_path, written, capsys):
    table = Table(large, str(tmp_path / "100% it's here"), ["id"])
    table.replace(large.range(200).selectExpr("id", "'old' AS name"))
    table.merge(large.range(190, 210).selectExpr("id", "'new' AS name"))
    matched_df = table.read(within=large.range(189, 191))
    assert not get_shuffle_columns(
        written[table.folders[0]], capsys
    ) and not get_shuffle_columns(matched_df, capsys)
    assert_same_rows(matched_df, [(189, "old"), (190, "new")])
    assert table.read().count() == 210


@pytest.mark.parametrize("partition_by", [None, {"half": "id DIV 25000"}])
def test_tables_and_revisions_are_smaller_than_default_parquet(
    spark, tmp_path, partition_by
):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "concat('item ', id) AS name"
    )
    df.write.parquet(str(tmp_path / "plain"))
    baseline_bytes = sum(
        sizes.iter_file_sizes(spark.read.parquet(str(tmp_path / "plain")))
    )
    table = Table(spark, str(tmp_path / "table"), ["id"], partition_by).create(
        df.schema
    )
    commit_revision_batch(
        table,
        df.selectExpr("id", "IF(false, struct(*), NULL) AS old", "struct(*) AS new"),
    )
    for stored_df in (
        table.read(),
        read_revisions_since(table, 0, ["id"]).select("new.*"),
    ):
        assert sum(sizes.iter_file_sizes(stored_df)) < baseline_bytes / 2
        assert df.exceptAll(stored_df).isEmpty()


def test_archiving_does_not_shuffle(odd, warehouse, written, capsys):
    bronze = Bronze(warehouse, ORDERS).import_history(odd.bronze(ORDERS))
    archive_old_rows(bronze, AS_OF)
    assert not get_shuffle_columns(written[f"{bronze.table.path}/data"], capsys)
    assert_same_rows(
        read_tier(bronze, "archive"),
        odd.latest(ORDERS).filter(f"datediff('{AS_OF}', _loaded_at) > 90"),
    )
    assert_same_rows(bronze.current(), odd.latest(ORDERS))


@pytest.mark.parametrize(
    "entity", [ORDERS, ORDER_ITEMS], ids=lambda entity: entity.name
)
def test_import_ranks_only_duplicate_keys(large, odd, tmp_path, ranked, entity):
    bronze = Bronze(Warehouse(large, str(tmp_path)), entity).import_history(
        Dataset(large, odd.folder).bronze(entity)
    )
    (versions_df,) = ranked
    assert versions_df.groupBy(*entity.keys).count().filter("count = 1").isEmpty()
    assert_same_rows(bronze.current(), odd.latest(entity))


def test_product_performance_shuffles_lines_by_order_once(large, odd, capsys):
    dataset = Dataset(large, odd.folder)
    for name in ("stg_products", "stg_order_items", "stg_orders"):
        dataset.store(name)
    performance_df = dataset.table("int_product_performance")
    assert (
        sum(
            {"order_id", "product_id"} <= columns
            for columns in get_shuffle_columns(performance_df, capsys)
        )
        == 1
    )
    assert_matches_sql(performance_df, model_sql.INT_PRODUCT_PERFORMANCE, odd.folder)


def test_order_fact_update_shuffles_stored_product_lists_once(
    large, odd, written, capsys
):
    assert_matches_sql(
        plans.fct_orders_incremental(large, odd.folder),
        plans_sql.FCT_ORDERS_INCREMENTAL,
        odd.folder,
    )
    (revisions_df,) = (
        df for path, df in written.items() if "/fct_orders/revisions/" in path
    )
    assert (
        sum(
            not cols.isdisjoint({"old", "new", "product_names"})
            for cols in get_shuffle_columns(revisions_df, capsys)
        )
        == 1
    )


def test_reading_attached_files_ranks_only_duplicate_keys(large, odd, tmp_path, ranked):
    bronze = Bronze(Warehouse(large, str(tmp_path)), ORDERS).attach(
        odd.path("bronze_orders")
    )
    current_df = bronze.merge_latest(Dataset(large, odd.folder).feed(ORDERS)).current()
    (versions_df,) = ranked
    assert versions_df.groupBy("order_id").count().filter("count = 1").isEmpty()
    assert_same_rows(
        current_df, latest.latest_rows(odd.bronze_and_feed(ORDERS), ORDERS.keys)
    )


def test_category_sales_scales_shuffle_partitions_with_input_size(
    large, odd, monkeypatch, capsys
):
    lines_df = Dataset(large, odd.folder).store("fct_order_items")
    monkeypatch.setattr(
        sizes, "ROLLUP_BYTES_PER_TASK", sum(sizes.iter_file_sizes(lines_df)) // 20
    )
    sales_df = products.category_sales(lines_df)
    sales_df.explain()
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", capsys.readouterr().out
    )
    assert [
        partitions
        for keys, partitions in exchanges
        if re.search("slice|customer_id|order_id", keys)
    ] == ["20", "20"]
    assert_matches_sql(sales_df, CATEGORY_MONTHLY_SALES, odd.folder)
