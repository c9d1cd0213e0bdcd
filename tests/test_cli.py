"""End-to-end CLI tests, from the history import to published reports."""

import shutil
from datetime import date, datetime

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from tillhouse import cli
from tillhouse.analytics import sql as report_sql
from tillhouse.entities import CUSTOMERS
from tillhouse.models import staging
from tillhouse.models.history import Snapshot
from tillhouse.models.sql import DIM_PRODUCTS, SNAPSHOT_CUSTOMERS
from tillhouse.plans.audits import AUDITS
from tillhouse.plans.catalog import MODELS
from tillhouse.plans.control_totals import control_totals
from tillhouse.plans.reports import REPORTS
from tillhouse.plans.sql import DAILY_RUN
from tillhouse.quality import sql as audit_sql
from tillhouse.sources.landing import landing_table
from tillhouse.sources.line_archive import STORED_NAME_EXPR, RestoredFiles
from tillhouse.streaming.orders import OrderTables
from tillhouse.streaming.sql import STREAM_FEED_MONITOR, STREAM_ORDER_LINE_JOIN

EXPECTED_REPORT_SQL = {
    "total_revenue": report_sql.METRIC_TOTAL_REVENUE,
    "monthly_revenue": report_sql.REVENUE_REPORT,
    "customer_dashboard": report_sql.CUSTOMER_DASHBOARD,
    "status_transitions": report_sql.CUSTOMER_STATUS_TRANSITIONS,
    "top_products": report_sql.TOP_PRODUCTS_BY_REGION,
    "campaign_attribution": report_sql.CAMPAIGN_ATTRIBUTION,
}
EXPECTED_AUDIT_SQL = {
    "dropped_customers": audit_sql.CUSTOMER_QUARANTINE,
    "dropped_orders": audit_sql.ORDER_QUARANTINE,
    "order_lines": audit_sql.ORDER_LINE_RECONCILIATION,
    "shared_emails": audit_sql.DUPLICATE_EMAIL_ACCOUNTS,
    "amount_ranges": audit_sql.ORDER_RANGE_VIOLATIONS,
    "order_volume": audit_sql.DAILY_ORDER_ANOMALIES,
    "late_arrivals": audit_sql.LATE_ARRIVAL_AUDIT,
    "merge_outcomes": audit_sql.MERGE_OUTCOME_AUDIT,
}


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", spark.newSession)
    return lambda run_time, *args: cli.main(
        ["--warehouse", warehouse.root, "--run-time", run_time, *args]
    )


def test_nightly_run_on_dirty_data_builds_all_models_and_exits_with_failure(
    run, odd, warehouse
):
    assert run("2026-01-01T02:00", "import-history", "--source", odd.folder) == 0
    inbox = RestoredFiles(odd.campaign_lines()).deliver().inbox
    assert (
        run(
            "2026-02-01T03:00+01:00",
            "nightly",
            "--source",
            odd.folder,
            "--campaigns",
            inbox,
        )
        == 1
    )
    for command in ("archive", "compact", "unused"):
        assert run("2026-02-01T02:00", command) == 0
    assert_matches_sql(control_totals(warehouse), DAILY_RUN, odd.folder)
    assert run("2026-02-01T02:00", "status") == 1


def test_publishes_reports_and_audits_from_stored_models_after_archiving(
    run, odd, warehouse, tmp_path
):
    export_dir = str(
        shutil.copytree(
            odd.folder,
            tmp_path / "export",
            ignore=shutil.ignore_patterns("campaign_lines*"),
        )
    )
    lines_df = odd.campaign_lines()
    delivered_df = lines_df.selectExpr(STORED_NAME_EXPR, *lines_df.columns[1:]).toDF(
        *lines_df.columns
    )
    delivered_df.write.parquet(f"{export_dir}/campaign_lines.parquet")
    inbox = RestoredFiles(lines_df).deliver().inbox
    load_commands = [
        ["import-history", "--source", odd.folder],
        ["stream", "campaigns", "--inbox", inbox],
    ]
    for command in [
        *load_commands,
        ["archive"],
        ["build"],
        ["report", *REPORTS],
        ["audit", *AUDITS, "--source", odd.folder],
    ]:
        assert run("2026-01-01T02:00", *command) == 0
    for name, sql in EXPECTED_REPORT_SQL.items():
        assert_matches_sql(warehouse.table("reports", name).read(), sql, export_dir)
    for name, sql in EXPECTED_AUDIT_SQL.items():
        assert_matches_sql(warehouse.table("audits", name).read(), sql, odd.folder)
    assert_same_rows(
        warehouse.table("audits", "model_drift").read(),
        [(name, 0, 0, 0) for name in MODELS],
    )


def test_rule_change_is_reported_as_drift_until_full_refresh(
    run, odd, warehouse, monkeypatch
):
    run("2026-01-01", "import-history", "--source", odd.folder)
    run("2026-01-01", "build", "--model", "stg_customers")
    non_us_count = (
        MODELS["stg_customers"]
        .table(warehouse)
        .read()
        .filter("country != 'US'")
        .count()
    )
    monkeypatch.setattr(staging, "COUNTRIES", ("US",))
    for flags, extra_count in (([], non_us_count), (["--full-refresh"], 0)):
        run("2026-01-02", "build", "--model", "stg_customers", *flags)
        run("2026-01-02", "audit", "model_drift")
        assert_same_rows(
            warehouse.table("audits", "model_drift").read(),
            [("stg_customers", 0, extra_count, 0)],
        )
    assert non_us_count > 0


def test_sql_command_queries_stored_tables_and_saves_result(run, odd, warehouse):
    run("2026-01-01T02:00", "import-history", "--source", odd.folder)
    run("2026-01-01T02:00", "build", "--model", "dim_products", "--upstream")
    query = "SELECT * FROM DIM_PRODUCTS WHERE product_id IN (SELECT product_id FROM bronze_products)"
    assert run("2026-01-01T02:00", "sql", query, "--save", "catalog") == 0
    assert_matches_sql(
        warehouse.table("reports", "catalog").read(), DIM_PRODUCTS, odd.folder
    )


def test_job_error_uses_different_exit_code_than_failed_checks(run, caplog):
    assert run("2026-01-01", "build") == 2
    assert "no table at" in caplog.text and "Traceback" not in caplog.text


def test_seed_loads_files_with_different_line_endings(run, warehouse, tmp_path):
    # Synthetic seed files, one with LF line endings and one with CRLF.
    (tmp_path / "rates").mkdir()
    (tmp_path / "rates" / "unix.csv").write_bytes(b"id,amount,created_at\n1,1,\n")
    (tmp_path / "rates" / "windows.csv").write_bytes(
        b"id,amount,created_at\r\n2,2,\r\n"
    )
    assert (
        run("2026-01-01", "--line-end", "any", "seed", "rates", str(tmp_path / "rates"))
        == 0
    )
    assert_same_rows(
        warehouse.table("seeds", "rates").read(), [(1, 1, None), (2, 2, None)]
    )


def test_status_reflects_only_latest_attempt_per_job(run, warehouse):
    assert run("2026-01-01", "status") == 0
    for succeeded, exit_code in ((False, 1), (True, 0)):
        warehouse.record("nightly", datetime(2026, 1, 1), succeeded)
        assert run("2026-01-01", "status") == exit_code


def test_stream_processes_all_available_input_files(run, odd, warehouse, tmp_path):
    (tmp_path / "order_feed").mkdir()
    shutil.copy(odd.path("order_feed"), tmp_path / "order_feed")
    assert run("2026-02-01", "stream", "feed-monitor", "--inbox", str(tmp_path)) == 0
    assert_matches_sql(
        OrderTables(warehouse).monitor.read(), STREAM_FEED_MONITOR, odd.folder
    )


def test_order_line_join_is_unaffected_by_group_and_hot_key_options(
    run, odd, warehouse, tmp_path
):
    for feed in ("order_feed", "order_item_feed"):
        (tmp_path / feed).mkdir()
        shutil.copy(odd.path(feed), tmp_path / feed)
    partition_args = "--groups", "2", "--hot-orders", *map(str, range(0, 100, 3))
    assert (
        run(
            "2026-02-01",
            "stream",
            "order-lines",
            "--inbox",
            str(tmp_path),
            *partition_args,
        )
        == 0
    )
    assert_matches_sql(
        OrderTables(warehouse).placed_lines.read(), STREAM_ORDER_LINE_JOIN, odd.folder
    )


def test_nightly_snapshot_extends_imported_history(run, odd, warehouse):
    run("2026-01-01", "import-history", "--source", odd.folder)
    flags = "--snapshots", "--capture", "arrival-time", "--through", "bronze"
    run("2026-02-01", "nightly", "--source", odd.folder, *flags)
    assert_matches_sql(
        Snapshot(warehouse, CUSTOMERS).read().drop("ended_by_deletion"),
        SNAPSHOT_CUSTOMERS,
        odd.folder,
    )


def test_first_checkpoint_applies_only_when_no_checkpoint_is_stored(
    run, odd, warehouse
):
    extract_args = "nightly", "--source", odd.folder, "--through", "landing"
    for checkpoint in ("2025-12-20", "2000-01-01"):
        run("2026-02-01", "--set", f"first_checkpoint={checkpoint}", *extract_args)
        landing_df = landing_table(warehouse, CUSTOMERS).read().drop("run_no")
        assert_same_rows(
            landing_df, odd.feed(CUSTOMERS).filter("_updated_at > '2025-12-20'")
        )


def test_threshold_overrides_apply_to_single_run(run, odd, warehouse):
    def build_and_audit(*overrides: str) -> tuple:
        run(
            "2026-01-01",
            *overrides,
            "build",
            "--model",
            "int_customer_orders_summary",
            "--upstream",
        )
        run("2026-01-01", *overrides, "audit", "amount_ranges")
        summary_df = MODELS["int_customer_orders_summary"].table(warehouse).read()
        violations_df = (
            warehouse.table("audits", "amount_ranges")
            .read()
            .filter("check_name = 'order_amount'")
        )
        min_above_limit = (
            violations_df.filter("side = 'high'")
            .selectExpr("double(min(observed))")
            .first()[0]
        )
        return (
            summary_df.filter("customer_status = 'Active'").isEmpty(),
            min_above_limit,
        )

    run("2026-01-01", "import-history", "--source", odd.folder)
    assert build_and_audit(
        "--set", "active_customer_days=-1000", "--set", "max_order_amount=150"
    ) == (True, 200)
    assert build_and_audit() == (False, 100000.01)
    for invalid_override in (
        "colour=red",
        "max_order_amount=much",
        "active_customer_days=91",
    ):
        with pytest.raises(SystemExit):
            run("2026-01-01", "--set", invalid_override, "status")


@pytest.mark.parametrize(
    "switches, content",
    [([], "a,b\nEUR,2026-01-02"), (["--by-name"], "since,code\n2026-01-02,EUR")],
)
def test_seed_accepts_custom_schema(run, warehouse, tmp_path, switches, content):
    (tmp_path / "rates").mkdir()
    (tmp_path / "rates" / "rates.csv").write_text(content)
    schema_args = "--columns", "code string, since date"
    assert (
        run(
            "2026-01-01",
            "seed",
            "rates",
            str(tmp_path / "rates"),
            *schema_args,
            *switches,
        )
        == 0
    )
    assert warehouse.table("seeds", "rates").read().select(
        "code", "since"
    ).collect() == [("EUR", date(2026, 1, 2))]


def test_metric_command_requires_declared_grain(run, odd, warehouse, capsys, caplog):
    MODELS["fct_orders"].table(warehouse).replace(odd.order_figures())
    assert (
        run(
            "2026-01-01",
            "metric",
            "total_revenue",
            "--grain",
            "year",
            "--by",
            "customer_country",
        )
        == 0
    )
    assert "|period_start|customer_country|metric_value" in capsys.readouterr().out
    assert run("2026-01-01", "metric", "order_count", "--grain", "year") == 2
    assert "the grain 'year' is not declared" in caplog.text
