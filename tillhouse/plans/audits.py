"""Audits of warehouse tables. Unlike tests, audits do not pass or fail: they diagnose failures or give early warning."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.operators.changes import drift
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.build import open_inputs
from tillhouse.plans.catalog import MODELS, Model
from tillhouse.plans.refresh import RUN_AUDIT_COLUMNS
from tillhouse.plans.stored import Stored
from tillhouse.quality import amounts, feeds, profiles, reconciliation
from tillhouse.quality.anomalies import detect_volume_anomalies
from tillhouse.storage.table import Table


def model_drift(stored: Stored) -> DataFrame:
    """Count the missing, extra and mismatched rows in each stored model compared with a full rebuild.

    Each model is rebuilt from the input batches it has already processed, so pending changes do not count as drift.
    Any drift means that the model or a business rule has changed and a full refresh is required.
    """
    built_models = {
        name: model
        for name, model in MODELS.items()
        if model.table(stored.warehouse).exists()
    }
    if not built_models:
        raise FileNotFoundError(f"no models in {stored.warehouse.root}")
    count_exprs = [
        f"count_if(drift = '{drift_type}') AS {drift_type}"
        for drift_type in ("missing", "extra", "different")
    ]
    return union_labelled(
        "model",
        {
            name: _compute_model_drift(stored, model).selectExpr(*count_exprs)
            for name, model in built_models.items()
        },
    )


def _compute_model_drift(stored: Stored, model: Model) -> DataFrame:
    table = model.table(stored.warehouse)
    sources = open_inputs(stored.warehouse, model)
    input_dfs = [
        source.now() if source.revisions is None else source.whole().before
        for source in sources
    ]
    run_time = datetime.fromisoformat(table.progress["run_time"])
    rebuilt_df = model.compute(
        *input_dfs, run_time=run_time, settings=stored.warehouse.settings
    )
    return drift(table.read(), rebuilt_df, model.keys, ignore=RUN_AUDIT_COLUMNS)


AUDITS: dict[str, Callable[[Stored], DataFrame]] = {
    "dropped_customers": lambda ctx: reconciliation.find_rejected_customers(
        ctx.latest(CUSTOMERS), ctx.latest(ORDERS)
    ),
    "dropped_orders": lambda ctx: reconciliation.find_rejected_orders(
        ctx.latest(ORDERS), ctx["stg_customers"]
    ),
    "order_outcomes": lambda ctx: reconciliation.order_outcomes(
        ctx.bronze(ORDERS), ctx["stg_customers"]
    ),
    "order_lines": lambda ctx: reconciliation.find_order_line_mismatches(
        ctx.latest(ORDERS), ctx.latest(ORDER_ITEMS)
    ),
    "orphans": lambda ctx: reconciliation.orphans(ctx.bronze, ctx.feed),
    "shared_emails": lambda ctx: reconciliation.find_duplicate_email_accounts(
        ctx["stg_customers"]
    ),
    "amount_ranges": lambda ctx: amounts.find_range_violations(
        ctx.latest(ORDERS), ctx.warehouse.settings
    ),
    "negative_amounts": lambda ctx: amounts.check_not_negative(
        ctx.warehouse, ctx.bronze
    ),
    "order_volume": lambda ctx: detect_volume_anomalies(ctx.latest(ORDERS), ctx.as_of),
    "late_arrivals": lambda ctx: feeds.late_arrivals(
        ctx.feed(ORDERS), ctx.warehouse.settings
    ),
    "merge_outcomes": lambda ctx: feeds.merge_outcomes(ctx.bronze, ctx.feed),
    "column_profile": lambda ctx: profiles.profile_columns(ctx.bronze),
    "hot_keys": lambda ctx: profiles.find_hot_keys(ctx.bronze),
    "model_drift": model_drift,
}


def publish_audit(stored: Stored, name: str) -> Table:
    """Run the named audit and overwrite the ``audits/<name>`` table with its results."""
    return stored.warehouse.table("audits", name).replace(AUDITS[name](stored))
