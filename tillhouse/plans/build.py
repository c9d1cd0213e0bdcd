"""Full and incremental builds of the stored models from bronze."""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import ENTITIES_BY_BRONZE_NAME
from tillhouse.plans.catalog import LAYERS, MODELS, Model
from tillhouse.plans.refresh import ModelInput, ModelTarget
from tillhouse.session import run_in_parallel
from tillhouse.storage.scratch import releasing_scratch
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_models(
    warehouse: Warehouse,
    run_time: datetime,
    layers: Collection[str] = LAYERS,
    names: Collection[str] = tuple(MODELS),
    full_refresh: bool = False,
) -> None:
    """Refresh the selected models layer by layer, running independent models in parallel."""
    for layer in LAYERS:
        pending = {
            name
            for name, model in MODELS.items()
            if model.layer == layer and layer in layers and name in names
        }
        while pending:
            ready = [
                MODELS[name]
                for name in sorted(pending)
                if pending.isdisjoint(MODELS[name].inputs)
            ]
            run_in_parallel(
                warehouse.spark,
                lambda model: refresh_model(warehouse, model, run_time, full_refresh),
                ready,
            )
            pending -= {model.name for model in ready}


def refresh_model(
    warehouse: Warehouse, model: Model, run_time: datetime, full_refresh: bool = False
) -> Table:
    """Refresh a single model from its stored inputs.

    Processed input batch IDs are committed in the same table pointer as the data, so the refresh is idempotent
    and picks up all pending batches after an interruption. Only a full refresh may change a model's schema.
    """
    table = model.table(warehouse)
    committed_progress = table.progress
    inputs = open_inputs(warehouse, model)
    settings = warehouse.settings
    recency_params = [
        run_time.date().isoformat(),
        settings.active_customer_days,
        settings.at_risk_customer_days,
    ]
    target_progress = {
        "inputs": {name: source.batch for name, source in zip(model.inputs, inputs)},
        "as_of": recency_params if model.ages else None,
    }
    compute = partial(model.compute, run_time=run_time, settings=settings)
    target = ModelTarget(
        table,
        run_time,
        settings,
        {**target_progress, "run_time": run_time.isoformat()},
        compute,
    )

    with releasing_scratch(warehouse.spark):
        if full_refresh or "inputs" not in committed_progress:
            log.info("building %s in full", model.name)
            target.start_over(compute(*(source.now() for source in inputs)))
        elif target_progress.items() <= committed_progress.items():
            log.info("%s is up to date", model.name)
        elif model.update is None or any(source.revisions is None for source in inputs):
            log.info("rebuilding %s", model.name)
            target.replace(compute(*(source.now() for source in inputs)))
        else:
            log.info("updating %s", model.name)
            model.update(target, *inputs)
    return table


def open_inputs(warehouse: Warehouse, model: Model) -> list[ModelInput]:
    """Open the model's inputs, each with the ID of the last batch that the model processed."""
    processed_batch_ids = model.table(warehouse).progress.get("inputs", {})
    return [
        _open_input(warehouse, name, processed_batch_ids.get(name, 0))
        for name in model.inputs
    ]


def _open_input(warehouse: Warehouse, name: str, processed_batch_id: int) -> ModelInput:
    if name in MODELS:
        table = MODELS[name].table(warehouse).held()
        return ModelInput(table, table.keys, table.read, processed_batch_id)
    bronze = Bronze(warehouse, ENTITIES_BY_BRONZE_NAME[name])
    bronze.table = bronze.table.held()
    return ModelInput(bronze.table, bronze.keys, bronze.current, processed_batch_id)
