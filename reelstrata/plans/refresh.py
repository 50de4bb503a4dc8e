"""Rebuild the warehouse layer by layer, or resume an interrupted rebuild."""

import logging
from collections.abc import Sequence

from reelstrata.plans import bronze, gold, silver
from reelstrata.plans.layers import (
    BRONZE,
    GOLD,
    LAYERS,
    SILVER,
    Layer,
    get_next_run_number,
)
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    landing_dir: str | None = None,
    settings: Settings = DEFAULTS,
    layers: Sequence[Layer] = LAYERS,
) -> None:
    """Rebuild the tables in `layers` (all fourteen by default) under a new run number.

    Each layer reads the stored output of the previous one. Only bronze requires `landing_dir`.
    """
    if BRONZE in layers and landing_dir is None:
        raise ValueError("the bronze layer cannot be loaded without a landing folder")
    run_number = get_next_run_number(warehouse)
    logger.info(
        "run %d builds %s",
        run_number,
        ", ".join(layer.name for layer in layers) or "nothing",
    )
    if BRONZE in layers:
        bronze.ingest(warehouse, landing_dir, run_number)
    if SILVER in layers:
        silver.build(warehouse, settings, run_number)
    if GOLD in layers:
        gold.build(warehouse, run_number)


def find_unfinished_layers(warehouse: Warehouse) -> tuple[Layer, ...]:
    """Return the first layer that is incomplete or older than its source, plus those downstream."""
    upstream_run_number = 0
    for index, layer in enumerate(LAYERS):
        run_number = layer.finished_by(warehouse)
        if run_number is None or run_number < upstream_run_number:
            return LAYERS[index:]
        upstream_run_number = run_number
    return ()


def resume(
    warehouse: Warehouse, landing_dir: str | None = None, settings: Settings = DEFAULTS
) -> None:
    """Resume an interrupted refresh using only stored state, skipping completed layers."""
    refresh(warehouse, landing_dir, settings, find_unfinished_layers(warehouse))
