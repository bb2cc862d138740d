"""Publish a model's predictions and its evaluation metrics on held-out rows."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from hustings.sources.tables import write_table

_LOG = logging.getLogger(__name__)


def publish_predictions(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    folder: str,
    name: str,
) -> DataFrame:
    """Write ``name`` and ``<name>_evaluation``, log the metrics and return the predictions."""
    stored = write_table(predictions, folder, name)
    evaluation = write_table(evaluate(stored), folder, f"{name}_evaluation")
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info("%s on held-out rows: %s", name, evaluation.first().asDict())
    return stored
