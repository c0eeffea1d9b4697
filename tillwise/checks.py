"""Data quality checks and metrics logging for jobs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger("tillwise")


class CheckFailed(RuntimeError):
    """Raised when data violates a constraint that a job's result depends on."""


def check(condition: bool, message: str) -> None:
    """Raise :class:`CheckFailed` if the condition is false."""
    if not condition:
        raise CheckFailed(message)


def with_row_assertion(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Add a lazy assertion that fails any action if ``condition`` is false for a row. Nulls pass."""
    return df.filter(
        F.assert_true(F.coalesce(condition, F.lit(True)), message).isNull()
    )


def log_metrics(label: str, **figures: object) -> None:
    """Log named metrics at INFO level and expose them to handlers as the record's ``figures`` attribute."""
    formatted = ", ".join(f"{name}={value}" for name, value in figures.items())
    LOG.info("%s: %s", label, formatted, extra={"figures": figures})
