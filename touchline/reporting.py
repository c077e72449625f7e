"""Job logging and metrics. Metrics are collected with ``DataFrame.observe`` to avoid a second scan."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if

from touchline.functions.expressions import named

log = logging.getLogger("touchline")

MAX_LOGGED_EXAMPLES = 50


def report(label: str, metrics: Mapping[str, object]) -> None:
    """Log metrics as ``name=value`` pairs on a single line."""
    log.info(
        "%s: %s", label, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def report_examples(label: str, df: DataFrame) -> None:
    """Log a warning with up to ``MAX_LOGGED_EXAMPLES`` example rows if ``df`` is not empty."""
    rows = df.take(MAX_LOGGED_EXAMPLES + 1)
    if rows:
        examples = "; ".join(
            " ".join(map(str, row)) for row in rows[:MAX_LOGGED_EXAMPLES]
        )
        log.warning(
            "%s: %s%s",
            label,
            examples,
            "; and more" if len(rows) > MAX_LOGGED_EXAMPLES else "",
        )


class ObservedMetrics:
    """Aggregate metrics observed on a DataFrame, available once ``rows`` has been written or materialised."""

    def __init__(self, df: DataFrame, /, **aggregates: Column):
        self._observation = Observation()
        self.rows = df.observe(self._observation, *named(aggregates))

    @property
    def figures(self) -> dict:
        """The observed metric values, keyed by name."""
        return self._observation.get

    def report(self, label: str) -> dict:
        """Log and return the observed metrics."""
        metrics = self.figures
        report(label, metrics)
        return metrics


def count_by_value(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Build one aggregate expression per value, counting the rows where ``column`` equals that value."""
    return {value: count_if(col(column) == value) for value in values}
