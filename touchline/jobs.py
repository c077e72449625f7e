"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.plans import (
    audits,
    backtest,
    enrichment,
    exports,
    ingest,
    profiles,
    publishing,
    rankings,
    scores,
    showcase,
    study,
    styles,
    upkeep,
)
from touchline.streaming import pages, provider, season

_INGESTION_MODULES = (upkeep, ingest, enrichment, profiles)
_ANALYSIS_MODULES = (scores, rankings, styles, backtest, audits, study)
_PUBLISHING_MODULES = (showcase, exports, publishing)
_STREAMING_MODULES = (season, pages, provider)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (
        *_INGESTION_MODULES,
        *_ANALYSIS_MODULES,
        *_PUBLISHING_MODULES,
        *_STREAMING_MODULES,
    )
    for name in module.__all__
}
