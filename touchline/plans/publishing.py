"""Jobs that publish a release only if the quality gate passes.

A release is one version of ``release`` in the output store, containing ``bi_table``, ``cards`` and, for the nightly
run, ``photo_downloads``. All are derived from one materialised score view and committed atomically, so a failed gate or
an interrupted run leaves the previous release unchanged.
"""

import time
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from touchline.functions.populations import is_regular
from touchline.operators.frames import create_local_df, materialize_with_metrics
from touchline.operators.landed import merge_families
from touchline.operators.photos import build_download_list
from touchline.operators.repair import repair_tables
from touchline.operators.scoring import SCORE_COLUMNS, filter_scored
from touchline.plans.audits import report_blocking_failures, run_quality_gate
from touchline.plans.enrichment import update_by_exact_names
from touchline.plans.exports import write_bi_table
from touchline.plans.ingest import PRIOR_SEASON_EXPORT
from touchline.plans.profiles import find_portraits
from touchline.plans.scores import register_score_view
from touchline.plans.season import SCORING_TABLES, Season
from touchline.plans.showcase import write_player_cards
from touchline.reporting import log
from touchline.session import run_concurrently
from touchline.sources.store import Store
from touchline.sources.text_files import export_csv, write_csv

__all__ = ["refresh_and_publish", "repair_and_publish"]

RELEASE = "release"
STAGES = ("prior_season", "enrich", "scores", "gate", "bi_export", "photos", "cards")
REFRESH_RETRIES = 2
PHOTO_RETRIES = 1

Result = TypeVar("Result")


def with_retries(
    stage: Callable[[], Result], retries: int, delay_seconds: float
) -> Result:
    """Run a stage with retries, since reads of landed files can fail while the files are still arriving."""
    for _ in range(retries):
        try:
            return stage()
        except AnalysisException:
            raise
        except (PySparkException, Py4JJavaError, OSError):
            log.warning(
                "A stage failed and will be tried again in %g seconds.",
                delay_seconds,
                exc_info=True,
            )
            time.sleep(delay_seconds)
    return stage()


def _score_and_check(season: Season) -> tuple[DataFrame, dict[str, int]]:
    """Materialise and register the score view. Return it with its row count and the number of failed blocking rules."""
    scores, counts = materialize_with_metrics(
        season.scores.select(*SCORE_COLUMNS, "club_factor"), scores=count("*")
    )
    failures = report_blocking_failures(run_quality_gate(season, filter_scored(scores)))
    return register_score_view(scores.drop("club_factor")), counts | {
        "gate": len(failures)
    }


def _refresh(season: Season, target: Store, delay_seconds: float) -> dict[str, int]:
    """Run the two independent refresh stages concurrently. Each attempt re-lists the landed files."""

    def export_prior_season() -> int:
        return export_csv(
            target,
            PRIOR_SEASON_EXPORT,
            merge_families(season.store.read("stat_families")),
        )

    def enrich_facts() -> int:
        return update_by_exact_names(season, target)[1]

    stages = {"prior_season": export_prior_season, "enrich": enrich_facts}
    tasks = (
        partial(with_retries, stage, REFRESH_RETRIES, delay_seconds)
        for stage in stages.values()
    )
    return dict(zip(stages, run_concurrently(target.spark, *tasks), strict=True))


def _publish(
    season: Season, scores: DataFrame, release_dir: str, delay_seconds: float
) -> dict[str, int]:
    """Write the three exports of a release. Each attempt of the photo stage re-lists the landed pages."""

    def export_photo_downloads() -> int:
        sources, status_counts = with_retries(
            lambda: find_portraits(Season(season.store), filter_scored(scores)),
            PHOTO_RETRIES,
            delay_seconds,
        )
        write_csv(build_download_list(sources), f"{release_dir}/photo_downloads")
        return status_counts["to_download"]

    spark = scores.sparkSession
    stages = {
        "bi_export": lambda: write_bi_table(spark, f"{release_dir}/bi_table"),
        "photos": export_photo_downloads,
        "cards": lambda: write_player_cards(
            spark, season.table("photo_files"), f"{release_dir}/cards"
        ),
    }
    return dict(zip(stages, run_concurrently(spark, *stages.values()), strict=True))


def _build_stage_report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    statuses = dict.fromkeys(counts, "done") | {
        "gate": "failed" if counts["gate"] else "done"
    }
    rows = [
        (stage_no, stage, statuses.get(stage, "skipped"), counts.get(stage))
        for stage_no, stage in enumerate(STAGES, 1)
    ]
    return create_local_df(
        spark, rows, "stage_no INT, stage STRING, status STRING, row_count BIGINT"
    )


def refresh_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    skip_refresh: bool = False,
    retry_delay_seconds: float = 30.0,
) -> DataFrame:
    """Run the nightly pipeline: refresh the sources, enrich, score, validate, and publish if no blocking rule fails.

    Returns one row per stage with its status and row count. For the gate, the count is the number of blocking failures.
    """
    season = Season.at(spark, data_dir)
    target = season.store.output(out_dir)
    source_tables = () if skip_refresh else ("stat_families", "xg_feed")
    season.store.require(
        *SCORING_TABLES, *source_tables, "site_pages", "photo_files", "name_rules"
    )

    counts = {}
    if not skip_refresh:
        counts |= _refresh(season, target, retry_delay_seconds)
        season = season.with_facts(target.read("fact_stats"))
    scores, scoring_counts = _score_and_check(season)
    counts |= scoring_counts
    if not counts["gate"]:
        with target.new_version(RELEASE) as release_dir:
            counts |= _publish(season, scores, release_dir, retry_delay_seconds)
    return _build_stage_report(spark, counts)


def repair_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise positions and ages, quarantine records that still fail blocking rules, and publish if the gate passes.

    The source tables are not modified. Returns the dashboard rows with a ``published`` flag.
    """
    season = Season.at(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    season.store.require(*SCORING_TABLES, "photo_files")
    repaired = repair_tables(season.facts, season.players, season.teams)
    target.replace("quarantine", repaired.quarantine)

    scores, counts = _score_and_check(
        season.using(fact_stats=repaired.facts, dim_player=repaired.players)
    )
    if not counts["gate"]:
        with target.new_version(RELEASE) as release_dir:
            run_concurrently(
                spark,
                lambda: write_bi_table(spark, f"{release_dir}/bi_table"),
                lambda: write_player_cards(
                    spark, season.table("photo_files"), f"{release_dir}/cards"
                ),
            )
    output_columns = (
        "stat_id",
        "player_id",
        "player_name",
        "position",
        "age",
        "minutes",
        "score",
    )
    return scores.filter(is_regular()).select(
        *output_columns, lit(not counts["gate"]).alias("published")
    )
