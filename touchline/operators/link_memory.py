"""Incremental exact best-match search by name and club.

A score depends only on the two spellings, and nearly all spellings are unchanged between nightly runs, although every
pull assigns them new row ids. A probe's best match among previously searched candidates therefore remains valid, and
only needs to be compared with new spellings. A probe needs a full search only if it is new, if its best match has been
removed, or if it had a tie, which the new row ids may break differently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, struct

from touchline.operators.best_match import (
    PROBE,
    SPELLING,
    update_best_matches,
    exact_winners,
)
from touchline.operators.frames import (
    create_local_df,
    materialize,
    materialize_with_metrics,
)
from touchline.operators.joins import lookup_join, bloom_filter_by_keys
from touchline.reporting import report
from touchline.session import run_concurrently

# Struct join keys make null clubs compare as equal.
_SPELLING_SCHEMA = "spelling STRUCT<match: STRING, match_club: STRING>"
_BEST_MATCH_SCHEMA = (
    f"probe STRUCT<name: STRING, club: STRING>, {_SPELLING_SCHEMA}, match_score DOUBLE"
)


class LinkMemory:
    """State of the previous search: its untied best matches (``winners``) and candidate spellings (``searched``).

    Both must come from the same search. A probe that matched nothing is stored with a null spelling.
    """

    def __init__(self, best_matches_df: DataFrame, searched_df: DataFrame):
        self.winners = best_matches_df
        self.searched = searched_df

    @classmethod
    def empty(cls, spark: SparkSession) -> "LinkMemory":
        """Create the empty state for the first search."""
        return cls(
            create_local_df(spark, [], _BEST_MATCH_SCHEMA),
            create_local_df(spark, [], _SPELLING_SCHEMA),
        )

    def _recalled(self, probes_df: DataFrame, spellings_df: DataFrame) -> DataFrame:
        """Look up each probe's cached best match and its current row id. ``holds`` flags results that are still valid."""
        cached_df = probes_df.withColumn("probe", struct(*PROBE)).join(
            self.winners, "probe", "left"
        )
        resolved_df = lookup_join(
            cached_df,
            bloom_filter_by_keys(spellings_df, self.winners, "spelling"),
            "spelling",
            spread_by="probe",
        )
        is_valid = isnotnull("row_id") | col("match_score").eqNullSafe(0)
        return resolved_df.select(
            *PROBE,
            "row_id",
            col("row_id").alias("last_tie"),
            "match_score",
            is_valid.alias("holds"),
        )

    def search(self, probes_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Return the same result as ``exact_winners``, and replace the state with that of this search only."""
        spark = probes_df.sparkSession
        spellings_df = candidates_df.select(
            struct(*SPELLING).alias("spelling"), "row_id"
        )
        new_candidates_df = spellings_df.join(
            self.searched, "spelling", "left_anti"
        ).select("spelling.*", "row_id")
        count_exprs = {
            "recalled": count_if("holds"),
            "searched_in_full": count_if(~col("holds")),
        }
        (cached_df, probe_metrics), (new_candidates_df, candidate_metrics) = (
            run_concurrently(
                spark,
                lambda: materialize_with_metrics(
                    self._recalled(probes_df, spellings_df), **count_exprs
                ),
                lambda: materialize_with_metrics(
                    new_candidates_df, new_candidates=count("*")
                ),
            )
        )
        report("Since the last search", probe_metrics | candidate_metrics)
        hits_df, misses_df = (
            cached_df.filter(col("holds") == is_valid).drop("holds")
            for is_valid in (True, False)
        )
        updated_df, recomputed_df = run_concurrently(
            spark,
            lambda: (
                update_best_matches(hits_df, new_candidates_df)
                if probe_metrics["recalled"] and candidate_metrics["new_candidates"]
                else hits_df
            ),
            lambda: (
                exact_winners(misses_df.select(*PROBE), candidates_df)
                if probe_metrics["searched_in_full"]
                else misses_df
            ),
        )
        best_matches_df = materialize(updated_df.unionByName(recomputed_df))
        untied_df = best_matches_df.filter(
            "row_id = last_tie OR match_score = 0"
        ).withColumn("probe", struct(*PROBE))
        matched_spellings_df = bloom_filter_by_keys(spellings_df, untied_df, "row_id")
        self.winners = lookup_join(
            untied_df, matched_spellings_df, "row_id", spread_by="probe"
        ).select(*self.winners.columns)
        self.searched = spellings_df.select("spelling")
        return best_matches_df
