"""Merge multiple seasons under a stable set of player ids.

Each season load assigns its own ids, so players are matched on name and birth year. Existing players keep their id
and enriched attributes, and new players get the next available ids.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct, when

from touchline.functions.expressions import all_of, first_matching_label, record
from touchline.operators.frames import materialize
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import with_row_number
from touchline.operators.star import PLAYER_KEY

STATUSES = ("stayed", "moved", "arrived", "left")
_STATIC_COLUMNS = ("player_id", *PLAYER_KEY, "position_detail", "market_value")
# Columns that a new season overwrites for an existing player.
_SEASONAL_COLUMNS = ("nation", "position", "age", "team_name", "competition")


def _player_key() -> Column:
    return when(all_of(map(isnotnull, PLAYER_KEY)), struct(*PLAYER_KEY))


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


class Careers(NamedTuple):
    """Multi-season history: ``players`` as of ``last_season``, with ``first_season``, and ``facts`` by ``season``."""

    players: DataFrame
    facts: DataFrame

    @classmethod
    def of_season(
        cls,
        season: str,
        dim_player: DataFrame,
        fact_stats: DataFrame,
        dim_team: DataFrame,
    ) -> "Careers":
        """Build careers from one season. Team ids are only valid within a season, so team names replace them."""
        season_columns = dict.fromkeys(("first_season", "last_season"), lit(season))
        players = lookup_join(
            dim_player, dim_team, "team_id", spread_by="player_id"
        ).drop("team_id")
        players = players.withColumns(
            {**season_columns, "previous_team": lit(None).cast("STRING")}
        )
        return cls(players, fact_stats.withColumn("season", lit(season)))

    def _with_lasting_ids(self, incoming: DataFrame) -> DataFrame:
        """Assign stable ids, keeping the incoming id as ``loaded_id``. A duplicate player key maps to its lowest id."""
        existing_ids = self.players.groupBy(_player_key().alias("who")).agg(
            F.min("player_id").alias("player_id")
        )
        incoming = incoming.withColumnRenamed("player_id", "loaded_id").withColumn(
            "who", _player_key()
        )
        joined = materialize(incoming.join(existing_ids, "who", "left").drop("who"))
        max_id = _max_or_zero(
            self.players.select("player_id").union(self.facts.select("player_id")),
            "player_id",
        )
        new_players = with_row_number(
            joined.filter("player_id IS NULL").drop("player_id"),
            ["loaded_id"],
            "player_id",
        )
        new_players = new_players.withColumn("player_id", col("player_id") + max_id)
        return joined.filter("player_id IS NOT NULL").unionByName(new_players)

    def followed_by(self, season: str, incoming: "Careers") -> "Careers":
        """Upsert a season's players and append its facts, replacing any facts already loaded for that season."""
        resolved = materialize(self._with_lasting_ids(incoming.players))
        new_values = resolved.select(
            "player_id", struct(*_SEASONAL_COLUMNS, "last_season").alias("_new")
        )
        is_active = isnotnull("_new")
        is_reload = col("last_season") == season
        updates = {
            name: col("_new")[name] for name in (*_SEASONAL_COLUMNS, "last_season")
        }
        updates["previous_team"] = when(is_reload, col("previous_team")).otherwise(
            col("team_name")
        )
        updated_players = self.players.join(
            new_values, "player_id", "left"
        ).withColumns(
            {
                name: when(is_active, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        new_players = resolved.drop("loaded_id").join(
            self.players, "player_id", "left_anti"
        )

        retained = self.facts.filter(col("season") != season)
        added = incoming.facts.withColumnRenamed("player_id", "loaded_id")
        added = lookup_join(
            added,
            resolved.select("loaded_id", "player_id"),
            "loaded_id",
            spread_by="stat_id",
        )
        added = added.drop("loaded_id").withColumn(
            "stat_id", col("stat_id") + _max_or_zero(retained, "stat_id")
        )
        return Careers(
            updated_players.drop("_new").unionByName(
                new_players, allowMissingColumns=True
            ),
            retained.unionByName(added, allowMissingColumns=True),
        )

    def moves(self, season: str) -> DataFrame:
        """Return each player's ``status`` in the latest ``season``, with teams and fact counts before and during it."""
        is_active = col("last_season") == season
        is_new = col("season") == season
        current = record(
            new_team=col("team_name"),
            new_position=col("position"),
            new_age=col("age").try_cast("INT"),
        )
        old_team = when(is_active, col("previous_team")).otherwise(col("team_name"))
        rules = {"left": ~is_active, "arrived": col("first_season") == season}
        status = first_matching_label(
            rules | {"stayed": old_team.eqNullSafe(col("team_name"))}, otherwise="moved"
        )
        counts = {"old_facts": count_if(~is_new), "new_facts": count_if(is_new)}
        per_player = self.facts.groupBy("player_id").agg(
            *(count.alias(name) for name, count in counts.items())
        )
        return (
            self.players.join(per_player, "player_id", "left")
            .withColumns(
                {
                    "status": status,
                    "old_team": old_team,
                    "_now": when(is_active, current),
                }
            )
            .select(*_STATIC_COLUMNS, "status", "old_team", "_now.*", *counts)
            .fillna(0, list(counts))
        )
