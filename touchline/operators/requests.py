"""Resolve the player names in scouting requests and find similar players."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    contains,
    count,
    explode,
    length,
    lit,
    lower,
    sha2,
    struct,
    when,
)

from touchline.functions.expressions import first_matching_label, named
from touchline.functions.names import grams
from touchline.functions.populations import is_young
from touchline.operators.frames import materialize, union_all
from touchline.operators.joins import lookup_join, tiled_join
from touchline.operators.neighbours import (
    DIRECTION_COLUMNS,
    NeighbourIndex,
    neighbour_count_aggregates,
    with_direction,
)
from touchline.operators.ranking import first_per_key, last_per_key
from touchline.operators.style_space import PCA_COLUMNS
from touchline.session import run_concurrently

DEFAULT_NEIGHBOURS = 5
NGRAM_SIZE = 3

NEIGHBOUR_DETAIL_COLUMNS = (
    "player_name",
    "team_name",
    "age",
    "position",
    "xg_p90",
    "xa_p90",
)


def _select_rarest_ngrams(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Add each query's rarest n-gram (``anchor``) and its frequency (``names``). Drop queries with an unindexed n-gram."""
    ngrams = when(length("text") < NGRAM_SIZE, array("text")).otherwise(
        grams("text", NGRAM_SIZE)
    )
    queries = queries.withColumn("digest", sha2("text", 256))
    ngrams = queries.select("digest", explode(array_distinct(ngrams)).alias("anchor"))
    ngram_counts = postings.groupBy("anchor").agg(count("*").alias("names"))
    ngrams_with_counts = lookup_join(
        ngrams, ngram_counts, "anchor", spread_by="digest"
    ).fillna(0, ["names"])
    rarest_ngrams = first_per_key(
        ngrams_with_counts, ["digest"], "names", "anchor"
    ).filter("names > 0")
    return queries.join(rarest_ngrams, "digest").drop("digest")


def join_by_substring(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Join each distinct ``text`` to every row whose ``name`` contains it.

    An inverted index turns this into an equi-join: names are indexed by every n-gram of up to three characters, and each
    query uses its rarest n-gram as the join key. If the queries cannot be broadcast, both sides are split into blocks per key.
    """
    ngrams = concat(
        array(lit("")), *(grams("name", size + 1) for size in range(NGRAM_SIZE))
    )
    postings = names.withColumn("anchor", explode(array_distinct(ngrams)))
    candidates = tiled_join(
        _select_rarest_ngrams(queries, postings), postings, "anchor", index_rows="names"
    )
    return candidates.filter(contains("name", "text")).select("text", *names.columns)


def _hits(queries: DataFrame, players: DataFrame) -> DataFrame:
    """Return the match count (``hits``) and ``first_hit`` per ``text``, using only exact matches if any exist (``is_exact``)."""
    by_name = players.filter("player_name IS NOT NULL").groupBy(
        lower("player_name").alias("name")
    )
    names = by_name.agg(
        count("*").alias("hits"),
        F.min(struct("stat_id", "player_name")).alias("first_hit"),
    )
    matches_by_kind = (
        join_by_substring(queries, materialize(names))
        .groupBy("text", (col("name") == col("text")).alias("is_exact"))
        .agg(F.sum("hits").alias("hits"), F.min("first_hit").alias("first_hit"))
    )
    return last_per_key(matches_by_kind, ["text"], "is_exact")


def resolve(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Add the first case-insensitive player name match to each request, preferring exact matches to substring matches."""
    requests = requests.withColumn("text", lower("query_text"))
    matches = _hits(requests.select("text").dropna().distinct(), players)
    match_kind = first_matching_label(
        {"exact": col("is_exact"), "partial": ~col("is_exact")}, otherwise="absent"
    )
    return (
        lookup_join(requests, matches, "text", spread_by="request_id")
        .fillna(0, ["hits"])
        .select(
            "*",
            "first_hit.*",
            match_kind.alias("match_kind"),
            (col("hits") > 1).alias("ambiguous"),
        )
        .drop("text", "is_exact", "first_hit")
    )


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.fillna(
        {"top_n": DEFAULT_NEIGHBOURS, "include_seniors": False}
    ).filter("top_n > 0")


def build_style_indexes(
    requests: DataFrame, projected_df: DataFrame
) -> dict[bool, NeighbourIndex]:
    """Index young players, and also all players if any request sets ``include_seniors``. Requests may be unresolved."""
    any_seniors = bool_or("include_seniors").alias("seniors")
    request_stats = (
        _with_defaults(requests)
        .agg(any_seniors, *named(neighbour_count_aggregates(col("top_n"))))
        .first()
        .asDict()
    )
    players = with_direction(projected_df, PCA_COLUMNS)
    populations = {False: players.filter(is_young())} | (
        {True: players} if request_stats.pop("seniors") else {}
    )
    indexes = run_concurrently(
        projected_df.sparkSession,
        *(partial(NeighbourIndex, df, **request_stats) for df in populations.values())
    )
    return dict(zip(populations, indexes, strict=True))


def _search_neighbours(
    probes: DataFrame, indexes: dict[bool, NeighbourIndex]
) -> DataFrame:
    include_seniors = col("include_seniors")
    searches = (
        partial(index.search, probes.filter(include_seniors == has_seniors))
        for has_seniors, index in indexes.items()
    )
    return union_all(run_concurrently(probes.sparkSession, *searches))


def find_similar_players(
    resolved_requests: DataFrame,
    projected_df: DataFrame,
    indexes: dict[bool, NeighbourIndex],
) -> DataFrame:
    """Return each requested player's nearest neighbours by style, limited to young players unless ``include_seniors`` is set."""
    probes = materialize(
        _with_defaults(
            resolved_requests.select(
                "request_id", "stat_id", "top_n", "include_seniors"
            )
        )
        .join(
            with_direction(projected_df, PCA_COLUMNS).select(
                "stat_id", *DIRECTION_COLUMNS
            ),
            "stat_id",
        )
        .withColumnsRenamed(
            {"request_id": "probe_id", "stat_id": "own_id", "top_n": "wanted"}
        )
    )
    neighbours = _search_neighbours(probes, indexes).join(
        projected_df.select("stat_id", *NEIGHBOUR_DETAIL_COLUMNS), "stat_id"
    )
    return neighbours.select(
        col("probe_id").alias("request_id"),
        "neighbour_rank",
        col("own_id").alias("reference_stat_id"),
        "stat_id",
        "player_name",
        "team_name",
        "age",
        "position",
        F.round(col("cosine") * 100, 1).alias("similarity"),
        "xg_p90",
        "xa_p90",
    )
