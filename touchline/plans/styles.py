"""Playing style jobs: PCA, clustering and similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from touchline.errors import ConfigurationError
from touchline.functions.populations import is_outfield, is_regular, is_young
from touchline.operators import requests, styles
from touchline.operators.extremes import get_axis_extremes, flag_group_extremes
from touchline.operators.frames import (
    create_local_df,
    materialize,
    materialize_with_metrics,
)
from touchline.operators.neighbours import DIRECTION_COLUMNS, nearest, with_direction
from touchline.operators.statistics import correlation_matrix
from touchline.operators.style_space import (
    PCA_COLUMNS,
    FEATURES,
    Z_SCORE_COLUMNS,
    StyleSpace,
    fit_space,
    has_finite_features,
    place,
    select_style_population,
    filter_non_null_features,
)
from touchline.plans.season import Season
from touchline.reporting import (
    ObservedMetrics,
    count_by_value,
    log,
    report,
    report_examples,
)
from touchline.schemas import TABLES, to_ddl
from touchline.session import run_concurrently
from touchline.sources.store import Store
from touchline.sources.text_files import export_csv

__all__ = [
    "cluster_stability",
    "cluster_summary",
    "component_extremes",
    "group_components",
    "metric_correlations",
    "resolve_requests",
    "similar_players",
    "similar_players_all",
    "similar_players_approx",
    "style_clusters",
    "style_components",
    "style_features",
    "style_loadings",
    "style_silhouettes",
]

COORDINATES_TABLE = "style_components"
DOUBTFUL_REQUESTS_TABLE = "doubtful_requests"
_PROVIDER_RATES = ("xg_p90", "xa_p90", "npxg_p90", "np_goals_p90")


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_style_population(Season.at(spark, data_dir).metrics)


def _fit_and_project(season: Season, *columns: str) -> tuple[DataFrame, StyleSpace]:
    """Return the population with ``columns``, z-scores and PCA coordinates, plus the model. Joins run only once."""
    population = filter_non_null_features(season.metrics).select(
        "stat_id", *columns, *FEATURES
    )
    population, invalid_counts = materialize_with_metrics(
        population, infinite=count_if(~has_finite_features())
    )
    if invalid_counts["infinite"]:
        log.warning(
            "%d rows have an infinite style feature and are left out.",
            invalid_counts["infinite"],
        )
        population = population.filter(has_finite_features())
    model = fit_space(population)
    return place(population, model), model


def _compute_coordinates(season: Season, *columns: str) -> DataFrame:
    projected, model = _fit_and_project(season, *columns)
    for axis, variance_ratio, loadings in zip(
        PCA_COLUMNS, model.explained_shares, model.loadings.round(3), strict=True
    ):
        report(
            f"Style axis {axis}",
            {
                "explained_share": variance_ratio,
                **dict(zip(FEATURES, loadings, strict=True)),
            },
        )
    return (projected if model.has_axes else projected.filter("false")).select(
        "stat_id", *columns, *PCA_COLUMNS
    )


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the eight style features over the regular outfield players of all ages."""
    projected, _ = _fit_and_project(Season.at(spark, data_dir))
    return projected.select("stat_id", *Z_SCORE_COLUMNS)


def style_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance ratio for each of the three principal components."""
    loadings = fit_space(_load_population(spark, data_dir)).loading_rows()
    return create_local_df(
        spark,
        loadings,
        "component INT, feature STRING, loading DOUBLE, explained_share DOUBLE",
    )


def store_coordinates(season: Season, target: Store) -> DataFrame:
    """Fit and log the principal components, then write and return each row's coordinates."""
    return target.replace(
        COORDINATES_TABLE,
        _compute_coordinates(season, *requests.NEIGHBOUR_DETAIL_COLUMNS),
    )


def style_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project regular outfield players onto three principal components and store the result for similarity search."""
    coordinates = store_coordinates(
        Season.at(spark, data_dir), Store.for_output(spark, out_dir)
    )
    return coordinates.select("stat_id", "player_name", "age", "position", *PCA_COLUMNS)


def component_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six and bottom four young players on the first and third principal components."""
    return get_axis_extremes(
        _compute_coordinates(Season.at(spark, data_dir), "player_name", "age")
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the style features and xG rates to identify redundant metrics."""
    regulars = Season.at(spark, data_dir).metrics.filter(is_regular() & is_outfield())
    return correlation_matrix(regulars, [*FEATURES, *_PROVIDER_RATES])


def _load_role_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return styles.project_role_groups(Season.at(spark, data_dir).metrics)


def group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project young players onto their role group's first two principal components and flag the ``pc1`` extremes."""
    grouped = _load_role_groups(spark, data_dir).filter("role_group IS NOT NULL")
    return flag_group_extremes(
        grouped.select("stat_id", "player_name", "role_group", "pc1", "pc2"),
        "role_group",
    )


def export_clusters(
    season: Season, target: Store, seed: int = styles.DEFAULT_SEED
) -> DataFrame:
    """Cluster young players, log the cluster sizes, then export and return the assignments with their features."""
    labels = [label for group in styles.ROLE_GROUPS.values() for label in group.labels]
    clusters = styles.cluster_styles(styles.project_role_groups(season.metrics), seed)
    clusters, sizes = materialize_with_metrics(
        clusters, **count_by_value("cluster_label", labels)
    )
    report("Cluster sizes", sizes)
    export_csv(target, "style_clusters", clusters)
    return clusters


def style_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = styles.DEFAULT_SEED,
) -> DataFrame:
    """Cluster young defenders, midfielders and forwards into three labelled styles each and export the result."""
    clusters = export_clusters(
        Season.at(spark, data_dir), Store.for_output(spark, out_dir), seed
    )
    return clusters.select(
        *styles.DESCRIPTIVE_COLUMNS,
        "shots_p90",
        "role_group",
        "cluster_no",
        "cluster_label",
    )


def cluster_summary(
    spark: SparkSession, data_dir: str, *, seed: int = styles.DEFAULT_SEED
) -> DataFrame:
    """Summarise each style cluster with its size, feature means and first members."""
    return styles.summarize_clusters(
        materialize(styles.cluster_styles(_load_role_groups(spark, data_dir), seed))
    )


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = styles.DEFAULT_SEED,
    reseeds: int = 5,
    resamples: int = 5,
) -> DataFrame:
    """Measure how often each player stays in the same cluster when refitting with other seeds and resampled data."""
    return styles.compute_style_stability(
        _load_role_groups(spark, data_dir), seed, reseeds, resamples
    )


def style_silhouettes(
    spark: SparkSession, data_dir: str, *, seed: int = styles.DEFAULT_SEED
) -> DataFrame:
    """Compute each young player's silhouette score: near 1 is well clustered, near 0 is between two clusters."""
    return styles.compute_style_silhouettes(_load_role_groups(spark, data_dir), seed)


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scout request by name to one row of the style population, flagging unmatched and ambiguous names."""
    resolved = requests.resolve(
        Store(spark, data_dir).read("scout_requests"), _load_population(spark, data_dir)
    )
    return resolved.select(
        "request_id", "match_kind", "hits", "ambiguous", "stat_id", "player_name"
    )


def _report_request_problems(resolved: DataFrame, target: Store) -> None:
    problem = when(col("ambiguous"), "ambiguous").otherwise("absent").alias("problem")
    flagged_requests = resolved.filter("hits <> 1").select(
        "request_id", "query_text", problem, "hits"
    )
    observed = ObservedMetrics(
        flagged_requests, **count_by_value("problem", ("absent", "ambiguous"))
    )
    stored = target.replace(DOUBTFUL_REQUESTS_TABLE, observed.rows)
    observed.report(f"Requested names, all listed in {DOUBTFUL_REQUESTS_TABLE}")
    report_examples("For example", stored.selectExpr("query_text", "'is'", "problem"))


def similar_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str | None = None,
    top_n: int = requests.DEFAULT_NEIGHBOURS,
    include_seniors: bool = False,
    stored_coordinates: bool = False,
) -> DataFrame:
    """Find the most similar players by style for each stored scout request, or for ``name`` if given.

    ``top_n`` and ``include_seniors`` apply only when ``name`` is given. With ``stored_coordinates``, the coordinates
    written by ``style_components`` are reused instead of refitting the PCA. All requests with an unmatched or
    ambiguous name are written to ``doubtful_requests``.
    """
    store = Store(spark, data_dir)
    if name is None:
        queries = store.read("scout_requests")
    else:
        queries = create_local_df(
            spark, [(1, name, top_n, include_seniors)], to_ddl(TABLES["scout_requests"])
        )
    if stored_coordinates:
        coords = store.read(COORDINATES_TABLE)
    else:
        coords = _compute_coordinates(
            Season.at(spark, data_dir), *requests.NEIGHBOUR_DETAIL_COLUMNS
        )
    resolved, indexes = run_concurrently(
        spark,
        lambda: materialize(requests.resolve(queries, coords)),
        lambda: requests.build_style_indexes(queries, coords),
    )
    neighbours, _ = run_concurrently(
        spark,
        lambda: requests.find_similar_players(resolved, coords, indexes),
        lambda: _report_request_problems(resolved, Store.for_output(spark, out_dir)),
    )
    return neighbours


def _find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, exact: bool
) -> DataFrame:
    if k < 1:
        raise ConfigurationError("At least one neighbour must be asked for.")
    probes = queries.selectExpr(
        "stat_id AS probe_id", "stat_id AS own_id", *DIRECTION_COLUMNS
    ).withColumn("wanted", lit(k))
    neighbours = nearest(probes, candidates, exact)
    return neighbours.selectExpr(
        "probe_id AS stat_id",
        "neighbour_rank",
        "stat_id AS neighbour_stat_id",
        "cosine",
    )


def similar_players_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top_n: int = 5
) -> DataFrame:
    """Compute and store each regular outfield row's exact nearest neighbours by style among young players."""
    vectors = with_direction(
        _compute_coordinates(Season.at(spark, data_dir), "age"), PCA_COLUMNS
    )
    neighbours = _find_nearest_neighbours(
        vectors, vectors.filter(is_young()), top_n, exact=True
    )
    return Store.for_output(spark, out_dir).replace("style_neighbours", neighbours)


def similar_players_approx(
    spark: SparkSession, data_dir: str, *, top_n: int = 20
) -> DataFrame:
    """Find approximate nearest neighbours of any age for each young player; a few distant ones may be missed."""
    vectors = with_direction(
        _compute_coordinates(Season.at(spark, data_dir), "age"), PCA_COLUMNS
    )
    return _find_nearest_neighbours(
        vectors.filter(is_young()), vectors, top_n, exact=False
    )
