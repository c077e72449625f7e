"""Cluster defenders, midfielders and forwards into three playing styles each."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count_if,
    element_at,
    lit,
    ln,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from touchline.functions.expressions import map_lookup, uniform
from touchline.functions.populations import is_regular, is_young
from touchline.operators.frames import materialize
from touchline.operators.kmeans import CLUSTERS, FitConfig, assign_clusters, fit_kmeans
from touchline.operators.ranking import top_n_per_group
from touchline.operators.silhouettes import with_silhouettes
from touchline.operators.style_space import (
    FEATURES,
    Z_SCORE_COLUMNS,
    fit_spaces,
    has_finite_features,
    project_by_group,
)


class RoleGroup(NamedTuple):
    """The detailed roles that are clustered together, and their style labels ordered from fewest to most shots."""

    details: tuple[str, ...]
    labels: tuple[str, str, str]


ROLE_GROUPS = {
    "Défenseurs": RoleGroup(
        ("CB", "LB", "RB"), ("Stoppeur", "Défenseur de ligne", "Défenseur offensif")
    ),
    "Milieux": RoleGroup(
        ("CM", "DM", "AM", "LM"), ("Milieu offensif", "Milieu relayeur", "Box-to-box")
    ),
    "Attaquants": RoleGroup(
        ("CF", "RW", "LW"),
        ("Ailier électrique", "Renard des surfaces", "Avant-centre de pointe"),
    ),
}
MIN_GROUP_ROWS = 6
DEFAULT_SEED = 42
MAX_NAMES_SHOWN = 8

DESCRIPTIVE_COLUMNS = (
    "stat_id",
    "player_name",
    "age",
    "position_detail",
    "team_name",
    "market_value",
)


def _cluster_label(cluster_no: Column) -> Column:
    labels = {name: group.labels for name, group in ROLE_GROUPS.items()}
    return element_at(map_lookup("role_group", labels, "ARRAY<STRING>"), cluster_no)


def project_role_groups(metrics: DataFrame) -> DataFrame:
    """Assign a ``role_group`` to young regulars with a detailed outfield role and project them into its style space.

    The group is null for unmapped roles, rows with a missing feature, and groups with too few complete rows.
    """
    group_by_position = {
        position: name
        for name, group in ROLE_GROUPS.items()
        for position in group.details
    }
    role_group = when(
        has_finite_features(), map_lookup("position_detail", group_by_position)
    )
    young_regulars = metrics.filter(
        is_young() & is_regular() & (col("position_detail") != "GK")
    )
    features_df = materialize(
        young_regulars.select(
            *DESCRIPTIVE_COLUMNS, *FEATURES, role_group.alias("role_group")
        )
    )

    spaces = fit_spaces(features_df.filter("role_group IS NOT NULL"), "role_group")
    spaces = {
        name: space
        for name, space in spaces.items()
        if space.row_count >= MIN_GROUP_ROWS
    }
    features_df = features_df.withColumn(
        "role_group", when(col("role_group").isin(*spaces), col("role_group"))
    )
    return project_by_group(features_df, "role_group", spaces)


def _assign_clusters(
    projected_df: DataFrame, fit_configs: list[FitConfig]
) -> DataFrame:
    models = fit_kmeans(
        projected_df.filter("role_group IS NOT NULL"),
        "role_group",
        Z_SCORE_COLUMNS,
        "stat_id",
        fit_configs,
    )
    models = [model.ordered_by(list(FEATURES).index("shots_p90")) for model in models]
    return assign_clusters(
        projected_df, "role_group", Z_SCORE_COLUMNS, models
    ).withColumn("cluster_no", col("cluster") + 1)


def cluster_styles(projected_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster the output of ``project_role_groups``, returning each row with its features, ``cluster_no`` and ``cluster_label``."""
    clustered_df = _assign_clusters(projected_df, [FitConfig(seed)]).withColumn(
        "cluster_label", _cluster_label(col("cluster_no"))
    )
    return clustered_df.select(
        *DESCRIPTIVE_COLUMNS, *FEATURES, "role_group", "cluster_no", "cluster_label"
    )


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, feature means and first few player names in ``stat_id`` order."""
    cluster_key = ["role_group", "cluster_no", "cluster_label"]
    members = clustered_df.filter("cluster_no IS NOT NULL")
    means = [
        avg(feature).alias(f"mean_{feature.removesuffix('_p90')}")
        for feature in FEATURES
    ]
    cluster_stats = members.groupBy(*cluster_key).agg(
        F.count("*").alias("members"), *means
    )

    first_members = top_n_per_group(
        members.filter("player_name IS NOT NULL"),
        cluster_key,
        ["stat_id"],
        MAX_NAMES_SHOWN,
        "place",
    )
    names = sort_array(collect_list(struct("place", "player_name")))["player_name"]
    return cluster_stats.join(
        first_members.groupBy(*cluster_key).agg(
            array_join(names, ", ").alias("first_names")
        ),
        cluster_key,
        "left",
    )


def compute_style_silhouettes(
    projected_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each clustered row's style, nearest other style (``next_label``) and ``silhouette`` coefficient."""
    clustered_df = _assign_clusters(
        projected_df.filter("role_group IS NOT NULL"), [FitConfig(seed)]
    )
    return with_silhouettes(
        clustered_df, "role_group", "cluster_no", Z_SCORE_COLUMNS, "stat_id"
    ).select(
        "stat_id",
        "player_name",
        "role_group",
        "cluster_no",
        _cluster_label(col("cluster_no")).alias("cluster_label"),
        _cluster_label(col("next_cluster")).alias("next_label"),
        "silhouette",
    )


def compute_style_stability(
    projected_df: DataFrame,
    seed: int = DEFAULT_SEED,
    num_reseeds: int = 5,
    num_resamples: int = 5,
) -> DataFrame:
    """Measure how often each clustered row keeps its cluster assignment across refits.

    A reseed changes only the initial centroids. A resample also gives every row a random exponential weight (the
    Bayesian bootstrap) to simulate a different sample of players. ``runner_up_label`` is the style that the row is
    most often reassigned to.
    """
    seeds = range(seed, seed + 1 + num_reseeds + num_resamples)
    fit_configs = [FitConfig(fit_seed) for fit_seed in seeds[: 1 + num_reseeds]]
    fit_configs += [
        FitConfig(fit_seed, weight=-ln(uniform("stat_id", lit(fit_seed))))
        for fit_seed in seeds[1 + num_reseeds :]
    ]
    fit_index = col("fit")
    cluster_no = col("cluster_no")

    def count_assignments(fit_filter: Column) -> Column:
        return array(
            *(
                count_if(fit_filter & (cluster_no == index + 1))
                for index in range(CLUSTERS)
            )
        )

    clustered_df = _assign_clusters(
        projected_df.filter("role_group IS NOT NULL"), fit_configs
    )
    assignment_counts = clustered_df.groupBy(
        "stat_id", "player_name", "role_group"
    ).agg(
        F.max(when(fit_index == 0, cluster_no)).alias("cluster_no"),
        count_assignments(fit_index.between(1, num_reseeds)).alias("reseeded"),
        count_assignments(fit_index > num_reseeds).alias("resampled"),
        count_assignments(fit_index > 0).alias("refitted"),
    )
    reassignment_counts = transform(
        "refitted",
        lambda count, index: when((count > 0) & (index + 1 != cluster_no), count),
    )
    return assignment_counts.select(
        "stat_id",
        "player_name",
        "role_group",
        cluster_no,
        _cluster_label(cluster_no).alias("cluster_label"),
        lit(num_reseeds + num_resamples).alias("refits"),
        element_at("reseeded", cluster_no).alias("kept_on_reseed"),
        element_at("resampled", cluster_no).alias("kept_on_resample"),
        try_divide(
            element_at("refitted", cluster_no), lit(num_reseeds + num_resamples)
        ).alias("stability"),
        _cluster_label(
            array_position(reassignment_counts, array_max(reassignment_counts)).cast(
                "INT"
            )
        ).alias("runner_up_label"),
    )
