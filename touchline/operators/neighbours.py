"""Nearest neighbour search by cosine similarity in three dimensions, implemented as an equi-join on grid cells.

Normalized vectors lie on the unit sphere, where a higher cosine means a shorter distance. The sphere's bounding cube is
divided by a hierarchy of grids, each with twice the resolution of the last; ``grid`` is the number of slices per axis.
The finest cell that contains a probe and enough candidates (its *home cell*) bounds the search radius, and the probe is
joined only to candidates in the at most eight cells within that radius. Dense regions get fine cells, so the work per
row does not grow with the data.
"""

import math
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from touchline.functions.expressions import sum_columns, constant, named
from touchline.operators.frames import materialize, materialize_with_metrics, union_all
from touchline.operators.ranking import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    score_desc_order,
    leaders,
    top_n_per_group,
)

DIRECTION_COLUMNS = ("x", "y", "z")
GRID_RESOLUTIONS = [2**power for power in range(21)]
# Up to this resolution about 100,000 cells intersect the sphere, regardless of the data, so they can be broadcast. In a
# shuffle they would be the hot keys.
COARSE_GRID = 128
# The approximate search scales its radius, estimated assuming uniform density, by this safety factor.
RADIUS_MARGIN = 1.25

_DIAMETER = 2.0
_PROBE_COLUMNS = ("probe_id", "own_id", "wanted", *DIRECTION_COLUMNS)
_IS_ZERO = "x = 0 AND y = 0 AND z = 0"
_COSINE = "0D + x * other_x + y * other_y + z * other_z"
_IS_WITHIN_RADIUS = (
    "pow(x - other_x, 2) + pow(y - other_y, 2) + pow(z - other_z, 2) <= reach * reach"
)
# A zero vector has cosine 0 with everything, so its neighbours are the lowest ids, indexed under this sentinel cell.
_NO_DIRECTION = -1


def with_direction(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add ``x``, ``y`` and ``z``: the three ``axes`` normalized to unit length, or zeros for a zero vector."""
    norm = sqrt(sum_columns(axis * axis for axis in map(col, axes)))
    normalized_cols = (zeroifnull(try_divide(axis, norm)) for axis in axes)
    return df.withColumns(dict(zip(DIRECTION_COLUMNS, normalized_cols, strict=True)))


def _slice(coordinate: Column) -> Column:
    """Return the index of the grid slice of [-1, 1] that contains the coordinate."""
    resolution = col("grid")
    return least(
        greatest(floor((coordinate + 1) * resolution / _DIAMETER), lit(0)),
        resolution - 1,
    )


def _cell_id(x_slice: Column, y_slice: Column, z_slice: Column) -> Column:
    """Return a cell id that is unique across all grid resolutions."""
    return (
        (col("grid") + x_slice) * GRID_RESOLUTIONS[-1] + y_slice
    ) * GRID_RESOLUTIONS[-1] + z_slice


@cache
def _containing_cell_id() -> Column:
    return _cell_id(*(_slice(col(axis)) for axis in DIRECTION_COLUMNS))


def _explode_grid_cells(df: DataFrame, resolutions: list[int]) -> DataFrame:
    """Explode each row into one row per grid resolution, with the ``cell`` that contains it."""
    return df.withColumn(
        "grid", explode(constant(resolutions, "ARRAY<BIGINT>"))
    ).withColumn("cell", _containing_cell_id())


class _HomeCells(NamedTuple):
    """The ``candidates``, their materialized ``cells`` eligible as home cells, and those cells' ``finest`` resolution."""

    candidates: DataFrame
    cells: DataFrame
    finest: int


def _build_home_cells(candidates: DataFrame, min_neighbours: int) -> _HomeCells:
    """Find the cells with more than ``min_neighbours`` members, and the bounding box of each cell's members."""
    bounding_box = {
        f"{bound}_{axis}": agg_fn(axis)
        for axis in DIRECTION_COLUMNS
        for bound, agg_fn in (("min", F.min), ("max", F.max))
    }
    candidate_cells_df = _explode_grid_cells(
        candidates.filter(~expr(_IS_ZERO)), GRID_RESOLUTIONS
    )
    cells_df = candidate_cells_df.groupBy("grid", "cell").agg(
        count("*").alias("members"), *named(bounding_box)
    )
    cells_df, metrics = materialize_with_metrics(
        cells_df.filter(col("members") > min_neighbours), finest=F.max("grid")
    )
    return _HomeCells(candidates, cells_df, metrics["finest"] or 0)


def _with_home_cell(
    probes_df: DataFrame, cells_df: DataFrame, max_resolution: int
) -> DataFrame:
    """Add ``home_grid``, its ``members`` count and a bound on their distance (``farthest``); null without a home cell."""
    coarse_df = _explode_grid_cells(
        probes_df, [grid for grid in GRID_RESOLUTIONS if grid <= COARSE_GRID]
    )
    coarse_df = coarse_df.join(
        broadcast(cells_df.filter(col("grid") <= COARSE_GRID)), ["grid", "cell"], "left"
    )
    fine_df = _explode_grid_cells(
        probes_df,
        [grid for grid in GRID_RESOLUTIONS if COARSE_GRID < grid <= max_resolution],
    )
    fine_df = fine_df.join(cells_df.hint("merge"), ["grid", "cell"])

    # Strictly greater, because one member may be the probe itself.
    has_enough_members = col("members") > col("wanted")
    spans = [
        greatest(col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in DIRECTION_COLUMNS
    ]
    cells_by_probe = coarse_df.unionByName(fine_df).groupBy(*_PROBE_COLUMNS)
    return cells_by_probe.agg(
        F.max(when(has_enough_members, col("grid"))).alias("home_grid"),
        F.min(when(has_enough_members, col("members"))).alias("members"),
        sqrt(
            F.min(when(has_enough_members, sum_columns(span * span for span in spans)))
        ).alias("farthest"),
    )


def _with_exact_radius(probe_cells_df: DataFrame) -> DataFrame:
    """Add a search radius that covers every member of the home cell, and a grid with cells at least twice that wide."""
    radius = coalesce("farthest", lit(_DIAMETER)) + 1e-9
    resolution = least(
        ceil(F.pow(2.0, floor(-log2(radius)))), lit(GRID_RESOLUTIONS[-1])
    )
    return probe_cells_df.withColumns(
        {"reach": radius, "grid": resolution, "home": lit(None).cast("BIGINT")}
    )


def _with_estimated_radius(probe_cells_df: DataFrame) -> DataFrame:
    """Add the ``home`` cell, which is searched in full, and a radius for other cells estimated from its density."""
    radius_in_cells = zeroifnull(
        RADIUS_MARGIN * sqrt(col("wanted") / (math.pi * col("members")))
    )
    home_grid_df = probe_cells_df.withColumn("grid", coalesce("home_grid", lit(1)))
    return home_grid_df.withColumns(
        {
            "reach": radius_in_cells * _DIAMETER / col("grid"),
            "home": _containing_cell_id(),
        }
    )


def _explode_search_cells(searches_df: DataFrame) -> DataFrame:
    """Explode each search into one row per ``cell`` that it must scan."""
    radius = col("reach")
    sentinel_cell = lit(_NO_DIRECTION)
    nonzero_df = searches_df.filter(~expr(_IS_ZERO))
    for axis in DIRECTION_COLUMNS:
        slices = sequence(_slice(col(axis) - radius), _slice(col(axis) + radius))
        nonzero_df = nonzero_df.withColumn(f"{axis}_slice", explode(slices))
    cell = _cell_id(*(col(f"{axis}_slice") for axis in DIRECTION_COLUMNS))
    zero_df = searches_df.filter(_IS_ZERO).withColumns(
        {"home": sentinel_cell, "cell": sentinel_cell}
    )
    return nonzero_df.select(*searches_df.columns, cell.alias("cell")).unionByName(
        zero_df
    )


def _index(
    candidates: DataFrame, resolutions: list[int], max_neighbours: int
) -> DataFrame:
    lowest_ids_df = candidates.orderBy("stat_id").limit(
        min(max_neighbours + 1, 2**31 - 1)
    )
    index_df = (
        _explode_grid_cells(candidates, resolutions)
        .drop("grid")
        .unionByName(lowest_ids_df.withColumn("cell", lit(_NO_DIRECTION)))
    )
    return index_df.withColumnsRenamed(
        {axis: f"other_{axis}" for axis in DIRECTION_COLUMNS}
    )


def _search(
    probes_df: DataFrame, home_cells: _HomeCells, most: int, exact: bool
) -> DataFrame:
    probe_cells_df = _with_home_cell(probes_df, home_cells.cells, home_cells.finest)
    searches_df = (
        _with_exact_radius(probe_cells_df)
        if exact
        else _with_estimated_radius(probe_cells_df)
    ).select(*_PROBE_COLUMNS, "grid", "reach", "home")
    searches_df, metrics = materialize_with_metrics(
        searches_df, grids=collect_set("grid")
    )
    pairs_df = (
        _explode_search_cells(searches_df)
        .join(
            _index(home_cells.candidates, sorted(metrics["grids"]), most).hint("merge"),
            "cell",
        )
        .filter("stat_id <> own_id")
        .filter((col("cell") == col("home")) | expr(_IS_WITHIN_RADIUS))
        .select(
            "probe_id", "own_id", "wanted", "stat_id", expr(_COSINE).alias("cosine")
        )
    )
    ranked_df = leaders(
        pairs_df, ["probe_id"], score_desc_order("cosine"), most, "neighbour_rank"
    )
    return ranked_df.filter("neighbour_rank <= wanted").select(
        "probe_id", "own_id", "neighbour_rank", "stat_id", "cosine"
    )


def neighbour_count_aggregates(neighbour_count: Column) -> dict[str, Column]:
    """Return the aggregates of the requested neighbour counts that are needed to build a ``NeighbourIndex``."""
    aggregates = {
        "fewest": F.min(neighbour_count),
        "most_short": F.max(
            when(neighbour_count < WINDOW_GROUP_LIMIT_THRESHOLD, neighbour_count)
        ),
        "most": F.max(neighbour_count),
    }
    return {name: coalesce(aggregate, lit(1)) for name, aggregate in aggregates.items()}


class NeighbourIndex:
    """A grid index of candidate counts. Building it needs only the ``neighbour_count_aggregates``, not the probes."""

    def __init__(self, candidates: DataFrame, fewest: int, most_short: int, most: int):
        candidates = candidates.select("stat_id", *DIRECTION_COLUMNS)
        # Among rows with the same direction, only those with the lowest ids can be returned as neighbours.
        pruned_df = top_n_per_group(
            candidates, DIRECTION_COLUMNS, ["stat_id"], most_short + 1, "copy"
        ).drop("copy")
        is_small_k = col("wanted") < WINDOW_GROUP_LIMIT_THRESHOLD
        self._tiers = [
            (is_small_k, _build_home_cells(materialize(pruned_df), fewest), most_short)
        ]
        if most > most_short:
            # A large top-k limit cannot be applied before the shuffle. A separate tier keeps that saving for small k.
            self._tiers.append(
                (
                    ~is_small_k,
                    _build_home_cells(candidates, WINDOW_GROUP_LIMIT_THRESHOLD),
                    most,
                )
            )

    def search(self, probes_df: DataFrame, exact: bool = True) -> DataFrame:
        """Run ``nearest`` for probes whose neighbour counts the index was built for. Reads the probes more than once."""
        return union_all(
            _search(probes_df.filter(tier_filter), home_cells, most, exact)
            for tier_filter, home_cells, most in self._tiers
        )


def nearest(
    probes_df: DataFrame, candidates: DataFrame, exact: bool = True
) -> DataFrame:
    """Find each probe's top ``wanted`` candidates by cosine, excluding ``own_id`` and breaking ties by lowest id.

    Probes have ``probe_id``, ``own_id``, a positive ``wanted`` and a direction; candidates ``stat_id`` and a direction.
    Returns ``probe_id``, ``own_id``, ``neighbour_rank``, ``stat_id`` and ``cosine``. With ``exact=False``, far fewer
    pairs are ranked; the requested count is still returned, but a few of the farthest true neighbours may be missed.
    """
    probes_df, neighbour_counts = materialize_with_metrics(
        probes_df, **neighbour_count_aggregates(col("wanted"))
    )
    return NeighbourIndex(candidates, **neighbour_counts).search(probes_df, exact)
