"""The rows of a few groups as weighted points, stored once in cell trees for the many passes of a clustering.

Rows are sorted along a Z-order curve into ranges of even size, which cut through a large group and through equal points
alike. So the points of one tree lie close together, and the more rows there are, the fewer of them a pass looks at.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    desc,
    expr,
    get,
    lit,
    ln,
    shiftleft,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.errors import ConfigurationError
from touchline.functions.batched import register_pickle_by_value
from touchline.functions.cell_tree import (
    POINTS_PER_CELL,
    TREE_SCHEMA,
    CellTree,
    compute_moments,
    find_nearest_centres,
)
from touchline.functions.expressions import sum_columns, constant, uniform
from touchline.operators.frames import materialize_with_metrics
from touchline.operators.ranking import top_n_per_group

register_pickle_by_value(__name__)

# k-means|| draws so many sites per group in each round. Every round finds a new distinct point while there is one.
ROUNDS, SITES_PER_ROUND = 3, 256
MAX_GROUPS = 100
# A pass returns one row of totals per task and group, and is never cut into more tasks than this.
MAX_TASKS = 4096

_CURVE_BITS = 6

PerGroup = Mapping[str, np.ndarray]


def _z_order(features: Sequence[str]) -> Column:
    """The place of standardised features on the curve. Only its use for locality depends on their scale."""
    features = features[: 63 // _CURVE_BITS]
    steps = range(1 << _CURVE_BITS)
    spaced = [
        sum((step >> bit & 1) << bit * len(features) for bit in range(_CURVE_BITS))
        for step in steps
    ]
    table = constant(spaced, "ARRAY<BIGINT>")
    half = (len(steps) - 1) / 2
    places = (
        expr(f"int(tanh(`{feature}`) * {half} + {half + 0.5})") for feature in features
    )
    return sum_columns(
        shiftleft(get(table, place), axis) for axis, place in enumerate(places)
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by ``group``, as blocks of one group and of at most one tree's points."""
    size, waiting = POINTS_PER_CELL[0], []
    for batch in batches:
        rows = pa.concat_batches([*waiting, batch])
        while (
            end := pc.sum(pc.equal(rows["group"][:size], rows["group"][0])).as_py()
        ) < len(rows):
            yield rows[:end]
            rows = rows[end:]
        waiting = [rows]
    yield from waiting


def _build_cell_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for block in _blocks(batches):
        points, weights, clocks = (
            lists.flatten().to_numpy().reshape(len(block), -1)
            for lists in block.columns[1:]
        )
        tree, order = CellTree.grow(points, weights)
        row = {
            "group": block["group"][0].as_py(),
            "clocks": clocks[order].tobytes(),
            **tree.stored(),
        }
        yield {name: [value] for name, value in row.items()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[at : at + 1].to_pylist()[0]
        for batch in batches
        for at in range(len(batch))
    )


def _map_in_arrow(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    columns = to_arrow_schema(struct)
    return rows.mapInArrow(
        lambda batches: (pa.record_batch(part, columns) for part in kernel(batches)),
        struct,
    )


class PointCloud:
    """All rows of each group, under one or more ``weights``. Random draws depend only on ``row_id`` and ``seed``."""

    def __init__(
        self,
        rows: DataFrame,
        group: str,
        features: Sequence[str],
        row_id: str,
        weights: Sequence[Column],
        seed: int,
    ):
        clocks = (
            -ln(uniform(row_id, lit(seed), lit(round_no))) for round_no in range(ROUNDS)
        )
        curve = group, _z_order(features), row_id
        ordered = rows.repartitionByRange(*curve).sortWithinPartitions(*curve)
        arrays = {"point": features, "weights": weights, "clocks": clocks}
        arrays = [
            array(*columns).cast("ARRAY<DOUBLE>").alias(name)
            for name, columns in arrays.items()
        ]
        points = ordered.select(col(group).alias("group"), *arrays)
        trees = _map_in_arrow(
            points, _build_cell_trees, f"group STRING, clocks BINARY, {TREE_SCHEMA}"
        )
        self._trees, figures = materialize_with_metrics(
            trees, groups=approx_count_distinct("group")
        )
        if figures["groups"] > MAX_GROUPS:
            raise ConfigurationError(f"More than {MAX_GROUPS} groups.")
        self._for_steps = self._trees.drop("clocks").coalesce(MAX_TASKS)
        self._moments_shape = len(weights), len(features) + 2
        self.points_passed = self.points_looked_at = 0

    def _drawn(self, sites: PerGroup, round_no: int) -> PerGroup:
        """The sites, and the points that win a race at their squared distances from them."""
        count = SITES_PER_ROUND

        def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for row in _rows(batches):
                points = CellTree.from_row(row).points
                known = sites.get(row["group"])
                speeds = (
                    1
                    if known is None
                    else (
                        (points - known[find_nearest_centres(points, known)]) ** 2
                    ).sum(axis=1)
                )
                leads = (
                    speeds
                    / np.frombuffer(row["clocks"]).reshape(len(points), -1)[:, round_no]
                )
                best = np.argsort(-leads)[:count]
                yield {
                    "group": [row["group"]] * len(best),
                    "lead": leads[best],
                    "point": list(points[best]),
                }

        runners = _map_in_arrow(
            self._trees, leading, "group STRING, lead DOUBLE, point ARRAY<DOUBLE>"
        )
        drawn = {name: list(known) for name, known in sites.items()}
        for winner in top_n_per_group(
            runners, ["group"], [desc("lead"), "point"], count, "place"
        ).collect():
            drawn.setdefault(winner.group, []).append(winner.point)
        return {name: np.unique(points, axis=0) for name, points in drawn.items()}

    def overview(self) -> PerGroup:
        """For each group, the moments of all its rows around a bounded number of sites: (site, weighting, moment).

        The sites are drawn by k-means|| (Bahmani et al., "Scalable K-Means++", 2012), so remote points have their own.
        """
        sites, (weightings, moments) = {}, self._moments_shape
        for round_no in range(ROUNDS):
            sites = self._drawn(sites, round_no)

        def around_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            totals = {
                name: np.zeros((len(known), weightings, moments))
                for name, known in sites.items()
            }
            for row in _rows(batches):
                points, weights, _ = CellTree.from_row(row)
                np.add.at(
                    totals[row["group"]],
                    find_nearest_centres(points, sites[row["group"]]),
                    compute_moments(points, weights),
                )
            for name, sums in totals.items():
                places = np.flatnonzero(sums[..., 0])
                yield {
                    "group": [name] * len(places),
                    "place": places,
                    "sums": list(sums.reshape(-1, moments)[places]),
                }

        per_task = _map_in_arrow(
            self._for_steps,
            around_sites,
            "group STRING, place BIGINT, sums ARRAY<DOUBLE>",
        )
        summed = expr(
            f"array({', '.join(f'sum(sums[{moment}])' for moment in range(moments))})"
        )
        overview = {
            name: np.zeros((len(known), weightings, moments))
            for name, known in sites.items()
        }
        for name, place, sums in (
            per_task.groupBy("group", "place").agg(summed).collect()
        ):
            overview[name].reshape(-1, moments)[place] = sums
        return {
            name: sums[sums[:, 0, 0] > 0] for name, sums in sorted(overview.items())
        }

    def totals(self, models: Mapping[str, tuple[np.ndarray, np.ndarray]]) -> PerGroup:
        """``CellTree.totals`` over all rows, for the (centres, weightings) of some groups, in one stage."""

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            totals = {}
            for row in (row for row in _rows(batches) if row["group"] in models):
                sums, looked_at = CellTree.from_row(row).totals(*models[row["group"]])
                totals[row["group"]] = totals.get(row["group"], 0) + np.append(
                    sums, [row["size"], looked_at]
                )
            yield {
                "group": list(totals),
                "sums": [sums.tobytes() for sums in totals.values()],
            }

        totals = dict.fromkeys(models, 0)
        for name, sums in _map_in_arrow(
            self._for_steps, summed, "group STRING, sums BINARY"
        ).collect():
            totals[name] += np.frombuffer(sums)
        self.points_passed += sum(int(sums[-2]) for sums in totals.values())
        self.points_looked_at += sum(int(sums[-1]) for sums in totals.values())
        return {
            name: sums[:-2].reshape(*models[name][0].shape[:2], -1)
            for name, sums in totals.items()
        }
