"""Reference implementations of the playing-style jobs, using dense SVD and exhaustive cosine similarity search."""

import numpy as np

from tests.brute_force.measures import rounded
from tests.support.compare import by, select_columns, sql_rows
from touchline.plans import scores_sql, styles_sql

FEATURES = (
    "goals_p90",
    "assists_p90",
    "shots_p90",
    "tackles_p90",
    "interceptions_p90",
    "fouls_drawn_p90",
    "min_pct",
    "ppm",
)
AXES = ("pc1", "pc2", "pc3")
GROUPS = {
    "Défenseurs": ("CB", "LB", "RB"),
    "Milieux": ("CM", "DM", "AM", "LM"),
    "Attaquants": ("CF", "RW", "LW"),
}


def to_matrix(rows: list[dict], columns: tuple[str, ...]) -> np.ndarray:
    return np.array([[row[column] for column in columns] for row in rows], dtype=float)


def z_scores(rows: list[dict]) -> np.ndarray:
    values = to_matrix(rows, FEATURES)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def components(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, vectors = np.linalg.svd(z, full_matrices=False)
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return (vectors * signs[:, None])[:3], (
        singular_values**2 / (singular_values**2).sum()
    )[:3]


def _with_style_coordinates(rows: list[dict]) -> list[dict]:
    z = z_scores(rows)
    coordinates = (z[:, None, :] * components(z)[0]).sum(axis=2).tolist()
    return [
        row | dict(zip(AXES, point, strict=True))
        for row, point in zip(rows, coordinates, strict=True)
    ]


def get_style_population(data_dir: str) -> list[dict]:
    rows = sql_rows(data_dir, f"{styles_sql.STYLE_POPULATION} ORDER BY stat_id")
    return _with_style_coordinates(rows) if len(rows) >= len(AXES) else []


def style_loadings(data_dir: str) -> list[dict]:
    rows = get_style_population(data_dir)
    if not rows:
        return []
    loadings, variance_ratios = components(z_scores(rows))
    return [
        {
            "component": index + 1,
            "feature": feature,
            "loading": loading,
            "explained_share": float(variance_ratios[index]),
        }
        for index, vector in enumerate(loadings.tolist())
        for feature, loading in zip(FEATURES, vector, strict=True)
    ]


def style_components(data_dir: str) -> list[dict]:
    return [
        select_columns(row, "stat_id", "player_name", "age", "position", *AXES)
        for row in get_style_population(data_dir)
    ]


def is_young(row: dict) -> bool:
    return row["age"] is not None and row["age"] <= 20


def component_extremes(data_dir: str) -> list[dict]:
    young_players = list(filter(is_young, get_style_population(data_dir)))
    return [
        {"axis": axis, "side": side, "place": rank}
        | select_columns(row, "stat_id", "player_name")
        | {"coordinate": row[axis]}
        for axis in ("pc1", "pc3")
        for side, sign, count in (("high", -1, 6), ("low", 1, 4))
        for rank, row in enumerate(
            sorted(young_players, key=lambda row: sign * row[axis])[:count], 1
        )
    ]


def get_cluster_candidates(data_dir: str) -> list[dict]:
    query = f"""
        SELECT m.*, position_detail, market_value FROM ({scores_sql.PLAYER_METRICS}) m JOIN dim_player USING (player_id)
        WHERE m.age <= 20 AND minutes >= 200 AND position_detail <> 'GK' ORDER BY stat_id"""
    return sql_rows(data_dir, query)


def group_by_role(data_dir: str) -> dict[str, list[dict]]:
    complete_rows = [
        row
        for row in get_cluster_candidates(data_dir)
        if None not in select_columns(row, *FEATURES).values()
    ]
    groups = {
        name: [row for row in complete_rows if row["position_detail"] in positions]
        for name, positions in GROUPS.items()
    }
    return {name: rows for name, rows in groups.items() if len(rows) >= 6}


def group_components(data_dir: str) -> list[dict]:
    rows = []
    for name, members in group_by_role(data_dir).items():
        labels = ["low"] * 2 + [None] * (len(members) - 5) + ["high"] * 3
        for row, label in zip(
            sorted(_with_style_coordinates(members), key=lambda row: row["pc1"]),
            labels,
            strict=True,
        ):
            rows.append(
                select_columns(row, "stat_id", "player_name")
                | {"role_group": name}
                | select_columns(row, "pc1", "pc2")
                | {"extreme": label}
            )
    return rows


class BruteForceIndex:
    """Exact nearest-neighbour index that ranks every row by cosine similarity to a probe."""

    def __init__(self, rows: list[dict]):
        self.rows = sorted(rows, key=lambda row: row["stat_id"])
        self.directions = self._unit(to_matrix(self.rows, AXES).reshape(-1, 3))

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        norms = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        return vectors / np.where(norms > 0, norms, 1.0)

    def nearest(self, probe: dict, k: int) -> list[tuple[dict, float]]:
        cosines = (self.directions * self._unit(to_matrix([probe], AXES))).sum(axis=1)
        top_indices = np.argsort(-cosines, kind="stable")[: k + 1]
        return [
            (self.rows[i], float(cosines[i]))
            for i in top_indices
            if self.rows[i]["stat_id"] != probe["stat_id"]
        ][:k]


def build_neighbour_table(
    probes: list[dict], candidates: list[dict], k: int
) -> list[dict]:
    index = BruteForceIndex(candidates)
    return [
        {
            "stat_id": probe["stat_id"],
            "neighbour_rank": rank,
            "neighbour_stat_id": row["stat_id"],
            "cosine": cosine,
        }
        for probe in probes
        for rank, (row, cosine) in enumerate(index.nearest(probe, k), 1)
    ]


def similar_players_all(data_dir: str) -> list[dict]:
    rows = get_style_population(data_dir)
    return build_neighbour_table(rows, list(filter(is_young, rows)), 5)


def similar_players(data_dir: str) -> list[dict]:
    rows = get_style_population(data_dir)
    probes = by(rows, "stat_id")
    full_index = BruteForceIndex(rows)
    young_index = BruteForceIndex(list(filter(is_young, rows)))
    requests_query = f"FROM ({styles_sql.RESOLVE_REQUESTS}) JOIN scout_requests USING (request_id) WHERE hits > 0"
    results = []
    for request in sql_rows(data_dir, requests_query):
        k = 5 if request["top_n"] is None else max(request["top_n"], 0)
        neighbours = (
            full_index if request["include_seniors"] else young_index
        ).nearest(probes[request["stat_id"]], k)
        results += [
            {
                "request_id": request["request_id"],
                "neighbour_rank": rank,
                "reference_stat_id": request["stat_id"],
            }
            | select_columns(
                row, "stat_id", "player_name", "team_name", "age", "position"
            )
            | {"similarity": rounded(cosine * 100, 1)}
            | select_columns(row, "xg_p90", "xa_p90")
            for rank, (row, cosine) in enumerate(neighbours, 1)
        ]
    return results
