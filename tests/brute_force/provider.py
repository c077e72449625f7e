"""Reference record linkage to the expected-goals provider, comparing every player with every provider row."""

from collections import Counter

from tests.brute_force.measures import fold, partial, ratio, rounded
from tests.support.compare import by, select_columns, sql_rows
from touchline.plans import enrichment_sql, exports_sql, ingest_sql
from touchline.plans.shared_sql import override_tables

MEASURES = ("xg", "xa", "npxg", "np_goals", "xg_buildup")


def score_pair(player: dict, candidate: dict) -> float:
    if player["player_name"] is None or candidate["player"] is None:
        return 0.0
    name_score = ratio(fold(player["player_name"]), fold(candidate["player"]))
    return rounded(
        name_score * 0.7
        + partial(fold(player["team_name"]), fold(candidate["team"])) * 0.3,
        6,
    )


def find_best_match(player: dict, snapshot: list[dict]) -> tuple[dict | None, float]:
    best_match = max(
        snapshot,
        key=lambda row: (score_pair(player, row), -row["row_id"]),
        default=None,
    )
    score = score_pair(player, best_match) if best_match else 0.0
    return (best_match if score else None), score


def _get_unlinked_players(
    data_dir: str, worklist_query: str = exports_sql.EXPORT_UNMATCHED_WORKLIST
) -> list[dict]:
    return sql_rows(
        data_dir,
        f"SELECT DISTINCT player_id, player_name, team_name FROM ({worklist_query})",
    )


def link_name_and_club(data_dir: str) -> list[dict]:
    snapshot = sql_rows(data_dir, ingest_sql.PROVIDER_SNAPSHOT)
    links = []
    for player in _get_unlinked_players(data_dir):
        best_match, score = find_best_match(player, snapshot)
        match_values = select_columns(best_match, "row_id", "player", "team").values()
        band = (
            "recoverable" if score >= 90 else "uncertain" if score >= 75 else "absent"
        )
        links.append(
            player
            | dict(
                zip(
                    ("row_id", "provider_name", "provider_team"),
                    match_values,
                    strict=True,
                )
            )
        )
        links[-1] |= {"match_score": score, "band": band}
    return links


def refresh_provider_links(data_dir: str) -> list[dict]:
    return link_name_and_club(data_dir)


def link_name_and_club_from_75(data_dir: str) -> list[dict]:
    null_fields = dict.fromkeys(
        ("row_id", "provider_name", "provider_team", "match_score")
    )
    return [
        link | null_fields if link["match_score"] < 75 else link
        for link in link_name_and_club(data_dir)
    ]


def _get_match_outcomes(
    data_dir: str, players: list[dict]
) -> dict[int, tuple[str, dict | None]]:
    snapshot = sql_rows(data_dir, ingest_sql.PROVIDER_SNAPSHOT)
    blocked_names = {
        row["player_name"]
        for row in sql_rows(data_dir, "FROM name_rules WHERE rule_kind = 'block'")
    }
    outcomes = {}
    for player in players:
        best_match, _ = find_best_match(player, snapshot)
        outcome = ("linked", best_match) if best_match else ("no_candidate", None)
        outcomes[player["player_id"]] = (
            ("blocked", None) if player["player_name"] in blocked_names else outcome
        )
    return outcomes


def enrich_name_and_club(data_dir: str) -> list[dict]:
    outcomes = _get_match_outcomes(data_dir, _get_unlinked_players(data_dir))
    rows = []
    for fact in sql_rows(data_dir, "FROM fact_stats"):
        outcome, best_match = outcomes.get(fact["player_id"], ("untouched", None))
        values = select_columns(best_match or fact, *MEASURES) | {
            "source_row_id": best_match and best_match["row_id"]
        }
        rows.append(
            select_columns(fact, "stat_id", "player_id") | {"outcome": outcome} | values
        )
    return rows


def enrich_cascade(data_dir: str) -> list[dict]:
    worklist_query = override_tables(
        exports_sql.EXPORT_UNMATCHED_WORKLIST, fact_stats=enrichment_sql.ENRICHED_FACTS
    )
    fuzzy_matches = _get_match_outcomes(
        data_dir, _get_unlinked_players(data_dir, worklist_query)
    )
    overrides = by(
        sql_rows(
            data_dir,
            f"FROM ({enrichment_sql.ENRICH_OVERRIDES}) WHERE status = 'applied'",
        ),
        "player_id",
    )
    rows = []
    for fact in sql_rows(data_dir, enrichment_sql.ENRICH_EXACT_NAMES):
        stage = "none" if fact["source_row_id"] is None else "exact"
        source = fact
        if best_match := fuzzy_matches.get(fact["player_id"], (None, None))[1]:
            stage = "name_and_club"
            source = best_match | {"source_row_id": best_match["row_id"]}
        if fact["player_id"] in overrides:
            stage = "override"
            source = overrides[fact["player_id"]]
        rows.append(
            select_columns(fact, "stat_id", "player_id")
            | {"stage": stage}
            | select_columns(source, "source_row_id", *MEASURES)
        )
    return rows


def contested_provider_rows(data_dir: str) -> list[dict]:
    links = {
        fact["player_id"]: fact
        for fact in enrich_cascade(data_dir)
        if fact["stage"] != "none"
    }
    link_counts = Counter(link["source_row_id"] for link in links.values())
    players = by(
        sql_rows(data_dir, "SELECT player_id, player_name FROM dim_player"), "player_id"
    )
    return [
        {
            **select_columns(link, "source_row_id"),
            "claimants": link_counts[link["source_row_id"]],
            **players[player_id],
            **select_columns(link, "stage"),
        }
        for player_id, link in links.items()
        if link_counts[link["source_row_id"]] > 1
    ]
