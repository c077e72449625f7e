"""Row-by-row reference implementations of the jobs that link stored players and clubs to the other sources."""

from tests.brute_force.measures import fold, ratio
from tests.brute_force.provider import enrich_cascade
from tests.brute_force.seasons import link_seasons
from tests.brute_force.site import link_player_profiles
from tests.support.compare import select_columns, sql_rows
from touchline.plans import ingest_sql


def player_crosswalk(data_dir: str) -> list[dict]:
    enriched_facts = {row["player_id"]: row for row in enrich_cascade(data_dir)}
    profile_paths = {
        row["player_id"]: row["profile_path"]
        for row in link_player_profiles(data_dir)
        if row["flag"] == "accepted"
    }
    matched_links = [link for link in link_seasons(data_dir) if link["name_ratio"]]
    prior_row_ids = {
        row["matched_name"]: row["row_id"]
        for row in sorted(matched_links, key=lambda r: (r["name_ratio"], -r["row_id"]))
    }
    rows = []
    for player in sql_rows(data_dir, "SELECT player_id, player_name FROM dim_player"):
        fact = enriched_facts.get(
            player["player_id"], {"stage": "none", "source_row_id": None}
        )
        source_keys = {
            "provider_row_id": fact["source_row_id"],
            "profile_path": profile_paths.get(player["player_id"]),
            "prior_row_id": prior_row_ids.get(player["player_name"]),
        }
        source_count = sum(value is not None for value in source_keys.values())
        rows.append(
            player
            | {"provider_stage": fact["stage"]}
            | source_keys
            | {"sources": source_count}
        )
    return rows


def suggest_club_points(data_dir: str) -> list[dict]:
    unmatched_entries = sql_rows(
        data_dir,
        "FROM team_points ANTI JOIN dim_team USING (team_name) ORDER BY team_name",
    )
    rows = []
    for club in sql_rows(data_dir, ingest_sql.TEAMS_WITHOUT_POINTS):
        scored = [
            (ratio(fold(club["team_name"]), fold(entry["team_name"])), entry)
            for entry in unmatched_entries
        ]
        best_ratio, entry = max(
            (pair for pair in scored if pair[0] >= 80),
            key=lambda pair: pair[0],
            default=(None, None),
        )
        suggestion = {
            "entered_name": entry and entry["team_name"],
            **select_columns(entry, "points"),
            "name_ratio": best_ratio,
        }
        rows.append(select_columns(club, "team_name") | suggestion)
    return rows
