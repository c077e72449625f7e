"""Schemas of the stored tables. Reading with them skips schema inference and fills missing columns with null."""

from collections.abc import Mapping

from touchline.domain import XG_METRICS

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


# Maps the season file's headers to stored column names.
SEASON_FILE_HEADER = {
    "Player": "player",
    "Nation": "nation",
    "Pos": "pos",
    "Squad": "squad",
    "Comp": "comp",
    "Age": "age",
    "Born": "born",
    "MP": "mp",
    "Min": "mins",
    "90s": "n90s",
    "Gls": "gls",
    "Ast": "ast",
    "Sh": "sh",
    "SoT": "sot",
    "Int": "intc",
    "TklW": "tklw",
    "CrdY": "crdy",
    "CrdR": "crdr",
    "Fls": "fls",
    "Fld": "fld",
    "Crs": "crs",
    "Mn/MP": "mn_mp",
    "+/-": "plus_minus",
    "PPM": "ppm",
}

TABLES: dict[str, Columns] = {
    "dim_team": {
        "team_id": "BIGINT",
        **_columns_of_type("STRING", "team_name competition"),
    },
    "dim_player": {
        "player_id": "BIGINT",
        **_columns_of_type("STRING", "player_name nation position"),
        "birth_year": "INT",
        "age": "STRING",
        "team_id": "BIGINT",
        **_columns_of_type("STRING", "position_detail market_value"),
    },
    "fact_stats": {
        **_columns_of_type("BIGINT", "stat_id player_id matches_played minutes"),
        "nineties": "DOUBLE",
        **_columns_of_type(
            "BIGINT", "goals assists shots shots_on_target interceptions tackles_won"
        ),
        **_columns_of_type(
            "BIGINT", "yellow_cards red_cards fouls_committed fouls_drawn"
        ),
        **_columns_of_type("DOUBLE", "min_per_match plus_minus points_per_match"),
        "crosses": "BIGINT",
        **dict.fromkeys(XG_METRICS, "DOUBLE"),
    },
    "team_points": {"team_name": "STRING", "points": "BIGINT"},
    "scorecards": {
        "term_id": "BIGINT",
        **_columns_of_type("STRING", "scorecard role_code metric"),
        **_columns_of_type("DOUBLE", "cap weight"),
    },
    "season_export": {
        "line_no": "BIGINT",
        **dict.fromkeys(SEASON_FILE_HEADER.values(), "STRING"),
    },
    "stat_families": {
        "row_id": "BIGINT",
        **_columns_of_type("STRING", "stat_type league season team player pos age"),
        "playing_time": "STRUCT<mp BIGINT, mins BIGINT, n90s DOUBLE>",
        "performance": f"STRUCT<{to_ddl(_columns_of_type('BIGINT', 'gls ast crdy crdr intc tklw fls fld crs'))}>",
        "standard": "STRUCT<sh BIGINT, sot BIGINT>",
    },
    "xg_feed": {
        "row_id": "BIGINT",
        "fetched_at": "TIMESTAMP_NTZ",
        **_columns_of_type("STRING", "league season team player position"),
        **_columns_of_type("BIGINT", "minutes goals"),
        **_columns_of_type(
            "DOUBLE", "xg xa npxg np_xg np_goals npg xg_buildup xgbuildup"
        ),
    },
    "site_pages": {
        "fetch_id": "BIGINT",
        "fetched_at": "TIMESTAMP_NTZ",
        **_columns_of_type("STRING", "page_kind page_key"),
        "http_status": "INT",
        "html": "STRING",
    },
    "portrait_downloads": {
        "download_id": "BIGINT",
        "fetched_at": "TIMESTAMP_NTZ",
        "image_url": "STRING",
        "http_status": "INT",
        "image": "BINARY",
    },
    "photo_files": {
        "file_name": "STRING",
        "size_bytes": "BIGINT",
        "modified_at": "TIMESTAMP_NTZ",
    },
    "name_rules": {
        "rule_id": "BIGINT",
        **_columns_of_type("STRING", "rule_kind player_name other_name"),
    },
    "scout_requests": {
        "request_id": "BIGINT",
        "query_text": "STRING",
        "top_n": "INT",
        "include_seniors": "BOOLEAN",
    },
}

# Manually maintained tables, as opposed to those populated by ingestion or load jobs.
MANUAL_TABLES = ("team_points", "scorecards", "name_rules", "scout_requests")

# Schema of a prior season's flat file.
PRIOR_SEASON_SCHEMA: Columns = {
    "row_id": "BIGINT",
    **_columns_of_type("STRING", "competition team_name player_name position age"),
    **_columns_of_type("BIGINT", "matches_played minutes"),
    "nineties": "DOUBLE",
    **_columns_of_type(
        "BIGINT", "goals assists yellow_cards red_cards interceptions tackles_won"
    ),
    **_columns_of_type(
        "BIGINT", "fouls_committed fouls_drawn crosses shots shots_on_target"
    ),
}

# Schema of a web showcase card. Each stats entry has a label (l), a display value (v) and a percentile (p).
CARD_SCHEMA: Columns = {
    "rank": "BIGINT",
    "name": "STRING",
    "age": "INT",
    **_columns_of_type("STRING", "pos team league"),
    "score": "DOUBLE",
    "photo": "STRING",
    **_columns_of_type("DOUBLE", "raw_score reliability club_coef age_bonus"),
    "stats": "ARRAY<STRUCT<l STRING, v STRING, p INT>>",
}
