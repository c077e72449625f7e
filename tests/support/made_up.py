"""Synthetic test data. All names, clubs and pages are fictitious, and data quality issues are injected deliberately."""

import math
import random
import unicodedata
from datetime import datetime, timedelta
from html import escape
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.domain import EXPORT_CODES, PROVIDER_CODES
from touchline.schemas import SEASON_FILE_HEADER, TABLES, to_ddl
from touchline.standard_scorecards import standard_terms

Tables = dict[str, list[dict]]

EDGE_CASE_NAMES = (
    None,
    "Łuvo Meïk",
    unicodedata.normalize("NFD", "Łuvo Meïk"),
    "LUVO MEIK",
    "Kanı Yıldo",
    "Ødo Đarn",
    "Ana\N{NO-BREAK SPACE}Rive",
    'Jo "Bo" Tal, Jr.',
    "Line\nBreak",
    " Padded  Name ",
    "O'Mal \\ Ly",
    "Жан Бро",
    "X",
    "Lon " + "ga" * 110,
)
_SYLLABLES = "ba cro del fi gan hu jo ka lem mi nor pe ru sa tal vo wen zi".split()
_POSITION_DETAILS = {
    "FW": ("CF", "RW", "LW", "SS"),
    "MF": ("CM", "DM", "AM", "AM"),
    "DF": ("CB", "LB", "RB"),
    "GK": ("GK",),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table])))
        ),
        path,
    )


def write_tables(store_dir: Path, **tables: list[dict]) -> str:
    """Write tables to a store and return its root path."""
    for table, rows in tables.items():
        write_rows(Path(store_dir, f"{table}.parquet"), table, rows)
    return str(store_dir)


def numbered(column: str, rows: list[dict]) -> list[dict]:
    """Return the rows with ``column`` set to a 1-based row number."""
    return [row | {column: row_number} for row_number, row in enumerate(rows, 1)]


def day_at_offset(days: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=days)


def word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))).title()


def random_full_name(rng: random.Random) -> str:
    return f"{word(rng)} {word(rng)}"


def random_name_variant(name: str | None, rng: random.Random) -> str | None:
    """Return the name or a random variant of it, simulating spelling differences between sources."""
    if not name:
        return name
    edit_index = rng.randrange(len(name))
    variants = (
        name.upper(),
        name.replace("a", "á"),
        name[:edit_index] + name[edit_index + 1 :],
        name[:edit_index] + "h" + name[edit_index:],
        name.replace(" ", "-"),
        " ".join(reversed(name.split(" "))),
        f"{name} {word(rng)}",
    )
    return name if rng.random() < 0.5 else rng.choice(variants)


def scorecards() -> list[dict]:
    return [
        dict(zip(TABLES["scorecards"], (term_id, *term), strict=True))
        for term_id, term in enumerate(standard_terms(), 1)
    ]


def render_result_row(
    name: str,
    club: str = "",
    role: str = "CM",
    value: str = "€1.00m",
    path: str | None = None,
) -> str:
    """Render a search result row in the profile site's markup, with a nested table in the first cell."""
    label = f'<a href="{path}">{escape(name)}</a>' if path else escape(name)
    player_cell = f"<table><tr><td><img src='x.png'></td><td>{label}</td></tr><tr><td>{escape(club)}</td></tr></table>"
    return f'<tr class="odd"><td>{player_cell}</td><td>{role}</td><td></td><td>19</td><td></td><td>{value}</td></tr>'


def render_search_page(*rows: str) -> str:
    return f'<html><body><table class="wide items"><tbody>{"".join(rows)}</tbody></table></body></html>'


def _make_fact_row(player_id: int, rng: random.Random) -> dict:
    matches = rng.randint(3, 34)
    minutes = matches * rng.randint(35, 90)

    def random_total(max_per_90: float) -> int:
        return int(rng.uniform(0, max_per_90) * minutes / 90)

    shots = random_total(4.5)
    goals = random_total(0.9)
    npxg = round(rng.uniform(0, 0.8) * minutes / 90, 3)
    return {
        "player_id": player_id,
        "matches_played": matches,
        "minutes": minutes,
        "nineties": round(minutes / 90, 1),
        "goals": goals,
        "assists": random_total(0.5),
        "shots": shots,
        "shots_on_target": int(shots * rng.uniform(0.25, 0.7)),
        "interceptions": random_total(2.2),
        "tackles_won": random_total(2.8),
        "yellow_cards": random_total(0.4),
        "red_cards": 0,
        "fouls_committed": random_total(2.8),
        "fouls_drawn": random_total(3.4),
        "crosses": random_total(3.5),
        "min_per_match": float(minutes // matches),
        "plus_minus": float(rng.randint(-9, 9)),
        "points_per_match": round(rng.uniform(0.5, 2.5), 2),
        "xg": npxg + 0.5,
        "xa": round(rng.uniform(0, 4), 3),
        "npxg": npxg,
        "np_goals": float(goals),
        "xg_buildup": round(rng.uniform(0, 6), 3),
    }


def _make_star_schema(num_players: int, rng: random.Random) -> Tables:
    teams = numbered(
        "team_id",
        [
            {"team_name": f"{word(rng)} City", "competition": code}
            for code in EXPORT_CODES * 2
        ],
    )
    players = []
    for player_id in range(1, num_players + 1):
        position = rng.choice(("FW", "FW", "MF", "MF", "MF", "DF", "DF", "GK"))
        age = rng.randint(16, 22)
        players.append(
            {
                "player_id": player_id,
                "player_name": random_full_name(rng),
                "nation": "XBA",
                "position": position,
                "birth_year": 2025 - age,
                "age": str(age),
                "team_id": rng.choice(teams)["team_id"],
                "position_detail": rng.choice(_POSITION_DETAILS[position]),
                "market_value": rng.choice(
                    ("€800k", "€1.50m", "€8.00m", "€12.00m", "-", None)
                ),
            }
        )
    return {
        "dim_team": teams,
        "dim_player": players,
        "fact_stats": numbered(
            "stat_id", [_make_fact_row(player["player_id"], rng) for player in players]
        ),
        "team_points": [
            {"team_name": team["team_name"], "points": rng.randint(20, 90)}
            for team in teams
        ],
        "scorecards": scorecards(),
    }


def _make_export_row(player: dict, team: dict, fact: dict) -> dict:
    player_fields = (
        player["player_name"],
        "xb XBA",
        player["position"],
        team["team_name"],
        team["competition"],
        player["age"],
    )
    totals = [value for column, value in fact.items() if column != "player_id"]
    cells = (*player_fields, player["birth_year"], *totals)
    return {
        name: cell if cell is None else str(cell)
        for name, cell in zip(SEASON_FILE_HEADER.values(), cells, strict=False)
    }


def _make_stat_family_rows(player: dict, source_keys: dict, fact: dict) -> list[dict]:
    base_row = source_keys | {
        "season": "2425",
        "pos": player["position"],
        "age": player["age"],
    }
    playing_time = {
        "mp": fact["matches_played"],
        "mins": fact["minutes"],
        "n90s": fact["nineties"],
    }
    standard_stats = {
        "gls": fact["goals"],
        "ast": fact["assists"],
        "crdy": fact["yellow_cards"],
        "crdr": 0,
    }
    misc_stats = {
        "intc": fact["interceptions"],
        "tklw": fact["tackles_won"],
        "crs": fact["crosses"],
    }
    foul_stats = {
        "fls": fact["fouls_committed"],
        "fld": fact["fouls_drawn"],
        "crdy": 99,
    }
    return [
        base_row
        | {
            "stat_type": "standard",
            "playing_time": playing_time,
            "performance": standard_stats,
        },
        base_row | {"stat_type": "misc", "performance": misc_stats | foul_stats},
        base_row
        | {
            "stat_type": "shooting",
            "standard": {"sh": fact["shots"], "sot": fact["shots_on_target"]},
        },
    ]


def _make_provider_row(source_keys: dict, fact: dict, rng: random.Random) -> dict:
    column_names = rng.choice(
        (("npxg", "np_goals", "xg_buildup"), ("np_xg", "npg", "xgbuildup"))
    )
    measures = dict(
        zip(
            column_names,
            (fact["npxg"], fact["np_goals"], fact["xg_buildup"]),
            strict=True,
        )
    )
    totals = {column: fact[column] for column in ("minutes", "goals", "xg", "xa")}
    return (
        source_keys
        | totals
        | measures
        | {
            "season": "2526",
            "position": "M",
            "fetched_at": day_at_offset(rng.randint(0, 3)),
        }
    )


def _make_site_pages(player: dict, club: str, rng: random.Random) -> list[dict]:
    name = player["player_name"]
    path = f"/p/profil/spieler/{player['player_id']}"
    matching_row = render_result_row(
        random_name_variant(name, rng),
        random_name_variant(club, rng),
        rng.choice(("AM", "CB", "")),
        path=path,
    )
    rows = [
        matching_row,
        *(
            render_result_row(random_full_name(rng), word(rng))
            for _ in range(rng.randint(0, 3))
        ),
    ]
    rng.shuffle(rows)
    url_attribute = rng.choice(("src", "src='' data-src", "alt"))
    image_url = f"https://img.example/header/{player['player_id']}.jpg?a=1&amp;b=2"
    image_tag = (
        f"<img {url_attribute}='{image_url}' class='data-header__profile-image'>"
    )
    fetch_metadata = {
        "http_status": 200,
        "fetched_at": day_at_offset(rng.uniform(0, 5)),
    }
    return [
        fetch_metadata
        | {
            "page_kind": "search",
            "page_key": name.replace(" ", "+"),
            "html": render_search_page(*rows),
        },
        fetch_metadata
        | {
            "page_kind": "profile",
            "page_key": path,
            "html": f"<html>{image_tag}</html>",
        },
    ]


def _make_landing_tables(star_schema: Tables, rng: random.Random) -> Tables:
    """Generate landing tables for the star schema's players. Most sources omit a random subset of them."""
    teams = {team["team_id"]: team for team in star_schema["dim_team"]}
    export_rows = []
    stat_family_rows = []
    provider_rows = []
    pages = []
    photos = []
    for player in star_schema["dim_player"]:
        name, team = player["player_name"], teams.get(player["team_id"], teams[1])
        league = PROVIDER_CODES[team["team_id"] % len(PROVIDER_CODES)]
        export_rows.append(_make_export_row(player, team, _make_fact_row(0, rng)))
        if rng.random() < 0.9:
            source_keys = {
                "league": league,
                "team": team["team_name"],
                "player": random_name_variant(name, rng),
            }
            stat_family_rows += _make_stat_family_rows(
                player, source_keys, _make_fact_row(0, rng)
            )
        if rng.random() < 0.9:
            source_keys = {
                "league": league,
                "team": random_name_variant(team["team_name"], rng),
                "player": random_name_variant(name, rng),
            }
            provider_rows += [
                _make_provider_row(source_keys, _make_fact_row(0, rng), rng)
                for _ in range(rng.randint(1, 3))
            ]
        if name and rng.random() < 0.9:
            pages += _make_site_pages(player, team["team_name"] or "", rng)
        if name and rng.random() < 0.3:
            photos.append(
                {
                    "file_name": name.replace(" ", "_") + ".png",
                    "size_bytes": 1,
                    "modified_at": day_at_offset(0),
                }
            )
    return {
        "season_export": export_rows,
        "stat_families": stat_family_rows,
        "xg_feed": provider_rows,
        "site_pages": pages,
        "photo_files": photos,
        "portrait_downloads": [],
        "name_rules": [],
        "scout_requests": [
            {"query_text": player["player_name"]}
            for player in star_schema["dim_player"][:20]
        ],
    }


def _with_surrogate_keys(tables: Tables) -> Tables:
    return {
        name: (
            rows if name == "photo_files" else numbered(next(iter(TABLES[name])), rows)
        )
        for name, rows in tables.items()
    }


def make_clean_season(num_players: int = 160) -> Tables:
    """Generate all tables for a season that passes the quality gate."""
    rng = random.Random(1)
    star_schema = _make_star_schema(num_players, rng)
    return star_schema | _with_surrogate_keys(_make_landing_tables(star_schema, rng))


def _inject_bad_values(
    rows: list[dict], rng: random.Random, **bad_values: tuple
) -> None:
    """Write each bad value into two rows sampled with replacement, modifying them in place."""
    for column, values in bad_values.items():
        for value in values * 2:
            rng.choice(rows)[column] = value


def _corrupt_star_schema(star_schema: Tables, rng: random.Random) -> None:
    teams, players, facts = (
        star_schema["dim_team"],
        star_schema["dim_player"],
        star_schema["fact_stats"],
    )
    teams[1]["team_name"], teams[2]["team_name"] = None, teams[3]["team_name"]
    teams[4]["competition"], teams[5]["competition"] = "GER-Bundesliga", None
    teams.append(
        {
            "team_id": 99,
            "team_name": "Nobody Plays Here",
            "competition": "xx Sixth League",
        }
    )
    star_schema["team_points"][6]["team_name"] += " FC"
    for player in players[::3]:
        player["team_id"] = 1
    for player in players[1::8]:
        player["player_name"] = "Zuvo"
    for player, name in zip(players, EDGE_CASE_NAMES, strict=False):
        player |= {"player_name": name, "age": "19", "position": "MF"}
    _inject_bad_values(
        players[20:],
        rng,
        player_name=(None,),
        age=("19-290", "0", "57", " 19", "20.0", "unknown", "", "9" * 11, None),
        position=("MF,FW", "fw", "DF ", None),
        position_detail=("Attack", None),
        team_id=(12345, None),
        birth_year=(0, None),
    )
    facts += [_make_fact_row(30, rng) for _ in range(len(facts) // 4)] + [
        dict(facts[30]) for _ in range(12)
    ]
    for fact in facts[::4]:
        fact |= dict.fromkeys(("xg", "xa", "npxg", "np_goals", "xg_buildup"))
    _inject_bad_values(
        facts[20:],
        rng,
        **{column: (None,) for column in list(TABLES["fact_stats"])[1:]},
    )
    _inject_bad_values(
        facts[20:],
        rng,
        player_id=(54321,),
        matches_played=(0, 41),
        minutes=(-90, 0),
        nineties=(0.0, math.nan, 2.5),
        shots=(0,),
        shots_on_target=(400,),
        points_per_match=(math.nan, 1.005),
        xg=(math.nan,),
        npxg=(math.nan, 99.0),
    )
    star_schema["fact_stats"] = [
        fact | {"stat_id": 7 * index - 100} for index, fact in enumerate(facts)
    ]


def _corrupt_landing_tables(
    landing_tables: Tables, player_names: list[str], rng: random.Random
) -> None:
    export_rows, stat_family_rows, provider_rows, pages = (
        landing_tables[name]
        for name in ("season_export", "stat_families", "xg_feed", "site_pages")
    )
    for rows in (export_rows, stat_family_rows, pages, landing_tables["photo_files"]):
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 8)]
    export_rows.insert(
        25, {column: header for header, column in SEASON_FILE_HEADER.items()}
    )
    edge_case_numbers = (
        "1,204",
        " 7 ",
        "2004.0",
        "-3.9",
        "+5",
        "?",
        "",
        "NaN",
        "9" * 25,
        None,
    )
    _inject_bad_values(
        export_rows,
        rng,
        player=("",),
        squad=("2TM", "3TM", "", None),
        comp=("xx Sixth League", ""),
        nation=("xb", " ", None),
        **dict.fromkeys(("born", "gls", "fld", "plus_minus"), edge_case_numbers),
    )
    _inject_bad_values(
        stat_family_rows,
        rng,
        season=("2324",),
        league=("XXX-Sixth",),
        stat_type=("keeper",),
        team=(None,),
        player=(None,),
        performance=(None, {"gls": None}),
        playing_time=(None,),
        standard=(None,),
    )
    _inject_bad_values(
        provider_rows,
        rng,
        season=("2425",),
        league=("XXX-Sixth",),
        team=(None, ""),
        player=(None, ""),
        xg=(math.nan, None, None),
        npxg=(math.nan,),
    )
    hidden_html = f"<!-- {render_search_page(render_result_row('In Comment'))} --><script>'{render_search_page(render_result_row('In Script'))}'</script>"
    edge_case_pages = (
        None,
        hidden_html,
        render_search_page(),
        render_search_page("<tr class='even'><td>short</td></tr>"),
        render_search_page(render_result_row("§", "§"), render_result_row("", "")),
        hidden_html
        + render_search_page(
            render_result_row("Twin", "A"), render_result_row("Twin", "A")
        )
        + render_search_page(render_result_row("Second")),
    )
    _inject_bad_values(pages, rng, http_status=(None, 429, 500) * 2)
    search_pages = [page for page in pages if page["page_kind"] == "search"]
    pages += [
        page | {"html": html, "fetched_at": day_at_offset(6)}
        for page, html in zip(search_pages[::3], cycle(edge_case_pages))
    ]
    provider_names = [row["player"] for row in provider_rows if row["player"]]
    rules = [("block", name, None) for name in player_names[10::7] * 2]
    rules += [
        ("override", name, rng.choice(provider_names))
        for name in [*player_names[20:26] * 2, "Not Stored", "Zuvo"]
    ]
    rules += [
        ("override", player_names[27], "Not Offered"),
        ("override", player_names[28], None),
    ]
    rules += [
        ("alias", name, rng.choice([*player_names[:5], None]))
        for name in player_names[30:40] * 2
    ]
    landing_tables["name_rules"] = [
        dict(zip(("rule_kind", "player_name", "other_name"), rule, strict=True))
        for rule in rules
    ]
    landing_tables["scout_requests"] += [
        {"query_text": text}
        for text in ("ZUVO", "zuv", "a", "an", "", ".*", "Unknown Name")
    ]
    _inject_bad_values(
        landing_tables["scout_requests"],
        rng,
        top_n=(0, -1, 1, 20, 5000),
        include_seniors=(True, True, False),
    )


def make_dirty_season(num_players: int = 160) -> Tables:
    """Generate all tables for a season that contains every known type of source data quality issue."""
    rng = random.Random(2)
    star_schema = _make_star_schema(num_players, rng)
    _corrupt_star_schema(star_schema, rng)
    landing_tables = _make_landing_tables(star_schema, rng)
    _corrupt_landing_tables(
        landing_tables,
        [
            player["player_name"]
            for player in star_schema["dim_player"]
            if player["player_name"]
        ],
        rng,
    )
    tables = star_schema | _with_surrogate_keys(landing_tables)
    tables["xg_feed"] += tables["xg_feed"][::10]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
