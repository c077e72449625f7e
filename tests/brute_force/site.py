"""Reference implementations of the profile site jobs, parsing HTML into element trees with the standard library."""

from decimal import ROUND_HALF_EVEN
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.brute_force.measures import partial, ratio, rounded
from tests.support.compare import by, select_columns, sql_rows
from touchline.plans import profiles_sql, scores_sql


class _TreeBuilder(HTMLParser):
    """Builds the element tree of a well-formed page, storing each text node as a separate element."""

    def __init__(self):
        super().__init__()
        self.open = [Element("page")]
        self.text = ""

    def handle_starttag(self, tag, attrs):
        self.end_text_node()
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in ("img", "meta", "br"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.end_text_node()
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_comment(self, data):
        self.end_text_node()

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.text += data

    def end_text_node(self):
        SubElement(self.open[-1], "text").text = self.text.strip()
        self.text = ""


def _elements(parent: Element | str, tag: str, *classes: str) -> list[Element]:
    if isinstance(parent, str):
        builder = _TreeBuilder()
        builder.feed(parent)
        parent = builder.open[0]
    return [
        element
        for element in parent.iter(tag)
        if set(classes) & set(element.get("class", "").split())
    ]


def parse_search_page(html: str) -> dict | None:
    tables = _elements(html, "table", "items")
    if not tables:
        return None
    rows = _elements(tables[0], "tr", "odd", "even")
    candidates = []
    for row in rows:
        cells = ["".join(cell.itertext()) for cell in row.iter("td")]
        paths = [
            link.get("href")
            for link in row.iter("a")
            if "/profil/spieler/" in link.get("href", "")
        ]
        if len(cells) >= 9:
            columns = (
                "site_name",
                "site_club",
                "position_detail",
                "age_text",
                "market_value",
                "profile_path",
            )
            values = (
                cells[2],
                cells[3],
                cells[4],
                cells[6],
                cells[8],
                paths[0] if paths else None,
            )
            candidates.append(dict(zip(columns, values, strict=True)))
    return {"result_rows": len(rows), "candidates": candidates}


def extract_portrait_url(html: str) -> str | None:
    images = _elements(html, "img", "data-header__profile-image")
    return (
        (images[0].get("src") or images[0].get("data-src") or None) if images else None
    )


def _get_latest_pages(data_dir: str, kind: str) -> dict[str, dict]:
    query = f"FROM site_pages WHERE page_kind = '{kind}' AND http_status = 200 AND html IS NOT NULL"
    return {
        page["page_key"]: page
        for page in sql_rows(data_dir, f"{query} ORDER BY fetched_at, fetch_id")
    }


@cache
def _load_search_results(data_dir: str) -> dict[str, dict]:
    searches = {}
    for key, page in _get_latest_pages(data_dir, "search").items():
        parsed_page = parse_search_page(page["html"]) or {
            "result_rows": None,
            "candidates": [],
        }
        candidates = [
            {"candidate_no": number, "fetch_id": page["fetch_id"]} | row
            for number, row in enumerate(parsed_page["candidates"], 1)
        ]
        searches[key] = parsed_page | {
            "candidates": candidates,
            "fetch_id": page["fetch_id"],
        }
    return searches


def search_candidates(data_dir: str) -> list[dict]:
    return [
        {"page_key": key} | row
        for key, search in _load_search_results(data_dir).items()
        for row in search["candidates"]
    ]


def profile_images(data_dir: str) -> list[dict]:
    rows = []
    for path, page in _get_latest_pages(data_dir, "profile").items():
        url = extract_portrait_url(page["html"])
        url = url and url.replace("/header/", "/big/").replace(
            "/medium/", "/big/"
        ).replace("/small/", "/big/")
        rows.append(
            {"profile_path": path, "fetch_id": page["fetch_id"], "image_url": url}
        )
    return rows


def _candidates(data_dir: str, name: str | None) -> list[dict]:
    return (
        []
        if name is None
        else _load_search_results(data_dir)
        .get(name.replace(" ", "+"), {})
        .get("candidates", [])
    )


def _rank_candidates(
    data_dir: str,
    name: str | None,
    club: str | None,
    weights: tuple[float, float] = (0.7, 0.3),
) -> list[dict]:
    scored = []
    for row in _candidates(data_dir, name):
        name_score = ratio(
            *(
                " ".join(sorted(text.lower().split()))
                for text in (name, row["site_name"])
            )
        )
        club_score = partial(club and club.lower(), row["site_club"].lower())
        match_score = rounded(name_score * weights[0] + club_score * weights[1], 6)
        scored.append(
            row
            | {
                "name_score": name_score,
                "club_score": club_score,
                "match_score": match_score,
            }
        )
    return sorted(scored, key=lambda row: -row["match_score"])


def rank_search_candidates(data_dir: str) -> list[dict]:
    output_columns = (
        "candidate_no",
        "site_name",
        "name_score",
        "club_score",
        "match_score",
    )
    return [
        select_columns(player, "player_id")
        | select_columns(row, *output_columns)
        | {"candidate_rank": rank}
        for player in sql_rows(data_dir, profiles_sql.SEARCHED_PLAYERS)
        for rank, row in enumerate(
            _rank_candidates(data_dir, player["player_name"], player["team_name"]), 1
        )
    ]


def best_search_name(data_dir: str) -> list[dict]:
    rows = []
    for player in sql_rows(data_dir, profiles_sql.SEARCHED_PLAYERS):
        name = player["player_name"]
        scored = [
            (ratio(name.lower(), row["site_name"].lower()), row)
            for row in _candidates(data_dir, name)
        ]
        best_ratio, best_match = max(
            scored, key=lambda pair: pair[0], default=(0.0, None)
        )
        match_fields = select_columns(
            best_match if best_ratio >= 60 else None,
            "candidate_no",
            "site_name",
            "position_detail",
            "market_value",
        )
        rows.append(
            select_columns(player, "player_id", "player_name")
            | {"best_ratio": best_ratio}
            | match_fields
        )
    return rows


def _get_best_candidate(ranked_candidates: list[dict]) -> dict | None:
    return (
        ranked_candidates[0]
        if ranked_candidates and ranked_candidates[0]["match_score"] > 0
        else None
    )


def link_player_profiles(data_dir: str) -> list[dict]:
    rows = []
    for player in sql_rows(data_dir, profiles_sql.SEARCHED_PLAYERS):
        best_match = _get_best_candidate(
            _rank_candidates(data_dir, player["player_name"], player["team_name"])
        )
        score = (
            rounded(best_match["match_score"], 1, ROUND_HALF_EVEN)
            if best_match
            else 0.0
        )
        flag = (
            "not_found" if not best_match else "accepted" if score >= 85 else "review"
        )
        match_fields = select_columns(
            best_match,
            "site_name",
            "site_club",
            "position_detail",
            "market_value",
            "profile_path",
        )
        rows.append(player | match_fields | {"match_score": score, "flag": flag})
    return rows


def stream_profile_links(data_dir: str) -> list[dict]:
    output_columns = (
        "site_name",
        "position_detail",
        "market_value",
        "match_score",
        "flag",
    )
    return [
        select_columns(link, "player_id")
        | select_columns(search, "fetch_id")
        | select_columns(link, *output_columns)
        for link in link_player_profiles(data_dir)
        if (
            search := _load_search_results(data_dir).get(
                link["player_name"].replace(" ", "+")
            )
        )
    ]


def link_review_queue(data_dir: str) -> list[dict]:
    low_confidence_links = [
        link for link in link_player_profiles(data_dir) if link["match_score"] < 85
    ]
    low_confidence_links.sort(
        key=lambda link: (link["match_score"], link["player_name"], link["player_id"])
    )
    output_columns = (
        "player_id",
        "player_name",
        "team_name",
        "site_name",
        "site_club",
        "position_detail",
        "match_score",
    )
    return [
        {"queue_no": number} | select_columns(link, *output_columns)
        for number, link in enumerate(low_confidence_links, 1)
    ]


def attach_profiles(data_dir: str) -> list[dict]:
    links = by(link_player_profiles(data_dir), "player_id")
    rows = []
    for player in sql_rows(data_dir, "FROM dim_player"):
        link = links.get(player["player_id"], {"flag": None})
        old_values = select_columns(player, "position_detail", "market_value")
        new_values = (
            {column: link[column] or None for column in old_values}
            if link["flag"] in ("accepted", "review")
            else old_values
        )
        rows.append(
            select_columns(player, "player_id", "player_name")
            | new_values
            | {"flag": link["flag"], "changed": new_values != old_values}
        )
    return rows


def diagnose_missing_photos(data_dir: str) -> list[dict]:
    fetched_keys = {
        row["page_key"]
        for row in sql_rows(
            data_dir, "SELECT page_key FROM site_pages WHERE page_kind = 'search'"
        )
    }
    rows = []
    for player in sql_rows(data_dir, profiles_sql.MISSING_PHOTOS):
        key = player["player_name"].replace(" ", "+")
        search = _load_search_results(data_dir).get(key)
        result_rows = search and search["result_rows"]
        best_match = next(
            iter(
                _rank_candidates(data_dir, player["player_name"], player["team_name"])
            ),
            None,
        )
        conditions = {
            "not_fetched": key not in fetched_keys,
            "fetch_failed": search is None,
            "no_table": result_rows is None,
            "empty_table": result_rows == 0,
            "no_usable_row": best_match is None,
            "without_link": best_match and best_match["profile_path"] is None,
            "with_link": True,
        }
        outcome = {
            "outcome": next(label for label, is_met in conditions.items() if is_met),
            "result_rows": result_rows,
        }
        rows.append(
            select_columns(player, "player_name", "team_name")
            | outcome
            | select_columns(best_match, "site_name", "site_club", "match_score")
        )
    return rows


def resolve_player_photos(data_dir: str) -> list[dict]:
    rules = sql_rows(
        data_dir, "FROM name_rules WHERE rule_kind = 'alias' ORDER BY rule_id"
    )
    aliases = {rule["player_name"]: rule["other_name"] for rule in rules}
    file_names = {row["file_name"] for row in sql_rows(data_dir, "FROM photo_files")}
    image_urls = {
        row["profile_path"]: row["image_url"] for row in profile_images(data_dir)
    }
    rows = []
    for player in sql_rows(data_dir, scores_sql.SCORED):
        name = player["player_name"]
        search_name = name if aliases.get(name) is None else aliases[name]
        has_photo = name is not None and name.replace(" ", "_") + ".png" in file_names
        best_match = (
            None
            if has_photo
            else _get_best_candidate(
                _rank_candidates(data_dir, search_name, player["team_name"], (0.9, 0.1))
            )
        )
        match_fields = select_columns(best_match, "match_score", "profile_path")
        match_fields["image_url"] = image_urls.get(match_fields["profile_path"])
        conditions = {
            "present": has_photo,
            "no_candidate": best_match is None,
            "no_link": match_fields["profile_path"] is None,
            "no_image": match_fields["image_url"] is None,
            "to_download": True,
        }
        status = next(label for label, is_met in conditions.items() if is_met)
        rows.append(
            select_columns(player, "stat_id", "player_name")
            | {"search_name": search_name, "status": status}
            | match_fields
        )
    return rows
