"""Tests for CSV and JSON imports and exports, including compatibility with non-Spark readers and writers."""

import csv
import json
import random
from itertools import batched
from pathlib import Path

import pytest

from tests.brute_force import site
from tests.support import made_up
from tests.support.compare import assert_same_rows, rows_of, sql_rows
from touchline.errors import (
    ConfigurationError,
    MalformedFileError,
    MissingColumnError,
    MissingTableError,
)
from touchline.operators.style_space import FEATURES
from touchline.plans import (
    backtest,
    exports,
    ingest,
    ingest_sql,
    profiles,
    showcase,
    styles,
    upkeep,
)
from touchline.schemas import SEASON_FILE_HEADER
from touchline.sources.season_file import read_prior_season, read_season_file
from touchline.sources.store import Store
from touchline.sources.text_files import write_csv


def parts(spark, root: Path, name: str) -> list[Path]:
    return sorted(Path(Store(spark, str(root)).path(name)).glob("part-*"))


def read_csv_rows(files: list[Path]) -> list[dict]:
    rows = []
    for file in files:
        with file.open(encoding="utf-8-sig", newline="") as handle:
            rows += csv.DictReader(handle)
    return rows


@pytest.fixture
def many_parts(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("many_parts")
def test_bi_export_is_sorted_by_descending_score_across_part_files(
    spark, odd_dir, tmp_path, reported
):
    exports.export_bi_table(spark, odd_dir, str(tmp_path), min_minutes=450)
    files = parts(spark, tmp_path, "bi_table")
    rows = read_csv_rows(files)
    assert len(files) > 1
    assert all(file.read_bytes().startswith(b"\xef\xbb\xbfstat_id,") for file in files)
    assert rows == sorted(
        rows, key=lambda row: (-float(row["score"] or "-inf"), int(row["stat_id"]))
    )
    assert min(int(row["minutes"]) for row in rows) >= 450
    assert (
        f"exported={len(rows)}, scored={sum(bool(row['score']) for row in rows)}"
        in reported.text
    )


@pytest.mark.usefixtures("many_parts")
def test_roster_export_preserves_edge_case_names_in_code_point_order(
    spark, odd_dir, tmp_path
):
    exports.export_roster(spark, odd_dir, str(tmp_path))
    names = [
        row["player_name"] for row in read_csv_rows(parts(spark, tmp_path, "roster"))
    ]
    assert names == sorted(names)
    assert {name or "" for name in made_up.EDGE_CASE_NAMES} <= set(names)


@pytest.mark.usefixtures("many_parts")
def test_low_confidence_links_are_written_to_review_queue(spark, odd_dir, tmp_path):
    links = rows_of(profiles.link_player_profiles(spark, odd_dir, str(tmp_path)))
    review_ids = [
        int(row["player_id"])
        for row in read_csv_rows(parts(spark, tmp_path, "profile_review_queue"))
    ]
    assert len(read_csv_rows(parts(spark, tmp_path, "profile_links"))) == len(links)
    assert review_ids == [link["player_id"] for link in site.link_review_queue(odd_dir)]


@pytest.mark.usefixtures("many_parts")
def test_cards_export_as_ranked_json_lines_and_support_pagination(
    spark, odd_dir, tmp_path, reported
):
    showcase.export_player_cards(spark, odd_dir, str(tmp_path))
    files = parts(spark, tmp_path, "cards")
    text = "".join(file.read_text("utf-8") for file in files)
    cards = [json.loads(line) for line in text.splitlines()]
    assert [card["rank"] for card in cards] == list(range(1, len(cards) + 1))
    assert '"photo":null' in text
    assert "PPM équipe" in text
    assert f"cards={len(cards)}, rank_1={cards[0]['name']}" in reported.text

    paginated_df = showcase.browse_cards(
        spark, odd_dir, pages=3, cards_path=str(files[0].parent)
    ).filter("facet = 'ALL'")
    assert sorted((row.rank, row.page_no) for row in paginated_df.collect()) == [
        (n + 1, n // 6 + 1) for n in range(18)
    ]


def test_card_array_files_are_valid_json_with_consecutive_ranks(
    spark, odd_dir, tmp_path
):
    count = showcase.export_card_arrays(
        spark, odd_dir, str(tmp_path), cards_per_file=25
    ).count()
    ranks = [
        [card["rank"] for card in json.loads(file.read_bytes())]
        for file in parts(spark, tmp_path, "card_arrays")
    ]
    assert ranks == [list(batch) for batch in batched(range(1, count + 1), 25)]


@pytest.mark.usefixtures("many_parts")
@pytest.mark.parametrize(
    ("export", "order"),
    [("unmatched_worklist", "player_name"), ("provider_roster", "line_no")],
)
def test_manual_review_exports_contain_returned_rows_in_order(
    spark, odd_dir, tmp_path, export, order
):
    rows = rows_of(getattr(exports, f"export_{export}")(spark, odd_dir, str(tmp_path)))
    rows.sort(key=lambda row: (row[order] or "", row.get("stat_id")))
    files = parts(spark, tmp_path, export)
    assert all(file.read_bytes().startswith(b"\xef\xbb\xbf") for file in files)
    assert read_csv_rows(files) == [
        {name: "" if cell is None else str(cell) for name, cell in row.items()}
        for row in rows
    ]


def test_cluster_export_includes_features_and_labels(spark, odd_dir, tmp_path):
    clustered = styles.style_clusters(spark, odd_dir, str(tmp_path)).collect()
    rows = read_csv_rows(parts(spark, tmp_path, "style_clusters"))
    assert {int(row["stat_id"]): row["cluster_label"] or None for row in rows} == {
        c.stat_id: c[-1] for c in clustered
    }
    assert all(
        row[feature] for row in rows for feature in FEATURES if row["cluster_label"]
    )


def test_download_list_has_one_url_per_missing_file(spark, odd_dir, tmp_path):
    profiles.resolve_player_photos(spark, odd_dir, str(tmp_path))
    reference_rows = sorted(
        site.resolve_player_photos(odd_dir), key=lambda row: -row["stat_id"]
    )
    expected = {
        f"{row['player_name'].replace(' ', '_')}.png": row["image_url"]
        for row in reference_rows
        if row["image_url"]
    }
    downloads = [
        tuple(row.values())
        for row in read_csv_rows(parts(spark, tmp_path, "photo_downloads"))
    ]
    assert sorted(downloads) == sorted(expected.items()) != []


@pytest.mark.parametrize(
    ("job", "query", "usual", "other"),
    [
        (ingest.merge_prior_season, ingest_sql.MERGE_PRIOR_SEASON, "2425", "2324"),
        (ingest.provider_snapshot, ingest_sql.PROVIDER_SNAPSHOT, "2526", "2425"),
    ],
    ids=["families", "pulls"],
)
def test_season_parameter_overrides_default(
    spark, larger_dir, job, query, usual, other
):
    expected = sql_rows(larger_dir, query.replace(usual, other))
    assert expected
    assert_same_rows(job(spark, larger_dir, season=other), expected)


def test_bi_export_requires_player_scores_view(spark, tmp_path):
    spark.catalog.dropTempView("player_scores")
    with pytest.raises(MissingTableError, match="player_scores"):
        exports.write_bi_table(spark, str(tmp_path / "bi_table"))


def test_backtest_reads_prior_season_file_and_warns_on_small_sample(
    spark, odd_dir, tmp_path, reported
):
    prior_season_rows = rows_of(
        ingest.merge_prior_season(
            spark, odd_dir, str(tmp_path), leagues=["FRA-Ligue 1"]
        )
    )
    file = Store(spark, str(tmp_path)).path("prior_season")
    summary_df = backtest.season_backtest(
        spark, odd_dir, str(tmp_path), prior_season_file=file
    )
    overall = summary_df.filter("scope = 'ALL'").first()
    assert {row["competition"] for row in prior_season_rows} == {"FRA-Ligue 1"}
    assert (
        len(read_csv_rows(parts(spark, tmp_path, "backtest_panel")))
        == overall.panel_rows
    )
    assert overall.small_sample
    assert "too few" in reported.text


def write_season_file(path: Path, rows: list[dict]) -> str:
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file)
        writer.writerow([*SEASON_FILE_HEADER, "Unknown.Column", "Gls"])
        writer.writerows(
            [*(row[column] for column in SEASON_FILE_HEADER.values()), "x", "99"]
            for row in rows
        )
    return str(path)


def test_season_file_load_matches_landing_table_load(
    spark, odd_dir, tmp_path, reported
):
    file = write_season_file(
        tmp_path / "season.csv",
        sql_rows(odd_dir, "FROM season_export ORDER BY line_no"),
    )
    expected = sql_rows(odd_dir, ingest_sql.LOAD_SEASON_STAR)
    assert_same_rows(
        ingest.load_season_star(spark, str(tmp_path), str(tmp_path), season_file=file),
        expected,
    )
    assert Store(spark, str(tmp_path)).read("fact_stats").count() == len(expected)
    assert f"fact_stats={len(expected)}" in reported.text


def test_season_file_preserves_line_order_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    rows = made_up.make_clean_season()["season_export"]
    season_df = read_season_file(
        spark, write_season_file(tmp_path / "season.csv", rows)
    )
    assert dict(season_df.select("line_no", "player").collect()) == {
        row["line_no"]: row["player"] for row in rows
    }


@pytest.mark.parametrize("unclosed", [[10], [10, 12], [999]])
def test_unclosed_quote_raises_error_with_line_number(spark, tmp_path, unclosed):
    lines = [
        f"""{'"' * (index in unclosed)}Kid {index},Rusa,fr Ligue 1"""
        for index in range(1000)
    ]
    (tmp_path / "season.csv").write_text("\n".join(["Player,Squad,Comp", *lines]))
    with pytest.raises(
        MalformedFileError,
        match=rf"{len(unclosed)} line.*line {unclosed[0] + 2} of .*season.csv",
    ):
        read_season_file(spark, str(tmp_path / "season.csv"))


def test_quoted_fields_and_stray_quotes_do_not_drop_rows(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "32")
    (tmp_path / "1.csv").write_text(
        'Player,Squad,Comp\n"Two\n\n""lines""\n",a,b\n\nKid 6" tall,a\n"x\ny","a\nb",c\n'
    )
    (tmp_path / "2.csv").write_text('\nPlayer,Squad,Comp\n"Last, First",a,b')
    players = dict(
        read_season_file(spark, str(tmp_path)).select("line_no", "player").collect()
    )
    assert players == {
        1: 'Two\n\n"lines"\n',
        2: 'Kid 6" tall',
        3: "x\ny",
        4: "Last, First",
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_module_output_round_trips_for_any_field_length(
    spark, tmp_path, configure, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    rng = random.Random(1)
    fragments = ['"', '"', ",", "\n", "\n", "\r\n", "é", " ", "x"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3)]
        for _ in range(300)
    ]
    rows[150][1] = "looks,like,a record\n" * 300
    with (tmp_path / "season.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["Player", "Squad", "Comp"], *rows]
        )
    season_df = (
        read_season_file(spark, str(tmp_path))
        .select("line_no", "player", "squad", "comp")
        .fillna("")
    )
    assert sorted(map(list, season_df.collect())) == [
        [line_no, *row] for line_no, row in enumerate(rows, 1)
    ]


@pytest.mark.usefixtures("many_parts")
def test_large_prior_season_file_is_split_across_partitions(
    spark, odd_dir, tmp_path, configure
):
    prior_season_df = ingest.merge_prior_season(spark, odd_dir)
    write_csv(prior_season_df.coalesce(1), str(tmp_path / "prior"))
    configure("spark.sql.files.maxPartitionBytes", "1k")
    rows = rows_of(
        read_prior_season(spark, str(tmp_path / "prior")).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert len({row.pop("task") for row in rows}) > 3
    assert_same_rows(rows, rows_of(prior_season_df))


def test_season_file_requires_key_columns(spark, tmp_path):
    (tmp_path / "season.csv").write_text("Player,Pos\nKavo Ten,FW\n")
    with pytest.raises(MissingColumnError, match="Squad, Comp"):
        read_season_file(spark, str(tmp_path / "season.csv"))


def test_import_table_maps_columns_by_header(spark, tmp_path):
    file = tmp_path / "points.csv"
    file.write_text('points,note,team_name\n61,x,"Rusa, City"\n', encoding="utf-8-sig")
    upkeep.import_table(spark, str(tmp_path), table="team_points", csv_file=str(file))
    assert rows_of(Store(spark, str(tmp_path)).read("team_points")) == [
        {"team_name": "Rusa, City", "points": 61}
    ]
    with pytest.raises(MissingColumnError, match="rule_id"):
        upkeep.import_table(
            spark, str(tmp_path), table="name_rules", csv_file=str(file)
        )
    with pytest.raises(ConfigurationError):
        upkeep.import_table(
            spark, str(tmp_path), table="fact_stats", csv_file=str(file)
        )
