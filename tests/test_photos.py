"""Tests for portrait background removal and photo folders. The portraits are synthetic coloured rectangles."""

import errno
import struct
import zlib
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pytest
from pyarrow import fs

from tests.brute_force import site
from tests.support import made_up
from tests.support.compare import assert_same_rows, by, rows_of, sql_rows
from touchline.errors import ConfigurationError
from touchline.functions import pixels
from touchline.operators import photos
from touchline.operators.frames import create_local_df
from touchline.plans import profiles, showcase, showcase_sql
from touchline.sources import folder_source, photo_folder
from touchline.sources.store import Store

SHIRT_RGB = (200, 40, 10)


def make_portrait(height: int, width: int, rows: slice, columns: slice) -> np.ndarray:
    rgb = np.full((height, width, 3), 245, np.uint8)
    rgb[rows, columns] = SHIRT_RGB
    return rgb


def encode_png(rgb: np.ndarray) -> bytes:
    header = struct.pack(">IIBBBBB", rgb.shape[1], len(rgb), 8, 2, 0, 0, 0)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + zlib.compress(b"".join(b"\0" + row.tobytes() for row in rgb)),
        b"IEND",
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


@pytest.fixture
def figures(spark) -> Callable[[np.ndarray], list[int]]:
    """Return a function that processes an RGB array and returns the metrics of the resulting photo."""

    def compute_metrics(rgb: np.ndarray) -> list[int]:
        images_df = create_local_df(
            spark, [(1, encode_png(rgb))], "download_id BIGINT, image BINARY"
        )
        (result,) = photos.process_images(images_df).collect()
        return [result.photo[name] for name in photos.PHOTO_FIGURES]

    return compute_metrics


def decode_with_java(spark, folder) -> dict[str, np.ndarray]:
    """Return the BGR or BGRA pixels of each image, keyed by file name without the extension."""
    images = spark.read.load(str(folder), "image").select("image.*").collect()
    return {
        image.origin.rpartition("/")[2][:-4]: np.frombuffer(
            image.data, np.uint8
        ).reshape(image.height, image.width, -1)
        for image in images
    }


def test_preserves_background_colour_enclosed_by_subject(figures):
    rgb = make_portrait(20, 20, slice(5, 15), slice(5, 15))
    rgb[6:10, 6:10] = rgb[5, 5] = 245
    rgb[0, 10], rgb[0, 12] = 245 - 24, 245 - 25
    assert figures(rgb)[0] == 100


def test_flood_fill_reaches_background_around_corners(figures):
    rgb = make_portrait(20, 20, slice(5, 20), slice(5, 15))
    rgb[11:20, 7] = rgb[11, 7:12] = rgb[8:12, 11] = 245
    assert figures(rgb)[0] == np.sum(rgb[..., 0] != 245)


def test_crop_margin_is_clamped_to_image_bounds(figures):
    assert figures(make_portrait(400, 400, slice(100, 200), slice(100, 200))) == [
        10_000,
        72,
        78,
        156,
        144,
        156,
        144,
    ]
    assert figures(make_portrait(200, 400, slice(100, 200), slice(10, 110))) == [
        10_000,
        0,
        78,
        138,
        122,
        138,
        122,
    ]
    assert figures(make_portrait(8, 9, slice(0), slice(0))) == [0, 0, 0, 9, 8, 9, 8]


def test_downscaling_preserves_aspect_ratio(figures):
    assert figures(make_portrait(1400, 701, slice(10, 1400), slice(10, 690)))[-2:] == [
        351,
        700,
    ]
    assert figures(make_portrait(300, 900, slice(10, 300), slice(10, 890)))[-2:] == [
        600,
        200,
    ]
    assert figures(make_portrait(1, 2000, slice(0), slice(0)))[-2:] == [600, 1]


def test_computes_crop_geometry_from_bounding_box_without_python_udf(spark):
    schema = "image_width BIGINT, image_height BIGINT, left BIGINT, right BIGINT, top BIGINT, bottom BIGINT"
    boxes_df = create_local_df(
        spark, [(400, 200, 10, 110, 100, 200), (701, 1400, 10, 690, 10, 1400)], schema
    )
    boxes_df = boxes_df.selectExpr("struct(*) AS box")
    geometry_df = boxes_df.select(*photos.compute_crop_geometry(boxes_df.box))
    assert list(map(list, geometry_df.collect())) == [
        [0, 78, 138, 122, 138, 122],
        [0, 0, 701, 1400, 351, 700],
    ]
    assert "Python" not in geometry_df._jdf.queryExecution().executedPlan().toString()


def test_png_decoder_matches_java_decoder(spark, larger_dir, tmp_path):
    downloads = sql_rows(
        larger_dir, "SELECT download_id::VARCHAR AS name, image FROM portrait_downloads"
    )
    complete_images = {
        row["name"]: row["image"]
        for row in downloads
        if b"IEND" in (row["image"] or b"")
    }
    for name, image in complete_images.items():
        (tmp_path / f"{name}.png").write_bytes(image)
    expected = decode_with_java(spark, tmp_path)
    assert complete_images
    assert all(
        np.array_equal(pixels._decode_png(image), expected[name][..., ::-1])
        for name, image in complete_images.items()
    )


def test_saves_latest_successful_download_without_overwriting(
    spark, odd_dir, store_of, tmp_path, reported
):
    sources = site.resolve_player_photos(odd_dir)
    names = [row["player_name"] for row in sources]
    eligible = [
        row
        for row in sources
        if row["image_url"] and names.count(row["player_name"]) == 1
    ]
    valid, existing, truncated, failed = [
        row
        for row in eligible
        if row["player_name"].replace(" ", "").encode().isalpha()
    ][:4]
    image, blank = (
        encode_png(make_portrait(40, 40, slice(10, end), slice(10, 20)))
        for end in (20, 0)
    )
    fetches = [
        (valid, 2, 200, image),
        (valid, 1, 200, blank),
        (valid, 3, 500, blank),
        (valid, 4, 200, None),
    ]
    fetches += [
        (existing, 1, 200, image),
        (truncated, 1, 200, image[:-5]),
        (failed, 1, None, image),
    ]
    downloads = [
        {
            "image_url": row["image_url"],
            "fetched_at": made_up.day_at_offset(day),
            "http_status": status,
            "image": body,
        }
        for row, day, status, body in fetches
    ]
    data_dir = store_of(
        **made_up.make_dirty_season()
        | {"portrait_downloads": made_up.numbered("download_id", downloads)}
    )
    existing_path = tmp_path / f"{existing['player_name'].replace(' ', '_')}.png"
    existing_path.write_bytes(blank)

    results = by(
        profiles.cut_out_photos(spark, data_dir, photo_folder=str(tmp_path)),
        "player_name",
    )

    expected = {
        row["player_name"]: "present" if row["status"] == "present" else "no_download"
        for row in sources
    }
    expected |= {
        valid["player_name"]: "saved",
        existing["player_name"]: "saved",
        truncated["player_name"]: "unreadable",
    }
    expected.pop(None, None)
    assert {name: row["status"] for name, row in results.items()} == expected
    assert list(results[valid["player_name"]].values())[2:] == [
        1,
        100,
        8,
        8,
        14,
        14,
        14,
        14,
    ]
    assert list(results[truncated["player_name"]].values())[2:] == [6, *[None] * 7]
    assert "unreadable=1, saved=2" in reported.text
    assert existing_path.read_bytes() == blank
    assert len(list(tmp_path.iterdir())) == 2
    saved_bgra = decode_with_java(spark, tmp_path)[
        valid["player_name"].replace(" ", "_")
    ]
    assert np.array_equal(saved_bgra[..., 3], np.pad(np.full((10, 10), 255), 2))
    assert (saved_bgra[2:12, 2:12, 2::-1] == SHIRT_RGB).all()


def test_player_name_cannot_cause_path_traversal(spark, tmp_path):
    rows = [(name, False, 1) for name in ("../outside", "a/b", "x" * 300)]
    selected_df = create_local_df(
        spark, rows, "player_name STRING, is_present BOOLEAN, download_id BIGINT"
    )
    image = encode_png(make_portrait(8, 8, slice(2), slice(2)))
    downloads_df = create_local_df(
        spark, [(1, image)], "download_id BIGINT, image BINARY"
    )
    (tmp_path / "photos").mkdir()
    photo_folder.write_photos_lazily(
        photos.build_cutouts(selected_df, downloads_df), str(tmp_path / "photos")
    ).collect()
    assert [path.parent.name for path in tmp_path.rglob("*.png")] == ["photos"] * 3


@pytest.mark.parametrize(
    "names",
    [
        [],
        ["Łuvo_Meïk.png", "_Padded__Name_.png", "Жан_Бро.png", "X.png", ".hidden.png"],
    ],
)
def test_folder_listing_matches_photo_files_table_for_any_name_or_size(
    spark, store_of, tmp_path, monkeypatch, names
):
    monkeypatch.setattr(folder_source, "PAGE_FILES", 2)
    for index, name in enumerate(names):
        (tmp_path / name).write_bytes(b"x" * (index % 2))
    data_dir = store_of(
        **made_up.make_dirty_season()
        | {"photo_files": [{"file_name": name} for name in names]}
    )
    listing = photo_folder.list_photo_folder(spark, str(tmp_path)).collect()
    assert {row.file_name: row.size_bytes for row in listing} == {
        name: index % 2 for index, name in enumerate(names)
    }
    missing_df = profiles.missing_photos(spark, data_dir, photo_folder=str(tmp_path))
    assert_same_rows(missing_df, rows_of(profiles.missing_photos(spark, data_dir)))


@pytest.mark.usefixtures("as_if_large")
def test_audit_matches_misnamed_files_to_players(spark, store_of, tmp_path):
    names = ["Łuvo Meïk", "Luvo Meik", "Kavo Ten", "Kavo Ten", "Dres Bolal, Jr.", None]
    data_dir = store_of(
        dim_player=[
            {"player_id": index, "player_name": name}
            for index, name in enumerate(names)
        ]
    )
    expected = [
        ("Luvo_Meik.png", 3, "in_use", "Luvo_Meik.png"),
        ("luvo meik.JPG", 3, "misnamed", "Łuvo_Meïk.png"),
        ("Kavo_Ten.png", 3, "in_use", "Kavo_Ten.png"),
        ("Kavo_Ten.jpg", 3, "spare", "Kavo_Ten.png"),
        ("Dres_Bolal,_Jr..png", 0, "empty", "Dres_Bolal,_Jr..png"),
        ("Drés_Bolal,_Jr..png", 3, "misnamed", "Dres_Bolal,_Jr..png"),
        ("notes", 3, "unclaimed", None),
    ]
    for name, size, *_ in expected:
        (tmp_path / name).write_bytes(b"x" * size)
    actual = profiles.audit_photo_files(
        spark, data_dir, photo_folder=str(tmp_path)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def list_files_in_bulk(folder) -> list[tuple[str, int, int]]:
    file_infos = fs.LocalFileSystem().get_file_info(fs.FileSelector(str(folder)))
    return sorted(
        (info.base_name, info.size, info.mtime_ns // 1_000_000)
        for info in file_infos
        if info.is_file
    )


def test_parallel_lookup_by_name_matches_bulk_listing(spark, tmp_path):
    folder = tmp_path / "100% photos"
    (folder / "inner").mkdir(parents=True)
    names = [
        "empty.png",
        "_padded.png",
        ".hidden.png",
        "Жан: Бро.png",
        *(f"{index}.png" for index in range(400)),
    ]
    excluded_paths = ["inner/deep.png", "../outside.png"]
    for index, name in enumerate(names + excluded_paths):
        (folder / name).write_bytes(b"x" * index)
    missing_names = [
        None,
        "",
        ".",
        "..",
        "inner",
        "nobody.png",
        "1.png\0",
        "x" * 300,
        "é" * 5000,
    ]
    lookup_df = create_local_df(
        spark,
        zip(names + excluded_paths + missing_names + names[:1] * 400),
        "file_name STRING",
    )

    files_df = photo_folder.find_photos(lookup_df, str(folder))
    files_df = files_df.selectExpr(
        "file_name",
        "size_bytes",
        "unix_millis(timestamp(modified_at))",
        "spark_partition_id()",
    )

    rows = files_df.collect()
    assert sorted(row[:3] for row in rows) == list_files_in_bulk(folder)
    assert len({row[3] for row in rows}) >= 8
    assert photo_folder.find_photos(lookup_df.limit(0), str(folder)).collect() == []


def test_lookup_by_name_propagates_permission_errors(spark, tmp_path, monkeypatch):
    def deny_access(path: str) -> None:
        raise PermissionError(errno.EACCES, "Access denied", path)

    fake_filesystem = SimpleNamespace(
        from_uri=lambda uri: (SimpleNamespace(get_file_info=deny_access), "photos")
    )
    monkeypatch.setattr(photo_folder, "fs", SimpleNamespace(FileSystem=fake_filesystem))
    with pytest.raises(Exception, match="Access denied"):
        photo_folder.find_photos(
            create_local_df(spark, [("X.png",)], "file_name STRING"), str(tmp_path)
        )


def test_unmounted_folder_yields_same_missing_photos_without_listing(
    spark, odd_dir, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    all_missing = rows_of(profiles.missing_photos(spark, odd_dir, photo_folder=folder))
    for name in sorted({row["file_name"] for row in all_missing})[::2]:
        if len(name.encode()) <= 255 and "/" not in name:
            (tmp_path / name).touch()
    expected = rows_of(profiles.missing_photos(spark, odd_dir, photo_folder=folder))
    assert 0 < len(expected) < len(all_missing)

    monkeypatch.setattr(photo_folder, "_is_mounted", lambda uri: False)
    assert_same_rows(
        profiles.missing_photos(spark, odd_dir, photo_folder=folder), expected
    )
    with pytest.raises(ConfigurationError, match="not mounted"):
        photo_folder.list_photo_folder(spark, folder)


def test_parallel_listing_of_viewfs_folder_matches_bulk_listing(spark, tmp_path):
    folder = tmp_path / "100% photos"
    (folder / "inner").mkdir(parents=True)
    names = [
        "empty.png",
        "_padded.png",
        ".hidden.png",
        "Жан Бро.png",
        *(f"{index}.png" for index in range(400)),
    ]
    for index, name in enumerate([*names, "inner/deep.png"]):
        (folder / name).write_bytes(b"x" * index)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.photos.link./mounted", tmp_path.as_uri()
    )

    listing_df = photo_folder.list_photo_folder(
        spark, "viewfs://photos/mounted/100% photos"
    )
    listing_df = listing_df.selectExpr(
        "file_name",
        "size_bytes",
        "unix_millis(timestamp(modified_at))",
        "spark_partition_id()",
    )

    rows = listing_df.collect()
    assert sorted(row[:3] for row in rows) == list_files_in_bulk(folder)
    assert sorted(row.file_name for row in rows) == sorted(names)
    assert len({row[3] for row in rows}) == min(
        spark.sparkContext.defaultParallelism, photo_folder.MAX_LISTING_TASKS
    )
    with pytest.raises(ConfigurationError, match="no photo folder"):
        photo_folder.list_photo_folder(spark, str(tmp_path / "nowhere"))


def test_rebuilt_showcase_references_exactly_the_existing_photos(
    spark, larger_dir, tmp_path, reported
):
    cards = rows_of(showcase.rebuild_showcase(spark, larger_dir, str(tmp_path)))
    listed_files = {
        row["file_name"] for row in sql_rows(larger_dir, "FROM photo_files")
    }
    sizes = {
        path.name: struct.unpack(">II", path.read_bytes()[16:24])
        for path in (tmp_path / "photos").iterdir()
    }

    def build_expected_card(card: dict) -> dict:
        file_name = card["name"] and f"{card['name'].replace(' ', '_')}.png"
        status = (
            "present"
            if file_name in listed_files
            else "saved" if file_name in sizes else "missing"
        )
        photo = {
            "photo": None if status == "missing" else f"data/photos/{file_name}",
            "photo_status": status,
        }
        return (
            card
            | photo
            | dict(
                zip(
                    ("photo_width", "photo_height"),
                    sizes.get(file_name, (None, None)),
                    strict=True,
                )
            )
        )

    assert_same_rows(
        cards,
        list(
            map(
                build_expected_card,
                sql_rows(larger_dir, showcase_sql.EXPORT_PLAYER_CARDS),
            )
        ),
    )
    saved_names = [card["name"] for card in cards if card["photo_status"] == "saved"]
    cutouts_df = profiles.cut_out_photos(spark, larger_dir).filter("status = 'saved'")
    assert (
        set(saved_names) == {row.player_name for row in cutouts_df.collect()} != set()
    )
    assert f"saved={len(saved_names)}, missing=" in reported.text


def test_failed_rebuild_writes_no_cards_and_retry_does_not_rewrite_photos(
    spark, sample_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(showcase, "write_player_cards", lambda *_: 1 / 0)
        showcase.rebuild_showcase(spark, sample_dir, str(tmp_path))
    photo_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "photos").iterdir()
    }
    assert photo_mtimes
    assert not Store(spark, str(tmp_path)).has("cards")

    cards = (
        showcase.rebuild_showcase(spark, sample_dir, str(tmp_path))
        .filter("photo_status = 'saved'")
        .collect()
    )
    assert {
        tmp_path / card.photo.removeprefix("data/") for card in cards
    } == photo_mtimes.keys()
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "photos").iterdir()
    } == photo_mtimes
