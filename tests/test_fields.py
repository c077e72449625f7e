"""Tests for parsing loosely formatted fields and deriving normalised name keys. All names are fictitious."""

import re
import unicodedata
from functools import partial

import pytest

from tests.brute_force.measures import fold
from touchline.functions import fields, names
from touchline.functions.expressions import map_lookup, round_half_even
from touchline.operators.frames import create_local_df


def apply_to_texts(spark, function, texts) -> dict:
    df = create_local_df(spark, [(text,) for text in texts], "text STRING")
    return dict(df.select("text", function(df.text)).collect())


CASES = {
    "age": (
        fields.age_in_years,
        {
            "19-290": 19,
            " 19": 19,
            "20.0": 20,
            "0": 0,
            "unknown": None,
            "": None,
            "9" * 11: None,
        },
    ),
    "whole number": (
        partial(fields.number, sql_type="BIGINT"),
        {
            " 7 ": 7,
            "+5": 5,
            "-3.9": -3,
            "1,204": None,
            "1d": None,
            "": None,
            str(2**53 + 1): 2**53 + 1,
            str(2**63): None,
        },
    ),
    "decimal": (
        partial(fields.number, sql_type="DOUBLE"),
        {
            ".5": 0.5,
            "2.": 2.0,
            "NaN": None,
            "Infinity": None,
            "1e999": None,
            "0x1p3": None,
        },
    ),
    "nation": (
        fields.nation_code,
        {"xb XBA": "XBA", "xb ": "XB", " ": None, None: None},
    ),
    "position": (
        fields.primary_position,
        {"FW,MF": "FW", " DF ": "DF", "fw": "MF", "": "MF", None: "MF"},
    ),
    "league": (
        fields.league_label,
        {
            "fr Ligue 1": "Ligue 1",
            "ITA-Serie A": "Serie A",
            "other": "other",
            None: None,
        },
    ),
    "amount": (
        fields.millions,
        {"€8.00m": 8.0, "€800k": 0.8, "-": None, "€8": None, None: None},
    ),
    "folded": (
        names.folded,
        {
            "Łuvo Meïk": "luvo meik",
            "İlk Yıldo": "ilk yildo",
            " Ødo ": " ødo ",
            "": "",
            None: None,
        },
    ),
    "slug": (
        names.slug,
        {
            "Łuvo Meïk": "uvo-meik",
            "Yıldo": "y-ldo",
            "Жан": "",
            " A  b! ": "a-b",
            None: None,
        },
    ),
    "initials": (
        names.initials,
        {"Łuvo Meïk": "ŁM", " a  b c": "AB", "Solo": "S", "": "", None: None},
    ),
    "half even": (
        lambda text: round_half_even(text.cast("DOUBLE"), 2),
        {"0.125": 0.12, "0.375": 0.38},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_known_values(spark, case):
    function, expected = CASES[case]
    assert apply_to_texts(spark, function, expected) == expected


def test_map_lookup_preserves_literals(spark):
    mapping = {
        "O'Mal \\ Ly": 0.1 + 0.2,
        "line\nbreak": float("inf"),
        "${spark.master}": -7.0,
        "é😀": 5e-324,
        "": None,
    }
    assert (
        apply_to_texts(spark, lambda text: map_lookup(text, mapping, "DOUBLE"), mapping)
        == mapping
    )


def test_name_keys_match_python_reference_across_unicode(spark):
    characters = [
        chr(code_point)
        for code_point in range(1, 0x30000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [
        " ".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]

    def slugify(text: str) -> str:
        unaccented = re.sub("[̀-ͯ]", "", unicodedata.normalize("NFD", text.lower()))
        return re.sub("[^a-z0-9]+", "-", unaccented).strip("-")

    for function, reference in ((names.folded, fold), (names.slug, slugify)):
        assert [
            text
            for text, key in apply_to_texts(spark, function, texts).items()
            if key != reference(text)
        ] == []
