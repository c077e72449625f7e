"""Tests for license template matching against equivalent regexes. All copyright holders and addresses are fictional."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from touchline.errors import ConfigurationError
from touchline.llm import token_automata
from touchline.llm.license_templates import TEMPLATES, Template
from touchline.llm.licenses import LicenseScanner, find_licenses
from touchline.llm.queries import stated_licenses
from touchline.llm.queries_sql import BASE_LICENSE_PHRASES
from touchline.llm.token_automata import TokenAutomaton, tokenize_words

ISC = """/* Copyright (c) 2031 Zoë Kavo <zoe@kavo.example>
 *
 * Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
 * WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
 * MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL KAVO AND FRIENDS BE LIABLE FOR
 * ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
 * WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
 * ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
 * OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE. */"""


def random_template(rng: random.Random, depth: int = 2) -> tuple[str, str]:
    """Return random markup over a three-word vocabulary and the equivalent regex for space-terminated words."""
    parts = []
    for kind in rng.choices("wwocf" if depth else "w", k=rng.randint(1, 3)):
        word = rng.choice("abc")
        max_words = rng.randint(1, 3)
        (left_markup, left_regex), (right_markup, right_regex) = (
            random_template(rng, depth - 1) if depth else ("", "") for _ in "12"
        )
        parts.append(
            {
                "w": (word.upper(), f"{word} "),
                "o": (f"[{left_markup}]", f"(?:{left_regex})?"),
                "c": (
                    f"{{{left_markup}|{right_markup}}}",
                    f"(?:{left_regex}|{right_regex})",
                ),
                "f": (f"<any:{max_words}>", rf"(?:\w ){{0,{max_words}}}"),
            }[kind]
        )
    return ", ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def sample_template_text(markup: str, rng: random.Random) -> str:
    """Return a random text that matches the template, expanding the innermost regions first."""

    def expand_region(region: re.Match) -> str:
        alternatives = {
            "<": ["zuvo", ""],
            "[": [region[0][1:-1], ""],
            "{": region[0][1:-1].split("|"),
        }
        return f" {rng.choice(alternatives[region[0][0]])} "

    while (text := re.sub(r"[\[{<][^][{}<>]*[]}>]", expand_region, markup)) != markup:
        markup = text
    return text


def detect_license_labels(texts: list[str], templates=TEMPLATES) -> list[list[str]]:
    matches_per_text = (
        LicenseScanner(templates).scan(pa.array(texts))["license_matches"].to_pylist()
    )
    return [
        sorted(
            {
                match["label"]
                for match in matches
                if not match["is_nested"] | match["is_denied"]
            }
        )
        for matches in matches_per_text
    ]


@pytest.mark.parametrize("seed", range(5))
def test_automaton_matches_equivalent_regex(seed, monkeypatch):
    monkeypatch.setattr(token_automata, "_STARTS_AT_ONCE", 7)
    rng = random.Random(seed)
    templates = [random_template(rng) for _ in range(12)]
    texts = [rng.choices("abcx", k=rng.randrange(14)) for _ in range(25)]
    words = tokenize_words(pa.array([" -\n".join(text) for text in texts]))
    matches = TokenAutomaton([f"a {markup} b" for markup, _ in templates]).matches(
        words
    )
    expected = {
        (template_index, offset + start, offset + end)
        for template_index, (_, pattern) in enumerate(templates)
        for offset, text in zip(words.offsets, texts)
        for start in range(len(text))
        for end in range(start, len(text) + 1)
        if re.fullmatch(
            f"a {pattern}b ", "".join(f"{word} " for word in text[start:end])
        )
    }
    assert set(map(tuple, matches[:3].T.tolist())) == expected != set()


@pytest.mark.parametrize("seed", range(3))
def test_match_span_excludes_leading_context(seed):
    rng = random.Random(seed)
    templates = [(random_template(rng), random_template(rng)) for _ in range(30)]
    words = rng.choices("abc", k=60)
    automaton = TokenAutomaton(
        [f"a {context} ^ {body} b" for (context, _), (body, _) in templates]
    )
    text = "".join(f"{word} " for word in words)
    expected = {
        (template_index, start, end)
        for template_index, ((_, context_regex), (_, body_regex)) in enumerate(
            templates
        )
        for start in range(len(words))
        if re.search(f"a {context_regex}$", text[: 2 * start])
        for end in range(start, len(words) + 1)
        if re.fullmatch(f"{body_regex}b ", text[2 * start : 2 * end])
    }
    assert (
        set(
            map(
                tuple,
                automaton.matches(tokenize_words(pa.array([text])))[:3].T.tolist(),
            )
        )
        == expected
        != set()
    )


def test_every_template_matches_its_sampled_texts():
    rng = random.Random(1)
    texts = [
        f"{generate_text(1, 5)} {sample_template_text(template.markup, rng)} {generate_text(2, 5)}"
        for template in TEMPLATES * 4
    ]
    assert detect_license_labels(texts) == [
        [template.label] for template in TEMPLATES * 4
    ]


def test_modified_license_text_does_not_match():
    replacements = {
        "with or without fee": "without fee",
        "is hereby": "is not hereby",
        "ALL WARRANTIES": "SOME WARRANTIES",
    }
    replacements["KAVO AND FRIENDS"] = "KAVO " * 17
    assert detect_license_labels(
        [ISC, *(ISC.replace(*replacement) for replacement in replacements.items())]
    ) == [["isc"], [], [], [], []]


def test_longest_match_takes_precedence():
    cases = {
        "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "sent cc by mistake": [],
        "the GNU General Public License": ["gpl"],
        "the GNU Lesser General Public Licence, version 2.1": ["lgpl-2.1"],
        "// SPDX-License-Identifier: GPL-3.0-or-later\nTous droits réservés.": [
            "all-rights-reserved",
            "gpl-3",
        ],
        "thunder the MIT licenses": [],
    }
    assert detect_license_labels(list(cases)) == list(cases.values())


def test_detects_every_license_in_spdx_expression():
    cases = {
        "SPDX-License-Identifier: MIT AND (Apache-2.0 OR GPL-3.0-only)": [
            "apache-2",
            "gpl-3",
            "mit",
        ],
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Zuvo-note OR LGPL-2.1 OR Zlib": [
            "gpl-2",
            "lgpl-2.1",
            "zlib",
        ],
        "SPDX-License-Identifier: ISC\nWritten at MIT.": ["isc"],
        "Zuvo or MIT": [],
    }
    assert detect_license_labels(list(cases)) == list(cases.values())


def test_ignores_negated_license_mentions():
    cases = {
        "This file is not licensed under the MIT license.": [],
        "No longer available under the terms of the GNU GPL v3; now released under the MIT licence.": [
            "mit"
        ],
        "It has not been released into the public domain. All rights reserved.": [
            "all-rights-reserved"
        ],
        "This text ends in not covered by the": [],
        "GNU GPL": ["gpl"],
    }
    assert detect_license_labels(list(cases)) == list(cases.values())


def test_reports_strictest_terms_and_every_builtin_label_has_terms(frame_of):
    cases = {
        None: "unstated",
        "All rights reserved.": "reserved",
        "All rights reserved. Released under the MIT license.": "permissive",
        "SPDX-License-Identifier: CC0-1.0 AND MPL-2.0": "share-alike",
        "GNU GPL; pictures CC BY-NC-ND 4.0": "non-commercial",
        "Not published under CC BY-NC, but under CC0": "public-domain",
        "under the MIT license and the Zuvo terms": "unknown",
    }
    sampled_texts = [
        sample_template_text(template.markup, random.Random(1))
        for template in TEMPLATES
    ]
    docs_df = frame_of(list(enumerate([*cases, *sampled_texts])))
    scanned_df = find_licenses(
        docs_df, [*TEMPLATES, Template("zuvo", "name", "Zuvo terms")]
    )
    terms_by_text = dict(scanned_df.select("text", "license_terms").collect())
    assert {text: terms_by_text[text] for text in cases} == cases
    assert not {terms_by_text[text] for text in sampled_texts} & {"unknown", "unstated"}


def test_supports_spdx_template_markup():
    markup = """<<beginOptional>>Zuvo Licence<<endOptional>> <<var;name="copyright";original="(c) <year>";match=".+">>
        Use this <<var;name="thing";original="work";match="work|source code">> [freely] <but> kindly."""
    texts = [
        "Zuvo Licence (c) 2031 Ten. Use this source code freely, but kindly",
        "use this work freely but kindly",
    ]
    labels = detect_license_labels(
        [*texts, "use this idea freely but kindly"],
        [Template.from_spdx("zuvo", markup)],
    )
    assert labels == [["zuvo"], ["zuvo"], []]


@pytest.mark.parametrize(
    "markup", ["a [b", "a } b", "a <b", "[a] <b>", "{a|}", "", "a ^", "[a ^ b] c"]
)
def test_rejects_invalid_template(markup):
    with pytest.raises(ConfigurationError):
        TokenAutomaton([markup])


def test_handles_edge_case_rows_and_reports_spans_in_code_points(frame_of):
    long_text = f"🙂é {generate_text(1, 30_000)} {ISC}"
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *["under the", "MIT license"] * 9, "the " * 10**5]
        ),
        (None, long_text),
        (None, long_text),
    ]
    result_rows = find_licenses(
        with_conflicting_columns(frame_of(rows).coalesce(1))
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert (row.score, row.n_words) == (
            "mine",
            len(re.findall("[^\0-/:-@[-`{-\x7f]+", row.text or "")),
        )
        assert [row.text[match.start : match.end] for match in row.license_matches] == [
            ISC[3:-4]
        ] * (row.text == long_text)
        assert (row.licenses, round(row.license_score, 3)) == (
            (["isc"], 1) if row.text == long_text else ([], 0)
        )
    assert find_licenses(frame_of([])).collect() == []
    assert find_licenses(frame_of([(1, ISC)]), templates=[]).first().licenses == []


def test_query_matches_reference_sql_and_adds_labels(
    spark, larger_dir, frame_of, tmp_path
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "cc_by_nc-sa, CC BY NC cc by nc",
        "İ under THE mit_license Apache License Version 2é",
    ]
    docs_df = spark.read.parquet(f"{larger_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.union(frame_of(list(enumerate(edge_cases, 10**6)))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = stated_licenses(spark, str(tmp_path))
    assert_same_rows(
        result_df.select(result_df.columns[:6]),
        query_corpus(str(tmp_path), BASE_LICENSE_PHRASES),
    )
    rows = result_df.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)
    assert {"gpl-3", "all-rights-reserved", "cc-by-nc,cc-by-nc-sa"} <= {
        row.labels for row in rows
    }
