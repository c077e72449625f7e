"""Tests for PII detection and masking. All addresses and numbers are fictional or published test values."""

import hashlib
import random
import re

from tests.llm.made_up import EDGE_CASE_TEXTS, query_corpus, with_conflicting_columns
from tests.support.compare import assert_same_rows
from touchline.llm.pii import find_personal_data, mask_personal_data
from touchline.llm.queries import COUNTED_KINDS, personal_data


def _extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


ACCENTED_EMAIL_PATTERN = r"(?<![\w.%+-])[\w.%+-]+@[a-z0-9é-]+(\.[a-z0-9é-]+)+"
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
CARD_DIGIT_GROUPINGS = [[size] for size in range(13, 20)] + [
    [4, 4, 4, 4],
    [4, 6, 4],
    [4, 6, 5],
]


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_adjacent_spans(text: str | None) -> list[tuple]:
    """Find card and phone numbers embedded in longer digit runs by trying every start and end digit group."""
    format_checks = {
        "card": lambda candidate: list(map(len, re.split("[ -]", candidate)))
        in CARD_DIGIT_GROUPINGS
        and not set(" -") <= set(candidate),
        "phone": lambda candidate: candidate[0] == "+"
        and len(re.findall("[0-9]+", candidate)) < 10
        and (candidate[1] not in "17" or len(_extract_digits(candidate)) == 11),
    }
    spans = []
    for kind, has_valid_format in format_checks.items():
        pattern, is_valid = REFERENCE_RULES[kind]
        for digit_run in (
            match
            for match in re.finditer(pattern, text or "")
            if not is_valid(match[0])
        ):
            groups = [
                group.span()
                for group in re.compile(r"\+?[0-9]+").finditer(text, *digit_run.span())
            ]
            for start, _ in groups:
                ends = [
                    end
                    for _, end in groups
                    if is_valid(text[start:end]) and has_valid_format(text[start:end])
                ]
                spans += [(f"adjoining_{kind}", start, end) for end in ends[-1:]]
    return spans


def test_common_pii_kinds_match_reference_regardless_of_context(frame_of):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "4111 1111-1111 1111",
        "10.0.00255.1",
        "256",
        "+1 (555) 010-0199",
    ]
    fragments += [" version ", " order ", " card 3782 822463 10005 "]
    fragments += list("0123456789.. --+@(é🙂\n")
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)),
    ]
    result_rows = find_personal_data(
        with_conflicting_columns(frame_of(list(enumerate(texts))))
    ).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        assert [
            span[:3] for span in row.personal_data if span.kind in COUNTED_KINDS
        ] == reference_spans(row.text)
    kinds = {span.kind for row in result_rows for span in row.personal_data}
    assert kinds == {
        *COUNTED_KINDS,
        "adjoining_card",
        "adjoining_phone",
        "international_email",
    }
    for row in result_rows:
        accented_spans = [
            match.span()
            for match in re.finditer(ACCENTED_EMAIL_PATTERN, row.text or "")
            if "é" in match[0]
        ]
        assert [
            span[1:3]
            for span in row.personal_data
            if span.kind == "international_email"
        ] == accented_spans
    for row in find_personal_data(
        frame_of(list(enumerate(texts))), min_score=0
    ).collect():
        assert [
            span[:3] for span in row.personal_data if "adjoining" in span.kind
        ] == reference_adjacent_spans(row.text)


def test_validates_checksums_and_scores_by_context(frame_of):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "card 4111111111111111": [("card", 1.0)],
        "card 4111111111111112": [],
        "4111111111111111 12/29": [("adjoining_card", 0.6)],
        "card 4111 1111 1111 1111 12/29": [("adjoining_card", 0.95)],
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": [("adjoining_iban", 0.95)],
        "411 111 111 111 111 1 12": [],
        "order 12 4111111111111111": [],
        "+1 (555) 010-0199 192.0.2.1": [("ip", 0.8), ("adjoining_phone", 0.6)],
        "zoë@kavo.example, kavo@bücher.example": [("international_email", 0.8)] * 2,
        "kavo [at] ten [dot] example, kavo(at)ten.example": [("spelt_email", 0.7)] * 2,
        "we met (at) noon. Then": [],
        "2001:db8::ff00:42:8329: down, [2001:DB8:0:0:0:0:2:1]:80, fe80::1": [
            ("ipv6", 0.8)
        ]
        * 3,
        "face::add at 2031:05:02 10:20:30, 2001::db8::1, 2001:1:2:3:4:5:6:7:8": [],
        "card 4111.1111.1111.1111": [("typeset_card", 0.95)],
        "3782\xa0822463\xa010005 but not 4111.1111.1111.1112": [("typeset_card", 0.6)],
        "iban gb82 west 1234 5698 7654 32 now": [("informal_iban", 0.7)],
        "IBAN: DE89-3704-0044-0532-0130-00": [("informal_iban", 0.7)],
        "iban de89 3704 0044 0532 0130 01": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "my SSN is 219-09-9999": [("social_security", 0.75)],
        "my SSN is 000-09-9999": [],
        "see 219-09-9999": [],
        "Téléphone : 01 99 00 12 34": [("local_phone", 0.65)],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "born on 31.12.1990": [("birth_date", 0.55)],
        "born on 31.13.1990": [],
        f"born {'x' * 50} 1990-12-31": [],
    }
    result_rows = find_personal_data(frame_of(list(enumerate(cases)))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.personal_data]
        for row in result_rows
    } == cases


def test_masking_replaces_only_detected_spans(frame_of):
    cases = {
        None: None,
        "": "",
        "nothing  here\n": "nothing  here\n",
        "\ufeff🙂 a@b.example\ufeff and 192.0.2.1.": "\ufeff🙂 [EMAIL]\ufeff and [IP].",
        "card 4111 1111 1111 1111 12/29": "card [ADJOINING_CARD] 12/29",
        "7 4111-1111-1111-1111 3782 822463 10005": "7 [ADJOINING_CARD] [ADJOINING_CARD]",
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": "IBAN [ADJOINING_IBAN] BIC GKCCBEBB",
        "call +44 20 7946 0958 2024 2025": "call [ADJOINING_PHONE] 2024 2025",
        "x192.0.2.1@a.example!": "[EMAIL]!",
        "é a@b.example " * 20_000: "é [EMAIL] " * 20_000,
        **{
            text: text
            for text in (
                "a" * 500_000,
                "7" * 500_000,
                "1 " * 200_000,
                "+1" + "(" * 200_000,
            )
        },
        "a@b" + ".c" * 200_000: "[EMAIL]",
        "an joël.ten@kavo.example!": "an [INTERNATIONAL_EMAIL]!",
        **{
            text: text
            for text in (
                "é" * 200_000 + " @ [at] iban " + "a" * 200_000,
                "2001:" * 100_000,
            )
        },
    }
    rows = [*enumerate(cases), (2, "nothing  here\n")]
    masked_rows = mask_personal_data(frame_of(rows)).select("doc_id", "text").collect()
    assert sorted(masked_rows) == sorted((doc_id, cases[text]) for doc_id, text in rows)
    assert mask_personal_data(frame_of([])).collect() == []


def test_query_matches_reference_without_python_udfs(spark, larger_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc: dict) -> dict:
        spans = reference_spans(doc["text"])
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        }
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        spans += reference_adjacent_spans(doc["text"])
        return {
            "doc_id": doc["doc_id"],
            **counts,
            "base_sha256": digest,
            "spans": format_spans(spans),
        }

    result_df = personal_data(spark, larger_dir)
    assert_same_rows(
        result_df,
        list(map(build_expected_row, query_corpus(larger_dir, "FROM documents"))),
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
