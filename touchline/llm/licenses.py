"""Licence detection by template matching.

All required words of a template must appear consecutively and in order, so a licence with an added clause or a removed
"not" does not match the original. Case, punctuation, comment markers and line breaks are ignored. Templates are
compiled once and shipped to the executors, so no shuffle is needed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    col,
    exists,
    zeroifnull,
)

from touchline.functions.expressions import first_matching_label
from touchline.llm.batches import apply_text_kernel, expand_struct
from touchline.llm.license_templates import (
    NEGATION_TEMPLATE,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LABEL_PATTERN_BY_TERMS,
    Template,
)
from touchline.llm.token_automata import TokenAutomaton, tokenize_words

# Number of matched template words that halves the uncertainty (1 - score).
SCORE_HALF_LIFE_WORDS = 4

_MATCHES_SCHEMA = """license_matches ARRAY<STRUCT<
    label: STRING, form: STRING, first_word: INT, start: INT, end: INT, wording: INT,
    is_nested: BOOLEAN, is_denied: BOOLEAN>>"""


def _is_contained(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, matched_words: np.ndarray
) -> np.ndarray:
    """Flag spans contained in another of the same group. Among equal spans, the one with most matched words is kept."""
    order = np.lexsort((-matched_words, -ends, starts, groups))
    contained = np.zeros(len(starts), bool)
    end_keys = (groups * (ends.max(initial=0) + 1) + ends)[order]
    contained[order[1:]] = end_keys[1:] <= np.maximum.accumulate(end_keys)[:-1]
    return contained


def _is_inside_longer_span(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans, inverse = np.unique(np.stack([starts, ends]), axis=1, return_inverse=True)
    zeros = np.zeros(spans.shape[1], np.int64)
    return _is_contained(zeros, *spans, zeros)[inverse.ravel()]


def _is_negated(
    starts: np.ndarray, text_starts: np.ndarray, negations: np.ndarray
) -> np.ndarray:
    """Flag matches that start inside or right after a negation in the same text. ``negations`` must be in text order."""
    negation_starts, negation_ends = np.column_stack([(-1, -1), negations])[
        :, negations[0].searchsorted(starts)
    ]
    return (negation_starts >= text_starts) & (starts <= negation_ends)


class LicenseScanner:
    """Matches texts against a compiled set of licence templates."""

    def __init__(self, templates: Sequence[Template]):
        self._automaton = TokenAutomaton(
            [*(template.markup for template in templates), NEGATION_TEMPLATE]
        )
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._forms = pa.array([template.form for template in templates], pa.string())

    def scan(self, texts: pa.Array) -> dict:
        """Return each text's word count and matches, excluding those contained in another match of the same template."""
        words = tokenize_words(texts)
        raw_matches = self._automaton.matches(words)
        raw_matches = raw_matches[:, ~_is_contained(*raw_matches)]
        raw_matches = raw_matches[:, np.lexsort(raw_matches[:2])]
        is_negation = raw_matches[0] == len(self._labels)
        template_ids, starts, ends, matched_words = raw_matches[:, ~is_negation]
        text_ids = words.offsets.searchsorted(starts, "right") - 1
        continuation_bytes = np.flatnonzero(words.texts.values >> 6 == 0b10)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            text_starts = words.texts.offsets[text_ids]
            return (
                byte_offsets
                - text_starts
                - continuation_bytes.searchsorted(byte_offsets)
                + continuation_bytes.searchsorted(text_starts)
            )

        fields = {
            "label": self._labels.take(template_ids),
            "form": self._forms.take(template_ids),
            "first_word": starts - words.offsets[text_ids],
            "start": to_code_point_offsets(words.starts[starts]),
            "end": to_code_point_offsets(words.ends[ends - 1]),
            "wording": matched_words,
            "is_nested": _is_inside_longer_span(starts, ends),
            "is_denied": _is_negated(
                starts, words.offsets[text_ids], raw_matches[1:3, is_negation]
            ),
        }
        offsets = starts.searchsorted(words.offsets)
        matches = pa.record_batch(fields).to_struct_array()
        return {
            "n_words": np.diff(words.offsets),
            "license_matches": pa.ListArray.from_arrays(offsets, matches),
        }


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of an array of matches."""
    return array_sort(array_distinct(matches["label"]))


def strictest_terms(licenses: Column) -> Column:
    """Return the most restrictive terms of the licences, or ``unknown`` if ``LABEL_PATTERN_BY_TERMS`` lacks a label.

    "All rights reserved" often appears alongside a licence, so it only counts when no licence is granted.
    """

    def any_label(pattern: str, is_match: bool = True) -> Column:
        return exists(
            licenses, lambda label: label.rlike(f"^(?:{pattern})$") == is_match
        )

    has_unknown_label = any_label(
        "|".join([*LABEL_PATTERN_BY_TERMS.values(), ALL_RIGHTS_RESERVED]),
        is_match=False,
    )
    conditions = {
        terms: any_label(pattern)
        for terms, pattern in reversed(LABEL_PATTERN_BY_TERMS.items())
    }
    return first_matching_label(
        {
            "unknown": has_unknown_label,
            **conditions,
            "reserved": any_label(ALL_RIGHTS_RESERVED),
        },
        otherwise="unstated",
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``, their strictest ``license_terms``, ``license_score``, ``n_words`` and ``license_matches``.

    Each match has its template's ``label`` and ``form``, its ``first_word`` index, its ``start`` and ``end`` in code
    points (all zero-based, end exclusive) and the number of template words matched (``wording``). Matches are sorted by
    position, then by template order. ``is_nested`` flags a match inside a longer one, such as "all rights reserved" in
    a BSD licence header, which has no meaning on its own. ``is_denied`` flags a match that follows a negation such as
    "not licensed under". ``licenses`` holds the labels of the unflagged matches. The score ranges from 0 to 1 and
    increases with the largest ``wording`` among the non-negated matches.

    Texts are scanned in full. Null or empty texts have no words, no licences and a score of 0. All rows are kept,
    including duplicates, and empty input gives empty output. Other columns pass through, but any that share a name with
    an output column are overwritten.
    """
    non_negated_matches = F.filter("license_matches", lambda match: ~match["is_denied"])
    scanned = expand_struct(
        docs,
        apply_text_kernel(
            LicenseScanner(templates).scan,
            f"n_words BIGINT, {_MATCHES_SCHEMA}",
            text_col,
        ),
    ).withColumns(
        {
            "licenses": distinct_labels(
                F.filter(non_negated_matches, lambda match: ~match["is_nested"])
            ),
            "license_score": 1
            - F.pow(
                0.5,
                zeroifnull(array_max(non_negated_matches["wording"]))
                / SCORE_HALF_LIFE_WORDS,
            ),
        }
    )
    return scanned.withColumn("license_terms", strictest_terms(col("licenses")))
