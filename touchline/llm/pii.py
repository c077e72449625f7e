"""PII detection and masking using only built-in column expressions, with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower the score.
When two numbers are adjacent, such as a card number and its expiry date, the full match fails validation, so runs of
its digit groups are validated as submatches. Every pattern scans in linear time and without recursion, even on very
long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from touchline.functions.expressions import record
from touchline.llm.batches import temp_column_name, sanitize_text, expand_struct

CONTEXT_CHARS = 40
_SUPPORT, _DOUBT, _ADJOINING = 0.35, -0.3, -0.2


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima with a Hillis-Steele scan, since appending element by element is quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("INT")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return _bind_once(values, scan)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Check that the text has 13 to 19 digits and passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("INT")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(text)), ""), weight_digit),
        lit(0),
        lambda a, b: a + b,
    )
    return length(_extract_digits(text)).between(13, 19) & (checksum % 10 == 0)


def passes_mod_97(text: Column) -> Column:
    """Check that the text is an IBAN with valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("INT")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(translate(text, " ", ""), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _is_ipv4(text: Column) -> Column:
    return forall(
        split(text, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"),
    )


def _is_ipv6(text: Column) -> Column:
    """Check for eight groups, or fewer with one ``::``. A digit is required to rule out likely code identifiers."""
    is_full = text.rlike("^[^:]+(?::[^:]+){7}$")
    is_compressed = text.rlike("^[^:]+(?::[^:]+)*:(?::[^:]+)+$")
    return (is_full | is_compressed) & text.rlike("[0-9]")


def _has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)


def _is_loosely_formatted_iban(text: Column) -> Column:
    return text.rlike("[^A-Z0-9 ]") & passes_mod_97(
        regexp_replace(text, "[^A-Za-z0-9]", "")
    )


def _has_phone_length(text: Column) -> Column:
    return length(_extract_digits(text)).between(9, 15)


def _is_valid_ssn(text: Column) -> Column:
    return ~text.rlike("^(?:000|666|9)|-00-|-0000")


def _is_date(text: Column) -> Column:
    day = "(?:0?[1-9]|[12][0-9]|3[01])"
    month = "(?:0?[1-9]|1[0-2])"
    return text.rlike(
        f"^(?:[0-9]{{4}}-{month}-{day}|(?:{day}[./]{month}|{month}/{day})[./][0-9]{{4}})$"
    )


@dataclass(frozen=True)
class SubmatchRule:
    """Finds submatches in a rejected candidate: runs of up to ``most_groups`` groups that match the ``shape`` regex."""

    shape: str
    most_groups: int

    def within(self, candidate: Column, is_valid: Callable[[Column], Column]) -> Column:
        """Return the longest valid submatch starting at each group of digits or uppercase letters, as candidates."""

        def find_submatches(groups: Column, end_offsets: Column) -> Column:
            def find_longest(start_index: Column) -> Column:
                def build_submatch(num_groups: Column) -> Column:
                    match = ltrim(
                        array_join(F.slice(groups, start_index + 1, num_groups), ""),
                        lit(" -"),
                    )
                    end = candidate["start"] + end_offsets[start_index + num_groups - 1]
                    return record(
                        match=match,
                        start=end - length(match),
                        end=end,
                        context=candidate["context"],
                    )

                submatches = transform(
                    sequence(
                        least(size(groups) - start_index, lit(self.most_groups)), lit(1)
                    ),
                    build_submatch,
                )
                well_formed = F.filter(
                    submatches,
                    lambda submatch: submatch["match"].rlike(f"^(?:{self.shape})$"),
                )
                return get(
                    F.filter(well_formed, lambda submatch: is_valid(submatch["match"])),
                    0,
                )

            return array_compact(transform(groups, lambda _, i: find_longest(i)))

        def search_groups(groups: Column) -> Column:
            end_offsets = _prefix_scan(
                transform(groups, lambda group: length(group)), lambda a, b: a + b
            )
            return _bind_once(end_offsets, lambda bound: find_submatches(groups, bound))

        return _bind_once(
            regexp_extract_all(candidate["match"], lit("[^0-9A-Z]*+[0-9A-Z]++"), 0),
            search_groups,
        )


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    ``supporting`` and ``doubting`` are context words, or regex alternatives, that raise and lower the score.
    If ``clues`` is set, it acts as a cheap substring prefilter: the regex only runs on texts that contain one of them.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = isnotnull
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    parts: SubmatchRule | None = None
    clues: Sequence[str] = ()

    def proposed(self, text: str) -> Column:
        """Extract all matches of the pattern from the column named ``text``."""
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        if not self.clues:
            return matches
        return when(
            reduce(or_, map(col(text).contains, self.clues)), matches
        ).otherwise(F.array())

    def _scored(self, context: Column) -> Column:
        score = lit(self.score)
        for keywords, adjustment in (self.supporting, _SUPPORT), (
            self.doubting,
            _DOUBT,
        ):
            if keywords:
                score += when(
                    context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b"), adjustment
                ).otherwise(0.0)
        return F.round(least(score, lit(1.0)), 2)

    def confirmed(self, candidates: Column) -> Column:
        """Return scored spans for the candidates that pass validation."""

        def to_span(candidate: Column) -> Column:
            score = self._scored(candidate["context"])
            return record(
                kind=lit(self.kind),
                start=candidate["start"],
                end=candidate["end"],
                score=score,
            )

        return transform(
            F.filter(candidates, lambda candidate: self.is_valid(candidate["match"])),
            to_span,
        )

    def adjoining(self, candidates: Column) -> Column:
        """Return spans for valid submatches of rejected candidates, labeled ``adjoining_<kind>`` and scored lower."""
        rejected = F.filter(
            candidates, lambda candidate: ~self.is_valid(candidate["match"])
        )
        rejected = F.filter(
            rejected, lambda candidate: candidate["match"].rlike(self.parts.shape)
        )
        submatches = flatten(
            transform(
                rejected, lambda candidate: self.parts.within(candidate, self.is_valid)
            )
        )
        submatch_recognizer = replace(
            self,
            kind=f"adjoining_{self.kind}",
            score=self.score + _ADJOINING,
            is_valid=isnotnull,
        )
        return submatch_recognizer.confirmed(submatches)


_CARD_WORDS = ("card", "visa", "mastercard", "amex", "carte", "kreditkarte", "tarjeta")
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
_OTHER_NUMBER_WORDS = ("isbn", "order", "invoice", "tracking", "serial")
# Digits, plus the letters and diacritics of the Latin, Greek and Cyrillic scripts.
_ALPHABETS = r"A-Za-z0-9\u00C0-\u052F"
# No-break and thin spaces used as digit group separators.
_GROUP_SPACES = r"\u00A0\u2009\u202F"
# Card number formats after the first four digits and a separator. The separator must be capture group 1.
_CARD_GROUPS = r"(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"

# The first four recognizers meet the default threshold in any context. The last three need a supporting context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("e-?mail", "contact", "kontakt", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.8,
        _is_ipv4,
        supporting=("ip", "address", "host", "client", "login"),
        doubting=("version", "release", "section", "build"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.8,
        passes_luhn,
        supporting=_CARD_WORDS,
        doubting=_OTHER_NUMBER_WORDS,
        # One in ten random digit sequences passes the Luhn check, so limit submatches to standard card formats.
        parts=SubmatchRule("[0-9]{13,19}|[0-9]{4}([ -])" + _CARD_GROUPS, 4),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        _has_phone_length,
        supporting=_PHONE_WORDS,
        # Country codes 1 and 7 are followed by exactly ten digits. For other codes, take the longest valid submatch.
        parts=SubmatchRule(r"\+(?:[17](?:[^0-9]*+[0-9]){10}|[^17].*)", 9),
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        passes_mod_97,
        supporting=("iban", "account", "bank", "compte", "konto", "cuenta"),
        parts=SubmatchRule("[A-Z]{2}[0-9]{2}.*", 9),
    ),
    Recognizer(
        "international_email",
        rf"(?<![{_ALPHABETS}._%+-])[{_ALPHABETS}._%+-]++@[{_ALPHABETS}-]++(?:\.[{_ALPHABETS}-]++)++",
        0.8,
        _has_non_ascii,
        clues=("@",),
    ),
    Recognizer(
        "spelt_email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(](?:at|AT)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[\w-]++)++",
        0.7,
        clues=("[at]", "(at)", "[AT]", "(AT)"),
    ),
    Recognizer(
        "ipv6",
        r"[23fF](?<![0-9A-Za-z].)(?<![0-9A-Fa-f:]:.)[0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}+){1,7}+(?!:?[0-9A-Za-z])",
        0.8,
        _is_ipv6,
        clues=(":",),
    ),
    Recognizer(
        "typeset_card",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{3}}([.{_GROUP_SPACES}]){_CARD_GROUPS}(?![0-9])",
        0.6,
        passes_luhn,
        supporting=_CARD_WORDS,
        doubting=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "informal_iban",
        rf"\b[A-Za-z]{{2}}[0-9]{{2}}(?:[ {_GROUP_SPACES}-]?[A-Za-z]{{4}})?"
        rf"(?:[ {_GROUP_SPACES}-]?[A-Za-z]?[0-9]){{10,30}}+",
        0.7,
        _is_loosely_formatted_iban,
        clues=("iban", "Iban", "IBAN"),
    ),
    Recognizer(
        "social_security",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.4,
        _is_valid_ssn,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+(].)(?<![0-9)][ .-].)[ ().0-9-]{7,20}[0-9](?![0-9])",
        0.3,
        _has_phone_length,
        supporting=_PHONE_WORDS,
        doubting=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{1,4}(?![0-9])",
        0.2,
        _is_date,
        supporting=(
            "born",
            "birth",
            "dob",
            "naissance",
            "geboren",
            "geburtsdatum",
            "nacimiento",
        ),
    ),
)


def _locate_matches(matches: Column, gaps: Column) -> Column:
    """Attach offsets and context to each match.

    ``gaps`` holds the unmatched text around the matches, so end offsets are the cumulative sum of gap and match lengths.
    """

    def build_candidate(end: Column, i: Column) -> Column:
        context_parts = right(gaps[i], lit(CONTEXT_CHARS)), left(
            gaps[i + 1], lit(CONTEXT_CHARS)
        )
        return record(
            match=matches[i],
            start=end - length(matches[i]),
            end=end,
            context=concat_ws(" ", *context_parts),
        )

    lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
    return transform(_prefix_scan(lengths, lambda a, b: a + b), build_candidate)


def find_personal_data(
    docs: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` array of spans (``kind``, ``start``, ``end``, ``score``), ordered by kind, then start.

    Offsets are zero-based code point positions with an exclusive end, and spans of different kinds may overlap. Texts
    are searched in full; null or empty text yields no spans. All rows are kept, including duplicates, and empty input
    returns an empty DataFrame. Other columns pass through, and an existing ``personal_data`` column is overwritten.
    """
    temp_cols = clean_text_col, matches_col, candidates_col = [
        temp_column_name(docs, name) for name in ("text", "matches", "candidates")
    ]
    match_exprs = (recognizer.proposed(clean_text_col) for recognizer in recognizers)
    gap_exprs = (
        when(size(get(matches_col, i)) > 0, split(clean_text_col, recognizer.pattern))
        for i, recognizer in enumerate(recognizers)
    )
    spans = concat(
        *(
            recognizer.confirmed(get(candidates_col, i))
            for i, recognizer in enumerate(recognizers)
        ),
        *(
            recognizer.adjoining(get(candidates_col, i))
            for i, recognizer in enumerate(recognizers)
            if recognizer.parts
        ),
    )
    candidates_df = (
        docs.withColumn(clean_text_col, sanitize_text(text_col))
        .withColumn(matches_col, F.array(*match_exprs))
        .withColumn(
            candidates_col, zip_with(matches_col, F.array(*gap_exprs), _locate_matches)
        )
    )
    accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    return expand_struct(candidates_df, record(personal_data=accepted_spans)).drop(
        *temp_cols
    )


def mask_spans(text: Column | str, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlaps. Text without spans, including null, is returned as is."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # Fixed-width encoding makes slicing O(slice length). Prepend a BOM so that a leading U+FEFF is not stripped.
        chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = concat(
                lit("["),
                translate(span["kind"], ascii_lowercase, ascii_uppercase),
                lit("]"),
            )
            return when(
                span["start"] >= prev_end,
                concat(slice_utf32(utf32, prev_end, span["start"]), mask),
            )

        suffix = slice_utf32(utf32, array_max(max_ends), shiftright(length(utf32), 2))
        return concat(array_join(transform(sorted_spans, render_span), ""), suffix)

    def apply_masks(sorted_spans: Column) -> Column:
        inputs = record(
            wide=encode(sanitize_text(text), "UTF-32"),
            reaches=_prefix_scan(sorted_spans["end"], greatest),
        )
        return _bind_once(
            inputs,
            lambda bound: build_masked_text(
                bound["wide"], sorted_spans, bound["reaches"]
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: record(start=span["start"], end=span["end"], kind=span["kind"]),
    )
    original_text = col(text) if isinstance(text, str) else text
    return when(
        size(spans) > 0, _bind_once(sort_array(sortable_spans), apply_masks)
    ).otherwise(original_text)


def mask_personal_data(
    docs: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Run ``find_personal_data`` and mask the detected spans in the text. Span offsets refer to the original text."""
    detected_df = find_personal_data(docs, text_col=text_col, **options)
    return expand_struct(
        detected_df, record(**{text_col: mask_spans(text_col, col("personal_data"))})
    )
