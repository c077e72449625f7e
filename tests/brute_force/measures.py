"""Textbook implementations of rounding, case and accent folding, and name similarity."""

import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from functools import cache


def rounded(value: float, decimals: int, mode: str = ROUND_HALF_UP) -> float:
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-decimals), mode))


def lcs_length(a: str, b: str) -> int:
    previous = [0] * (len(b) + 1)
    for char_a in a:
        current = [0]
        for index, char_b in enumerate(b):
            current.append(
                previous[index] + 1
                if char_a == char_b
                else max(previous[index + 1], current[-1])
            )
        previous = current
    return previous[-1]


@cache
def ratio(a: str, b: str) -> float:
    return 200 * lcs_length(a, b) / (len(a) + len(b)) if a or b else 100.0


@cache
def partial(a: str | None, b: str | None) -> float:
    if a is None or b is None:
        return 0.0
    if not a or not b:
        return ratio(a, b)
    return max(
        ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for shorter, longer in ((a, b), (b, a))
        if len(shorter) <= len(longer)
        for start in range(1 - len(shorter), len(longer))
    )


@cache
def fold(text: str | None) -> str | None:
    if text is None:
        return None
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.combining(char) == 0
    )
    return unaccented.translate(str.maketrans("ıİłŁđĐ", "iIlLdD")).lower()
