"""Compile templates with optional, alternative and wildcard groups into a single word-level NFA.

The markup has three kinds of groups, which can be nested. Everything else is required literal text.

- ``[all rights reserved]`` is optional.
- ``{license|licence}`` matches any one of its alternatives.
- ``<holder>`` matches up to ``FREE_WORDS`` arbitrary words, and ``<holder:5>`` up to five.

Text before a top-level ``^`` is context, like a lookbehind: it is required, but the match starts after it.

Each template word is a state, as in Glushkov's construction, so every transition consumes exactly one word.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.errors import ConfigurationError
from touchline.llm.arrays import Ragged, run_offsets
from touchline.llm.units import Words, ascii_lowercase, byte_mask_excluding

FREE_WORDS = 16

# A word is a run of ASCII alphanumeric or non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_MARKUP = re.compile(r"<[^<>]*>|[][{}|<>]|[0-9A-Za-z\x80-\U0010ffff]+")
_ANY_WORD = -1
_STARTS_AT_ONCE = 1 << 15


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts for template matching: lowercase A-Z and split on ASCII punctuation and whitespace."""
    return Words(ascii_lowercase(texts), byte_mask_excluding(_SEPARATORS))


class _NfaFragment(NamedTuple):
    """The first and last state sets of a template fragment, and whether it can match the empty sequence."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    may_be_empty: bool = True


class _NfaStates:
    """NFA builder that tracks the word each state consumes (None for a wildcard) and its follow set."""

    def __init__(self):
        self.words: list[bytes | None] = []
        self.following: list[set[int]] = []
        self.context: list[int] = []

    def _reading(self, word: bytes | None) -> _NfaFragment:
        self.words.append(word)
        self.following.append(set())
        state = frozenset([len(self.words) - 1])
        return _NfaFragment(state, state, False)

    def _joined(self, left: _NfaFragment, right: _NfaFragment) -> _NfaFragment:
        for state in left.last:
            self.following[state] |= right.first
        first = left.first | right.first if left.may_be_empty else left.first
        last = left.last | right.last if right.may_be_empty else right.last
        return _NfaFragment(first, last, left.may_be_empty and right.may_be_empty)

    def _free(self, max_words: int) -> _NfaFragment:
        fragment = _NfaFragment()
        for _ in range(max_words):
            fragment = self._joined(self._reading(None), fragment)._replace(
                may_be_empty=True
            )
        return fragment

    def template(self, markup: str) -> _NfaFragment:
        """Parse a complete template and add its states."""
        context, _, body = markup.rpartition("^")
        first_state = len(self.words)
        context_fragment = self.region(iter(_MARKUP.findall(context)))
        self.context += range(first_state, len(self.words))
        body_fragment = self.region(iter(_MARKUP.findall(body)))
        if body_fragment.may_be_empty:
            raise ConfigurationError(f"A template needs mandatory wording: {markup!r}")
        return self._joined(context_fragment, body_fragment)

    def region(self, symbols: Iterator[str], terminator: str = "") -> _NfaFragment:
        """Parse the alternatives up to ``terminator`` and add their states."""
        alternatives = [_NfaFragment()]
        while (symbol := next(symbols, "")) != terminator:
            if symbol in ("", "]", "}", "<", ">"):
                raise ConfigurationError(
                    f"A template has {symbol or 'its end'} where {terminator or 'a word'} must come."
                )
            if symbol == "|":
                alternatives.append(_NfaFragment())
            else:
                alternatives[-1] = self._joined(
                    alternatives[-1], self._part(symbol, symbols)
                )
        first_sets, last_sets, nullable_flags = zip(*alternatives, strict=True)
        return _NfaFragment(
            frozenset().union(*first_sets),
            frozenset().union(*last_sets),
            any(nullable_flags),
        )

    def _part(self, symbol: str, symbols: Iterator[str]) -> _NfaFragment:
        if symbol == "[":
            return self.region(symbols, "]")._replace(may_be_empty=True)
        if symbol == "{":
            return self.region(symbols, "}")
        if symbol.startswith("<"):
            limit = re.search(r":([0-9]+)>", symbol)
            return self._free(int(limit[1]) if limit else FREE_WORDS)
        return self._reading(symbol.encode().lower())

    def first_wording(self, states: frozenset[int]) -> set[int]:
        """Return the literal states that can start a match, skipping leading wildcards, which would match anywhere."""
        visited, frontier = set(), set(states)
        while frontier:
            visited |= frontier
            frontier = (
                set().union(
                    *(
                        self.following[state]
                        for state in frontier
                        if self.words[state] is None
                    )
                )
                - visited
            )
        return {state for state in visited if self.words[state] is not None}


class TokenAutomaton:
    """Finds all matches of a set of templates in tokenized text."""

    def __init__(self, templates: Sequence[str]):
        states, start_states, accept_states = _NfaStates(), {}, {}
        for template_id, markup in enumerate(templates):
            fragment = states.template(markup)
            accept_states |= {
                state: template_id for state in fragment.last if states.words[state]
            }
            for state in states.first_wording(fragment.first):
                start_states.setdefault(states.words[state], []).append(state)
        word_ids = {
            word: word_id
            for word_id, word in enumerate(sorted(set(filter(None, states.words))))
        }
        self._vocabulary = pa.array(list(word_ids), pa.binary())
        self._reads = np.array(
            [word_ids.get(word, _ANY_WORD) for word in states.words], np.int32
        )
        self._accepts = np.array(
            [accept_states.get(state, -1) for state in range(len(states.words))],
            np.int32,
        )
        self._is_context = np.isin(np.arange(len(states.words)), states.context)
        self._following = Ragged.of_lists(list(map(sorted, states.following)))
        # The trailing empty list is the entry for out-of-vocabulary words.
        self._openings = Ragged.of_lists(
            [*(start_states.get(word, []) for word in word_ids), []]
        )

    def _numbered(self, words: Words) -> np.ndarray:
        """Return each word's vocabulary index. Interleaving words and gaps gives an Arrow array without copying."""
        offsets = np.append(
            np.column_stack([words.starts, words.ends]), len(words.texts.values)
        )
        indices = pc.index_in(
            Ragged(words.texts.values, offsets).to_binary(), self._vocabulary
        )
        return indices.fill_null(len(self._vocabulary)).to_numpy()[::2]

    def _run(
        self, tokens: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run the NFA from all ``starts`` in lockstep. When paths converge, keep the one with the most literal words."""
        states, literal_counts, step = (
            self._openings.take(tokens[starts]),
            np.zeros(len(starts), np.int64),
            0,
        )
        match_starts = starts
        while len(starts):
            starts, match_starts, literal_counts = (
                np.repeat(values, states.lengths)
                for values in (starts, match_starts, literal_counts)
            )
            expected = self._reads[states.values]
            literal_counts += expected != _ANY_WORD
            match_starts += self._is_context[states.values]
            active = np.flatnonzero(
                (expected == tokens[starts + step]) | (expected == _ANY_WORD)
            )
            if step:
                active = active[
                    np.lexsort(
                        (
                            -literal_counts[active],
                            states.values[active],
                            match_starts[active],
                            starts[active],
                        )
                    )
                ]
                active = active[
                    run_offsets(
                        starts[active], match_starts[active], states.values[active]
                    )[:-1]
                ]
            starts, match_starts, literal_counts, current_states = (
                values[active]
                for values in (starts, match_starts, literal_counts, states.values)
            )
            accepted = self._accepts[current_states] >= 0
            step = step + 1
            yield np.stack(
                [
                    self._accepts[current_states[accepted]],
                    match_starts[accepted],
                    starts[accepted] + step,
                    literal_counts[accepted],
                ]
            )
            in_bounds = starts + step < offsets[offsets.searchsorted(starts, "right")]
            starts, match_starts, literal_counts = (
                starts[in_bounds],
                match_starts[in_bounds],
                literal_counts[in_bounds],
            )
            states = self._following.take(current_states[in_bounds])

    def matches(self, words: Words) -> np.ndarray:
        """Return all matches as four rows: template id, start word, end word (exclusive) and literal word count."""
        tokens = self._numbered(words)
        starts = np.flatnonzero((self._openings.lengths > 0)[tokens])
        chunks = np.split(starts, range(_STARTS_AT_ONCE, len(starts), _STARTS_AT_ONCE))
        results = [
            step_matches
            for chunk in chunks
            for step_matches in self._run(tokens, chunk, words.offsets)
        ]
        return np.concatenate([np.empty((4, 0), np.int64), *results], axis=1)
