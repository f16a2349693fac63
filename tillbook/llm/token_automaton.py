"""Token-level matching of templates with optional and replaceable regions.

The markup follows SPDX license templates, with a word count range in place of a pattern:

    Licensed under <<beginOptional>> the terms of <<endOptional>> the <<var;name=which;words=1-3>>

Optional regions may be nested. A replaceable region matches any words, by default 1 to 20.
Case, punctuation and line breaks are ignored; everything else must match exactly.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_RANGE = re.compile(r";\s*words=(\d+)-(\d+)")
_DEFAULT_WORD_RANGE = (1, 20)
_ANY_WORD = b""
_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


class Match(NamedTuple):
    """A matched template's index and its word span, from ``start`` to ``end`` (exclusive)."""

    template: int
    start: int
    end: int


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TokenAutomaton:
    """A nondeterministic finite automaton that matches many templates without backtracking."""

    def __init__(self, templates: Sequence[str]):
        # Each state consumes one word and transitions to the next; accepting states expect None.
        self._expected: list[bytes | None] = []
        self._skips: dict[int, list[int]] = {}
        self._accepts: dict[int, int] = {}
        self._templates = [
            self._compile(*indexed_template)
            for indexed_template in enumerate(templates)
        ]

        self._closures: list[frozenset[int]] = [frozenset()] * len(self._expected)
        for state in reversed(range(len(self._expected))):
            target_closures = (
                self._closures[target] for target in self._skips.get(state, ())
            )
            self._closures[state] = frozenset([state]).union(*target_closures)

    def find(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Yield the longest match for each template and end position."""
        unique_words = set(words)
        start_states: dict[bytes, list[int]] = {}
        for start_state, required_words in self._templates:
            if required_words <= unique_words:
                for state in self._closures[start_state]:
                    start_states.setdefault(self._expected[state], []).append(state)
        if not start_states:
            return
        wildcard_states = start_states.get(_ANY_WORD, [])

        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if active or wildcard_states or word in start_states:
                for state in start_states.get(word, []) + wildcard_states:
                    active.setdefault(state, position)
                active = self._step(active, word)
                for state in sorted(active.keys() & self._accepts.keys()):
                    yield Match(self._accepts[state], active.pop(state), position + 1)

    def _step(self, active: dict[int, int], word: bytes) -> dict[int, int]:
        """Consume ``word`` and map each resulting state to its earliest match start."""
        next_states: dict[int, int] = {}
        for state, start in active.items():
            if self._expected[state] in (word, _ANY_WORD):
                for target in self._closures[state + 1]:
                    next_states[target] = min(start, next_states.get(target, start))
        return next_states

    def _compile(self, template_id: int, template: str) -> tuple[int, frozenset[bytes]]:
        """Add the template's states, and return its start state and required words."""
        states = self._expected
        start_state = len(states)
        optional_stack = []
        required_words = set()
        for index, part in enumerate(_MARKUP.split(template)):
            tag = part.split(";")[0].strip()
            if index % 2 == 0:
                words = tokenize_words(part.encode())
                states += words
                required_words.update(() if optional_stack else words)
            elif tag == "beginOptional":
                optional_stack.append(len(states))
            elif tag == "endOptional" and optional_stack:
                self._skips.setdefault(optional_stack.pop(), []).append(len(states))
            elif tag == "var":
                range_match = _WORD_RANGE.search(part)
                min_words, max_words = (
                    map(int, range_match.groups())
                    if range_match
                    else _DEFAULT_WORD_RANGE
                )
                for state in range(len(states) + min_words, len(states) + max_words):
                    self._skips.setdefault(state, []).append(len(states) + max_words)
                states += [_ANY_WORD] * max_words
            else:
                raise ValueError(
                    f"Unexpected markup <<{part}>> in template {template_id}"
                )
        if optional_stack or not required_words:
            raise ValueError(
                f"Template {template_id} has an unclosed region or no mandatory word"
            )
        self._accepts[len(states)] = template_id
        states.append(None)
        return start_state, frozenset(required_words)
