"""Detect license texts and notices using word-level template matching.

Templates use the markup from the SPDX matching guidelines:

* ``<<beginOptional>> ... <<endOptional>>`` marks an optional section and can be nested
* ``<<var;name="holder";match=".+">>`` matches one or more words, and ``.*`` matches zero or more
* ``<<var;name="verb";match="is|are|has been">>`` matches one of the listed phrases

All other text is required. Matching ignores case (A-Z), punctuation and whitespace because it compares only words,
defined as sequences of digits, ASCII letters and non-ASCII characters.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.batches import with_text_features, broadcast_value

# Maximum number of words a wildcard can match. Without a limit, a match could span unrelated passages.
MAX_REPLACED_WORDS = 30

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.(?:(?P<maybe_none>\*|\{0,\d*\})|\+|\{\d+,\d*\})")
_TO_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_States = frozenset[int]


@dataclass(frozen=True)
class Template:
    """A template for the license ``label``. The ``name`` distinguishes multiple templates for the same license."""

    name: str
    label: str
    markup: str


def standard_templates() -> list[Template]:
    """Load the bundled templates for common licenses and their notices."""
    definitions = tomllib.loads(
        (resources.files(__package__) / "license_templates.toml").read_text("utf-8")
    )
    return [Template(name, **fields) for name, fields in definitions.items()]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, text_col: str = "text"
) -> DataFrame:
    """Match ``templates`` (default: `standard_templates`) against each text and add or replace these columns.

    * ``n_words``: the number of words in the text
    * ``matches``: each match's ``template``, ``label``, ``first_word`` (0-based) and ``n_words``, ordered by position
    * ``labels``: the distinct matched labels, sorted
    * ``coverage``: the fraction of words inside a match, which distinguishes a license file from a brief mention

    Matches may overlap, and those with the same start are ordered by template name. Null or empty texts have no
    words, no matches and a coverage of 0. Long texts are scanned in full. Rows are processed independently
    without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    automaton = broadcast_value(
        docs.sparkSession,
        WordAutomaton(standard_templates() if templates is None else templates),
    )

    def scan_text(text: bytes) -> tuple:
        words = _tokenize_words(text)
        matches = automaton.value.find(words)
        covered = {
            position
            for _, _, start, length in matches
            for position in range(start, start + length)
        }
        return (
            len(words),
            matches,
            sorted({label for _, label, _, _ in matches}),
            len(covered) / max(len(words), 1),
        )

    def scan_batch(texts: pa.Array) -> list:
        return list(zip(*map(scan_text, texts.cast(pa.large_binary()).to_pylist())))

    match_type = (
        "STRUCT<template: STRING, label: STRING, first_word: BIGINT, n_words: BIGINT>"
    )
    columns = f"n_words BIGINT, matches ARRAY<{match_type}>, labels ARRAY<STRING>, coverage DOUBLE"
    return with_text_features(docs, text_col, scan_batch, columns)


class WordAutomaton:
    """A nondeterministic finite automaton (NFA) over words that accepts any of the given templates.

    Each state matches a specific word or a wildcard and transitions to a set of states. Each template has its own
    accepting state.
    """

    def __init__(self, templates: Iterable[Template]) -> None:
        self._expected: list[bytes | None] = []
        self._following: list[_States] = []
        self._accepting: dict[int, Template] = {}
        self._keywords: set[bytes] = set()
        self._entries: dict[bytes | None, list[int]] = {None: []}
        for template in templates:
            for state in self._compile(template):
                self._entries.setdefault(self._expected[state], []).append(state)

    def find(self, words: list[bytes]) -> list[tuple[str, str, int, int]]:
        """Return the template name, label, start position and length of every match, matching greedily."""
        if self._keywords.isdisjoint(words):
            return []
        lengths: dict[tuple[int, str, str], int] = {}
        # Maps each active state to the start position of its match, ordered by earliest start.
        active_states: dict[int, int] = {}
        for position, word in enumerate(words):
            for state in (*self._entries.get(word, ()), *self._entries[None]):
                active_states.setdefault(state, position)
            next_states: dict[int, int] = {}
            for state, start in active_states.items():
                if self._expected[state] in (word, None):
                    for next_state in self._following[state]:
                        next_states.setdefault(next_state, start)
            for state, start in next_states.items():
                if template := self._accepting.get(state):
                    lengths[start, template.name, template.label] = position + 1 - start
            active_states = next_states
        return [
            (name, label, start, length)
            for (start, name, label), length in sorted(lengths.items())
        ]

    def _compile(self, template: Template) -> _States:
        """Compile a template into NFA states in reverse order and return its start states."""
        next_states = self._state(b"", frozenset())
        self._accepting[min(next_states)] = template
        optional_stack: list[_States] = []
        required_words: list[bytes] = []
        for index, part in reversed(
            list(enumerate(_MARKUP_PATTERN.split(template.markup)))
        ):
            kind = part.partition(";")[0] if index % 2 else "wording"
            if kind == "wording":
                next_states = self._phrase(part, next_states)
                required_words += (
                    [] if optional_stack else _tokenize_words(part.encode())
                )
            elif kind == "endOptional":
                optional_stack.append(next_states)
            elif kind == "beginOptional" and optional_stack:
                next_states |= optional_stack.pop()
            elif kind == "var" and (
                match_attr := re.search(r'match="(.*?)"(?:;|$)', part, re.DOTALL)
            ):
                next_states = self._replaceable(match_attr[1], next_states)
            else:
                raise ValueError(
                    f"template {template.name!r} has a misplaced or unknown <<{part}>>"
                )
        if optional_stack or not required_words:
            raise ValueError(
                f"template {template.name!r} needs paired markup and some mandatory wording"
            )
        # Prefilter on each template's longest required word: texts containing none of them skip the automaton.
        self._keywords.add(max(required_words, key=len))
        return next_states

    def _replaceable(self, pattern: str, next_states: _States) -> _States:
        if wildcard := _WILDCARD_PATTERN.fullmatch(pattern):
            start_states: _States = frozenset()
            for _ in range(MAX_REPLACED_WORDS):
                start_states = self._state(None, next_states | start_states)
            return (
                start_states | next_states if wildcard["maybe_none"] else start_states
            )
        if re.search(r"[\\()\[\]{}*+?]", pattern):
            raise ValueError(
                f"match={pattern!r} is neither any text nor a list of phrases"
            )
        return frozenset().union(
            *(self._phrase(phrase, next_states) for phrase in pattern.split("|"))
        )

    def _phrase(self, phrase: str, next_states: _States) -> _States:
        for word in reversed(_tokenize_words(phrase.encode())):
            next_states = self._state(word, next_states)
        return next_states

    def _state(self, expected_word: bytes | None, next_states: _States) -> _States:
        self._expected.append(expected_word)
        self._following.append(next_states)
        return frozenset([len(self._expected) - 1])


def _tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORD_BYTES).split()
