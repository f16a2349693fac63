"""Detect licenses and license notices in documents by exact phrase and template matching."""

import tomllib
from collections.abc import Mapping, Sequence
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.tables import text_or_empty, with_computed_columns
from tillbook.llm.token_automaton import TokenAutomaton, tokenize_words

# Short phrases that identify a license, keyed by label.
BASE_PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

_FINDING_TYPES = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "array<string>",
    "labels": "array<string>",
    "score": "double",
    "matches": "array<struct<label:string,start:long,end:long>>",
}


def standard_templates() -> dict[str, list[str]]:
    """Load the templates for common software and content licenses, keyed by label."""
    return tomllib.loads(
        (files(__package__) / "license_templates.toml").read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    phrases: Mapping[str, Sequence[str]] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full ``text`` and add license match columns. Positions are 0-based word offsets.

    - ``n_words``: the word count, splitting on any non-alphanumeric ASCII character;
    - ``n_base``: the number of ``phrases`` matches, along with their first and last start positions
      in ``first_word`` and ``last_word`` (null if none) and their sorted ``base_labels``;
    - ``labels``: the base labels plus the labels of all matching ``templates``;
    - ``matches``: the label, ``start`` and exclusive ``end`` of every match;
    - ``score``: the fraction of words covered by matches, close to 1 for a license file.

    Null text is treated as empty and gets no labels and a score of 0. Overlapping matches are all
    counted. Rows are scanned independently, without a shuffle.
    """
    templates = standard_templates() if templates is None else templates
    labelled_patterns = [
        (label, pattern)
        for patterns_by_label in (phrases, templates)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    ]
    automaton = TokenAutomaton([pattern for _, pattern in labelled_patterns])
    labels = [label for label, _ in labelled_patterns]
    n_phrases = sum(map(len, phrases.values()))

    def scan_text(text: bytes) -> tuple:
        words = tokenize_words(text)
        matches = list(automaton.find(words))
        phrase_matches = [match for match in matches if match.template < n_phrases]
        covered_positions = {
            pos for match in matches for pos in range(match.start, match.end)
        }
        return (
            len(words),
            len(phrase_matches),
            min((match.start for match in phrase_matches), default=None),
            max((match.start for match in phrase_matches), default=None),
            sorted({labels[match.template] for match in phrase_matches}),
            sorted({labels[match.template] for match in matches}),
            len(covered_positions) / max(len(words), 1),
            [(labels[template], start, end) for template, start, end in matches],
        )

    def scan_batch(texts: pa.Array) -> list:
        results = [
            scan_text(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [
            [row[field_idx] for row in results]
            for field_idx in range(len(_FINDING_TYPES))
        ]

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _FINDING_TYPES.items()
    )
    return with_computed_columns(docs, text_or_empty(), scan_batch, schema)
