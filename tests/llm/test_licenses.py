"""Tests for template automata and the license scan. Copyright holders and notices are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillbook.llm.__main__ import main
from tillbook.llm.licenses import scan_licenses, standard_templates
from tillbook.llm.queries import license_findings, read_corpus_table
from tillbook.llm.token_automaton import TokenAutomaton, tokenize_words

# Templates over one-letter words, each paired with its equivalent regular expression.
WORDS = [
    ("a", "a"),
    ("b", "b"),
    ("<<var;words=0-2>>", ".{0,2}"),
    ("<<var;words=2-3>>", ".{2,3}"),
]
PARTS = st.recursive(
    st.sampled_from(WORDS),
    lambda parts: st.one_of(
        st.builds(
            lambda left, right: (f"{left[0]} {right[0]}", left[1] + right[1]),
            parts,
            parts,
        ),
        st.builds(
            lambda part: (
                f"<<beginOptional>>{part[0]}<<endOptional>>",
                f"({part[1]})?",
            ),
            parts,
        ),
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PARTS, PARTS, st.text("abc", max_size=10))
def test_automaton_matches_equivalent_regex(prefix, suffix, letters):
    automaton = TokenAutomaton([f"{prefix[0]} c {suffix[0]}"])
    pattern = re.compile(f"{prefix[1]}c{suffix[1]}")
    longest_matches = {
        end: start
        for end in range(len(letters) + 1)
        for start in reversed(range(end))
        if pattern.fullmatch(letters, start, end)
    }
    matches = automaton.find(tokenize_words(" ".join(letters).encode()))
    assert {match.end: match.start for match in matches} == longest_matches


@pytest.mark.parametrize(
    "template", ["<<var>>", "a <<beginOptional>> b", "a <<endOptional>>", "a <<b>>"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="emplate 0"):
        TokenAutomaton([template])


@pytest.mark.parametrize("label, templates", standard_templates().items())
def test_templates_require_every_mandatory_word(label, templates):
    for template in templates:
        automaton = TokenAutomaton([template])
        required_text = re.sub(
            "<<beginOptional>>.*?<<endOptional>>", " ", template, flags=re.DOTALL
        )
        rendered = re.sub(
            r"<<var.*?words=(\d+).*?>>",
            lambda match: " é " * int(match[1]),
            required_text,
        )
        words = tokenize_words(rendered.encode())
        assert (0, 0, len(words)) in automaton.find(words), label
        for index in (index for index, word in enumerate(words) if word.isascii()):
            assert not list(
                automaton.find([*words[:index], b"zzz", *words[index + 1 :]])
            )


def test_scan_allows_variation_in_optional_and_replaceable_text(session):
    notices = {
        "Under the GNU General\nPublic License, version 3.": ["gpl-3"],
        " * under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version 2 of the License": ["gpl-2"],
        "under the GNU General Private License, version 3": [],
        "To the extent possible under law, Ada Vale & Co. has waived all copyright and related or "
        "neighboring rights. Parts are under the MIT license.": ["cc0", "mit"],
    }
    findings = scan_licenses(make_documents(session, notices)).collect()
    assert [row.labels for row in findings] == list(notices.values())
    assert [findings[0].score, findings[2].score] == [1.0, 0.0]
    assert findings[0].matches == [("gpl-3", 0, 8)]


def test_scan_matches_reference_sql_on_edge_cases(session):
    long_text = f"{generate_text(1, 99_000)} Apache License, Version 2"
    texts = ["CC-BY-NC cc_by_nc cc by ncé", "under the MİT license", long_text]
    docs = make_documents(
        session,
        [*EDGE_CASE_TEXTS, *texts, *texts],
        [None] * len(EDGE_CASE_TEXTS) + [1, 2, 3] * 2,
    )
    findings = scan_licenses(with_conflicting_columns(docs, "labels", "Score"))
    actual = findings.withColumn("base_labels", F.array_join("base_labels", ","))
    assert_matches_sql(actual, "license_phrases", documents=docs)
    assert collect_tuples(
        findings.filter("text IS NULL"), "doc", "labels", "score"
    ) == [("mine", [], 0.0)]
    assert scan_licenses(make_documents(session, [])).collect() == []


def test_license_findings_match_reference_sql(session, corpus_dir):
    docs = read_corpus_table(session, corpus_dir)
    assert_matches_sql(
        license_findings(session, corpus_dir), "license_phrases", documents=docs
    )


def test_cli_writes_one_row_per_document(session, corpus_dir, tmp_path):
    main(
        [
            "license_findings",
            "--data-dir",
            corpus_dir,
            "--output",
            str(tmp_path / "found"),
        ]
    )
    output = session.read.parquet(str(tmp_path / "found"))
    assert output.count() == read_corpus_table(session, corpus_dir).count()
