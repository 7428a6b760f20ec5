"""Tests that license templates require an exact match on mandatory text. Copyright holders and notices are fictional."""

from __future__ import annotations

import re
from itertools import product

import pytest

from tests.llm.corpus import documents, lower_ascii, odd_rows
from tests.support import assert_rows_equal, get_physical_plan
from vitrine.llm import queries
from vitrine.llm.licenses import (
    MAX_REPLACED_WORDS,
    Template,
    WordAutomaton,
    scan_licenses,
    standard_templates,
)
from vitrine.sources.tables import table_path

STANDARD_TEMPLATES = {template.name: template for template in standard_templates()}


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def found(templates, text):
    return WordAutomaton(templates).find(
        [word.encode() for word in extract_words(text)]
    )


def render_template(markup):
    """Render markup with all optional sections, the first of any alternatives, and a dummy holder for wildcards."""
    with_holders = re.sub(r'<<var;[^>]*match="\.\+">>', "the Example Society", markup)
    return re.sub(
        "<<.*?>>", "", re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r"\1", with_holders)
    )


def test_automaton_matches_equivalent_regex():
    markup = 'a <<beginOptional>> b <<beginOptional>> a <<endOptional>> <<endOptional>> <<var;match="c|b b">> '
    automaton = WordAutomaton(
        [Template("t", "t", markup + '<<var;name="x";match=".*">> a')]
    )
    for text in map("".join, product("abc", repeat=7)):
        matches = automaton.find([letter.encode() for letter in text])
        assert all(
            re.fullmatch("a(ba?)?(c|bb).*a", text[start : start + length])
            for _, _, start, length in matches
        )
        leftmost = [match.span() for match in re.finditer("a(ba?)?(c|bb).*a", text)]
        assert [
            (start, start + length) for _, _, start, length in matches[:1]
        ] == leftmost


@pytest.mark.parametrize("name", STANDARD_TEMPLATES)
def test_standard_license_text_matches_only_its_own_label(name):
    text = f"Some prose.\n{render_template(STANDARD_TEMPLATES[name].markup).upper()}\nMore prose."
    assert {label for _, label, _, _ in found(STANDARD_TEMPLATES.values(), text)} == {
        STANDARD_TEMPLATES[name].label
    }


@pytest.mark.parametrize(
    ("old", "new"),
    [("free of charge", "for a fee"), ("sublicense, ", ""), ("sell", "not sell")],
)
def test_modified_mandatory_text_does_not_match(old, new):
    assert not found(
        [STANDARD_TEMPLATES["mit-text"]],
        render_template(STANDARD_TEMPLATES["mit-text"].markup).replace(old, new),
    )


@pytest.mark.parametrize(
    ("gap", "matches"),
    [(0, 0), (1, 1), (MAX_REPLACED_WORDS, 1), (MAX_REPLACED_WORDS + 1, 0)],
)
def test_wildcard_enforces_word_count_bounds(gap, matches):
    assert (
        len(
            found(
                [Template("t", "t", 'from <<var;match=".+">> to')],
                f"from {'x ' * gap} to",
            )
        )
        == matches
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>> a",
        "a <<endOptional>>",
        "a <<odd>>",
        '<<var;match=".+">>',
        'a <<var;match="b+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        WordAutomaton([Template("t", "t", markup)])


def test_scan_preserves_columns_and_counts_overlapping_matches(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs, [Template("pair", "z", "z z")])
    assert set(scanned_df.columns) == {*odd_docs.columns, "matches", "coverage"}
    assert "Exchange" not in get_physical_plan(scanned_df)
    match_stats = {"z z z z": (3, 1.0)}
    expected = [
        (doc_id, len(extract_words(text)), *match_stats.get(text, (0, 0.0)))
        for doc_id, text, _, _ in odd_rows()
    ]
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "n_words", "size(matches)", "coverage"),
        expected,
    )
    assert_rows_equal(scan_licenses(no_docs), [])


def test_finds_all_phrase_occurrences_and_adds_template_labels(
    spark, tiny_rows, tmp_path
):
    notices = {
        -1: (
            "CC-BY-NC, cc by nc; Apache_License (version 2) under the MIT License",
            "apache-2,cc-by-nc,mit",
        ),
        -2: ("écc by nc; under the mit licenses", ""),
        -3: (
            "word " * 50_000
            + "Licensed under the GNU General Public License, version 3.",
            "gpl-3",
        ),
        -4: (None, ""),
    }
    rows = [
        *tiny_rows,
        *((doc_id, text, None, None) for doc_id, (text, _) in notices.items()),
    ]
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    result = {
        row.doc_id: row
        for row in queries.document_licenses(spark, str(tmp_path)).collect()
    }
    for doc_id, text, _, _ in rows:
        words, row = extract_words(text), result[doc_id]
        matches = [
            (start, label)
            for start, (phrase, label) in product(
                range(len(words)), queries.LICENSE_PHRASES.items()
            )
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        labels, starts = sorted({label for _, label in matches}), [
            start for start, _ in matches
        ] or [None]
        assert row[1:6] == (
            len(words),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)
    assert [result[doc_id].labels for doc_id in notices] == [
        labels for _, labels in notices.values()
    ]
