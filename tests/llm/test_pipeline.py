"""Tests that each pipeline stage drops only the expected rows and passes the rest through intact."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LANGUAGES,
    generate_clean_rows,
    documents,
    reference_token_ids,
    odd_rows,
    generate_prose,
    split_ascii_words,
)
from tests.support import assert_rows_equal
from vitrine.llm.queries import BYTE_TOKENIZER
from vitrine.session import materialize
from vitrine.sources.tables import table_path

MIXED_LANGUAGES = 901
SHOUTING = 902
NEAR_COPY = 903


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input DataFrame and each stage's output, keyed by name."""
    rng = Random(6)
    longest_text = max((text or "" for _, text, _, _ in odd_rows()), key=len)
    injected_rows = [
        (
            MIXED_LANGUAGES,
            " ".join(generate_prose(rng, language, 60) for language in LANGUAGES),
            None,
            "web",
        ),
        (SHOUTING, generate_prose(rng, "north", 200).upper(), "north", "web"),
        (NEAR_COPY, f"{longest_text} and so on", "south", None),
        (None, generate_prose(rng, "east", 200), None, None),
    ]
    rows = [*odd_rows(), *generate_clean_rows(30, seed=7, first_id=300), *injected_rows]
    results = {"input": materialize(documents(spark, rows, clashing=True))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, list(results.values())[-1], ""))
    return results


def collect_stage_rows(stages, name):
    assert stages[name].dtypes == stages["input"].dtypes
    return [
        tuple(row)
        for row in stages[name].select("doc_id", "text", "lang", "source").collect()
    ]


def test_language_filter_drops_only_texts_without_dominant_language(stages):
    rows_with_letters = [
        row
        for row in collect_stage_rows(stages, "input")
        if any(map(str.isalpha, row[1] or ""))
    ]
    output_counts = Counter(collect_stage_rows(stages, "language_id"))
    assert output_counts <= Counter(rows_with_letters)
    assert [
        row[0]
        for row in Counter(rows_with_letters) - output_counts
        if len(split_ascii_words(row[1])) > 10
    ] == [MIXED_LANGUAGES]


def test_quality_filter_drops_short_and_uppercase_texts(stages):
    expected = [
        row
        for row in collect_stage_rows(stages, "language_id")
        if len(split_ascii_words(row[1])) >= 50 and row[0] != SHOUTING
    ]
    assert_rows_equal(collect_stage_rows(stages, "quality_rules"), expected)


def test_removes_exact_and_near_duplicates(stages):
    expected = {
        row
        for row in collect_stage_rows(stages, "quality_rules")
        if row[0] not in (200, NEAR_COPY)
    }
    assert_rows_equal(collect_stage_rows(stages, "simhash_near_dedup"), expected)


def test_mixing_downsamples_and_upsamples_documents(stages):
    copy_counts = Counter(collect_stage_rows(stages, "source_mixing"))
    assert set(copy_counts) < set(collect_stage_rows(stages, "simhash_near_dedup"))
    assert max(copy_counts.values()) == 3


def test_every_copy_is_packed(stages):
    token_counts = Counter()
    for doc_id, text, _, _ in collect_stage_rows(stages, "source_mixing"):
        token_counts[doc_id] += len(reference_token_ids(BYTE_TOKENIZER, text)) + 1
    assert_rows_equal(
        stages["best_fit_packing"].groupBy("doc_id").sum("length"), token_counts.items()
    )


def test_language_filter_keeps_all_texts_with_letters_when_unlabelled(spark):
    docs = documents(
        spark, [(1, "é", None, None), (2, "1 2", None, None), (3, None, None, None)]
    )
    assert_rows_equal(
        corpus_pipeline.keep_identified_languages(spark, docs, "").select("doc_id"),
        [(1,)],
    )


def test_resumes_from_failed_stage(spark, tiny_data, tmp_path, monkeypatch, capsys):
    stage_calls = []
    conditions = iter(["raise_error('stopped') IS NULL", "doc_id = 7"])

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.where("doc_id IN (7, 8)")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return docs.where(next(conditions))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    argv = ["--data-dir", tiny_data, "--warehouse", str(tmp_path)]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert stage_calls == ["first", "second", "second"]
    output_lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in output_lines] == [["first", "2"], ["second", "1"]]
    assert_rows_equal(spark.read.parquet(output_lines[-1][2]).select("doc_id"), [(7,)])


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(table_path(str(tmp_path), "documents"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
