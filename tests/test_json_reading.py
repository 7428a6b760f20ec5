"""Tests for strict JSON parsing. All malformed documents are synthetic."""

from __future__ import annotations

import datetime as dt
import json

from tests.support import (
    assert_rows_equal,
    evaluate,
    table,
    collect_values,
    write_tables,
)
from vitrine.functions import json_sql
from vitrine.plans.ingestion.load import ingest_objects
from vitrine.plans.modelling import build
from vitrine.plans.modelling.constituents import refresh_changed_constituents
from vitrine.sources.responses import parse_objects

JSON_OBJECTS = [
    "{}",
    ' \n{"a": [1, {"b": null}]}\t',
    '{"a": 1, "a": 2}',
    '{"items": 3}',
    '{"a": "\\ud83d\\ude00"}',
]
NON_OBJECT_JSON = ["null", "[]", "[{}]", '"{}"', "7", "true"]
INVALID_JSON = [
    *(
        "",
        " ",
        "{",
        '{"a": 1',
        '{"a": 1}}',
        "{} x",
        "{}{}",
        "{},{}",
        "{},null",
        "{}]",
        '{}],"b":[{}',
    ),
    *(
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{"a": "\n"}',
        '{"a": 1} // note',
        None,
    ),
    *(
        '{"objectID":4},null],"_end_of_json_text":true} junk',
        '{},{"_end_of_json_text":true}] junk',
    ),
]


def evaluate_on_strings(spark, texts, *expressions):
    return evaluate(spark, "t STRING", [(text,) for text in texts], *expressions)


def test_accepts_only_single_complete_json_value(spark):
    texts = [*JSON_OBJECTS, *NON_OBJECT_JSON, *INVALID_JSON]
    actual = evaluate_on_strings(
        spark, texts, json_sql.is_object("t"), f"{json_sql.value('t')} IS NOT NULL"
    )
    assert dict(zip(texts, actual)) == {
        text: (text in JSON_OBJECTS, text not in INVALID_JSON) for text in texts
    }


def test_rejects_truncated_json(spark):
    document = json.dumps({"a": [{"b": "]}"}, None, [1]], "c": {}})
    prefixes = [document[:length] for length in range(len(document))]
    assert not any(evaluate_on_strings(spark, prefixes, json_sql.is_object("t")))


def test_preserves_array_positions_on_element_type_mismatch(spark):
    cases = {
        '[{"k": "a"}, null, {}]': ["a", None, None],
        '[5, {"k": 1}, "x", [], {"k": "b", "k": "c"}]': [None, "1", None, None, "c"],
        "[]": [],
        '{"k": "a"}': None,
        '[{"k": "a"}] x': None,
    }
    assert evaluate_on_strings(
        spark, cases, json_sql.elements("t", "STRUCT<k: STRING>") + ".k"
    ) == list(cases.values())


def test_equivalent_json_has_same_canonical_form(spark):
    texts = [
        '[{"b": 1.50, "a": "\\u00e9"}, 2]',
        '[ {"a":"é","b":1.5},2 ]',
        '[2, {"a":"é","b":1.5}]',
        "null",
        "[",
    ]
    original, reformatted, reordered, *null_results = evaluate_on_strings(
        spark, texts, json_sql.canonicalize("t")
    )
    assert original == reformatted != reordered
    assert null_results == [None, None]


def test_distinguishes_json_types(spark):
    value = json_sql.value("t")
    cases = {
        "1": ("number", 1.0, 1),
        "1.5": ("number", 1.5, None),
        '"1"': ("string", None, None),
        "true": ("boolean", None, None),
        "null": ("null", None, None),
        "[1]": ("array", None, None),
        "{}": ("object", None, None),
    }
    expressions = (
        json_sql.type_of(value),
        json_sql.number(value),
        json_sql.strict_cast(value, "BIGINT"),
    )
    assert evaluate_on_strings(spark, cases, *expressions) == list(cases.values())


def test_type_mismatch_does_not_affect_other_columns(spark):
    invalid_fields = {
        "objectBeginDate": "ca. 1900",
        "isHighlight": 1,
        "culture": ["a"],
        "period": {"a": 1},
    }
    valid_fields = {
        "objectID": 3,
        "title": "[1]",
        "medium": "",
        "accessionYear": 1935,
        "tags": [{"term": "Cats"}],
    }
    row = (
        parse_objects(
            table(
                spark,
                "body STRING",
                [(json.dumps({**invalid_fields, **valid_fields}),)],
            )
        )
        .first()
        .asDict()
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "objectid": 3,
        "title": "[1]",
        "medium": "",
        "accessionyear": "1935",
        "tags": '[{"term":"Cats"}]',
    }


def make_response_rows(*bodies):
    defaults = {"requested_at": dt.datetime(2024, 5, 1), "status_code": 200}
    return [
        {**defaults, "response_id": i, "object_id": i, "body": body}
        for i, body in enumerate(bodies)
    ]


def test_key_matching_is_case_insensitive(spark, tmp_path):
    bodies = [
        '{"objectId":1,"Title":"A","galleryNumber":"7"}',
        '{"objectID":2,"Title":"old","TITLE":"say \\"B\\"","gallerynumber":["x"],"Tags":[{"Title":1.5}],"new":0}',
        '{"OBJECTID":3.0,"TITLE":"old","title":null,"isHighLight":true,"tags":"[1]"}',
    ]
    listing = [{"list_position": i, "object_id": i} for i in range(3)]
    objects = ingest_objects(
        spark,
        write_tables(
            tmp_path,
            object_responses=make_response_rows(*bodies),
            object_listing=listing,
        ),
    )
    expected = [
        (1, "A", "7", None, None),
        (2, 'say "B"', None, None, '[{"Title":1.5}]'),
        (*[None] * 3, True, "[1]"),
    ]
    assert_rows_equal(
        objects.select("objectid", "title", "gallerynumber", "ishighlight", "tags"),
        expected,
    )


def test_exact_case_key_takes_precedence_regardless_of_order(spark, tmp_path):
    responses = make_response_rows(
        '{"title":"usual","TITLE":"other"}', '{"TITLE":"other","title":"usual"}'
    )
    listing = [{"list_position": i, "object_id": i} for i in range(2)]
    objects = ingest_objects(
        spark,
        write_tables(tmp_path, object_responses=responses, object_listing=listing),
    )
    assert_rows_equal(objects.select("title"), [("usual",), ("usual",)])


def test_array_elements_are_parsed_independently(spark, tmp_path):
    constituent = '{"constituentID":7.0,"name":"x"}'
    json_arrays = [f"[{constituent}]", f"[{constituent}, 5]", json.dumps([constituent])]
    data_dir = write_tables(
        tmp_path,
        raw_objects=[
            {"objectid": 1, "constituents": json_array} for json_array in json_arrays
        ],
        object_responses=make_response_rows(f'{{"constituents": {json_arrays[1]}}}'),
    )
    constituents_df = build.object_constituents(spark, data_dir).select(
        "constituent_id", "constituent_name"
    )
    assert_rows_equal(constituents_df, [("7.0", "x"), (None, None)])
    assert collect_values(
        refresh_changed_constituents(spark, data_dir).select("constituent_id")
    ) == ["7.0", "7.0"]


def test_deduplicates_objects_differing_only_in_number_format(spark, tmp_path):
    cases = {
        "[1]": ["[1.0]", "[1e0]", "[10E-1]", "[1]"],
        "[25000000000,0]": ["[2.5e10, -0e0]", "[25000000000, 0]"],
        '{"1.0E5":-0.00001}': ['{"1.0E5": -1e-5}', '{"1.0E5": -0.000010}'],
        '["\\"1.0",9007199254740993]': ['["\\"1.0", 9007199254740993]'],
    }
    objects = [
        {"objectid": 1, "tags": tags}
        for variants in cases.values()
        for tags in variants
    ]
    assert_rows_equal(
        build.objects_base(spark, write_tables(tmp_path, raw_objects=objects)).select(
            "tags"
        ),
        zip(cases),
    )
