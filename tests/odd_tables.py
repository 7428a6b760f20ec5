"""Small input tables with data quality issues in nearly every row. All data is synthetic and deliberately malformed.

Rows are sampled from pools of edge-case values to cover many combinations of ties, nulls, duplicates and boundary
values. The data is skewed: one hot object ID accounts for about a third of the rows in each table.
"""

from __future__ import annotations

import datetime as dt
import json
from random import Random
from typing import Any

from vitrine.sources.schemas import NESTED_KEYS, OBJECT_TYPES

Record = dict[str, Any]

HOT_OBJECT_ID = 7

_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "a",
    "A",
    "é",
    "É",
    "x\ny",
    "😀",
    "\uffee",
    "back\\slash",
    'quo"te',
]
_EDIT_TIMES = [
    *(
        f"2023-05-01T10:00:00{fraction}Z"
        for fraction in ("", ".0", ".4", ".45", ".399")
    ),
    *(
        "2021-01-01T00:00:00Z",
        "2024-07-01T00:00:00Z",
        "2024-07-01T00:00:00.001Z",
        "2031-01-01T00:00:00Z",
    ),
    *(
        "2023-02-30T10:00:00Z",
        "2023-05-01T24:00:00Z",
        "2023-05-01T10:00:60Z",
        "2023-05-01 10:00:00Z",
    ),
    *(
        "2023-05-01T10:00:00",
        "2023-05-01T10:00:00Z\n",
        "2023-05-01T10:00:00.Z",
        "soon",
        "",
        None,
    ),
]
_YEARS = [
    None,
    -3000,
    0,
    1,
    63,
    64,
    1399,
    1400,
    1449,
    1450,
    1820,
    1999,
    2000,
    2024,
    2025,
    10**15,
]
_FIELDS = {
    "accessionNumber": [
        None,
        "",
        "1935.14.6",
        "1935.14.6\n",
        "L.1.2",
        "Inst.4",
        "１９３５.1.2",
    ],
    "accessionYear": [None, "", "1935", "1935\n", "1735", "35", "19😀5"],
    "primaryImage": [
        None,
        "",
        "https://i.example/a.jpg",
        "https://i.example/a b.jpg",
        "https://i.example/\n.jpg",
        "x",
    ],
    "department": [
        None,
        "",
        "Works on Paper",
        "Works on Paper",
        "WORKS ON PAPER",
        "Glasshouse",
        "Glasshouse ",
    ],
    "objectName": [None, "", "Cup", "Bowl", "Print", "Photograph", "Photographs"],
    "title": [
        *_TEXTS,
        "Bowl",
        "Print",
        "The Tower",
        "1 Winter",
        "1-winter",
        "1 - Winter!",
        "\u00a0",
        "long " * 700,
    ],
    "artistRole": [None, "", "Artist", "artist", "Maker", "Sitter"],
    "objectBeginDate": _YEARS,
    "objectEndDate": _YEARS,
    "medium": [None, "", "SILVER", "Gold leaf", "gold leaf", "ſilver", "Wood"],
    "dimensions": [
        None,
        "",
        "none",
        "😀 12.5 x 3.cm",
        "1.2.3",
        "Frame: 10\nMOUNT 2",
        "abcdframe",
        "abcframe 77",
    ],
    "classification": [
        None,
        "",
        "Coins",
        "coins",
        "Prints",
        "Glass - Cut",
        "glass cut",
        "Céramique",
        "3.D",
    ],
    "metadataDate": _EDIT_TIMES,
    "objectURL": [
        None,
        "",
        f"https://www.collection.example/art/{HOT_OBJECT_ID}",
        "https://x.example/17\n",
        "x/3",
    ],
}
_MALFORMED_LISTS = [
    None,
    "",
    "[]",
    "[null]",
    "{}",
    "null",
    '"text"',
    "7",
    '[{"term":',
    "[] []",
    '[{"term":"a"}]]',
    "[['a']]",
]
_MALFORMED_RECORDS = [
    *(None, "", " ", "null", "[]", '[{"title":"a"}]', "7"),
    *("<html>", '{"title":"a"', "{} {}", "{},{}", "{'a':1}"),
]
_URLS = [
    *(
        None,
        "",
        "bare",
        "host?x=1",
        "host?x=/y?z",
        "HTTP://Upper/Case",
        "android-app://app.example/path",
    ),
    "https://host.example:8080/a/b?utm_source=news&utm_medium=mail#top",
    "http://host.example/?xutm_source=look&utm_source=real&utm_medium=",
    "host.example/?utm_source=autm_source=b&next=https://other.example/",
    "hthttp://tps://joined/?utm_source=line\nbreak",
    "https://host.example/?utm_source=&utm_medium=😀",
]
_CSV_FIELDS = [
    ["1", "1", "-2", "007", "", "", " 3", "1.0", "99999999999999999999"],
    ["078", "", '""', '"1,2"', "#4", " "],
    [
        "2024-02-29",
        "2020-01-01",
        "1500-03-01",
        "",
        "",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01 10:00",
    ],
    [
        "1",
        "-0.5",
        "999999999999.99",
        "",
        "",
        "1000000000000",
        "1.005",
        "1e3",
        '"1,200.00"',
    ],
    ["true", "FALSE", "tRuE", "", "", "yes", "1"],
    [
        "",
        '""',
        " pad ",
        "C:\\store\\",
        '"say ""hi"""',
        '"a\nb"',
        '"a\r\nb"',
        '"a,\\"',
        '"a\n\n"',
        "é😀",
        "null",
    ],
]


def build(seed: int = 0) -> dict[str, list[Record]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "object_listing": [
            {"list_position": position, "object_id": _random_object_id(rng)}
            for position in rng.sample(range(-5, 200), 90)
        ],
        "object_responses": [
            _random_object_response(rng, response_id)
            for response_id in rng.sample(range(400), 300)
        ],
        "department_responses": _department_responses(),
        "raw_objects": _with_duplicates(
            rng, [{}, {}, *(_random_loaded_object(rng) for _ in range(200))]
        ),
        "raw_departments": [
            {"departmentid": dept_id, "departmentname": name}
            for dept_id, name in [
                (2, "Glasshouse"),
                (1, "Glasshouse"),
                (1, "Glasshouse"),
                (None, "Store"),
                (3, None),
            ]
        ],
        "prod_objects": _with_duplicates(
            rng, [{}, *(_random_production_object(rng) for _ in range(190))]
        ),
        "declared_checks": [
            _random_check_declaration(rng, check_id) for check_id in range(60)
        ],
        "valuation_files": [
            {"file_id": n, "file_name": "../same.csv", "content": _random_csv(rng, n)}
            for n in range(-1, 8)
        ],
        "gallery_placements": [
            _random_placement(rng, placement_id) for placement_id in range(200)
        ],
        "page_hits": _with_duplicates(
            rng, [_random_page_hit(rng, hit_id) for hit_id in range(600)]
        ),
        "listing_responses": [
            _random_listing_response(rng, response_id) for response_id in range(40)
        ],
    }


def _random_listing_response(rng: Random, response_id: int) -> Record:
    ids = [
        rng.choice(
            [_random_object_id(rng)] * 20 + [None, "7", 7.0, 2**63, -(2**63), [7], 99]
        )
        for _ in range(12)
    ]
    body = json.dumps({"total": 1, "objectIDs": ids})
    bad_bodies = [
        None,
        "",
        body[:-1],
        f"{body} x",
        '{"objectIDs": null}',
        '{"objectIDs": "[1]"}',
        '{"objectIDs": []}',
    ]
    return {
        "response_id": response_id,
        "page_no": rng.randrange(-3, 24, 3),
        "requested_at": dt.datetime(2024, 1, rng.randint(1, 3)),
        "status_code": rng.choice([200, 200, 200, 200, 500, None]),
        "body": rng.choice([body] * 7 + bad_bodies),
    }


def _random_object_id(rng: Random) -> int:
    return HOT_OBJECT_ID if rng.random() < 1 / 3 else rng.randint(-2, 60)


def _with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[-1]] * 30
    return rng.sample(all_rows, len(all_rows))


def _sample_fields(rng: Random, pools: dict[str, list]) -> Record:
    """Build a JSON object by sampling a value from each pool, shuffling the keys and omitting a few at random."""
    return {
        key: rng.choice(pools[key])
        for key in rng.sample(list(pools), len(pools))
        if rng.random() < 0.93
    }


def _random_nested_list(rng: Random, key: str) -> list:
    def random_element() -> Any:
        if key == "additionalImages":
            return rng.choice(_TEXTS)
        if key == "tags":
            return _sample_fields(rng, {"term": _TEXTS, "AAT_URL": [None, "u"]})
        if key == "constituents":
            urls = [None, "", *[""] * 300, *(f"u{i}" for i in range(60))]
            base_pools = {
                "constituentID": [None, *range(-1, 50)],
                "role": _TEXTS,
                "name": _TEXTS,
                "gender": ["", None],
            }
            return _sample_fields(
                rng,
                {
                    **base_pools,
                    "constituentULAN_URL": urls,
                    "constituentWikidata_URL": urls,
                },
            )
        size_pools = dict.fromkeys(
            ("Height", "Width", "Depth", "height"),
            [0, -1, 2.5, 30, 1e12, "99", True, None, [5]],
        )
        measurements = [
            None,
            {},
            [],
            "big",
            {"Diameter": 1},
            *(_sample_fields(rng, size_pools) for _ in range(8)),
        ]
        label_pools = {"elementName": _TEXTS[:6], "elementDescription": _TEXTS[:2]}
        return _sample_fields(rng, {**label_pools, "elementMeasurements": measurements})

    return [
        random_element() if rng.random() < 0.9 else rng.choice([None, 5, [], {}])
        for _ in range(rng.randint(0, 4))
    ]


def _random_record(rng: Random, object_id: int | None) -> Record:
    pools = {
        key: _TEXTS if sql_type == "STRING" else [None, True, False]
        for key, sql_type in OBJECT_TYPES.items()
    }
    nested_pools = {key: [_random_nested_list(rng, key)] for key in NESTED_KEYS}
    return _sample_fields(
        rng, {**pools, **_FIELDS, **nested_pools, "objectID": [object_id]}
    )


def _to_json_random_format(rng: Random, value: Any) -> str:
    return json.dumps(
        value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_loaded_object(rng: Random) -> Record:
    record = _random_record(rng, _random_object_id(rng))
    for key in NESTED_KEYS:
        record[key] = (
            _to_json_random_format(rng, record.get(key))
            if rng.random() < 0.8
            else rng.choice(_MALFORMED_LISTS)
        )
    return {key.lower(): value for key, value in record.items()}


def _random_production_object(rng: Random) -> Record:
    overrides = {
        "accessionyear": rng.choice([None, -5, 1935]),
        "isonview": rng.choice([None, True]),
    }
    return {
        **_random_loaded_object(rng),
        **overrides,
        **({"department": "Old name"} if rng.random() < 0.1 else {}),
    }


def _random_object_response(rng: Random, response_id: int) -> Record:
    object_id = _random_object_id(rng) + rng.choice([0, 0, 0, 20])
    schema_drift_cases = [
        {"objectBeginDate": "ca. 1900", "isHighlight": "true", "objectEndDate": 1.5},
        {
            "objectID": "7",
            "objectBeginDate": "1900",
            "isPublicDomain": 1,
            "objectEndDate": 10**30,
        },
        {"newKey": {"a": [1]}, "Title": "other case", "": 0, "a.b": False},
        {
            "tags": '[{"term": "as text"}]',
            "measurements": {"elementName": "no list"},
            "constituents": "[{}]",
        },
        {
            "culture": ["a list"],
            "period": {"an": "object"},
            "reign": "[1]",
            "city": "{}",
            "accessionYear": 1935,
        },
        *[{}] * 8,
    ]
    body = _to_json_random_format(
        rng, {**_random_record(rng, object_id), **rng.choice(schema_drift_cases)}
    )
    return {
        "response_id": response_id,
        "object_id": object_id,
        "requested_at": rng.choice(
            [dt.datetime(2024, 3, 1), dt.datetime(2024, 6, 16), dt.datetime(2024, 7, 1)]
        )
        + dt.timedelta(milliseconds=rng.choice([-1, 0, 0, 1, 3_600_000, 90_000_000])),
        "status_code": rng.choice([None, 404, 500, 201, *[200] * 14]),
        "elapsed_ms": rng.choice([0, 29, 30, 40, 300, 1000, 1001, 10_001, 2**31 - 1]),
        "body": rng.choice(
            [
                *[body] * 5,
                f" \n{body}\n",
                "{}",
                rng.choice([*_MALFORMED_RECORDS, body + "x", body[:-1]]),
            ]
        ),
    }


def _department_responses() -> list[Record]:
    entries = [
        *[{"departmentId": 1, "displayName": "Théâtre", "extra": []}] * 2,
        *(
            {"departmentId": "2", "displayName": ""},
            {"departmentId": 2.5},
            {"displayName": None},
            None,
            {},
            4,
        ),
    ]
    responses = [
        (1, 200, '{"departments": [{"departmentId": 8, "displayName": "Older"}]}'),
        (
            2,
            200,
            '{"departments": [{"departmentId": 9, "displayName": "Loses the tie"}]}',
        ),
        (2, 200, json.dumps({"departments": entries}, indent=2)),
        (3, 200, '{"departments": {"departmentId": 1}}'),
        (3, 200, '{"departments": "[]"}'),
        (4, 200, '{"departments": []} and more'),
        (4, 200, '[{"departments": []}]'),
        (5, 500, '{"departments": []}'),
        (6, None, None),
    ]
    return [
        {
            "response_id": response_id,
            "requested_at": dt.datetime(2024, 1, day),
            "status_code": status,
            "body": body,
        }
        for response_id, (day, status, body) in enumerate(responses)
    ]


def _random_check_declaration(rng: Random, check_id: int) -> Record:
    check_types = "not_null unique not_empty accepted_range length_between accepted_values match_like is_pretty".split()
    columns = [
        "objectID",
        "objectBeginDate",
        "title",
        "TITLE",
        "isHighlight",
        "culture",
        "curator",
        "title`; --",
    ]
    parameter_pools = {
        "min_value": [None, 0, 1, 1400],
        "max_value": [None, 0, 4, 2024],
        "value_list": [
            None,
            [],
            [None],
            ["true", "7", "a", None],
            ["", "back\\slash", "it's"],
        ],
        "pattern": [None, "", "_", "%", "x_y", "back\\%", "t%e", "%\\"],
        "severity": [None, "warn", "error", "WARN"],
        "warn_above": [None, 0, 20, 1000],
        "error_above": [None, -1, 50, 1000],
    }
    check = {
        "check_id": check_id,
        "column_name": rng.choice(columns),
        "check_type": check_types[check_id % len(check_types)],
    }
    return {**check, **_sample_fields(rng, parameter_pools)}


def _random_csv(rng: Random, file_id: int) -> str:
    def random_row() -> str:
        fields = [rng.choice(pool) for pool in _CSV_FIELDS]
        return ",".join(
            rng.choice([*[fields] * 12, fields[:5], [*fields, ""], [""] * 6, []])
        )

    lines = [
        "object_id,gallery_number,valued_on,insured_value,on_loan,note",
        *(random_row() for _ in range(file_id * 40)),
    ]
    text = "".join(
        line + rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]][file_id % 3])
        for line in lines
    )
    return "" if file_id < 0 else rng.choice([text, text.rstrip("\r\n")])


def _random_placement(rng: Random, placement_id: int) -> Record:
    days = "2014-12-31 2015-01-01 2016-02-29 2020-03-01 2020-03-02 2024-02-26 2024-06-01 2025-01-05".split()
    bounds = [None, *map(dt.date.fromisoformat, days)]
    pools = {
        "sequence_no": [None, 1, 2, 3, 5, 2**31 - 1],
        "gallery_number": _TEXTS,
        "valid_from": bounds,
        "valid_to": bounds,
    }
    return {
        "placement_id": placement_id,
        "object_id": _random_object_id(rng),
        **_sample_fields(rng, pools),
    }


def _random_page_hit(rng: Random, hit_id: int) -> Record:
    timestamps = [
        *(
            "1969-12-31 12:00",
            "2023-01-01",
            "2023-01-29",
            "2023-02-28",
            "2024-02-04",
            "2024-02-29 08:00",
        ),
        *(
            "2024-03-10 10:00",
            "2024-04-02 12:00",
            "2024-04-07 02:30",
            "2024-05-02 09:00",
            "2024-07-01 12:00",
        ),
        *(
            "2023-10-01 02:30",
            "2031-01-01",
            *(f"2024-06-{day:02}" for day in range(5, 31)),
        ),
    ]
    hit_at = dt.datetime.fromisoformat(rng.choice(timestamps)) + dt.timedelta(
        milliseconds=rng.choice([-1, 0, 1])
    )
    delay_ms = rng.choice([-1, 0, 500, 86_400_000, 86_400_001])
    pools = {
        "object_id": [_random_object_id(rng), _random_object_id(rng), 1000 + hit_id],
        "visitor_id": [0] * 20 + list(range(40)),
        "hit_at": [hit_at],
        "platform": [None, "", "web", "web", "Web", "ios", "android", "kiosk"],
        "url": _URLS,
        "referrer": _URLS,
        "latitude": [45.0, -45.0, 90.0, -90.5, 999.0],
        "longitude": [-30.0, 150.0, -180.0, 180.5],
        "dwell_seconds": [0.0, -1.5, 4.99, 5.0, 3600.0, rng.random() * 100],
        **dict.fromkeys(
            ("html_bytes", "image_bytes", "script_bytes", "total_bytes"),
            [0, -5, 9, 350_000, 350_001],
        ),
    }
    received_ms = (hit_at - dt.datetime(1970, 1, 1)) // dt.timedelta(
        milliseconds=1
    ) + delay_ms
    return {"hit_id": hit_id, "received_ms": received_ms, **_sample_fields(rng, pools)}
