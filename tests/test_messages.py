"""Tests for decoding, encoding and profiling JSON messages. All messages, valid or malformed, are synthetic."""

import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from groundswell.functions.json import decode_strict, lookup, try_parse_json_object
from groundswell.functions.text import folded, is_interested, trimmed, decode_utf8
from groundswell.operators.feed_quality import audit_files
from groundswell.operators.json_paths import profile_json_paths
from groundswell.plans.messages import json_encode_rsvps
from groundswell.sources.lines import read_lines
from groundswell.sources.messages import decode_messages
from tests.feeds import read_rows

DEFAULT_RECORD = {
    "response": "no",
    "rsvp_id": 0,
    "mtime": 0,
    "guests": 0,
    "group_topics": [],
    "event_name": "",
}

WELL_FORMED = {
    "{}": {},
    ' {"response":null,"rsvp_id":null,"group":null,"event":{}} ': {},
    '{"response":"\\t YeS\\n","unknown":[{"guests":"many"}],"_unreadable":"x"}': {
        "response": "\t YeS\n"
    },
    '{"guests":"2","mtime":"-7"}': {"guests": 2, "mtime": -7},
    '{"guests":1.5,"mtime":-1.9,"rsvp_id":1e3}': {
        "guests": 1,
        "mtime": -1,
        "rsvp_id": 1000,
    },
    '{"rsvp_id":9223372036854775807,"mtime":9007199254740993.5}': {
        "rsvp_id": 2**63 - 1,
        "mtime": 2**53 + 1,
    },
    '{"event":{"event_name":"[online] {chess}"}}': {"event_name": "[online] {chess}"},
    '{"response":"{}"}': {"response": "{}"},
    '{"group":{"group_topics":[null,{},{"topic_name":"[1]"}]}}': {
        "group_topics": [
            None,
            {"urlkey": None, "topic_name": None},
            {"urlkey": None, "topic_name": "[1]"},
        ]
    },
}

MALFORMED = [
    None,
    "",
    "  ",
    "null",
    "7",
    "<html></html>",
    '[{"response":"yes"}]',
    "{'response':'yes'}",
    '{"response":"yes",}',
    '{"response":"yes","fee":NaN}',
    '{"response":"yes","rsvp_id":7,"group":{"group_t',
    *(
        f'{{"response":"yes",{field}}}'
        for field in (
            '"guests":"many"',
            '"guests":""',
            '"guests":true',
            r'"guests":"\u00012"',
            '"guests":"2 "',
            '"guests":9.223372036854775808e18',
            '"guests":[1]',
            '"guests":1e999',
            '"rsvp_id":9223372036854775808',
            '"event":"party"',
            '"event":{"event_name":{"en":"party"}}',
            '"group":[]',
            '"group":{"group_topics":"none"}',
            '"group":{"group_topics":["chess"]}',
            '"group":{"group_topics":[{"urlkey":["chess"]}]}',
        )
    ),
]


def decode(spark, payloads):
    decoded_df = decode_messages(
        spark.createDataFrame([(payload,) for payload in payloads], "text string"),
        "text",
    )
    return [row.asDict(recursive=True) for row in decoded_df.drop("text").collect()]


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_full_message_decodes_to_six_fields(spark):
    topics = [{"urlkey": f"key-{i}", "topic_name": f"Topic {i}"} for i in range(12)]
    fields = {
        "response": "no",
        "rsvp_id": 1700000001,
        "mtime": 1704067200123,
        "guests": 0,
    }
    payload = {
        "venue": {"venue_name": "Town Hall", "lon": 0, "lat": 0.5},
        "member": {"member_id": 1, "photo": "https://photos.example/1.png"},
        **fields,
        "event": {"event_name": "Evening Chess", "event_id": "abc"},
        "group": {"group_topics": topics, "group_city": "Oldham"},
    }
    expected = {
        "malformed": False,
        **fields,
        "group_topics": topics,
        "event_name": "Evening Chess",
    }
    assert decode(spark, [json.dumps(payload)]) == [expected]


def test_missing_fields_use_defaults_and_numbers_are_coerced(spark):
    assert decode(spark, WELL_FORMED) == [
        {"malformed": False, **DEFAULT_RECORD, **overrides}
        for overrides in WELL_FORMED.values()
    ]


def test_malformed_message_decodes_to_default_record(spark):
    assert dict(zip(MALFORMED, decode(spark, MALFORMED))) == dict.fromkeys(
        MALFORMED, {"malformed": True, **DEFAULT_RECORD}
    )


def test_file_audit_counts_every_line(spark, tmp_path):
    lines = [*WELL_FORMED, *MALFORMED[1:]]
    (tmp_path / "capture.jsonl").write_text("\n".join(lines))
    malformed_count = len(MALFORMED) - 1
    assert audit_files(read_lines(spark, str(tmp_path))).collect() == [
        Row("capture.jsonl", len(lines), malformed_count, malformed_count + 2, 1)
    ]


def test_strict_decoding_returns_declared_type(spark):
    assert apply(
        spark,
        lambda column: decode_strict(column, "map<string, array<int>>"),
        ['{"a":[1]}'],
    ) == [{"a": [1]}]


@pytest.mark.parametrize("text", [None, "", '{"a":', '{"a":"x"}', "{'a':1}"])
def test_strict_decoding_raises_on_malformed_input(spark, text):
    with pytest.raises(Exception, match="Malformed"):
        apply(spark, lambda column: decode_strict(column, "a int"), [text])


def test_json_export_round_trips(spark, awkward_dir, tmp_path):
    json_encode_rsvps(spark, awkward_dir, str(tmp_path / "export"))
    decoded_df = decode_messages(
        read_lines(spark, str(tmp_path / "export")), "line_text"
    ).select(*DEFAULT_RECORD)
    expected = [
        {
            name: default if row[name] is None else row[name]
            for name, default in DEFAULT_RECORD.items()
        }
        for row in read_rows(awkward_dir)
    ]
    assert sorted(decoded_df.toArrow().to_pylist(), key=repr) == sorted(
        expected, key=repr
    )
    assert "🎲" in "".join(
        part_file.read_text() for part_file in Path(tmp_path / "export").glob("part-*")
    )


def test_lookup_returns_null_on_json_type_mismatch(spark):
    payloads = [
        '{"a":1}',
        '{"a":1.5}',
        '{"a":"1"}',
        '{"a":true}',
        '{"a":[1]}',
        '{"A":1}',
        '[{"a":1}]',
        '{"a":1e30}',
    ]
    actual = {
        data_type: apply(
            spark,
            lambda column: lookup(try_parse_json_object(column), "$.a", data_type),
            payloads,
        )
        for data_type in ("bigint", "double", "string")
    }
    assert actual == {
        "bigint": [1, None, None, None, None, None, None, None],
        "double": [1.0, 1.5, None, None, None, None, None, 1e30],
        "string": [None, None, "1", None, None, None, None, None],
    }


def test_json_profiling_handles_deep_nesting_and_skips_non_objects(spark):
    nested_json = '{"a":' + "[" * 200 + "1,2" + "]" * 200 + "}"
    lines = [
        (nested_json, 5),
        (nested_json, 3),
        ('{"a":null,"":true}', 9),
        ("[1]", 1),
        ('{"a":NaN}', 1),
        ("", 1),
    ]
    rows = profile_json_paths(
        spark.createDataFrame(lines, "line_text string, arrival_ms bigint")
    ).collect()
    profile = {row[:2]: row[2:] for row in rows}
    assert len(profile) == 204
    assert profile["$", "object"] == (3, 3, 3)
    assert profile["$.a" + "[]" * 200, "number"] == (4, 2, 3)
    assert profile["$.a", "null"] == profile["$.", "boolean"] == (1, 1, 9)


def test_json_profiling_counts_lines_exceeding_fast_parser_limits(spark):
    nested_json = (
        '{"a":' + "[" * 3000 + '{"b\\n":[true, null], "":{}}' + "]" * 3000 + "}"
    )
    malformed = [
        nested_json.replace("true,", "true"),
        nested_json[:-1] + ",}",
        nested_json + "}",
        '{"a":' + "[" * 3000 + "}",
    ]
    lines = [
        (text, 1)
        for text in [
            nested_json,
            '{"n": -' + "7" * 1200 + '.5e-1, "s": "x"}',
            *malformed,
        ]
    ]
    rows = profile_json_paths(
        spark.createDataFrame(lines, "line_text string, arrival_ms bigint")
    ).collect()
    profile = {row[:2]: row.occurrences for row in rows}
    innermost_path = "$.a" + "[]" * 3000
    assert profile == {
        ("$", "object"): 2,
        **{("$.a" + "[]" * depth, "array"): 1 for depth in range(3000)},
        **{
            (innermost_path + suffix, json_type): 1
            for suffix, json_type in [
                ("", "object"),
                (".", "object"),
                (".b\n", "array"),
            ]
        },
        **{
            (f"{innermost_path}.b\n[]", json_type): 1
            for json_type in ("boolean", "null")
        },
        **{("$.n", "number"): 1, ("$.s", "string"): 1},
    }


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("\x00\t\x1f !aé\x7f\xa0🎲", max_size=5), min_size=50, max_size=100)
)
def test_trimming_strips_only_c0_control_characters_and_spaces(spark, names):
    assert apply(spark, trimmed, names) == [name.strip("\x00\t\x1f ") for name in names]


def test_is_interested_matches_only_trimmed_case_insensitive_yes(spark):
    cases = {
        "yes": True,
        "\t YeS\n": True,
        "yes\xa0": False,
        "yes please": False,
        "": False,
        None: False,
    }
    assert apply(spark, is_interested, cases) == list(cases.values())


def test_folding_normalizes_case_and_whitespace_but_preserves_accents(spark):
    assert apply(spark, folded, ["\xa0Board \t GAMES", "CAFÉ", "cafe"]) == [
        "board games",
        "café",
        "cafe",
    ]


def test_invalid_utf8_bytes_are_replaced_per_unicode_recommendation(spark):
    rng = random.Random(0)
    alphabet = (
        b"a\x80\xbf\xc0\xc3\xa9\xe0\xe2\x82\xac\xed\xa0\xf0\x9f\x8e\xb2\xf4\x90\xff"
    )
    samples = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    decoded_hex = apply(
        spark, lambda column: F.hex(decode_utf8(column)), samples, "binary"
    )
    assert decoded_hex == [
        sample.decode(errors="replace").encode().hex().upper() for sample in samples
    ]
