"""Unit tests for the column expression helpers, using hand-picked values."""

import json
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.results import collect_rows
from tillhouse.functions import amounts, ids, payloads, times
from tillhouse.functions.date_ranges import DateSet, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.functions.text import matches_search


def evaluate_json_values(spark, json_values, expression, schema=payloads.TEXT_TYPE):
    """Parse each JSON value into ``body.value`` and evaluate the expression against it."""
    polls_df = spark.createDataFrame(
        [(f'{{"value": {value}}}',) for value in json_values], "payload string"
    )
    parsed_df = payloads.with_parsed_body(
        polls_df, payloads.struct_schema(value=schema)
    )
    return [
        row["result"]
        for row in collect_rows(parsed_df.select(*named(result=expression)))
    ]


def evaluate(spark, expression):
    return collect_rows(spark.range(1).select(*named(result=expression)))[0]["result"]


def test_payload_must_be_single_complete_json_value(spark):
    valid = [
        '{"a": "x"}',
        ' \n{"a": {"b": 1}} ',
        '{"a": 1, "a": 2}',
        '[{"a": 1, "a": 2}]',
        "null",
        '"text"',
        "5",
    ]
    # The malformed payloads are synthetic.
    malformed = [
        "",
        " ",
        '{"a": "x"',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += ['{"a": 01}', '{"b": "raw\nbreak"}', '{"a": 1,}', "<html>"]
    malformed += ['{"a": 1}],"x":[1', '{"a": 1},{"_seal": "guess"}]}', '[1],"x":2']
    polls_df = spark.createDataFrame(
        [(text,) for text in valid + malformed], "payload string"
    )
    rows = payloads.with_parsed_body(polls_df, payloads.struct_schema("a")).collect()
    assert [row.payload for row in rows if row.is_broken] == malformed
    assert all(row.body is None for row in rows if row.is_broken)


def test_filter_objects_drops_non_object_elements(spark):
    entries = '[null, {"id": 1}, 7, "text", [{"id": 9}], {}, {"id": 2}]'
    schema = payloads.array_schema(payloads.struct_schema("id"))
    expression = f"{payloads.filter_objects('body.value')}.id"
    assert evaluate_json_values(
        spark, [entries, "null", '"no list"'], expression, schema
    ) == [["1", None, "2"], [], []]


def test_amounts_parse_exactly_and_round_half_away_from_zero(spark):
    cases = {"2.675": "2.68", '"-0.005"': "-0.01", "1e2": "100", '"12.50"': "12.5"}
    cases["123456789012.345"] = "123456789012.35"
    cases |= {'"1e2"': "100", '"1E+2"': "100", "2674999999999999999e-18": "2.67"}
    cases |= dict.fromkeys(
        [
            "2.674999999999999999",
            "2.67499999999999999999999",
            '"2.67499999999999999999"',
        ],
        "2.67",
    )
    cases |= dict.fromkeys(
        ['"1,5"', '""', "null", "true", "[1]", "1e30", "1e999", '"1e-999999999"'], "0"
    )
    assert evaluate_json_values(spark, cases, payloads.amount("body.value")) == [
        Decimal(value) for value in cases.values()
    ]


def test_parsing_preserves_precision_and_strings_with_or_without_non_object_elements(
    spark,
):
    entry = r'{"id": "say \"0.12345678901234567,\\", "sum": 2.674999999999999999}'
    schema = payloads.array_schema(payloads.struct_schema("id", "sum"))
    first_element = "body.value[0]"
    expression = (
        f"struct({first_element}.id, {payloads.amount(f'{first_element}.sum')} AS sum)"
    )
    expected = {"id": 'say "0.12345678901234567,\\', "sum": Decimal("2.67")}
    json_arrays = [
        f"[{entry}]",
        f"[{entry}, 7]",
        f"[{entry}, {'{}, 1, ' * 50_000}{entry}]",
    ]
    assert (
        evaluate_json_values(spark, json_arrays, expression, schema) == [expected] * 3
    )


def test_parse_flag_coerces_values_to_boolean(spark):
    truthy = ["true", "2", "-0.5", '"1"', '" On "', '"Y"']
    falsy = ["false", "0", "0.0", '"2"', '"t"', "null", "[]", "{}"]
    flags = evaluate_json_values(
        spark, truthy + falsy, payloads.parse_flag("body.value"), payloads.FLAG_TYPE
    )
    assert flags == [True] * len(truthy) + [False] * len(falsy)


def test_parses_timestamps_and_source_dates(spark):
    utc_timestamp = datetime(2025, 6, 18, 22, 30, tzinfo=UTC)
    local_date = date(2025, 6, 19)
    cases = {
        '"2025-06-19 01:30:00.000"': (utc_timestamp, local_date),
        '"2025-06-19T01:30"': (utc_timestamp, local_date),
        '"2025-06-19T04:00+05:30"': (utc_timestamp, local_date),
        '"2025-06-18T22:30:00Z"': (utc_timestamp, utc_timestamp.date()),
        "1750285800": (utc_timestamp, utc_timestamp.date()),
        "1750285800.0": (utc_timestamp, utc_timestamp.date()),
        '"1750285800000"': (utc_timestamp, utc_timestamp.date()),
        '"2025-03-09 02:30:00"': (
            datetime(2025, 3, 8, 23, 30, tzinfo=UTC),
            date(2025, 3, 9),
        ),
        **dict.fromkeys(
            [
                '"2025-02-30 10:00:00"',
                '"2025"',
                '"now"',
                "1000000000",
                "999999999999",
                '""',
            ],
            (None, None),
        ),
    }
    ts_expr = payloads.parse_timestamp("body.value")
    parsed = evaluate_json_values(
        spark,
        cases,
        f"struct({ts_expr}, {payloads.parse_source_date('body.value', ts_expr)})",
    )
    assert [tuple(pair.values()) for pair in parsed] == list(cases.values())


def test_entity_id_normalizes_uuids_and_derives_uuid5_for_other_ids(spark):
    valid_uuid = uuid.uuid5(uuid.NAMESPACE_URL, "any name")
    non_uuids = [f"блюдо {number}" for number in range(40)] + [f"{valid_uuid}\n"]
    json_values = [
        json.dumps(value)
        for value in (str(valid_uuid).upper(), valid_uuid.hex, "", None, *non_uuids)
    ]
    derived_ids = [
        str(uuid.uuid5(uuid.NAMESPACE_URL, f"product:{raw_id}")) for raw_id in non_uuids
    ]
    assert (
        evaluate_json_values(spark, json_values, ids.entity_id("body.value", "product"))
        == [str(valid_uuid)] * 2 + [None] * 2 + derived_ids
    )


def test_mean_just_below_rounding_midpoint_rounds_down(spark):
    amounts_df = spark.range(20_001).selectExpr(
        "CAST(IF(id = 0, 100, 0) AS decimal(14,2)) AS amount"
    )
    assert amounts_df.selectExpr(amounts.mean("amount")).first()[0] == Decimal("0.00")
    assert evaluate(spark, amounts.money_per_unit("-0.01", "2")) == Decimal("-0.01")
    assert evaluate(spark, amounts.share_of("1", "0")) is None


def test_time_helpers_ignore_session_time_zone(spark):
    helpers = (times.utc_date, times.local_date, times.utc_hour, times.local_hour)
    values = [
        evaluate(spark, helper("TIMESTAMP '2025-06-18 22:30:00Z'"))
        for helper in helpers
    ]
    assert values == [date(2025, 6, 18), date(2025, 6, 19), 22, 1]


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash'; --", "line\nbreak", "${spark.app.name}", Decimal("-1.50")],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value)) == value


@pytest.mark.parametrize(
    ("term", "found"),
    [
        ("КУХ_Я", ["Кухня 1"]),
        ("к%1", ["Кухня 1"]),
        (r"0\%", ["50% off"]),
        (r"\o\f\f", ["50% off"]),
        ("') OR 1=1", []),
    ],
)
def test_search_matches_case_insensitive_like_patterns(spark, term, found):
    names_df = spark.createDataFrame(
        [("Кухня 1",), ("50% off",), ("500",), (None,)], "name string"
    )
    assert [
        row.name for row in names_df.filter(matches_search(col("name"), term)).collect()
    ] == found


def test_date_window_expansion_chunking_and_validation():
    window = DateWindow(date(2024, 1, 30), date(2024, 2, 3))
    assert window.whole_months() == DateWindow(date(2024, 1, 1), date(2024, 2, 29))
    assert [chunk.end.day for chunk in window.chunks(2)] == [31, 2, 3]
    assert len(DateSet.of([window]).days) == 5
    with pytest.raises(ValueError):
        DateWindow(window.end, window.start)
