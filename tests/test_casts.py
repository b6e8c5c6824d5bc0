"""Test parsing of numbers, dates and JSON from untrusted text."""

from datetime import date, datetime

import pytest

from tests.support import make_df, settings
from touchline.functions import casts
from touchline.functions.columns import sql_string_literal
from touchline.functions.keys import surrogate_key
from touchline.functions.payloads import is_json_object

CASES = {
    casts.whole_number: {
        "7": 7,
        "-7": -7,
        "2.5": 2,
        "3.5": 4,
        "2.7": 3,
        "-2.5": -2,
        "3.0": 3,
        "1e3": 1000,
        "9007199254740993": 9007199254740993,
        "9223372036854775808": None,
        "1e400": None,
        "NaN": None,
        "1d": None,
        "true": None,
        "-": None,
        "": None,
        None: None,
    },
    casts.real_number: {
        "1.85": 1.85,
        "181": 181.0,
        "1E2": 100.0,
        "NaN": None,
        "Infinity": None,
        "1f": None,
        "": None,
    },
    casts.flag: {"true": 1, "false": 0, "1": 1, "2": 2, "yes": None, None: None},
    casts.calendar_date: {
        "2000-02-29": date(2000, 2, 29),
        "2000-02-29T23:00:00-05:00": date(2000, 2, 29),
        "2000-02-29 at\nnoon": date(2000, 2, 29),
        "2001-02-29": None,
        "2000-2-9": None,
        "2000": None,
        " 2000-02-29": None,
        "2000-02-29x": None,
        "2000-02-29\n": None,
        "0000-01-01": None,
        "": None,
    },
    casts.wall_clock: {
        "2025-08-15T20:00:00+01:00": datetime(2025, 8, 15, 20),
        "2025-03-09 02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-08-15": datetime(2025, 8, 15),
        "2025-02-30 15:00:00": None,
        "2025-08-15 24:00:00": None,
        "2025-08-15 20:00": None,
        "2025-08-15 20:00:00 CET": None,
        "TBC": None,
        "": None,
    },
    is_json_object: {
        "{}": True,
        ' \n{"a": [1, {"b": null}]}\n': True,
        '{"a": 1, "a": 2}': True,
        '{"closed": false}': True,
        "[]": False,
        "[{}]": False,
        "null": False,
        '""': False,
        "": False,
        None: False,
        '{"a": ': False,
        "{} x": False,
        "{}{}": False,
        "{},{}": False,
        "{}}": False,
        "{}]}": False,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        '{"a": 01}': False,
        '{"a": [1,]}': False,
        '{"a": "\\x"}': False,
        '{"a": "\t"}': False,
        '{}],"closed":true} junk': False,
        '{"data":[]}],"x":[1': False,
        "{}] x": False,
        '{"a":[1': False,
        '{},{"_seal":"0"}]': False,
        '{"_seal": [1]}': True,
        "{},null": False,
        "{},": False,
        "{},1,{}": False,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parses_valid_text_and_returns_null_for_invalid_text(spark, reader, ansi):
    df = make_df(spark, {"given": "string"}, [(text,) for text in CASES[reader]])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(df.selectExpr("given", reader("given")).collect()) == CASES[reader]


def test_int_cast_rounds_half_to_even_and_returns_null_on_overflow(spark):
    values = ["2.5D", "2.7D", "3.5D", "2147483647L", "2147483648L"]
    assert spark.range(1).selectExpr(*map(casts.narrow_int, values)).first() == (
        2,
        3,
        4,
        2147483647,
        None,
    )


def test_surrogate_key_has_no_separator_and_propagates_null(spark):
    key_parts = [
        ("'3'", "2025"),
        ("5", "2020", "213"),
        ("520", "2021", "3"),
        ("NULL", "2025"),
    ]
    known_key, key, colliding_key, null_key = (
        spark.range(1)
        .selectExpr(*(surrogate_key(*parts) for parts in key_parts))
        .first()
    )
    assert (known_key, key, null_key) == (
        "13cd49fe3b1b37f47e6c20a256045cc1",
        colliding_key,
        None,
    )


@pytest.mark.parametrize("text", ["it's", "back\\", "' OR ''='", "${spark.app.name}"])
def test_sql_string_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(sql_string_literal(text)).first()[0] == text
