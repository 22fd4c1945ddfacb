"""Test the cell-level functions. All malformed text is synthetic."""

from __future__ import annotations

import random
import struct
from datetime import date

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from feedforge import functions
from feedforge.functions import columns as on_columns
from feedforge.functions.dates import FRENCH_DATE_FORMATS
from tests import rules
from tests.archives import create_df

# Each example is a whole column, because a Spark job per value would take too long.
column_test_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
_TEXT_FRAGMENTS = [
    "_x",
    "_",
    "000A_",
    "_x005F_",
    "_xD83D_",
    "_xde97_",
    "_x0022_",
    "_x005c_",
    "_x00A0_",
    "\\",
    "u001F",
    '"',
    " ",
]
_TEXT_FRAGMENTS += ["\t", "\n", "\xa0", "\x1c", "\x85", " ", "NULL", "a", "é", "$1"]
text_strategy = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=8
).map("".join)
columns = st.lists(text_strategy, min_size=80, max_size=80)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, zip(values), f"cell {data_type}").repartition(1, "cell")
    results = dict(df.selectExpr("cell", function("cell")).collect())
    return [results[value] for value in values]


def check(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_text_or_null_strips_all_unicode_whitespace(spark):
    check(
        spark,
        functions.text_or_null,
        {"\t a  b \n": "a  b", "\xa0\x1fa　": "a", "  ": None, "": None, None: None},
    )


def test_clean_text(spark):
    cases = {
        "a_x000D__x000A_b": "a b",
        "caf_x00E9_": "café",
        "_x20AC_": "€",
        "_x005F_x000A_": "_x000A_",
        "_x0001_": None,
        "_xZZZZ_": "_xZZZZ_",
        "_X000A_": "_X000A_",
        "_xD83D__xDE97_": "🚗",
        "_xD83D_ _xDE97_": "� �",
        " 007\xa0a ": "007\xa0a",
        "#N/A": None,
        " #N/A": "#N/A",
        "word " * 20_000 + "_x0041_": "word " * 20_000 + "A",
    }
    check(spark, functions.clean_text, cases)


@column_test_settings
@given(values=columns)
def test_clean_text_matches_python_reference(spark, values):
    assert apply_column_function(spark, functions.clean_text, values) == [
        rules.clean_cell(value) for value in values
    ]


def test_clean_all_uses_fast_path_only_for_clean_rows(spark):
    cells = ["a", "a b", "", " ", " a", "a ", "a  b", "NA", "a_x0020_", "\xa0", None]
    rows = [
        ([first, second, third],)
        for first in cells
        for second in cells
        for third in cells
    ]
    result_df = create_df(spark, rows, "cells array<string>").selectExpr(
        "cells", functions.clean_all("cells")
    )
    for raw, clean in result_df.collect():
        assert clean == [rules.clean_cell(cell) for cell in raw]


def test_clean_text_fast_path_handles_every_character_in_every_position(spark):
    values = [
        template.format(chr(code))
        for code in range(0x3001)
        for template in ("{}a", "a{}b", "a{}")
    ]
    assert apply_column_function(spark, functions.clean_text, values) == [
        rules.clean_cell(value) for value in values
    ]
    check(spark, functions.clean_text, {"aé" * 100_000: "aé" * 100_000, "a_b_": "a_b_"})


def test_vehicle_keys(spark):
    check(
        spark,
        functions.plate_key,
        {"12345-A-6": "12345a6", "WW 123.456": "ww123456", "---": None, "1-أ-6": "16"},
    )
    check(spark, functions.vin_key, {"vf1 abc-123": "VF1ABC123", "?": None, "ıſ": None})
    check(spark, functions.full_plate, {"1-أ-6": "1أ6", "1 É/A": "1Éa"})


@column_test_settings
@given(values=columns)
def test_gives_key_detects_non_null_plate_keys(spark, values):
    def matches_full_check(cell):
        return f"({functions.gives_key(cell)}) = ({functions.plate_key(functions.clean_text(cell))} IS NOT NULL)"

    assert all(
        apply_column_function(
            spark,
            matches_full_check,
            [*values, *_TEXT_FRAGMENTS, "N/A", " N/A", "_x0041_", None],
        )
    )


def test_label_key(spark):
    cases = {
        " Qté ": "qte",
        "N°DS": "nds",
        "N° DS": "n ds",
        "Sous-nature\xa0article": "sousnature article",
        None: "",
    }
    check(spark, functions.label_key, {**cases, "ＫＭ ﬁn Nº ½ ™": "km fin no 12"})


def test_label_key_matches_python_reference_for_every_character(spark):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF]
    values = [
        "x".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    expected = [rules.label(value) for value in values]
    assert (
        apply_column_function(spark, functions.label_key, values)
        == expected
        == [functions.fold_label(value) for value in values]
    )


@pytest.mark.parametrize(
    "function",
    [
        functions.text_or_null,
        functions.plate_key,
        functions.vin_key,
        functions.label_key,
    ],
)
@column_test_settings
@given(values=columns)
def test_key_normalization_is_idempotent(spark, function, values):
    assert all(
        apply_column_function(
            spark,
            lambda cell: f"{function(function(cell))} <=> {function(cell)}",
            values,
        )
    )


def test_to_number(spark):
    valid_cases = {"12.5": 12.5, "1e3": 1000.0, "+.5": 0.5, "5.": 5.0, "-0": 0.0}
    invalid_inputs = [
        "12,5",
        "1 200",
        "12d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "١٢",
        "1\n",
        ".",
        None,
    ]
    check(spark, functions.to_number, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_number_text_returns_shortest_decimal(spark):
    rng = random.Random(1)
    random_doubles = struct.unpack("5000d", rng.randbytes(40_000))
    values = [
        0.0,
        2.0,
        1e7,
        1e-4,
        2e23,
        1e23,
        5e-324,
        12345678.9,
        1.7976931348623157e308,
    ]
    values += [number for number in random_doubles if abs(number) < float("inf")]
    values += [rng.randrange(10**9) / 100 / rng.randrange(1, 99) for _ in range(5000)]
    values += [rng.random() * 10.0 ** rng.randrange(-9, 25) for _ in range(5000)]
    assert apply_column_function(spark, functions.number_text, values, "double") == [
        rules.format_number(value) for value in values
    ]


def test_unit_price(spark):
    cases = {
        8.0: "12.5",
        3.0: "33.333333333333336",
        -4.0: "-25",
        0.0: None,
        None: None,
        1e-320: None,
    }
    check(
        spark, lambda quantity: functions.unit_price("100D", quantity), cases, "double"
    )


def test_exact_sum_rounds_terms_and_skips_out_of_range_values(spark):
    terms_df = create_df(
        spark,
        [(0.1,), (0.2,), (5e-7,), (-1.5e-6,), (1e20,), (-1e20,), (2e20,), (None,)],
        "x double",
    )
    assert str(terms_df.selectExpr(functions.exact_sum("x")).first()[0]) == "0.299999"


def test_serial_to_date(spark):
    cases = {
        45000.0: date(2023, 3, 15),
        45000.9: date(2023, 3, 15),
        0.0: None,
        -1.0: None,
        1e18: None,
        None: None,
    }
    check(spark, functions.serial_to_date, cases, "double")


def test_normalize_date(spark):
    valid_inputs = [
        "04/03/2024",
        "4-3-24",
        "04.03.2024 10:30",
        "2024-03-04",
        "2024/3/4T1:00",
        "45355.9",
        "4 MAR 2024",
    ]
    valid_inputs += ["04 march 2024 9:15", "2024-03-04 00:00:00", "4.5355e4"]
    invalid_inputs = [
        "31/02/2024",
        "31/12/1999",
        "36525",
        "49675",
        "0",
        "1e18",
        "20240304",
        "4 Mars 2024",
        "2024-13-01",
        "abc",
    ]
    invalid_inputs += ["2024-03-04 x", "00/00/0000", "4/3/202", None]
    edge_cases = {
        "03/25/2024": date(2024, 3, 25),
        "36526": date(2000, 1, 1),
        "49674": date(2035, 12, 31),
    }
    check(
        spark,
        functions.normalize_date,
        {
            **dict.fromkeys(valid_inputs, date(2024, 3, 4)),
            **dict.fromkeys(invalid_inputs),
            **edge_cases,
        },
    )


def test_year_range_and_date_formats_are_configurable(spark):
    check(
        spark,
        lambda cell: functions.normalize_date(cell, (1990, 2035)),
        {"31/12/1998": date(1998, 12, 31)},
    )
    compact_formats = [(r"(\d{4})(\d\d)(\d\d)", ["$1-$2-$3"])]
    check(
        spark,
        lambda cell: functions.dayfirst_date(cell, compact_formats),
        {"20240304": date(2024, 3, 4)},
    )


def test_signature_depends_on_field_order(spark):
    def compute_signature(*fields):
        values = {"a": "'é'", "b": "string(NULL)"}
        array = f"array({functions.record({name: values[name] for name in fields})})"
        return spark.range(1).selectExpr(functions.content_signature(array)).first()[0]

    assert (
        compute_signature("a", "b")
        == "091e64b851d0909324d33863d95b673b6cbbaf7c2c5eb890cc82732b9c6a0d6a"
    )
    assert (
        compute_signature("b", "a")
        == "50d6609bede6e8c65c8d8a5a572fdac36ba7562aab422d3d5703398b18191f24"
    )


@column_test_settings
@given(values=columns)
def test_signature_matches_python_reference(spark, values):
    values = [*values, "".join(map(chr, range(160))), "\\u001F\\\x1f\\\\u001F"]
    signatures = apply_column_function(
        spark, lambda cell: functions.content_signature(f"struct({cell})"), values
    )
    assert signatures == [rules.signature({"cell": value}) for value in values]


def test_canonical_json_unquotes_only_specified_fields(spark):
    fields = functions.record(
        {"n": "'-2.5'", "m": "'3'", "text": "cell", "gone": "string(NULL)"}
    )
    cases = {'"n":"1"': '{"n":-2.5,"m":"3","text":"\\"n\\":\\"1\\""}'}
    check(
        spark,
        lambda _: functions.canonical_json(fields, keep_nulls=False, unquoted=["n"]),
        cases,
    )


def test_literal_escapes_special_characters(spark):
    text = "it's \\ \\u0041 ${env:HOME} \x00\n% é"
    assert spark.range(1).selectExpr(functions.literal(text)).first()[0] == text


def test_functions_run_in_sql_and_column_api_without_python_udfs(spark):
    cases = {
        "text_or_null": (["\xa0a  b "], "a  b"),
        "decode_escapes": (["caf_x00E9__x000A_"], "café "),
        "clean_text": (["a_x000D__x000A_b"], "a b"),
        "plate_key": (["12345-A-6"], "12345a6"),
        "vin_key": (["vf1 abc-123"], "VF1ABC123"),
        "label_key": (["N° Qté"], "n qte"),
        "read_number": (["1e3"], 1000.0),
        "number_text": ([1e7], "10000000"),
        "unit_price": ([100.0, 8.0], "12.5"),
        "serial_to_date": ([45000.9], date(2023, 3, 15)),
        "dayfirst_date": (["4-3-1998"], date(1998, 3, 4)),
        "normalize_date": (["04.03.24 10:30"], date(2024, 3, 4)),
    }
    on_columns.register_functions(
        spark, [name for name in cases if name != "plate_key"]
    )
    for name, (values, expected) in cases.items():
        column_names = ["a", "b"][: len(values)]
        schema = ", ".join(
            f"{column} {'string' if isinstance(values[0], str) else 'double'}"
            for column in column_names
        )
        df = create_df(spark, [values, [None] * len(values)], schema).coalesce(1)
        result_df = df.select(getattr(on_columns, name)(*column_names)).union(
            df.selectExpr(f"{name}({', '.join(column_names)})")
        )
        assert [value for (value,) in result_df.collect()] == [
            expected,
            "" if name == "label_key" else None,
        ] * 2
        assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    struct_df = spark.sql(
        "SELECT named_struct('a', char(27), 'b', string(NULL)) AS own"
    )
    assert struct_df.select(on_columns.content_signature("own")).first()[
        0
    ] == rules.signature({"a": "\x1b", "b": None})


def test_registered_date_functions_use_feed_settings(spark):
    session = spark.newSession()
    on_columns.register_functions(
        session, ["normalize_date"], (1990, 2035), FRENCH_DATE_FORMATS
    )
    assert session.sql("SELECT normalize_date('4 août 1998')").first()[0] == date(
        1998, 8, 4
    )
