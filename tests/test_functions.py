"""Unit tests for column expressions on individual values."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from waveloom.functions import fields, headers, keys, text, waves
from waveloom.functions.columns import columns_to_array, quoted, select_exprs
from waveloom.queries.display import format_row
from waveloom.sources.small_tables import create_dataframe

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

CASES = {
    "unicode_trim": (
        text.unicode_trim,
        {
            f"{WIDE_SPACE} a b\t{NBSP}": "a b",
            " ": "",
            "\x1f": "\x1f",
            "é": "é",
            None: None,
        },
    ),
    "blank_to_null": (
        text.blank_to_null,
        {"": None, " ": None, NBSP: None, " 01": "01", "0": "0"},
    ),
    "clean_cell": (
        text.clean_cell,
        {"one\r\ntwo": "one two", "  a   b\t": "a b", "a , b": "a b", "1,500": "1500"}
        | {'say "hi"': 'say "hi"', "\x1c": ""},
    ),
    "to_decimal": (
        text.to_decimal,
        {" 1.5": 1.5, "-.5e1": -5.0, "3.": 3.0}
        | dict.fromkeys(
            ["", "1,25", "NaN", "Infinity", "1e999", "1d", "0x10", ".", None]
        ),
    ),
    "to_integer": (
        text.to_integer,
        {"+2": 2, f"{NBSP}-07": -7} | dict.fromkeys(["2.0", "", "9" * 20, "1 2"]),
    ),
    "scale_point": (
        lambda col: text.scale_point(col, 11),
        {" 1": 1, "11": 11, "01": None, "0": None, "12": None},
    ),
    "wave_name": (
        waves.wave_name,
        {"src_a_wave_12": "wave 12", "src_a_wave_9_old": None, "wave_1\n": None},
    ),
    "wave_number": (
        waves.wave_number,
        {"wave 10": 10, "src_a_wave_9": 9, "quota": None},
    ),
    "is_export": (
        waves.is_export,
        {"d/src_a_wave_1.csv": True, "src_a_wave_1.csv": True}
        | dict.fromkeys(
            [
                "d/xsrc_a_wave_1.csv",
                "src_A_wave_1.csv",
                "src_a_wave_1.csv.bak",
                "src_a_wave_.csv",
            ],
            False,
        ),
    ),
    "split_fields": (
        fields.split_fields,
        {
            "": [],
            ",": ["", ""],
            '1,"a, ""b""",c': ["1", 'a, "b"', "c"],
            '"ab"cd,go" there': ["abcd", 'go" there'],
            'a,"open, to the end': ["a", "open, to the end"],
            '"' + '""x' * 100_000 + '"': ['"x' * 100_000],
        },
    ),
    "hash_key": (
        lambda col: keys.hash_key(lit("wave 4"), col),
        {"é": hashlib.md5("wave 4-é".encode()).hexdigest(), None: None},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, set_conf, name, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    function, expected = CASES[name]
    input_df = create_dataframe(spark, ([value] for value in expected), "value string")
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        (
            [" ID ", "Q1", "q1", "", "??", "Q1"],
            ["id", "q1", "q1_1", "column_4", "column_5", "q1_2"],
        ),
        (["a", "a", "a_1"], ["a", "a_1", "a_1_1"]),
        (["a_1", "a", "a"], ["a_1", "a", "a_2"]),
        (["2nd try", "a.b", "a b", "DURÉE"], ["_2nd_try", "a_b", "a_b_1", "durée"]),
    ],
)
def test_header_names_are_sanitised_and_deduplicated(spark, raw, expected):
    names = headers.deduplicate_names(
        headers.sanitise_names(headers.normalise_names(lit(raw)))
    )
    assert spark.range(1).select(names).first()[0] == expected


def test_column_helpers_handle_special_characters_in_names(spark):
    special_name = "a.b `{c}` 'd' \\"
    df = select_exprs(spark.range(1).toDF(special_name), [quoted(special_name)])
    assert df.select(columns_to_array(df, [special_name.upper(), "absent"])).first()[
        0
    ] == ["0", None]
    assert tuple(df.select(*format_row(df, [special_name, "absent"])).first()) == (
        1,
        f"{special_name}=0",
    )
