"""Test column expressions against plain Python on all short strings of edge-case characters."""

import json
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import ByteType

from studwork.functions import csv_text, json_text
from studwork.functions.dates import age_bin
from studwork.functions.flags import decode_flag
from studwork.operators.frames import create_metadata_df
from studwork.operators.recordings import events
from tests.helpers import as_tuples


def all_texts(alphabet, max_length):
    return [
        "".join(parts)
        for n in range(max_length + 1)
        for parts in product(alphabet, repeat=n)
    ]


def evaluate(spark, expression, values, value_type="string"):
    df = create_metadata_df(spark, zip(values), f"value {value_type}")
    return dict(as_tuples(df.select("value", expression(col("value")).alias("result"))))


def test_decode_flag_treats_only_t_as_true(spark):
    expected = {
        "t": True,
        "f": False,
        "True": False,
        "T": False,
        "1": False,
        None: None,
    }
    assert evaluate(spark, decode_flag, expected) == expected


def test_age_bin_bounds_are_inclusive(spark):
    bounds = {
        "0-1": (0, 1),
        "2-3": (2, 3),
        "4-5": (4, 5),
        "6-10": (6, 10),
        "11+": (11, 2026),
    }
    bins = {2026 - age: label for label, ages in bounds.items() for age in ages}
    bins |= {2027: "unknown", None: "unknown"}
    assert evaluate(spark, lambda year: age_bin(year, 2026), bins, "int") == bins


def test_parse_integer_accepts_only_ascii_digits_with_optional_minus(spark):
    def expected(text):
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -128 <= int(text) < 128
            else None
        )

    texts = all_texts("09-+. e\n\x7f٣", 4)
    parsed = evaluate(
        spark, lambda text: csv_text.parse_integer(text, ByteType()), texts
    )
    assert parsed == {text: expected(text) for text in texts}


def test_lines_split_only_on_lf_or_crlf(spark):
    lines = {text: re.split("\r?\n", text) for text in all_texts("a\r\n", 5)}
    assert evaluate(spark, csv_text.split_lines, lines) == lines
    assert evaluate(spark, csv_text.first_line, lines) == {
        text: lines[text][0] for text in lines
    }


def test_split_fields_requires_valid_csv_quoting(spark):
    def expected(line):
        fields = [""]
        for char in line:
            if char == "," and fields[-1].count('"') % 2 == 0:
                fields.append("")
            else:
                fields[-1] += char
        values = [f[1:-1].replace('""', '"') if '"' in f else f for f in fields]
        requoted = ['"' + value.replace('"', '""') + '"' for value in values]
        return (
            values
            if all('"' not in f or f == q for f, q in zip(fields, requoted))
            else None
        )

    lines = all_texts('a,"\r', 6)
    assert evaluate(spark, csv_text.split_fields, lines) == {
        line: expected(line) for line in lines
    }


def test_event_parser_requires_single_complete_json_array(spark):
    def expected(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else None

    texts = all_texts(["[", "]", ",", "1", '"', " ", "{}"], 5)
    parsed_df = events.parse(
        create_metadata_df(spark, zip(texts, texts), "text string, events_json string")
    )
    assert dict(as_tuples(parsed_df["text", "element_count"])) == {
        text: expected(text) for text in texts
    }


def test_deeply_nested_json_fallback_matches_json_loads(monkeypatch):
    def decode_with_recursion_error(text, pos):
        if text.startswith('"', pos):
            return json.JSONDecoder().raw_decode(text, pos)
        raise RecursionError

    def try_parse(parser, text):
        try:
            return parser(text)
        except ValueError:
            return None

    reader = json_text.Reader()
    monkeypatch.setattr(reader, "_decode", decode_with_recursion_error)
    for inner in all_texts(["[", "]", "{", "}", ",", '"k":', "1", " "], 6):
        text = f'{{"value":{inner}}}'
        assert try_parse(reader.members, text) == try_parse(json.loads, text), text


@pytest.mark.parametrize(
    "value", ["NaN", "-Infinity", "01", "1.", '"\t"', "'a'", "[1,]", "tru"]
)
def test_rejects_invalid_json(value):
    with pytest.raises(ValueError):
        json_text.Reader().members(f'{{"value": {value}}}')


SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text()
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.recursive(
        SCALARS, lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner)
    )
)
def test_json_round_trips(value):
    assert json_text.Reader().members(json_text.write({"value": value})) == {
        "value": value
    }
