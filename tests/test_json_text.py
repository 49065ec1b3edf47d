"""Test strict JSON parsing, using Python's parser as the reference. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import random

from railtally.functions.json_text import is_json, parse_array, parse_object
from railtally.schemas import string_schema
from tests.support import evaluate_column_function

PAIR_SCHEMA = string_schema(["a", "b"])


def test_non_string_values_are_returned_as_json_strings(spark):
    texts = [
        '{"a": 7, "b": true}',
        '{"a": {"x": [1, 2]}, "B": "case matters"}',
        '{"a": 1, "a": 2}',
    ]
    assert evaluate_column_function(
        spark, texts, lambda c: parse_object(c, PAIR_SCHEMA)
    ) == [
        {"a": "7", "b": "true"},
        {"a": '{"x":[1,2]}', "b": None},
        {"a": "2", "b": None},
    ]


def test_parse_object_returns_null_unless_input_is_single_valid_object(spark):
    texts = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    texts += [
        '{"a": 1,}',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "{}]}",
        '{"z": "\\q"}',
        '{"z": "\n"}',
    ]
    texts += ['{}],"x":[1', '{}],"closed":true}', '1],"found":[{}']
    assert evaluate_column_function(
        spark, texts, lambda c: parse_object(c, PAIR_SCHEMA)
    ) == [None] * len(texts)


def test_parse_array_preserves_objects_among_non_object_elements(spark):
    text = '[{"a": "1"}, 5, "{\\"a\\": 2}", [{"a": 3}], {"a": "x", "a": "4"}]'
    [parsed] = evaluate_column_function(
        spark, [text], lambda c: parse_array(c, PAIR_SCHEMA)["a"]
    )
    assert parsed == ["1", None, None, None, "4"]


def test_invalid_elements_do_not_change_values_of_valid_elements(spark):
    rng = random.Random(1)
    scalars = [
        "2.0",
        "1751371200000.0",
        "1e3",
        "-0.0",
        "0.10",
        "9" * 45,
        "true",
        "null",
        '"\\u00e9\\n"',
        '""',
    ]

    def generate_json_value(depth: int = 2) -> str:
        if not depth or rng.random() < 0.6:
            return rng.choice(scalars)
        return rng.choice(['{"z": %s, "a": %s}', "[%s, %s]"]) % (
            generate_json_value(depth - 1),
            generate_json_value(depth - 1),
        )

    valid_elements = [
        f'{{"b": {generate_json_value()}, "a": {generate_json_value()}}}'
        for _ in range(500)
    ]
    invalid_elements = [
        rng.choice(["7", '"{}"', "[1]", "false"]) for _ in valid_elements
    ]

    expected = evaluate_column_function(
        spark,
        [f"[{element}]" for element in valid_elements],
        lambda c: parse_array(c, PAIR_SCHEMA)[0],
    )
    actual = evaluate_column_function(
        spark,
        [
            f"[{invalid}, {valid}, {invalid}]"
            for valid, invalid in zip(valid_elements, invalid_elements)
        ],
        lambda c: parse_array(c, PAIR_SCHEMA)[1],
    )

    assert actual == expected
    assert "2.0" in {row["a"] for row in expected}


def test_validation_matches_python_parser_on_fuzzed_input(spark):
    rng = random.Random(0)
    seeds = [
        '{"a": "x\\n", "b": [1, {"c": null}], "z": -1.5e3}',
        '[{"a": "1"}, {}, 2]',
        "{}",
        '"s"',
    ]

    def generate_mutated_json() -> str:
        text = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ \n0x'])
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        return text

    def get_json_type(text: str) -> type | None:
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    texts = sorted({generate_mutated_json() for _ in range(6_000)})
    for spark_predicate, reference_predicate in [
        (is_json, lambda json_type: json_type is not None),
        (
            lambda c: parse_object(c, PAIR_SCHEMA).isNotNull(),
            lambda json_type: json_type is dict,
        ),
        (
            lambda c: parse_array(c, PAIR_SCHEMA).isNotNull(),
            lambda json_type: json_type is list,
        ),
    ]:
        results = evaluate_column_function(spark, texts, spark_predicate)
        assert [
            t
            for t, is_accepted in zip(texts, results)
            if is_accepted != reference_predicate(get_json_type(t))
        ] == []
