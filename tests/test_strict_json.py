"""The documents here are made up, and most are corrupted on purpose."""

import json
from math import isfinite
from random import Random

from pyspark.sql.types import ArrayType, DataType, StructType

from tailrace.ingest.observations import BODY_SCHEMA
from tailrace.operators.strict_json import decode_json
from tests.builders import make_df, make_observation, make_observation_response

SCALAR_CHECKS = {
    "string": lambda value: isinstance(value, str),
    "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
    "double": lambda value: type(value) in (int, float) and isfinite(value),
}
REPLACEMENT_VALUES = [
    None,
    1,
    1.0,
    2**31,
    "1",
    "",
    "NaN",
    "null",
    True,
    [],
    {},
    [{}],
    [[]],
]


def typed(value, schema: DataType):
    """Project a parsed JSON value onto the schema, raising ValueError if it does not conform."""
    if isinstance(schema, StructType) and isinstance(value, dict):
        return {
            field.name: (
                None
                if value.get(field.name) is None and field.nullable
                else typed(value.get(field.name), field.dataType)
            )
            for field in schema
        }
    if isinstance(schema, ArrayType) and isinstance(value, list):
        return [typed(item, schema.elementType) for item in value]
    if SCALAR_CHECKS.get(schema.simpleString(), lambda value: False)(value):
        return value
    raise ValueError(value)


def decode_in_python(text: str, schema: DataType):
    try:
        return typed(json.loads(text, parse_constant=int), schema)
    except ValueError:
        return None


def decode_in_spark(spark, texts: list[str], schema: DataType) -> list:
    decoded_df = decode_json(
        make_df(spark, "text string", [(t,) for t in texts]), "text", schema, "value"
    )
    return decoded_df.toArrow()["value"].to_pylist()


def mutate_json_value(value, rng: Random):
    if rng.random() < 0.05:
        return rng.choice(REPLACEMENT_VALUES)
    if isinstance(value, dict):
        return {
            k: mutate_json_value(v, rng)
            for k, v in value.items()
            if rng.random() > 0.03
        }
    return (
        [mutate_json_value(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def test_decoding_matches_reference_parser_on_fuzzed_documents(spark):
    rng = Random(4)
    schema = DataType.fromDDL(BODY_SCHEMA)
    document = {
        "data": [make_observation('Så"\\:0', "2024-01-01", 0.1 + 0.2, unit="mm")] * 2,
        "error": {"reason": "\U0001d11e"},
    }
    texts = []
    for _ in range(3000):
        text = json.dumps(
            mutate_json_value(document, rng), indent=rng.choice([None, 2])
        )
        split_at = rng.randrange(len(text))
        texts.append(
            rng.choice(
                [text] * 6 + [text[:split_at], text[split_at:], text + text[split_at:]]
            )
        )
    expected = [decode_in_python(text, schema) for text in texts]
    assert 500 < expected.count(None) < 2500
    assert decode_in_spark(spark, texts, schema) == expected


def test_text_must_be_exactly_one_standard_json_value(spark):
    invalid_texts = [
        "",
        "{} x",
        "{},{}",
        '{},"x":{}',
        "{}}}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1e999}',
        "[{}]",
    ]
    decoded = decode_in_spark(
        spark, [' {"a": 1}\n', *invalid_texts], DataType.fromDDL("a double")
    )
    assert decoded == [{"a": 1.0}] + [None] * len(invalid_texts)


def test_object_is_not_coerced_to_array(spark):
    schema = DataType.fromDDL("array<struct<a int>>")
    decoded = decode_in_spark(spark, ["[]", "[{}]", "{}", "[null]"], schema)
    assert decoded == [[], [{"a": None}], None, None]


def test_json_injection_cannot_escape_parser_wrapper(run_query):
    malicious_bodies = [
        f'{{"data":[]}},"{sentinel}":null}}}} <html>'
        for sentinel in ("end of document", "0" * 64)
    ]
    responses = [
        make_observation_response("A", "2024-01-01/2024-01-02", body)
        for body in malicious_bodies
    ]
    triaged = run_query("triage_responses", observation_responses=responses)
    assert [row[4:6] for row in triaged] == [("failed", "undecodable")] * 2
