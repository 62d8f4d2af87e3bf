import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from flowline.operators.messages import decode_json, encode_json
from tests.support import assert_rows_equal, create_df, get_physical_plan

SCHEMA = "name string, n bigint, x double"
MALFORMED = (None, None, None, False)
# Synthetic test payloads, many of them deliberately corrupted.
PAYLOADS = {
    '{"x": 1, "extra": {"n": 9}, "n": 2, "name": "a"}': ("a", 2, 1.0, True),
    '{"name": "12", "n": "2", "x": "1.5"}': ("12", None, None, True),
    '{"name": 12, "n": 2.0, "x": "NaN"}': (None, None, None, True),
    '{"name": ["a"], "n": 9223372036854775808, "x": 2.5}': (None, None, 2.5, True),
    '{"NAME": "a"}': (None, None, None, True),
    '{"n": "2", "x": 1': MALFORMED,
    '{"name": "a\\q, "n": 2}': MALFORMED,
    '{"name": "raw\nline break"}': MALFORMED,
    "{'n': 2}": MALFORMED,
    '[{"n": 2}]': MALFORMED,
    '{"n": 2} and more': MALFORMED,
    ' {"n": 2}\r\n': (None, 2, None, True),
    "null": MALFORMED,
    "": MALFORMED,
    None: MALFORMED,
}


def test_invalid_field_nulls_only_itself_and_malformed_payload_nulls_all_fields(spark):
    decoded_df = decode_json(create_df(spark, "payload string", zip(PAYLOADS)), SCHEMA)
    assert_rows_equal(
        decoded_df, [(payload, *fields) for payload, fields in PAYLOADS.items()]
    )


def test_decode_json_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    valid_payload = (
        '{"extra": {"n": [1, {"a": "b"}]}, "name": "a\\n", "n": 17, "x": 70.5}'
    )

    def fuzz_payload():
        chars = list(valid_payload)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", *'{[]",:\\ 0-.e\n']
            )
        return "".join(chars)

    def decode_in_python(payload):
        try:
            record = json.loads(payload)
        except ValueError:
            return MALFORMED
        types = {"name": [str], "n": [int], "x": [int, float]}
        return (
            *(
                record.get(k) if type(record.get(k)) in types[k] else None
                for k in types
            ),
            True,
        )

    payloads = {fuzz_payload() for _ in range(5000)}
    result = decode_json(create_df(spark, "payload string", zip(payloads)), SCHEMA)
    assert_rows_equal(
        result, [(payload, *decode_in_python(payload)) for payload in payloads]
    )


def test_decode_json_accepts_binary_payloads(spark):
    messages_df = create_df(spark, "payload binary", [('{"name": "é"}'.encode(),)])
    assert decode_json(messages_df, SCHEMA).first().name == "é"


def test_payload_is_parsed_once_with_multiple_downstream_filters(spark):
    decoded_df = decode_json(create_df(spark, "payload string", zip(PAYLOADS)), SCHEMA)
    assert (
        get_physical_plan(decoded_df.where("n > 0 AND x > 0")).count("from_json") == 1
    )


RECORDS = st.tuples(
    st.none() | st.text(),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(RECORDS, min_size=30, max_size=60))
def test_encoding_produces_valid_json_and_round_trips(spark, records):
    decoded_rows = decode_json(
        encode_json(create_df(spark, SCHEMA, records)), SCHEMA
    ).collect()
    assert [tuple(json.loads(row.payload).values()) for row in decoded_rows] == records
    assert [(row.name, row.n, row.x) for row in decoded_rows] == records
