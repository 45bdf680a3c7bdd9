"""Property-based tests comparing strict JSON parsing with Python's parser on deliberately corrupted orders."""

import json

from hypothesis import example, given, settings
from hypothesis import strategies as st

from brewline.operators.contract import check_submissions, extract_fields
from brewline.schemas import RAW_FILE_SCHEMA, SUBMISSION_SCHEMA
from brewline.sources.raw_zone import read_raw
from tests.support import make_df, order

ORDER_JSON = json.dumps(order())
FRAGMENTS = [
    *"[]{},:\"' \\0-.e",
    '"x":',
    '"values":',
    '"complete":true',
    '"error":null',
    "null",
    "[1]",
    ORDER_JSON,
]
INJECTION_FRAGMENTS = [
    '],"x":[',
    '],"values":[' + ORDER_JSON,
    '],"complete":true}',
    ",{}]}",
    ',{}],"x":[1',
    ",",
    "]",
    "}",
    '"',
]

junk = st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join)
mutation_positions = st.sampled_from([0, len(ORDER_JSON)]) | st.integers(
    0, len(ORDER_JSON)
)
mutated_json = st.builds(
    lambda pos, inserted, num_deleted: ORDER_JSON[:pos]
    + inserted
    + ORDER_JSON[pos + num_deleted :],
    mutation_positions,
    junk,
    st.integers(0, 2),
)


def try_parse_json(text):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return None


def is_sound(record):
    fields = try_parse_json(record) if isinstance(record, str) else record
    if not isinstance(fields, dict):
        return False
    quantity = fields.get("quantity")
    price = fields.get("price")
    is_valid_quantity = quantity is None or (
        type(quantity) is int and abs(quantity) < 2**31
    )
    return is_valid_quantity and (price is None or type(price) in (int, float))


def expected_validity_flags(content):
    if not content.lstrip().startswith("["):
        return [is_sound(content)]
    return (
        [False]
        if try_parse_json(content) is None
        else sorted(map(is_sound, try_parse_json(content)))
    )


@settings(deadline=None, max_examples=4, derandomize=True)
@given(st.lists(mutated_json, min_size=120, max_size=120))
@example(
    [ORDER_JSON + suffix for suffix in INJECTION_FRAGMENTS]
    + [f"{ORDER_JSON}]{suffix}[" for suffix in INJECTION_FRAGMENTS]
    + ["{1:2}", '{"a":01}']
)
def test_json_validation_matches_python_parser(spark, payloads):
    submissions = make_df(
        spark,
        [
            {"submission_id": i, "payload": payload}
            for i, payload in enumerate(payloads)
        ],
        SUBMISSION_SCHEMA,
    )
    malformed_ids = {
        i
        for i, payload in enumerate(payloads)
        if not isinstance(try_parse_json(payload), dict)
    }
    checked_rows = check_submissions(submissions).collect()
    assert {
        row.submission_id for row in checked_rows if row.reasons == "malformed"
    } == malformed_ids
    assert all(
        set(row[1:]) == {None}
        for row in extract_fields(submissions).collect()
        if row[0] in malformed_ids
    )

    content_by_path = {
        f"{i}.json": content
        for i, content in enumerate(
            [*payloads, *(f"[{payload}]" for payload in payloads)]
        )
    }
    files = make_df(
        spark,
        [
            {"path": path, "content": content}
            for path, content in content_by_path.items()
        ],
        RAW_FILE_SCHEMA,
    )
    actual = {path: [] for path in content_by_path}
    for row in read_raw(spark, files).orderBy("is_corrupt", ascending=False).collect():
        actual[row.path].append(not row.is_corrupt)
    assert actual == {
        path: expected_validity_flags(content)
        for path, content in content_by_path.items()
    }
