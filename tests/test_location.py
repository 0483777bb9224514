"""Parsing of location text: the '[' test, strict JSON arrays, element fields, shapes."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlink.functions import location as loc

OBJ = '{"city":"A","country":"B","state":"C","default":"D"}'

# (text, expected elements as (city, country, state, original_location) tuples or None for NULL item;
#  None for "yields nothing")
CASES = [
    (None, None),
    ("", None),
    ("Paris", None),
    ("[]", []),
    ("[{}]", [(None, None, None, None)]),
    ("[null]", [None]),
    (f"[{OBJ}]", [("A", "B", "C", "D")]),
    ('[{"city":"A"},{"city":"B"}]', [("A", None, None, None), ("B", None, None, None)]),
    ('[{"city":"A"},{"city":"A"}]', [("A", None, None, None), ("A", None, None, None)]),
    ('{"city":"A"}', None),
    (' [{"city":"A"}]', None),
    ('[{"city":', None),
    ("[remote]", None),
    ('[{"City":"A","zip":"1"}]', [(None, None, None, None)]),
    ('["A"]', None),
    ('[[{"city":"A"}]]', None),
    ('[{"city":"A"},5]', None),
    ('[{"city":"A"},]', None),
    ('[{"city":12,"state":true,"default":{"x": 1}}]', [("12", None, "true", '{"x":1}')]),
    ("[{'city':'A'}]", None),
    ('[{"city":"A"}] junk', None),
    ('[{"city":"A"}]\n  ', [("A", None, None, None)]),
    ('[\n  {\n    "city": "\\u00d1o"\n  }\n]', [("Ño", None, None, None)]),
    ('[{"city":NaN}]', None),
    ('[{"city":"A"} , null]', [("A", None, None, None), None]),
    ('[{"city":"A"}][{"city":"B"}]', None),
    ('[{"city":"A"}]]', None),
    ('[{"city":"A"}]}]', None),
    ('[{"city":"A"}],[{"city":"B"}]', None),
    ('[{"city":"A"}] x]', None),
    ('[{"city":"A"}],"note":1', None),
    ('[{"city":"A"}],"v":[{"city":"B"}]', None),
    ('[{"city":"A"}],"v":[{"city":"B"}],"w":[]', None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, location string")
    rows = df.select("i", loc.parse_location_array("location").alias("p")).collect()
    return {r.i: r.p for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_parse_location_array(parsed, i):
    text, expected = CASES[i]
    got = parsed[i]
    if expected is None:
        assert got is None, text
    else:
        assert [None if e is None else tuple(e) for e in got] == expected, text


def test_elements_one_row_per_item_with_positions(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, location string")
    out = loc.location_elements(df, ["i"]).collect()
    expected = []
    for i, (_, items) in enumerate(CASES):
        for pos, item in enumerate(items or []):
            expected.append((i, pos) + (item if item is not None else (None, None, None, None)))
    assert sorted(tuple(r) for r in out) == sorted(expected)


def test_repeated_document_rows_repeat_elements(spark):
    df = spark.createDataFrame([(1, f"[{OBJ}]"), (1, f"[{OBJ}]")], "i int, location string")
    assert loc.location_elements(df, ["i"]).count() == 2


def test_array_flag_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), (" [",), ("[",), ("x",)], "location string")
    flags = [r[0] for r in df.select(loc.looks_like_json_array("location")).collect()]
    assert flags == [False, False, False, True, False]


def test_shapes_and_quarantine(spark):
    texts = [None, "", f"[{OBJ}]", "[]", "[{", "{}", "\u00a0[{}]", " {", "plain", "[null]"]
    df = spark.createDataFrame([(t,) for t in texts], "location string")
    rows = df.select(loc.location_shape("location"), loc.quarantine_reason("location"),
                     loc.element_count("location")).collect()
    assert [r[0] for r in rows] == ["null", "empty", "array", "empty_array", "bad_array", "object",
                                    "padded_json", "padded_json", "text", "array"]
    assert [r[1] for r in rows] == [None, None, None, None, "malformed_array", "object",
                                    "leading_space", "leading_space", None, None]
    assert [r[2] for r in rows] == [0, 0, 1, 0, 0, 0, 0, 0, 0, 1]


def test_flatten_parses_json_once(spark):
    from recordlink.plans.documents import flatten_locations
    df = spark.createDataFrame([("a", 1, "u", "[]")], "_id string, id bigint, userName string, location string")
    plan = flatten_locations(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def _python_elements(text):
    """Brute-force reading of the rules with Python's json module."""
    import json

    def reject(constant):
        raise ValueError(constant)

    if text is None or not text.startswith("["):
        return None
    try:
        value = json.loads(text, parse_constant=reject)
    except ValueError:
        return None
    if not isinstance(value, list) or any(x is not None and not isinstance(x, dict) for x in value):
        return None
    return len(value)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(['{"city":"A"}', "null", "{}", "1", '"x"', "[]", '{"state":{"a":[1]}}']),
                max_size=4),
       st.sampled_from(["", " ", "\n", "]", "}]", "[]", ",[]", " x]", "][", "\u00a0"]),
       st.sampled_from(["[", " [", "{"]))
def test_element_count_matches_python_json(spark, items, tail, head):
    text = head + ", ".join(items) + "]" + tail
    got = spark.createDataFrame([(text,)], "location string") \
        .select(F.size(loc.parse_location_array("location")).alias("n")).first().n
    want = _python_elements(text)
    assert (None if got == -1 or got is None else got) == want, text
