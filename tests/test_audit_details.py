"""Audit details against Python's JSON parser, with numbers as they were written."""

from __future__ import annotations

import json

from tests.conftest import data_dir
from tillspark.operators.audit import explode_audit_details
from tillspark.sources.tables import read_table


class Number(str):
    """A number as written."""


def text(value):
    if value is None or isinstance(value, str):
        return None if value is None else str(value)
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, list):
        return f"[{','.join(map(nested, value))}]"
    return "{%s}" % ",".join(f"{json.dumps(k, ensure_ascii=False)}:{nested(v)}" for k, v in value.items())


def nested(value):
    if value is None:
        return "null"
    return json.dumps(value, ensure_ascii=False) if isinstance(value, str) and not isinstance(value, Number) else text(value)


def refuse(name):
    raise ValueError(name)


def plain_rows(log_id, details):
    try:
        fields = json.loads(details or "", parse_int=Number, parse_float=Number, parse_constant=refuse)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return [(log_id, None, None, None, details)]
    return [(log_id, k, text(v.get("before")), text(v.get("after")), None) if isinstance(v, dict) and {"before", "after"} & set(v)
            else (log_id, k, None, None, text(v)) for k, v in fields.items()]


def assert_rows(frame, logs):
    got = sorted(map(tuple, frame.collect()), key=repr)
    assert got == sorted((row for log in logs for row in plain_rows(*log)), key=repr)


def test_text_stays_text_and_numbers_keep_their_form(spark):
    details = [
        '{"note":"{\\"before\\": 1}", "price": {"before": 1.50, "after": 1e2}}', '{"a": [1.0, "2.0", {"b": -0.10, "c": "x, 1"}], "n": null}',
        '{"a": 1, "a": 2.00}', '{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}"', '{"a": 01}', '{"a": NaN}', "{'a': 1}", "[1]", '"s"', "{}", "", None,
        ' {"t": true, "s": "a \\" 1: 2", "e": {}, "after": {"before": null}}', '{"a": {"x": {"before": 1}}}', '{"long": "' + '\\n1' * 5000 + '"}']
    logs = list(enumerate(details))
    assert_rows(explode_audit_details(spark.createDataFrame(logs, "id long, details string")), logs)


def test_the_audit_trail(spark):
    logs = read_table(spark, data_dir("odd"), "edit_logs").select("id", "details")
    assert_rows(explode_audit_details(logs), [tuple(r) for r in logs.collect()])
