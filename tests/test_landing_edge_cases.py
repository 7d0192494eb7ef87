"""Hand-made landed lines covering the change feed's edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shopflow.operators.squash import live_keys, newest_per_key, typed_rows
from shopflow.plans.current_state import quarantined_lines
from shopflow.sources.landing import classify_lines, usable_changes

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def env(op, after=None, ts=1000, seq=1, before=None):
    return json.dumps({"value": {"op": op, "before": before, "after": after,
                                 "source": {"ts_ms": ts, "seq": seq}}})


def cust(cid, region="EU", channel="web", updated="2025-01-01T00:00:00.000000Z"):
    return {"customer_id": cid, "signup_date": 20000, "region": region,
            "acquisition_channel": channel, "email_domain": "x.test",
            "created_at": "2025-01-01T00:00:00.000000Z", "updated_at": updated}


LINES = [
    # key 1: created, then updated; an older update lands late in an old folder
    ("oltp.shop.customers/dt=2025-01-01/0-1.jsonl", 1, env("c", cust(1), ts=1000, seq=1), T0),
    ("oltp.shop.customers/dt=2025-01-02/0-2.jsonl", 1, env("u", cust(1, "APAC"), ts=3000, seq=3), T0),
    ("oltp.shop.customers/dt=2025-01-01/0-9.jsonl", 1, env("u", cust(1, "LATAM"), ts=2000, seq=2),
     T0 + dt.timedelta(days=9)),
    # key 2: deleted, the tombstone follows; an older upsert arrives later
    ("oltp.shop.customers/dt=2025-01-01/0-3.jsonl", 1, env("c", cust(2), ts=1000, seq=4), T0),
    ("oltp.shop.customers/dt=2025-01-03/0-4.jsonl", 1, env("d", None, 5000, 6, before={"customer_id": 2}), T0),
    ("oltp.shop.customers/dt=2025-01-03/0-4.jsonl", 2, '{"value":null}', T0),
    ("oltp.shop.customers/dt=2025-01-02/0-8.jsonl", 1, env("u", cust(2, "US-East"), ts=4000, seq=5),
     T0 + dt.timedelta(days=5)),
    # key 0 is a key; a snapshot read counts as a change; duplicate delivery
    ("oltp.shop.customers/dt=2025-01-01/0-5.jsonl", 1, env("r", cust(0, channel=None), 900, 7), T0),
    ("oltp.shop.customers/dt=2025-01-01/1-5.jsonl", 1, env("r", cust(0, channel=None), 900, 7), T0),
    # key 3: deleted then re-inserted
    ("oltp.shop.customers/dt=2025-01-01/0-6.jsonl", 1, env("c", cust(3), 1000, 8), T0),
    ("oltp.shop.customers/dt=2025-01-02/0-6.jsonl", 1, env("d", None, 2000, 9, before={"customer_id": 3}), T0),
    ("oltp.shop.customers/dt=2025-01-03/0-6.jsonl", 1, env("c", cust(3, "APAC"), 3000, 10), T0),
    # two changes of key 4 in the same millisecond: seq decides
    ("oltp.shop.customers/dt=2025-01-01/0-7.jsonl", 1, env("c", cust(4, "EU"), 1000, 12), T0),
    ("oltp.shop.customers/dt=2025-01-01/0-7.jsonl", 2, env("u", cust(4, "APAC"), 1000, 11), T0),
    # lines that cannot be applied
    ("oltp.shop.customers/dt=2025-01-01/0-10.jsonl", 1, "", T0),
    ("oltp.shop.customers/dt=2025-01-01/0-10.jsonl", 2, '{"value":{"op":"c","bef', T0),
    ("oltp.shop.customers/dt=2025-01-01/0-10.jsonl", 3, env("x", cust(9)), T0),
    ("oltp.shop.customers/dt=2025-01-01/0-10.jsonl", 4, env("d", None, 7000, 20), T0),
    ("oltp.shop.audit_trail/dt=2025-01-01/0-1.jsonl", 1, env("c", {"audit_id": 1}), T0),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "object_key string, line_no int, line string, "
                                         "landed_at timestamp")


def test_newest_version_wins_and_deletes_block(spark, lines):
    state = newest_per_key(usable_changes(classify_lines(lines)))
    live = {(r.pk_value, r.op, r.ts_ms, r.seq) for r in live_keys(state).collect()}
    assert live == {(1, "u", 3000, 3), (0, "r", 900, 7), (3, "c", 3000, 10), (4, "c", 1000, 12)}


def test_typed_rows_keep_nulls(spark, lines):
    live = live_keys(newest_per_key(usable_changes(classify_lines(lines))))
    rows = {r.customer_id: r for r in typed_rows(live, "customers").collect()}
    assert rows[0].acquisition_channel is None
    assert rows[1].region == "APAC"
    assert rows[3].region == "APAC"
    assert rows[1].signup_date == dt.date(1970, 1, 1) + dt.timedelta(days=20000)


def test_quarantine_reasons(spark, lines):
    got = {(r.object_key.split("/")[0], r.line_no, r.reason)
           for r in quarantined_lines(spark, "", lines).collect()}
    assert got == {("oltp.shop.customers", 1, "blank"), ("oltp.shop.customers", 2, "malformed"),
                   ("oltp.shop.customers", 3, "malformed"), ("oltp.shop.customers", 4, "no_key"),
                   ("oltp.shop.audit_trail", 1, "unknown_table")}


def test_tombstone_is_classified_not_quarantined(spark, lines):
    kinds = {r.line: r.kind for r in classify_lines(lines).collect()}
    assert kinds['{"value":null}'] == "tombstone"


@pytest.mark.parametrize("line,kind", [
    ("{}", "malformed"), ('{"other":1}', "malformed"), ('{"value":5}', "malformed"), ("[]", "malformed"),
    ("7", "malformed"), ('{"value":null} more', "malformed"), ('{"value":null}{"value":null}', "malformed"),
    ('{"value":null},{"value":null}', "malformed"), ("\t", "blank"), (None, "blank"),
    (' {"value": null} ', "tombstone"), (env("c", cust(1)) + "x", "malformed"), (env("c", cust(1)), "change")])
def test_only_one_whole_object_with_a_value_counts(spark, line, kind):
    row = spark.createDataFrame([("oltp.shop.customers/dt=2025-01-01/0-1.jsonl", 1, line, T0)],
                                "object_key string, line_no int, line string, landed_at timestamp")
    assert classify_lines(row).first().kind == kind


def test_quoted_versions_count_like_numbers(spark):
    row = spark.createDataFrame([("oltp.shop.customers/dt=2025-01-01/0-1.jsonl", 1,
                                  env("c", cust(1), ts="1000", seq="12"), T0)],
                                "object_key string, line_no int, line string, landed_at timestamp")
    found = classify_lines(row).first()
    assert (found.kind, found.ts_ms, found.seq, found.pk_value) == ("change", 1000, 12, 1)
