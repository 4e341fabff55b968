"""Feed lines: which are accepted, what they parse to, and why others are set aside.
The lines are made up for the test."""

import pytest

from tillbook.plans.feed import ingest_feed

GOOD = '{"order_id": "O1", "customer_id": "C1", "channel": "web", "created_at": "2025-03-01 10:00:00", "payment_status": "paid", "items": [{"sku": "S1", "qty": 2, "unit_price": 4}]}'

CASES = [
    (GOOD, None),
    ("  " + GOOD + "  ", None),
    ("{}", None),
    ('{"items": [null, {"qty": 1}], "coupon": "X"}', None),
    ('{"payment_status": "paid", "order_id": "O\\u00e9", "items": null}', None),
    ('{"order_id": "Oé€"}', None),
    ("", "blank line"),
    ("   ", "blank line"),
    ("null", "not an object"),
    ("[]", "not an object"),
    ('[{"order_id": "O1"}]', "not an object"),
    ("plain text", "malformed JSON"),
    ('{"order_id": "O1", "items": [{"qty": 1', "malformed JSON"),
    ('{"order_id": "O1"} trailing', "malformed JSON"),
    ('{"order_id": "O1"}{"order_id": "O2"}', "malformed JSON"),
    ('{"order_id": 5}', "wrong type"),
    ('{"order_id": true}', "wrong type"),
    ('{"items": [{"qty": "2"}]}', "wrong type"),
    ('{"items": [{"qty": 1.0}]}', "wrong type"),
    ('{"items": [{"unit_price": "3,50"}]}', "wrong type"),
    ('{"items": [{"unit_price": "3.50"}]}', "wrong type"),
    ('{"items": {"qty": 1}}', "wrong type"),
    ('{"items": [5]}', "wrong type"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    feed = spark.createDataFrame(
        [("feed/orders_2025-03-01.jsonl", i + 1, line) for i, (line, _) in enumerate(CASES)],
        "file_name string, line_no bigint, line string",
    )
    accepted, quarantined = ingest_feed(feed)
    return accepted.collect(), quarantined.collect()


def test_every_line_lands_once(parsed):
    accepted, quarantined = parsed
    assert len(accepted) + len(quarantined) == len(CASES)
    got = {r.record_pos + 1: None for r in accepted} | {r.line_no: r.reason for r in quarantined}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(CASES)}


def test_values(parsed):
    accepted, _ = parsed
    first = next(r for r in accepted if r.record_pos == 0)
    assert (first.order_id, first.customer_id, first.payment_status) == ("O1", "C1", "paid")
    assert [tuple(i) for i in first.items] == [(2, "S1", 4.0)]
    assert first.source_file == "feed/orders_2025-03-01.jsonl"
    empty = next(r for r in accepted if r.record_pos == 2)
    assert all(empty[c] is None for c in ("order_id", "items"))
    nulls = next(r for r in accepted if r.record_pos == 3)
    assert nulls.items[0] is None and nulls.items[1].qty == 1
    escaped = next(r for r in accepted if r.record_pos == 4)
    assert escaped.order_id == "Oé"


def test_feed_files_read_line_by_line(spark, scratch):
    from tillbook.sources.files import read_feed_files

    # made-up feed files: a blank line and a truncated line among valid ones
    import os

    os.makedirs(f"{scratch}/feed/shard0")
    with open(f"{scratch}/feed/shard0/orders_2025-03-02.jsonl", "w", encoding="utf-8") as f:
        f.write(GOOD + "\n\n" + '{"order_id": "O2"' + "\n" + '{"order_id": "O3"}' + "\n")
    lines = read_feed_files(spark, f"{scratch}/feed")
    got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    assert got == [(1, GOOD), (2, ""), (3, '{"order_id": "O2"'), (4, '{"order_id": "O3"}')]
    accepted, quarantined = ingest_feed(lines)
    assert sorted(r.record_pos for r in accepted.collect()) == [0, 3]
    assert sorted(r.reason for r in quarantined.collect()) == ["blank line", "malformed JSON"]


def test_feed_files_written_as_tables(spark, scratch):
    import os

    from tillbook.plans.feed import run_feed_ingest

    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/orders_2025-03-03.jsonl", "w", encoding="utf-8") as f:
        f.write("\n".join(line for line, _ in CASES) + "\n")
    ok, bad = run_feed_ingest(spark, f"{scratch}/feed", f"{scratch}/out")
    want_ok = sum(reason is None for _, reason in CASES)
    assert (ok, bad) == (want_ok, len(CASES) - want_ok)
    assert spark.read.parquet(f"{scratch}/out/order_records").count() == want_ok
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == len(CASES) - want_ok
    ok2, bad2 = run_feed_ingest(spark, f"{scratch}/feed", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/order_records").count() == want_ok


def test_stored_lines_are_not_parsed_again(spark):
    lines = spark.createDataFrame([("f.jsonl", 1, '{"order_id": "O1"}'), ("f.jsonl", 2, "no JSON")], "file_name string, line_no long, line string")
    for once in (False, True):
        accepted, quarantined = ingest_feed(lines, parse_once=once)
        for df in (accepted, quarantined):
            assert ("parseJson" in df._jdf.queryExecution().optimizedPlan().toString()) != once
        assert [r.order_id for r in accepted.collect()] == ["O1"] and [r.line_no for r in quarantined.collect()] == [2]
