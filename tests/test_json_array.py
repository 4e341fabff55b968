"""One JSON array file gives the same records wherever it is cut. All values are made up."""

import json

import pytest

from tillbook.sources.json_array import read_json_array

TRICKY = ['}, {"order_id": "no"}, {', "\\", '\\"', '"', "[]", "a\nb\t", "é 日 \U0001f600", "\\\\\\", "", None, "{", "}"]


def _record(k, text):
    items = [None, [], [{"qty": k, "sku": text, "unit_price": 1.5}, {"qty": None, "sku": "{", "unit_price": None}]][k % 3]
    return {"order_id": f"O{k}", "customer_id": text, "channel": "web", "created_at": None, "payment_status": "paid", "items": items}


RECORDS = [_record(k, text) for k, text in enumerate(TRICKY)]


def _write(folder, text):
    with open(f"{folder}/orders.json", "w", encoding="utf-8") as file:
        file.write(text)
    return f"{folder}/orders.json"


@pytest.mark.parametrize(("part_bytes", "indent", "ascii_only"), [(7, None, False), (64, 2, True), (333, None, True), (1 << 20, None, False)])
def test_same_records_for_any_cut(spark, scratch, part_bytes, indent, ascii_only):
    some = RECORDS[:4] if part_bytes < 10 else RECORDS
    path = _write(scratch, " \n" + json.dumps(some, indent=indent, ensure_ascii=ascii_only) + "\n")
    rows = sorted(read_json_array(spark, path, part_bytes=part_bytes).collect())
    assert [r.position for r in rows] == list(range(len(some)))
    assert [{k: v for k, v in r.asDict(recursive=True).items() if k != "position"} for r in rows] == some


@pytest.mark.parametrize("text", ['[{"order_id": "a"}', '[{"order_id": "a"', '{"order_id": "a"}', "[1, 2]", '[{"order_id": "a"} 5]', "", '[{}, 3, {}]', '[{}] x', '[{"items": 7}]'])
def test_other_files_fail_by_name(spark, scratch, text):
    path = _write(scratch, text)
    with pytest.raises(Exception, match="orders.json"):
        read_json_array(spark, path, part_bytes=9).collect()


def test_empty_array_and_missing_file(spark, scratch):
    assert read_json_array(spark, _write(scratch, " [ ] ")).count() == 0
    with pytest.raises(FileNotFoundError, match="none.json"):
        read_json_array(spark, f"{scratch}/none.json")


def test_small_ranges_share_tasks(spark, scratch):
    path = _write(scratch, json.dumps([{"order_id": f"O{k}"} for k in range(500)]))
    read = read_json_array(spark, path, part_bytes=20)
    assert read.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted((r.position, r.order_id) for r in read.collect()) == [(k, f"O{k}") for k in range(500)]
