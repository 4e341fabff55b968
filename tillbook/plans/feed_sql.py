"""The feed's acceptance rules stated in plain SQL (DuckDB dialect)."""

_TEXT = ("order_id", "customer_id", "channel", "created_at", "payment_status")


def _is_text(t: str) -> str:
    return f"coalesce({t} IN ('VARCHAR', 'NULL'), true)"


_ITEM_OK = (
    "json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' "
    "AND coalesce(json_type(e, '$.qty') IN ('NULL', 'BIGINT', 'UBIGINT'), true) "
    "AND coalesce(json_type(e, '$.sku') IN ('NULL', 'VARCHAR'), true) "
    "AND coalesce(json_type(e, '$.unit_price') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true))"
)

CLASSIFIED_CTE = (
    """
stripped AS (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM order_feed),
classified AS (
    SELECT file_name, line_no, line, s,
           CASE WHEN coalesce(s, '') = '' THEN 'blank line'
                WHEN NOT json_valid(s) THEN 'malformed JSON'
                WHEN json_type(s) <> 'OBJECT' THEN 'not an object'
                WHEN NOT ("""
    + " AND ".join(_is_text(f"json_type(s, '$.{f}')") for f in _TEXT)
    + """
                          AND coalesce(json_type(s, '$.items') IN ('ARRAY', 'NULL'), true)
                          AND coalesce(json_type(s, '$.items') <> 'ARRAY'
                                       OR list_bool_and(list_transform(json_extract(s, '$.items[*]'),
                                                        lambda e: """
    + _ITEM_OK
    + """)), true))
                THEN 'wrong type'
           END AS reason
    FROM stripped
)"""
)

ORDER_FEED_INGEST_SQL = (
    "WITH "
    + CLASSIFIED_CTE
    + """
SELECT """
    + ", ".join(f"json_extract_string(s, '$.{f}') AS {f}" for f in _TEXT)
    + """,
       from_json(json_extract(s, '$.items'), '[{"qty":"BIGINT","sku":"VARCHAR","unit_price":"DOUBLE"}]') AS items,
       file_name AS source_file, line_no - 1 AS record_pos
FROM classified WHERE reason IS NULL
"""
)

ORDER_FEED_QUARANTINE_SQL = (
    "WITH " + CLASSIFIED_CTE + "\nSELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL\n"
)
