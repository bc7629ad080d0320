"""Recall scoping on small batch records made up for the test."""

from __future__ import annotations

from bioflow.operators.records import batch_genealogy


def test_lot_outcomes(spark):
    usage = spark.sql("""
        SELECT * FROM VALUES ('L1', 'A', 'Salt', timestamp'2025-01-03 10:00', date'2025-01-03'),
                             ('L1', 'A', 'Feed', timestamp'2025-01-02 10:00', date'2025-01-03'),
                             ('L1', 'B', 'Salt', timestamp'2025-01-04 00:00', date'2025-01-03'),
                             ('L1', 'X', 'Salt', timestamp'2025-01-01 00:00', NULL),
                             ('l1', 'A', 'Salt', timestamp'2025-01-01 00:00', NULL)
        AS t(lot_number, batch_id, material_name, used_at, expiry_date)""")
    batches = spark.sql("""
        SELECT * FROM VALUES ('A', 'P', 'In Progress', CAST(NULL AS boolean), timestamp'2025-01-01 00:00'),
                             ('A', 'P', 'Released', false, timestamp'2025-02-01 00:00'),
                             ('B', 'Q', 'Rejected', true, timestamp'2025-02-01 00:00')
        AS t(batch_id, product_name, status, contamination_confirmed, updated_at)""")
    tests = spark.sql("""
        SELECT 'B' AS batch_id, 'Purity' AS test_name, 'T1' AS test_id, 80.0D AS result_value,
               95.0D AS specification_min, CAST(NULL AS double) AS specification_max,
               timestamp'2025-01-20 00:00' AS tested_at""")
    found = {(r["lot_number"], r["batch_id"]): tuple(r)[2:] for r in batch_genealogy(usage, batches, tests).collect()}
    assert set(found) == {("L1", "A"), ("L1", "B"), ("L1", "X"), ("l1", "A")}
    a, b, x = (found["L1", k] for k in "ABX")
    assert a[0] == ["Feed", "Salt"] and a[1].day == 2 and a[2:7] == (False, "P", "Released", None, False)
    assert b[2:7] == (True, "Q", "Rejected", False, True)
    assert x[2:7] == (False, None, None, None, None)
    assert a[7:] == b[7:] == x[7:] == (3, 1, 1) and found["l1", "A"][7:] == (1, 0, 0)
