"""Reruns, large tables and late data, on small rows made up for the tests."""

from __future__ import annotations

import shutil

from bioflow.operators.batches import attribute_times
from bioflow.plans import landing
from bioflow.plans.common import store
from bioflow.session import new_version_id


def test_readings_long_after_an_open_batch_began(spark):
    batches = spark.sql("""
        SELECT * FROM VALUES ('R1', 'A', timestamp'2025-01-01 00:00', timestamp'2025-01-05 00:00'),
                             ('R1', 'B', timestamp'2025-01-10 00:00', NULL),
                             ('R2', 'C', timestamp'2025-01-01 00:00', NULL),
                             ('R2', 'D', timestamp'2025-02-01 00:00', timestamp'2025-02-03 00:00')
        AS t(bioreactor_id, batch_id, start_date, end_date)""")
    events = spark.sql("""
        SELECT * FROM VALUES (1, 'R1', timestamp'2025-01-04 23:59'), (2, 'R1', timestamp'2025-01-05 00:00'),
                             (3, 'R1', timestamp'2999-01-01 00:00'), (4, 'R2', timestamp'2025-02-02 00:00'),
                             (5, 'R2', timestamp'2025-02-03 00:00'), (6, 'R2', timestamp'2024-12-31 00:00'),
                             (7, 'R3', timestamp'2025-01-01 00:00')
        AS t(n, bioreactor_id, at)""")
    found = {r["n"]: r["batch_id"] for r in attribute_times(events, "at", batches).collect()}
    assert found == {1: "A", 2: None, 3: "B", 4: "D", 5: "C", 6: None, 7: None}


def test_landing_a_table_of_part_files(spark, sf_dir, tmp_path):
    rows = spark.read.parquet(f"{sf_dir}/equipment_readings.parquet").limit(300)
    table = f"{tmp_path}/equipment_readings.parquet"
    rows.repartition(3).write.parquet(table)
    assert landing.ingest_equipment_readings(spark, str(tmp_path)).count() == 300
    rows.limit(20).coalesce(1).write.mode("append").parquet(table)
    assert landing.ingest_equipment_readings(spark, str(tmp_path)).count() == 320
    assert landing.ingest_equipment_readings(spark, str(tmp_path)).count() == 320


def test_batch_records_land_once(spark, sf_dir, tmp_path):
    shutil.copy(f"{sf_dir}/batches.parquet", tmp_path)
    accepted = landing.ingest_batch_records(spark, str(tmp_path))
    landing.ingest_batch_records(spark, str(tmp_path), as_of="2025-06-01 00:00:00")
    assert store(spark, str(tmp_path)).read_appended("bronze_batches", accepted.schema).count() == accepted.count()


def test_version_ids_sort_in_order():
    ids = [new_version_id() for _ in range(50)]
    assert [i[:21] for i in ids] == sorted(i[:21] for i in ids) and len(set(ids)) == 50
