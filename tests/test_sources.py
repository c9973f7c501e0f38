"""The API poller (with a fake transport) and the JDBC reader (embedded in-memory Derby)."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.operators import payloads as pl
from sapwood.sources import api
from sapwood.sources.jdbc import append_jdbc_rows, read_jdbc_table
from sapwood.sources.tables import read_table

RUN = dt.datetime(2026, 3, 4, 22, 0, tzinfo=dt.timezone.utc)


def test_poll_lands_one_row_per_id_and_turns_failures_into_misses(spark):
    def fake_api(plant_id: int) -> str:
        """Made-up responses: ids 1-3 and 5 exist, id 9 is unreachable."""
        if plant_id == 9:
            raise ConnectionError("down")
        if plant_id in (1, 2, 3, 5):
            return json.dumps({"plant_id": plant_id, "name": f"Plant {plant_id}",
                               "soil_moisture": 30.0, "temperature": 20.0})
        return json.dumps({"error": "plant not found", "plant_id": plant_id})

    rows = api.poll(spark, fake_api, 1, 12, RUN, partitions=3, retries=1, backoff=0.0)
    landed = {r.requested_id: r for r in rows.collect()}
    assert sorted(landed) == list(range(1, 13))
    assert json.loads(landed[9].body)["error"].startswith("transport failed")
    status = {r.requested_id: r.status for r in pl.payload_validation(rows).collect()}
    assert [i for i, s in sorted(status.items()) if s == "ok"] == [1, 2, 3, 5]
    kept = sorted(r.requested_id for r in pl.scan_until_misses(rows, 1, 3).collect())
    assert kept == [1, 2, 3, 5]


def test_poll_finds_the_end_of_the_ids_by_itself(spark):
    def fake_api(plant_id: int) -> str:
        """Made-up responses: id 9 lies beyond three misses in a row."""
        return json.dumps({"plant_id": plant_id} if plant_id in (1, 2, 5, 9) else {"error": "plant not found"})

    rows = api.poll_until_misses(spark, fake_api, RUN, misses=3, wave=5, partitions=2)
    assert sorted(r.requested_id for r in rows.collect()) == list(range(1, 9))


def test_api_table_asks_each_id_over_its_url(spark, tmp_path):
    for plant_id in (1, 3):  # made-up responses
        (tmp_path / f"{plant_id}.json").write_text(json.dumps({"plant_id": plant_id}))
    spark.dataSource.register(api.PlantApi)
    rows = (spark.read.format("plant_api").option("url", f"file://{tmp_path}/{{id}}.json").option("run_at", RUN.isoformat())
            .options(first_id=1, last_id=4, partitions=3).load())
    assert rows.schema == schemas.PAYLOADS and rows.rdd.getNumPartitions() == 2
    assert [r.requested_id for r in pl.reject_error_payloads(rows).orderBy("requested_id").collect()] == [1, 3]
    assert {r.run_at.replace(tzinfo=dt.timezone.utc) for r in rows.collect()} == {RUN}


def test_jdbc_round_trip_with_parallel_range_reads(spark, tiny):
    url = f"jdbc:derby:memory:sapwood{uuid.uuid4().hex[:8]};create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    readings = read_table(spark, tiny, "readings")
    append_jdbc_rows(readings, url, "RECORD", properties=driver)
    bounds = readings.agg(F.min("id"), F.max("id")).first()
    back = read_jdbc_table(spark, url, "RECORD", name="readings", partition_column="ID",
                           lower=bounds[0], upper=bounds[1], num_partitions=4, properties=driver)
    assert back.rdd.getNumPartitions() == 4
    assert back.schema == readings.schema
    assert sorted(back.collect()) == sorted(readings.collect())
