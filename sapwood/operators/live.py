"""Live views over the fact table: latest readings, alerts, rankings, today's figures.

"Latest rows" are the readings of stored plants at each plant's greatest
non-null ``recording_taken``, with every tie kept (replayed copies included).
They are found with an aggregate (``max`` per plant, combined map-side) and a
semi-join on ``(plant_id, recording_taken)``; unlike a per-plant window this
never gathers a fast sensor's rows into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sapwood.functions.health import alert_level, health_status
from sapwood.operators.ranking import global_position


def plant_places(plants: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Plants with their origin: ``city, lat, long, country_id`` and ``country``; unmatched ids give nulls."""
    places = locations.select("location_id", "city", "lat", "long", "country_id").join(
        countries.select("country_id", "country"), "country_id", "left")
    return plants.join(places, "location_id", "left")


def plant_catalog(plants: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Every stored plant with its names, origin city, country and coordinates."""
    return plant_places(plants, locations, countries).select(
        "plant_id", "common_name", "scientific_name", "city", "country", "lat", "long")


def wide_readings(readings: DataFrame, plants: DataFrame, locations: DataFrame,
                  countries: DataFrame, botanists: DataFrame) -> DataFrame:
    """Every reading with plant, location, country and botanist attributes; nothing dropped.

    The dimensions are joined to each other first, so the fact table meets one
    plant-level table and one botanist table, each on its own key.
    """
    plant_side = plant_places(plants, locations, countries).select(
        "plant_id", "common_name", "scientific_name", "location_id", "city", "lat", "long",
        "country_id", "country")
    people = botanists.select("botanist_id", "botanist_name", "email", "phone")
    return (readings.join(plant_side, "plant_id", "left")
            .join(people, "botanist_id", "left")
            .select(*readings.columns, "common_name", "scientific_name", "location_id", "city",
                    "lat", "long", "country_id", "country", "botanist_name", "email", "phone"))


def latest_rows(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Readings of stored plants at each plant's greatest non-null time, ties kept."""
    timed = readings.filter(F.col("recording_taken").isNotNull())
    newest = (timed.groupBy("plant_id").agg(F.max("recording_taken").alias("recording_taken"))
              .join(plants.select("plant_id"), "plant_id", "left_semi"))
    return timed.join(newest, ["plant_id", "recording_taken"], "left_semi")


def _with_botanist(rows: DataFrame, botanists: DataFrame) -> DataFrame:
    return rows.join(botanists.select("botanist_id", "botanist_name"), "botanist_id", "left")


def latest_readings(readings: DataFrame, plants: DataFrame, botanists: DataFrame,
                    locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Each plant's latest reading(s) with names, botanist, city and country."""
    places = plant_places(plants, locations, countries).select(
        "plant_id", "common_name", "scientific_name", "city", "country")
    rows = _with_botanist(latest_rows(readings, plants), botanists).join(places, "plant_id", "inner")
    return rows.select("plant_id", "common_name", "scientific_name", "moisture", "temperature",
                       "recording_taken", "last_watered", "botanist_name", "city", "country")


def recent_readings(readings: DataFrame, plants: DataFrame, botanists: DataFrame) -> DataFrame:
    """Latest readings labelled with a health status, for the overview table."""
    rows = _with_botanist(latest_rows(readings, plants), botanists).join(
        plants.select("plant_id", "common_name"), "plant_id", "inner")
    return rows.select("plant_id", "common_name", "moisture", "temperature", "recording_taken",
                       "botanist_name", health_status("moisture").alias("health_status"))


def health_distribution(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """How many latest rows fall in each health status; absent statuses are omitted."""
    return (latest_rows(readings, plants)
            .groupBy(health_status("moisture").alias("health_status"))
            .agg(F.count(F.lit(1)).alias("count")))


def moisture_alerts(readings: DataFrame, plants: DataFrame, botanists: DataFrame) -> DataFrame:
    """Latest rows with moisture below the warning line, labelled 'critical' or 'warning'."""
    rows = latest_rows(readings, plants).filter(alert_level("moisture").isNotNull())
    rows = _with_botanist(rows, botanists).join(plants.select("plant_id", "common_name"), "plant_id")
    return rows.select(alert_level("moisture").alias("level"), "plant_id", "common_name",
                       "moisture", "temperature", "last_watered", "botanist_name")


def rank_by_measure(readings: DataFrame, plants: DataFrame, measure: str = "moisture") -> DataFrame:
    """Latest rows ordered by one measure, lowest first (nulls last), then plant id."""
    if measure not in ("moisture", "temperature"):
        raise ValueError(f"measure must be 'moisture' or 'temperature', not {measure!r}")
    rows = latest_rows(readings, plants).join(plants.select("plant_id", "common_name"), "plant_id")
    rows = rows.select("plant_id", "common_name", F.col(measure).alias("value"))
    return global_position(rows, "value", ["plant_id"]).select(
        "plant_id", "common_name", "value", "position")


def readings_on(readings: DataFrame, day: dt.date) -> DataFrame:
    """Readings whose ``recording_taken`` falls on calendar day ``day``.

    Stated as a half-open time range so the filter reaches the Parquet scan.
    """
    start = F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")
    end = F.expr(f"TIMESTAMP_NTZ '{(day + dt.timedelta(days=1)).isoformat()} 00:00:00'")
    ts = F.col("recording_taken")
    return readings.filter((ts >= start) & (ts < end))


def today_statistics(readings: DataFrame, as_of: dt.date) -> DataFrame:
    """One row over the raw readings of day ``as_of``; an empty day gives 0, 0 and nulls."""
    rows = readings_on(readings, as_of)
    return rows.agg(
        F.count_distinct("plant_id").cast("long").alias("total_plants"),
        F.count(F.lit(1)).cast("long").alias("total_readings"),
        F.avg(F.nanvl("moisture", F.lit(None).cast("double"))).alias("avg_moisture"),
        F.avg(F.nanvl("temperature", F.lit(None).cast("double"))).alias("avg_temperature"),
        F.min("recording_taken").alias("first_reading"),
        F.max("recording_taken").alias("latest_reading"),
    )


def driest_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` driest readings (nulls last, then by id); a distributed top-k."""
    return (readings.orderBy(F.col("moisture").asc_nulls_last(), F.col("id").asc())
            .limit(n)
            .select("id", "plant_id", "moisture", "temperature", "recording_taken"))


def plants_named(plants: DataFrame, names: Sequence[str | None] | DataFrame) -> DataFrame:
    """Stored plants whose common name is one of ``names``, exact and case-sensitive.

    ``names`` is a list, where None matches null names, or a DataFrame with a
    ``common_name`` column, matched null-safely with a semi-join.
    """
    if isinstance(names, DataFrame):
        wanted = names.select(F.col("common_name").alias("_name")).distinct()
        return plants.join(wanted, plants["common_name"].eqNullSafe(wanted["_name"]), "left_semi")
    listed = [n for n in names if n is not None]
    test = F.col("common_name").isin(listed) if listed else F.lit(False)
    if any(n is None for n in names):
        test = test | F.col("common_name").isNull()
    return plants.filter(test)


def compare_plants_today(readings: DataFrame, plants: DataFrame,
                         names: Sequence[str | None] | DataFrame, as_of: dt.date) -> DataFrame:
    """Readings on ``as_of`` of every plant carrying any of ``names``, in time order."""
    chosen = plants_named(plants, names).select("plant_id", "common_name")
    return (readings_on(readings, as_of).join(chosen, "plant_id", "inner")
            .select("id", "plant_id", "common_name", "recording_taken", "moisture", "temperature")
            .orderBy("recording_taken", "id"))


def plant_profile(readings: DataFrame, plants: DataFrame, locations: DataFrame,
                  countries: DataFrame, botanists: DataFrame) -> DataFrame:
    """Per distinct common name: its lowest-id plant, origin, latest reading and status.

    The latest reading breaks time ties by the smallest reading id; plants
    without readings keep null reading fields.
    """
    places = plant_places(plants, locations, countries)
    first = (places.filter(F.col("common_name").isNotNull())
             .groupBy("common_name")
             .agg(F.min("plant_id").alias("plant_id")))
    chosen = first.join(places.drop("common_name"), "plant_id", "inner")
    newest = (readings.filter(F.col("recording_taken").isNotNull())
              .join(chosen.select("plant_id"), "plant_id", "left_semi")
              .groupBy("plant_id")
              .agg(F.max(F.struct("recording_taken", (-F.col("id")).alias("neg_id"), "moisture",
                                  "temperature", "last_watered", "botanist_id")).alias("_r")))
    reading = _with_botanist(newest.select("plant_id", "_r.*").drop("neg_id"), botanists)
    out = chosen.join(reading, "plant_id", "left")
    return out.select(
        "common_name", "plant_id", "scientific_name", "city", "country", "lat", "long",
        "recording_taken", "moisture", "temperature", "last_watered", "botanist_name",
        F.when(F.col("recording_taken").isNotNull(), health_status("moisture")).alias("health_status"))


def default_peers(plants: DataFrame, name: str | Column | None, n: int = 2) -> DataFrame:
    """The first ``n`` plants by id whose common name is not exactly ``name``.

    A null name equals nothing, so plants without a name are always offered.
    """
    chosen = name if isinstance(name, Column) else F.lit(name).cast("string")
    others = plants.filter(~F.coalesce(F.col("common_name") == chosen, F.lit(False)))
    top = others.orderBy("plant_id").limit(n).select("plant_id", "common_name")
    return top.select(F.row_number().over(Window.orderBy("plant_id")).cast("long").alias("position"),
                      "plant_id", "common_name")
