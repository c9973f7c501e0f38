"""Declared schemas of the stored tables, the landed payloads and the archive.

Ids are 64-bit, measures are doubles and times carry no zone, as the store
declares them.  The string limits are the store's declared column lengths.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


COUNTRIES = _schema(("country_id", LongType()), ("country", StringType()))

LOCATIONS = _schema(
    ("location_id", LongType()),
    ("city", StringType()),
    ("country_id", LongType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
)

PLANTS = _schema(
    ("plant_id", LongType()),
    ("scientific_name", StringType()),
    ("common_name", StringType()),
    ("location_id", LongType()),
)

BOTANISTS = _schema(
    ("botanist_id", LongType()),
    ("botanist_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
)

READINGS = _schema(
    ("id", LongType()),
    ("plant_id", LongType()),
    ("recording_taken", TimestampNTZType()),
    ("moisture", DoubleType()),
    ("temperature", DoubleType()),
    ("last_watered", TimestampNTZType()),
    ("botanist_id", LongType()),
)

PAYLOADS = _schema(
    ("run_at", TimestampType()),
    ("requested_id", LongType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

SUMMARY = _schema(
    ("plant_id", LongType()),
    ("common_name", StringType()),
    ("scientific_name", StringType()),
    ("avg_temperature", DoubleType()),
    ("avg_moisture", DoubleType()),
    ("temperature_outliers", LongType()),
    ("moisture_outliers", LongType()),
)

ARCHIVE_PARTITIONS = ("partition_0", "partition_1", "partition_2")

ARCHIVE = StructType(
    SUMMARY.fields + [StructField(name, StringType(), True) for name in ARCHIVE_PARTITIONS]
)

# The five stored tables by name, in the order the store declares them.
STORED_TABLES = {
    "countries": COUNTRIES,
    "locations": LOCATIONS,
    "plants": PLANTS,
    "botanists": BOTANISTS,
    "readings": READINGS,
}

# Primary key of each stored table.
PRIMARY_KEYS = {
    "countries": "country_id",
    "locations": "location_id",
    "plants": "plant_id",
    "botanists": "botanist_id",
    "readings": "id",
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("locations", "country_id", "countries", "country_id"),
    ("plants", "location_id", "locations", "location_id"),
    ("readings", "plant_id", "plants", "plant_id"),
    ("readings", "botanist_id", "botanists", "botanist_id"),
)

# Declared maximum string lengths, in characters: (table, column, limit).
STRING_LIMITS = (
    ("countries", "country", 255),
    ("locations", "city", 255),
    ("plants", "scientific_name", 255),
    ("plants", "common_name", 255),
    ("botanists", "botanist_name", 255),
    ("botanists", "email", 255),
    ("botanists", "phone", 20),
)

# The JSON document one plant's API call returns.  Numbers that may arrive
# quoted and lists that may arrive as bare strings are read as strings here and
# typed afterwards, so no value is silently lost to a type mismatch.
PAYLOAD_BODY = _schema(
    ("plant_id", StringType()),
    ("name", StringType()),
    ("scientific_name", StringType()),
    ("soil_moisture", StringType()),
    ("temperature", StringType()),
    ("last_watered", StringType()),
    ("recording_taken", StringType()),
    ("botanist", StringType()),
    ("origin_location", StringType()),
    ("error", StringType()),
)

BOTANIST_OBJECT = _schema(("name", StringType()), ("email", StringType()), ("phone", StringType()))

LOCATION_OBJECT = _schema(
    ("city", StringType()),
    ("country", StringType()),
    ("latitude", StringType()),
    ("longitude", StringType()),
)

STRING_LIST = ArrayType(StringType())

# The same document with its two objects read as structs of raw text.
PAYLOAD_NESTED = StructType([
    StructField(f.name, BOTANIST_OBJECT if f.name == "botanist"
                else LOCATION_OBJECT if f.name == "origin_location" else f.dataType, True)
    for f in PAYLOAD_BODY.fields
])
