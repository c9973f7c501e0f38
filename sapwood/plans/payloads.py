"""Named queries over landed API payloads: validation, flattening, scan and dimensions.

Payloads are read from ``<root>/plant_payloads`` with the declared schema.
``*_SQL`` constants state the same results in SQL (DuckDB dialect) over a view
named ``plant_payloads`` (and the stored tables where needed).  DuckDB's JSON
reader rejects a bare ``NaN`` token, so the SQL turns such tokens into
``null`` before parsing, which is the meaning the queries give them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.operators import dimensions as dims
from sapwood.operators import payloads as pl
from sapwood.session import new_run_dir
from sapwood.sources.tables import read_store, read_table


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The landed payload rows under ``root``, with the declared schema."""
    return read_table(spark, root, "plant_payloads", schemas.PAYLOADS)


def _flat_hits(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_payloads(pl.reject_error_payloads(read_payloads(spark, root)))


def _scanned_flat(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_payloads(pl.scanned_hits(read_payloads(spark, root)))


_CLASSIFIED_SQL = r"""
WITH p AS (SELECT DISTINCT run_at, requested_id, fetched_at, body FROM plant_payloads),
q AS (
    SELECT *, trim(body) AS t,
           regexp_replace(trim(body), '([:\[,]\s*)NaN(\s*[,\]}])', '\1null\2', 'g') AS j
    FROM p
),
c AS (
    SELECT *,
           CASE WHEN body IS NULL OR t = '' OR t = 'null' THEN 'empty'
                WHEN NOT json_valid(j) THEN 'malformed'
                WHEN json_type(j) = 'ARRAY' AND json_array_length(j) = 0 THEN 'empty'
                WHEN json_type(j) <> 'OBJECT' THEN 'malformed'
                WHEN len(json_keys(j)) = 0 THEN 'empty'
                WHEN list_contains(json_keys(j), 'error') THEN 'error'
                ELSE 'ok' END AS status
    FROM q
)
"""

PAYLOAD_VALIDATION_SQL = _CLASSIFIED_SQL + """
SELECT run_at, requested_id, fetched_at, status,
       CASE WHEN status = 'error' THEN j ->> '$.error' END AS reason
FROM c
"""

REJECT_ERROR_PAYLOADS_SQL = _CLASSIFIED_SQL + """
SELECT run_at, requested_id, fetched_at, body FROM c WHERE status = 'ok'
"""


def _number(path: str) -> str:
    return (f"CASE WHEN isnan(TRY_CAST(j ->> '{path}' AS DOUBLE)) THEN NULL "
            f"ELSE TRY_CAST(j ->> '{path}' AS DOUBLE) END")


_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?)$"


def _time(path: str) -> str:
    return (f"date_trunc('second', TRY_CAST(NULLIF(regexp_extract(j ->> '{path}', '{_TIME_PATTERN}', 1), '') "
            f"AS TIMESTAMP))")


_FLAT_COLUMNS_SQL = f"""
    SELECT run_at, requested_id, fetched_at,
           TRY_CAST(j ->> '$.plant_id' AS BIGINT) AS plant_id,
           j ->> '$.name' AS common_name,
           CASE WHEN NOT list_contains(json_keys(j), 'scientific_name') THEN []::VARCHAR[]
                WHEN json_type(j, '$.scientific_name') = 'NULL' THEN NULL
                WHEN json_type(j, '$.scientific_name') = 'ARRAY'
                    THEN from_json(j -> '$.scientific_name', '["VARCHAR"]')
                ELSE [j ->> '$.scientific_name'] END AS scientific_name,
           {_number('$.soil_moisture')} AS moisture,
           {_number('$.temperature')} AS temperature,
           j ->> '$.last_watered' AS last_watered,
           j ->> '$.recording_taken' AS recording_taken,
           CASE WHEN json_type(j, '$.botanist.name') = 'ARRAY'
                THEN CASE WHEN json_array_length(j, '$.botanist.name') = 0 THEN ''
                          ELSE j ->> '$.botanist.name[0]' END
                ELSE j ->> '$.botanist.name' END AS botanist_name,
           j ->> '$.botanist.email' AS email,
           j ->> '$.botanist.phone' AS phone,
           j ->> '$.origin_location.city' AS city,
           j ->> '$.origin_location.country' AS country,
           {_number('$.origin_location.latitude')} AS lat,
           {_number('$.origin_location.longitude')} AS long,
           {_time('$.recording_taken')} AS recording_ts,
           {_time('$.last_watered')} AS watered_ts
    FROM c WHERE status = 'ok'
"""

_FLAT_SQL = _CLASSIFIED_SQL + f", flat AS ({_FLAT_COLUMNS_SQL})\n"

FLATTEN_PAYLOADS_SQL = _FLAT_SQL + """
SELECT run_at, requested_id, fetched_at, plant_id, common_name, scientific_name, moisture,
       temperature, last_watered, recording_taken, botanist_name, email, phone, city, country,
       lat, long
FROM flat
"""

NORMALIZE_TIMESTAMPS_SQL = _FLAT_SQL + """
SELECT requested_id, fetched_at, recording_ts AS recording_taken, watered_ts AS last_watered FROM flat
"""

_SCAN_SQL = """,
hits AS (SELECT DISTINCT run_at, requested_id FROM c WHERE status = 'ok' AND requested_id >= 1),
gaps AS (
    SELECT run_at, requested_id,
           requested_id - coalesce(lag(requested_id) OVER (PARTITION BY run_at ORDER BY requested_id), 0)
               - 1 AS gap
    FROM hits
),
cuts AS (SELECT run_at, min(requested_id) AS cut FROM gaps WHERE gap >= 50 GROUP BY run_at),
kept AS (
    SELECT g.run_at, g.requested_id FROM gaps g LEFT JOIN cuts USING (run_at)
    WHERE cuts.cut IS NULL OR g.requested_id < cuts.cut
),
scanned AS (SELECT f.* FROM flat f JOIN kept USING (run_at, requested_id))
"""

SCAN_UNTIL_MISSES_SQL = _FLAT_SQL + _SCAN_SQL + "SELECT run_at, requested_id FROM kept"

DIM_COUNTRY_SQL = _FLAT_SQL + "SELECT DISTINCT country FROM flat"

DIM_BOTANIST_SQL = _FLAT_SQL + """
SELECT botanist_name, email, left(phone, 20) AS phone
FROM (SELECT DISTINCT botanist_name, email, phone FROM flat)
"""

DIM_LOCATION_SQL = _FLAT_SQL + "SELECT DISTINCT city, lat, long, country FROM flat"

_FIRST_NAME = "CASE WHEN len(scientific_name) = 0 THEN '' ELSE scientific_name[1] END"

DIM_PLANT_SQL = _FLAT_SQL + f"""
SELECT DISTINCT plant_id, {_FIRST_NAME} AS scientific_name, common_name, city FROM flat
"""

RESOLVE_READINGS_SQL = _FLAT_SQL + """,
names AS (SELECT botanist_name, min(botanist_id) AS botanist_id FROM botanists GROUP BY botanist_name)
SELECT f.requested_id, f.fetched_at, f.plant_id, f.recording_ts AS recording_taken, f.moisture,
       f.temperature, f.watered_ts AS last_watered, n.botanist_id
FROM flat f JOIN names n ON f.botanist_name IS NOT DISTINCT FROM n.botanist_name
WHERE f.plant_id IS NOT NULL
"""

# New members: ids are max(stored id) + position in key order, nulls last;
# when a key's hits disagree, its earliest hit (fetched_at, requested_id) wins.
NEW_MEMBERS_SQL = _FLAT_SQL + _SCAN_SQL + f""",
nc AS (
    SELECT CAST((SELECT coalesce(max(country_id), 0) FROM countries)
                + row_number() OVER (ORDER BY country NULLS LAST) AS BIGINT) AS country_id, country
    FROM (SELECT DISTINCT country FROM scanned s
          WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.country IS NOT DISTINCT FROM s.country))
),
early AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at, requested_id) AS k_city,
              row_number() OVER (PARTITION BY plant_id ORDER BY fetched_at, requested_id) AS k_plant,
              row_number() OVER (PARTITION BY botanist_name ORDER BY fetched_at, requested_id) AS k_botanist
    FROM scanned
),
fresh_locations AS (
    SELECT city, lat, long, country FROM early e
    WHERE k_city = 1 AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.city IS NOT DISTINCT FROM e.city)
),
nl AS (
    SELECT CAST((SELECT coalesce(max(location_id), 0) FROM locations)
                + row_number() OVER (ORDER BY city NULLS LAST) AS BIGINT) AS location_id,
           city, lat, long,
           coalesce((SELECT min(c.country_id) FROM countries c WHERE c.country IS NOT DISTINCT FROM f.country),
                    (SELECT n.country_id FROM nc n WHERE n.country IS NOT DISTINCT FROM f.country)) AS country_id
    FROM fresh_locations f
),
np AS (
    SELECT plant_id, {_FIRST_NAME} AS scientific_name, common_name,
           coalesce((SELECT min(l.location_id) FROM locations l WHERE l.city IS NOT DISTINCT FROM e.city),
                    (SELECT n.location_id FROM nl n WHERE n.city IS NOT DISTINCT FROM e.city)) AS location_id
    FROM early e
    WHERE k_plant = 1 AND plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM plants)
),
nb AS (
    SELECT CAST((SELECT coalesce(max(botanist_id), 0) FROM botanists)
                + row_number() OVER (ORDER BY botanist_name NULLS LAST) AS BIGINT) AS botanist_id,
           botanist_name, email, left(phone, 20) AS phone
    FROM early e
    WHERE k_botanist = 1
      AND NOT EXISTS (SELECT 1 FROM botanists b WHERE b.botanist_name IS NOT DISTINCT FROM e.botanist_name)
)
"""

NEW_COUNTRIES_SQL = NEW_MEMBERS_SQL + "SELECT * FROM nc"
NEW_LOCATIONS_SQL = NEW_MEMBERS_SQL + "SELECT * FROM nl"
NEW_PLANTS_SQL = NEW_MEMBERS_SQL + "SELECT * FROM np"
NEW_BOTANISTS_SQL = NEW_MEMBERS_SQL + "SELECT * FROM nb"


def validate(payloads: DataFrame, quarantine: str) -> DataFrame:
    """Classify payloads and write the rejected ones, with body and reason, to a new table ``quarantine``."""
    pl.rejected_payloads(payloads).write.parquet(quarantine)
    return pl.payload_validation(payloads)


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed payload classified as ok, error, empty or malformed.

    Rejected payloads are written to a new quarantine folder under the shared folder.
    """
    return validate(read_payloads(spark, root), new_run_dir(spark, "quarantine"))


def reject_error_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The usable payload rows: JSON objects with keys and no error key."""
    return pl.reject_error_payloads(read_payloads(spark, root))


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each usable payload as one flat, typed, renamed row."""
    return _flat_hits(spark, root)


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each usable payload's two time fields as second-precision naive timestamps."""
    return pl.normalize_timestamps(pl.reject_error_payloads(read_payloads(spark, root)))


def scan_until_misses(spark: SparkSession, root: str) -> DataFrame:
    """Per poll run, the hit ids the API walk keeps before 50 misses in a row."""
    return pl.scan_until_misses(read_payloads(spark, root))


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries named by the usable payloads."""
    return dims.dim_country(_flat_hits(spark, root))


def dim_botanist(spark: SparkSession, root: str) -> DataFrame:
    """Distinct botanist contact rows named by the usable payloads."""
    return dims.dim_botanist(_flat_hits(spark, root))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Distinct locations named by the usable payloads."""
    return dims.dim_location(_flat_hits(spark, root))


def dim_plant(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plants named by the usable payloads."""
    return dims.dim_plant(_flat_hits(spark, root))


def resolve_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable payload as a fact row with its botanist id resolved by name."""
    flat = pl.with_parsed_times(_flat_hits(spark, root))
    rows = dims.resolve_botanists(flat, read_table(spark, root, "botanists"))
    return rows.select("requested_id", "fetched_at", "plant_id", "recording_taken", "moisture",
                       "temperature", "last_watered", "botanist_id")


def new_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries in the scanned hits that the country table lacks, with new ids."""
    return dims.new_countries(_scanned_flat(spark, root), read_table(spark, root, "countries"))


def new_locations(spark: SparkSession, root: str) -> DataFrame:
    """Cities in the scanned hits that the location table lacks, with new ids."""
    s = read_store(spark, root)
    flat = _scanned_flat(spark, root)
    added = dims.new_countries(flat, s.countries)
    return dims.new_locations(flat, s.locations, s.countries, added)


def new_plants(spark: SparkSession, root: str) -> DataFrame:
    """Plant ids in the scanned hits that the plant table lacks, with names and location ids."""
    s = read_store(spark, root)
    flat = _scanned_flat(spark, root)
    added_countries = dims.new_countries(flat, s.countries)
    added_locations = dims.new_locations(flat, s.locations, s.countries, added_countries)
    return dims.new_plants(flat, s.plants, s.locations, added_locations)


def new_botanists(spark: SparkSession, root: str) -> DataFrame:
    """Botanists in the scanned hits whose name the botanist table lacks, with new ids."""
    return dims.new_botanists(_scanned_flat(spark, root), read_table(spark, root, "botanists"))


def count_rows(df: DataFrame, label: str) -> DataFrame:
    """One row ``(dimension, rows_added)`` counting ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows_added")).select(
        F.lit(label).alias("dimension"), "rows_added")
