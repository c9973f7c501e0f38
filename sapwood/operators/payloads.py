"""Operators over landed API payloads: validate, keep hits, flatten, scan cutoff.

A landed payload row is ``(run_at, requested_id, fetched_at, body)``: one API
call of one poll run.  Exact repeated rows (a run landed twice) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapwood.functions import payload as pj

START_ID = 1
MISS_LIMIT = 50

PAYLOAD_KEY = ("run_at", "requested_id", "fetched_at")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with exact repeats removed (combined map-side before the shuffle)."""
    return payloads.select("run_at", "requested_id", "fetched_at", "body").distinct()


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Every distinct payload row with its status and, for error rows, the error text."""
    rows = distinct_payloads(payloads).withColumn("status", pj.payload_status(F.col("body")))
    return rows.select(*PAYLOAD_KEY, "status",
                       F.when(F.col("status") == "error", pj.error_reason(F.col("body"))).alias("reason"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct payload rows that are not usable, with status and reason, for quarantine."""
    rows = distinct_payloads(payloads).withColumn("status", pj.payload_status(F.col("body")))
    return rows.filter(F.col("status") != "ok").select(
        *PAYLOAD_KEY, "body", "status",
        F.when(F.col("status") == "error", pj.error_reason(F.col("body"))).alias("reason"))


def reject_error_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct payload rows whose body is a JSON object with keys and no ``error`` key."""
    return distinct_payloads(payloads).filter(pj.is_hit(F.col("body")))


def flatten_payloads(hits: DataFrame) -> DataFrame:
    """One flat, typed row per hit payload, renamed as the ingest expects.

    The body is parsed once into a struct whose leaves are raw text (nested
    objects included), and once into a key map to see which keys are present.
    Times stay raw text here; ``normalize_timestamps`` parses them.
    """
    parsed = hits.select(*PAYLOAD_KEY, pj.body_keys(F.col("body")).alias("_k"),
                         pj.parse_nested_body(F.col("body")).alias("_p"))
    p, keys = F.col("_p"), F.col("_k")
    botanist, origin = p["botanist"], p["origin_location"]
    return parsed.select(
        *PAYLOAD_KEY,
        pj.json_long(p["plant_id"]).alias("plant_id"),
        p["name"].alias("common_name"),
        pj.scientific_names(keys, p["scientific_name"]).alias("scientific_name"),
        pj.json_number(p["soil_moisture"]).alias("moisture"),
        pj.json_number(p["temperature"]).alias("temperature"),
        p["last_watered"].alias("last_watered"),
        p["recording_taken"].alias("recording_taken"),
        pj.first_of_list(botanist["name"]).alias("botanist_name"),
        botanist["email"].alias("email"),
        botanist["phone"].alias("phone"),
        origin["city"].alias("city"),
        origin["country"].alias("country"),
        pj.json_number(origin["latitude"]).alias("lat"),
        pj.json_number(origin["longitude"]).alias("long"),
    )


def with_parsed_times(flat: DataFrame) -> DataFrame:
    """Flat payload rows with both time fields parsed to second-precision naive timestamps."""
    return (flat.withColumn("recording_taken", pj.naive_timestamp(F.col("recording_taken")))
                .withColumn("last_watered", pj.naive_timestamp(F.col("last_watered"))))


def normalize_timestamps(hits: DataFrame) -> DataFrame:
    """Per hit: its key and both times parsed (fractions cut, no zone applied)."""
    parsed = hits.select("requested_id", "fetched_at", pj.parse_body(F.col("body")).alias("_p"))
    return parsed.select("requested_id", "fetched_at",
                         pj.naive_timestamp(F.col("_p.recording_taken")).alias("recording_taken"),
                         pj.naive_timestamp(F.col("_p.last_watered")).alias("last_watered"))


def scan_until_misses(payloads: DataFrame, start_id: int = START_ID,
                      misses: int = MISS_LIMIT) -> DataFrame:
    """Per run, the hit ids an upward walk from ``start_id`` keeps before ``misses`` misses in a row.

    The walk is evaluated without ordering a run's ids.  Ids are cut into
    buckets of ``misses`` consecutive ids; two hits in one bucket are never
    ``misses`` apart, so the walk can only stop between the last hit of a
    bucket and the first hit of the next bucket, or when the next bucket is
    empty.  Per-bucket minimum and maximum (an aggregate), one equi-join of
    each bucket to its successor and a ``min`` per run give the last kept id;
    a run whose first hit lies ``misses`` or more ids past the start keeps none.
    """
    k = misses
    hits = (payloads.filter(pj.is_hit(F.col("body")) & (F.col("requested_id") >= start_id))
            .select("run_at", "requested_id").distinct())
    buckets = (hits.withColumn("_b", F.floor(F.col("requested_id") / k))
               .groupBy("run_at", "_b").agg(F.min("requested_id").alias("_lo"),
                                            F.max("requested_id").alias("_hi")))
    following = buckets.select("run_at", (F.col("_b") - 1).alias("_b"), F.col("_lo").alias("_next"))
    stop_here = F.col("_next").isNull() | (F.col("_next") - F.col("_hi") - 1 >= k)
    stops = (buckets.join(following, ["run_at", "_b"], "left")
             .groupBy("run_at")
             .agg(F.min(F.when(stop_here, F.col("_hi"))).alias("_last"),
                  F.min("_lo").alias("_first")))
    reachable = stops.filter(F.col("_first") - F.lit(start_id) < k)
    return (hits.join(reachable, "run_at", "inner")
            .filter(F.col("requested_id") <= F.col("_last"))
            .select("run_at", "requested_id"))


def scanned_hits(payloads: DataFrame, start_id: int = START_ID, misses: int = MISS_LIMIT) -> DataFrame:
    """The hit payload rows the scan keeps (every usable response of a kept id)."""
    kept = scan_until_misses(payloads, start_id, misses)
    return reject_error_payloads(payloads).join(kept, ["run_at", "requested_id"], "left_semi")
