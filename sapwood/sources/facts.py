"""The fact table of a store: folders of readings, and small versions that say which of them count.

Data folders are written once and never changed.  A *version* is a small JSON file that names the
folders in use, with the batch and day of their rows, and the next free reading id.  Every change
writes the next version; the first writer of a number wins and the other one tries again on top of
it.  So an ingest and the archive can work on one table at once, readers always see a whole
version, and neither copies what the other has written:

* an ingest writes its own rows, laid out by day, and adds their folders;
* a purge drops the folders of the purged days and writes no data at all;
* reading ids are handed out in blocks that the versions count, so none is given twice, even if
  the readings that had it are gone.

An existing table can be adopted where it lies.  Its days are dropped from it by name, and its
files stay as they are.  Folders no version uses any more may be removed by the storage's own rules.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sapwood import schemas
from sapwood.session import new_run_dir
from sapwood.sources.files import child_names, create_text, read_text

NO_DAY = "none"  # readings without a time
_VERSIONS_PER_FOLDER = 1000  # bounds what is listed to find the newest


@dataclass(frozen=True)
class Part:
    """A folder of readings: all of one day, or of many days if ``day`` is None."""

    path: str
    batch: str
    day: str | None
    dropped: tuple[str, ...] = ()


@dataclass(frozen=True)
class Purge:
    """Days to purge from some parts, once their summaries are ``written``."""

    days: tuple[str, ...]
    paths: tuple[str, ...]
    readings: int
    written: bool = False


@dataclass(frozen=True)
class Version:
    number: int = 0
    next_id: int = 1
    parts: tuple[Part, ...] = ()
    purge: Purge | None = None


def _folder(root: str) -> str:
    return f"{root.rstrip('/')}/readings/_versions"


def _parse(text: str) -> Version:
    held = json.loads(text)
    parts = tuple(Part(p["path"], p["batch"], p["day"], tuple(p["dropped"])) for p in held["parts"])
    purge = held["purge"] and Purge(tuple(held["purge"]["days"]), tuple(held["purge"]["paths"]),
                                    held["purge"]["readings"], held["purge"]["written"])
    return Version(held["number"], held["next_id"], parts, purge or None)


def current(spark: SparkSession, root: str) -> Version | None:
    """The newest version of the fact table under ``root``; None if it has none."""
    for group in reversed(child_names(spark, _folder(root))):
        files = [name for name in child_names(spark, f"{_folder(root)}/{group}") if name.endswith(".json")]
        if files:
            return _parse(read_text(spark, f"{_folder(root)}/{group}/{files[-1]}"))
    return None


def commit(spark: SparkSession, root: str, change: Callable[[Version], Version]) -> Version:
    """Apply ``change`` to the newest version and make the result the next one.

    ``change`` runs again if another writer was faster, so it must only depend on its argument.
    """
    while True:
        held = current(spark, root) or Version()
        after = replace(change(held), number=held.number + 1)
        group = after.number // _VERSIONS_PER_FOLDER
        if create_text(spark, f"{_folder(root)}/{group:09d}/{after.number:012d}.json", json.dumps(asdict(after))):
            return after


def adopt(spark: SparkSession, root: str, path: str | None, batch: str = "initial") -> Version:
    """Start the fact table under ``root`` with an existing Parquet table, or empty without one."""
    if current(spark, root):
        raise ValueError(f"{root} already has a fact table")
    if path is None:
        return commit(spark, root, lambda held: held)
    last = spark.read.schema(schemas.READINGS).parquet(path).agg(F.max("id")).first()[0] or 0
    return commit(spark, root, lambda held: replace(held, next_id=last + 1, parts=(Part(path, batch, None),)))


def on_days(days: Iterable[str]):
    """Whether a reading lies on one of the days, as time ranges that reach the scan."""
    ranges, held = F.lit(False), sorted(dt.date.fromisoformat(d) for d in days)
    while held:
        first = last = held.pop(0)
        while held and held[0] == last + dt.timedelta(days=1):
            last = held.pop(0)
        end = last + dt.timedelta(days=1)
        ranges |= ((F.col("recording_taken") >= F.lit(first.isoformat()).cast("timestamp_ntz"))
                   & (F.col("recording_taken") < F.lit(end.isoformat()).cast("timestamp_ntz")))
    return ranges


def frame(spark: SparkSession, parts: Iterable[Part], days: Iterable[str] | None = None) -> DataFrame:
    """The readings of some parts; with ``days``, only theirs, from only the folders that may hold them."""
    days = None if days is None else set(days)
    whole = [p.path for p in parts if not p.dropped and (days is None or p.day is None or p.day in days)]
    read = spark.read.schema(schemas.READINGS)
    rows = read.parquet(*whole) if whole else spark.createDataFrame([], schemas.READINGS)
    for part in parts:
        if part.dropped:
            rows = rows.unionByName(read.parquet(part.path).where(~F.coalesce(on_days(part.dropped), F.lit(False))))
    return rows if days is None else rows.where(on_days(days))


def read(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """The fact table as of now; with ``days`` (ISO text), only the readings of those days."""
    return frame(spark, current(spark, root).parts, days)


def append(spark: SparkSession, root: str, rows: DataFrame, batch: str) -> DataFrame:
    """Add a batch's readings with new ids, in place of what the same batch has added before.

    Rows are numbered where they lie: each task's rows follow those of the tasks before it, so no
    order over all rows is needed and one busy plant does not slow the batch down.
    """
    columns = [c for c in schemas.READINGS.fieldNames() if c != "id"]
    staged = new_run_dir(spark, "new-readings")
    (rows.select(*columns, F.spark_partition_id().alias("_task"),
                 F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
     .write.parquet(staged))
    numbered = spark.read.parquet(staged).withColumn("day", F.coalesce(F.to_date("recording_taken").cast("string"), F.lit(NO_DAY)))
    # One count for each task and day: as small as the plan, not as the batch.
    sizes = numbered.groupBy("_task", "day").count().collect()
    tasks: dict[int, int] = {}
    for size in sizes:
        tasks[size["_task"]] = tasks.get(size["_task"], 0) + size["count"]
    total = sum(tasks.values())
    first = commit(spark, root, lambda held: replace(held, next_id=held.next_id + total)).next_id - total
    starts = []
    for task in sorted(tasks):
        starts.append((task, first))
        first += tasks[task]
    offsets = spark.createDataFrame(starts, "_task int, _first long")
    folder = f"{root.rstrip('/')}/readings/{batch}-{uuid.uuid4().hex}"
    (numbered.join(F.broadcast(offsets), "_task").withColumn("id", F.col("_first") + F.col("_place"))
     .select(*schemas.READINGS.fieldNames(), "day").write.partitionBy("day").parquet(folder))
    added = tuple(Part(f"{folder}/day={day}", batch, day) for day in sorted({size["day"] for size in sizes}))
    commit(spark, root, lambda held: replace(held, parts=tuple(p for p in held.parts if p.batch != batch) + added))
    return frame(spark, added)


def plan_purge(spark: SparkSession, root: str, seen: Version, days: Iterable[str], readings: int) -> Version:
    """Note that the days of the version ``seen`` are about to be archived and purged."""
    purge = Purge(tuple(sorted(days)), tuple(p.path for p in seen.parts), readings)

    def change(held: Version) -> Version:
        if held.purge:
            raise RuntimeError("another archive run is at work on this store")
        return replace(held, purge=purge)

    return commit(spark, root, change)


def note_written(spark: SparkSession, root: str) -> Version:
    """Note that the summaries of the planned purge are in the archive."""
    return commit(spark, root, lambda held: replace(held, purge=replace(held.purge, written=True)))


def finish_purge(spark: SparkSession, root: str) -> Version:
    """Drop the planned days from the parts that the plan saw; what has landed since stays."""
    def change(held: Version) -> Version:
        purge, kept = held.purge, []
        for part in held.parts:
            if part.path not in purge.paths:
                kept.append(part)
            elif part.day is None:
                kept.append(replace(part, dropped=tuple(sorted({*part.dropped, *purge.days}))))
            elif part.day not in purge.days:
                kept.append(part)
        return replace(held, parts=tuple(kept), purge=None)

    return commit(spark, root, change)
