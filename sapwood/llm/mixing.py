"""Mixing sources to target weights by entropy balancing.

A mix takes each document a whole number of times so that every source yields its target
number of words.  Among all document rates that meet the targets, entropy balancing takes those
closest to one copy each in relative entropy, under a limit on copies.  They have the form
``min(limit, exp(a * size / mean size))``: one multiplier ``a`` per source solves the convex dual.
Newton steps find all multipliers at once over a table of document sizes, which stays small
however many documents there are.  The rates are then rounded into copies, source by source, so
that the words taken miss the target by less than the shortest documents can mend.

Everything is DataFrame code; documents themselves are only read to count words and to assign
copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sapwood.llm.staging import packed_rows, stage, table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2

_WORD = r"[^\x20\x09-\x0D]+"
_TOLERANCE = 1e-6
_MAX_STEPS = 60
_MENDING_PASSES = 5
_RANKED_DOCS = 2000  # documents of one source and size that are ranked together


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   limit: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` words to ``(source, source_size)`` rows, one per source.

    Sources in code-point order, null last, carry the weights in turn.  Together they get
    ``share`` times all words.  No target passes ``limit`` times its source's size; what is cut
    off goes to the others by weight.  Sorting by the level at which each source is full gives
    the common level at once.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    filling = Window.orderBy("full_at", "position")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") - 1) % len(weights) + 1)
    ranked = (sources.withColumn("position", F.row_number().over(order))
              .withColumn("weight", weight)
              .withColumn("full_at", limit * F.col("source_size") / F.col("weight"))
              .withColumn("words", share * F.sum("source_size").over(Window.partitionBy()))
              .withColumn("full", F.sum(limit * F.col("source_size")).over(filling)
                          - limit * F.col("source_size"))
              .withColumn("open", F.sum("weight").over(
                  filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("level", (F.col("words") - F.col("full")) / F.col("open")))
    level = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                     F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(Window.partitionBy())
    return ranked.withColumn("common", level).select(
        "source", "source_size",
        F.least(limit * F.col("source_size"), F.coalesce(F.col("common") * F.col("weight"),
                                                         limit * F.col("source_size")))
        .cast("double").alias("target"))


def _rate(limit: int) -> Column:
    """Copies of a document of ``size`` words at its source's multiplier."""
    return F.least(F.lit(float(limit)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("mean"))))


def _balanced(sizes: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Solve the dual: ``(source, target, mean, tilt)``.

    Newton's step is taken on the logarithm of the words, where the dual is nearly straight.  A
    step that leaves the interval known to hold the solution is replaced by its middle.
    """
    means = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    full = F.col("target") >= limit * F.col("source_size") * (1 - 1e-12)
    state = stage(
        targets.join(means.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "target", F.greatest("mean", F.lit(1e-9)).alias("mean"),
                F.when(full, 1e12).otherwise(0.0).alias("tilt"), F.lit(-1e12).alias("low"),
                F.lit(1e12).alias("high"), full.alias("done")), "tilts")
    columns = state.columns
    for _ in range(_MAX_STEPS):
        if state.where("not done").isEmpty():
            break
        rate, words = _rate(limit), F.col("size") * F.col("n")
        moving = F.when(rate < limit, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)
        at = (sizes.join(state.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .groupBy("source", *columns[1:]).agg(F.sum(words * rate).alias("taken"), F.sum(moving).alias("slope")))
        above = F.col("taken") > F.col("target")
        step = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope")
        inside = (F.col("slope") > 0) & (step > F.col("low")) & (step < F.col("high"))
        near = F.abs(F.col("taken") - F.col("target")) <= _TOLERANCE * F.col("target")
        state = stage(
            at.withColumn("low", F.when(above, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("high", F.when(above, F.col("tilt")).otherwise(F.col("high")))
            .select("source", "target", "mean",
                    F.when(F.col("done") | near, F.col("tilt")).when(inside, step)
                    .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
                    "low", "high", (F.col("done") | near).alias("done")), "tilts")
    return state.select("source", "target", "mean", F.round("tilt", 9).alias("tilt"))


def _copies_by_size(sizes: DataFrame, state: DataFrame, limit: int) -> DataFrame:
    """Whole copies for all documents of a source and size: ``(source, size, n, copies)``.

    Running totals of the rates, longest documents first, are rounded, which misses a target by
    one document at most.  Each pass then adds or drops the longest copies that fit the rest.
    """
    source = Window.partitionBy("source")
    falling = source.orderBy(F.col("size").desc())
    total = F.sum(F.col("n") * F.col("rate")).over(falling)
    held = (sizes.join(state.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("rate", _rate(limit)).withColumn("total", total)
            .withColumn("copies", F.floor(F.col("total") + 0.5)
                        - F.coalesce(F.floor(F.lag("total").over(falling) + 0.5), F.lit(0)))
            .select("source", "target", "size", "n",
                    F.greatest(F.lit(0), F.least("copies", limit * F.col("n"))).alias("copies")))
    for _ in range(_MENDING_PASSES):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        room = F.when(F.col("missing") > 0, limit * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("missing"))
        before = F.sum(F.col("room") * F.col("size")).over(falling) - F.col("room") * F.col("size")
        change = F.greatest(F.lit(0), F.least("room", F.floor((F.abs("missing") - F.col("before")) / F.col("size"))))
        held = (held.withColumn("missing", missing)
                .withColumn("room", F.when(fits, room).otherwise(0)).withColumn("before", before)
                .withColumn("copies", F.col("copies") + F.when(
                    fits, F.signum("missing").cast("long") * change).otherwise(0)))
    return held.select("source", "size", "n", "copies")


def balanced_copies(sized: DataFrame, targets: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """How often to take each document so that every source meets its target words.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``targets`` has ``source``, ``source_size``
    and ``target``, one row per source.  Adds the latter two and ``copies``, from 0 to ``limit``.
    Documents of one source and size are told apart by a hash of their id alone, so that reruns
    agree; a large set of them is dealt over slices that are ranked apart.  Documents without
    words get copies at their rate of one.
    """
    sizes = stage(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    copies = stage(_copies_by_size(sizes, _balanced(sizes, targets, limit), limit), "copies")
    largest = sizes.agg(F.max("n")).first()[0] or 1
    spot = F.xxhash64("doc_id")
    dealt = sized.withColumn("slice", F.pmod(spot, F.lit(-(-largest // _RANKED_DOCS))))
    slices = dealt.groupBy("source", "size", "slice").agg(F.count("*").alias("own"))
    renamed = copies.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "copies")
    until = F.sum("own").over(Window.partitionBy("source", "size").orderBy("slice"))
    share = F.expr("copies * until div n - copies * (until - own) div n")
    slices = (slices.join(renamed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
              .withColumn("until", until)
              .select(F.col("source").alias("_source"), F.col("size").alias("_size"),
                      F.col("slice").alias("_slice"), "own", share.alias("share")))
    place = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy(spot, "doc_id"))
    taken = F.expr("share div own") + (F.col("place") <= F.expr("share % own")).cast("long")
    per_source = targets.select(F.col("source").alias("_of"), "source_size", "target")
    return (dealt.withColumn("place", place)
            .join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
                  & (F.col("slice") == F.col("_slice")))
            .join(per_source, F.col("source").eqNullSafe(F.col("_of")))
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("copies")))


def document_copies(docs: DataFrame) -> DataFrame:
    """Copies of each document under the default weights; see :func:`balanced_copies`."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long")
    sized = stage(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return balanced_copies(sized, stage(source_targets(sources), "targets"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, with its own columns.

    Rows that share a ``doc_id`` are all taken as often as the most taken of them.
    """
    copies = document_copies(docs).groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").cast("int").alias("copies"))
    return (packed_rows(docs, "doc_id").join(copies, F.col("doc_id").eqNullSafe(F.col("of")))
            .select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every stored document, with its source's size and target."""
    return document_copies(table(spark, root, "documents")).withColumn("taken", F.col("copies") * F.col("size"))
