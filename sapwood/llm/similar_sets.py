"""Groups of token sets that may be similar, found without comparing sets pair by pair.

Sets with Jaccard similarity of at least t share most tokens, so they must share some of a
small *prefix*: the tokens with the smallest hashes.  A prefix a little longer than needed
forces several shared tokens, which buys two things.  A set whose prefix shares too few tokens
with anything else is done.  Of the others, only the rarest prefix tokens need to be looked at,
so that a passage common to thousands of texts does not tie them together.

Sets linked through a shared rare token form a group.  Every similar pair lies in one group; the
caller then measures the sets of each group exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sapwood.llm.staging import components, stage

BLOCK_TOKENS = 1 << 21


def _spare(size, percent: int):
    """Tokens that a set of this size may lack in a similar set."""
    return size * (100 - percent) // 100


def _least(percent: int) -> int:
    """Extra shared tokens to ask for at any size: different sets this similar share two or more."""
    return int(percent >= 67)


def prefix_sizes(sizes: np.ndarray, percent: int, extra: int) -> np.ndarray:
    """Tokens to keep, smallest hash first, so that similar sets share one and ``extra`` percent more.

    Sets too small for that percentage to give a token share two all the same, so that a single
    phrase that two lines have in common does not make them candidates.
    """
    return np.minimum(sizes, _spare(sizes, percent) + 1 + np.maximum(_least(percent), sizes * extra // 100))


def _needed(size: Column, percent: int, extra: int) -> Column:
    """Prefix tokens that a set shares with any similar one, which may be smaller."""
    smallest = F.ceil(size * percent / 100)
    return 1 + F.greatest(F.lit(_least(percent)), F.floor(smallest * extra / 100))


def _links(shared: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all ids with a common token, about as many as there are ids.

    Linking a token's ids to their smallest would give an id one edge for each of its tokens'
    smallest ids, of which large groups of copies have many.  So each id gets one edge, to the
    smallest of these, and then only those ends are linked that meet in a token.
    """
    first = shared.groupBy("token").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z")
    ends = stage(shared.join(first, "token").groupBy("id").agg(F.min("a").alias("end")), "ends")
    met = shared.join(ends, "id").select("token", "end").distinct()
    apart = met.groupBy("token").agg(F.min("end").alias("a"), F.max("end").alias("z")).where("a < z")
    return (ends.select(F.col("end").alias("a"), F.col("id").alias("b"))
            .union(met.join(apart, "token").select("a", F.col("end").alias("b")).distinct()))


def candidate_groups(prefixes: DataFrame, percent: int, extra: int,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of sets so that every pair with similarity of ``percent`` or more meets in one.

    ``prefixes`` has ``id``, ``size`` and ``prefix``, an array of longs cut by
    :func:`prefix_sizes`; ids are distinct.  Returns ``(id, group, left, right)``: one row for a
    set in a usual group; a set of a group over ``block_tokens`` is in one block for each pair of
    the group's slices, so that no task holds more than two slices.  Sets that can't have a
    similar partner are absent.
    """
    # Tokens are the bulk of the data, so they are counted where they lie after a single shuffle.
    count = F.count(F.lit(1)).over(Window.partitionBy("token")).alias("count")
    needed = _needed(F.col("size"), percent, extra)
    shared = (prefixes.select("id", "size", F.explode("prefix").alias("token"))
              .select("id", "size", "token", count).where("count > 1").groupBy("id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
              .where(F.size("shared") >= needed)
              .select("id", F.explode(F.slice("shared", 1, (F.size("shared") - needed + 1).cast("int")))
                      .alias("held"))
              .select("id", F.col("held.token").alias("token")))
    shared = stage(shared, "shared-tokens")
    grouped = stage(components(_links(shared)).join(prefixes.select("id", "size"), "id"), "groups")
    slices = (grouped.groupBy("component").agg(F.sum("size").alias("tokens"))
              .select("component", F.ceil(F.col("tokens") / block_tokens).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("slices") - 1, F.lit(0))))
    return (grouped.join(slices, "component")
            .select("id", F.col("component").alias("group"), "slices", own.alias("own"), other.alias("other"))
            .where("slices = 1 or own != other")
            .select("id", "group", F.least("own", "other").alias("left"),
                    F.greatest("own", "other").alias("right")))
