"""Mix sources to target weights by pivotal dependent rounding.

A source's target over its size says how often each of its documents is taken on average,
such as 1.4 times. The whole part is certain. The fractions are rounded in pairs: words move
from one document to the other, in a random direction that keeps both expectations, until one
of the two is taken or left. So a source's total never moves, and what remains at the end is a
part of one document. Groups of documents are rounded in parallel; the document left over in
each group meets those of other groups in the next level of a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Documents rounded together in one group, about.
GROUP = 10_000
_UNIT = "source string, doc_id long, fingerprint long, size long, copies_of long, whole long, fraction double, bucket long"


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words to take of each source: ``share`` of all words, split by weight.

    Sources go by code point, null last, and take the weights in turn. None gets more than
    ``most`` times its size; what it can't take goes to the others by their weights.
    """
    names = sorted((name for name in sizes if name is not None)) + [None] * (None in sizes)
    weight = {name: float(weights[place % len(weights)]) for place, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = share * sum(sizes.values()), names
    while open_names:
        each = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if each * weight[name] >= most * sizes[name]]
        if not full:
            targets |= {name: each * weight[name] for name in open_names}
            break
        targets |= {name: most * sizes[name] for name in full}
        left = max(0.0, left - sum(targets[name] for name in full))
        open_names = [name for name in open_names if name not in targets]
    return targets


def round_pairs(fractions: np.ndarray, words: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round fractions to 0 or 1 but for one at most; the sum of fraction times words stays."""
    result = fractions.astype(float).copy()
    draws, held = random.random(len(result)), -1
    for place in np.flatnonzero((result > 0) & (result < 1) & (words > 0)):
        if held < 0:
            held = place
            continue
        one, other = result[held], result[place]
        up = min((1 - one) * words[held], other * words[place])
        down = min(one * words[held], (1 - other) * words[place])
        moved = up if draws[place] * (up + down) < down else -down
        one, other = one + moved / words[held], other - moved / words[place]
        result[held], result[place] = _settled(one), _settled(other)
        if result[held] in (0.0, 1.0):
            held = place if 0 < result[place] < 1 else -1
    return result


def _settled(fraction: float) -> float:
    return 0.0 if fraction < 1e-9 else 1.0 if fraction > 1 - 1e-9 else fraction


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["fingerprint", "doc_id"], na_position="first").reset_index(drop=True)
    first = group.iloc[0]
    seed = crc32(f"{first.source}/{first.bucket}/{first.fingerprint}/{len(group)}".encode())
    words = (group["size"] * group["copies_of"]).to_numpy(float)
    group["fraction"] = round_pairs(group["fraction"].to_numpy(), words, np.random.default_rng(seed))
    return group


def choose_copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How often each document is taken so that every source comes near its target.

    Returns source, doc_id, fingerprint (of the text), size, copies_of (equal rows, which share
    one decision), source_size, target and copies. A null text has size 0. A source's total
    misses its target by less than its last document. Reruns choose alike.

    The driver holds one number for each source: weights are given by source, so they're few.
    """
    checkpoint_dir(docs.sparkSession)
    units = (docs.select(F.col("source").cast("string"), F.col("doc_id").cast("long"), fingerprint().alias("fingerprint"),
                         F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
             .groupBy("source", "doc_id", "fingerprint", "size").agg(F.count("*").alias("copies_of")).checkpoint())
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("copies_of")).alias("size"),
                                         F.count("*").alias("units")).collect()
    sizes = {row.source: row.size for row in totals}
    targets = source_targets(sizes, weights, share)
    buckets = {row.source: -(-row.units // GROUP) for row in totals}
    plan = docs.sparkSession.createDataFrame(
        [(name, sizes[name], targets[name], targets[name] / sizes[name] if sizes[name] else 0.0, buckets[name])
         for name in sizes], "name string, source_size long, target double, times double, buckets long")
    open_units = (units.join(plan, F.col("source").eqNullSafe(F.col("name")))
                  .withColumn("whole", F.floor(F.col("times") + 1e-12))
                  .withColumn("fraction", F.greatest(F.col("times") - F.col("whole"), F.lit(0.0)))
                  .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "fingerprint"), F.col("buckets")))
                  .select("source", "doc_id", "fingerprint", "size", "copies_of", "whole", "fraction", "bucket"))
    settled, most = None, max(buckets.values(), default=1)
    pending = F.col("fraction").between(1e-9, 1 - 1e-9) & (F.col("size") > 0)
    while True:
        rounded = open_units.groupBy("source", "bucket").applyInPandas(_round_group, _UNIT).checkpoint()
        if most <= 1:  # a source's last document is taken with the probability that is left
            draw = F.pmod(F.xxhash64("fingerprint", "doc_id", F.lit("last")), F.lit(1_000_003)) / 1_000_003
            last = rounded.withColumn("fraction", F.when(draw < F.col("fraction"), 1.0).otherwise(0.0))
            settled = last if settled is None else settled.unionByName(last)
            break
        done = rounded.where(~pending)
        settled = done if settled is None else settled.unionByName(done)
        open_units = rounded.where(pending).withColumn("bucket", F.floor(F.col("bucket") / GROUP))
        most = -(-most // GROUP)
    return (settled.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("source", "doc_id", "fingerprint", "size", "copies_of", "source_size", "target",
                    (F.col("whole") + F.col("fraction").cast("long")).alias("copies")))


def fingerprint():
    """Tells apart rows that share a doc_id but differ in text or source."""
    return F.xxhash64("text", F.col("source").cast("string"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The mix itself: each document as often as ``choose_copies`` takes it, with all its columns."""
    chosen = (choose_copies(docs, weights, share).where("copies > 0")
              .select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print"), F.col("copies").alias("_copies")))
    keyed = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_own_id"),
                        fingerprint().alias("_own_print"))
    taken = keyed.join(chosen, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_print") == F.col("_print")))
    return (taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
            .select("_row.*"))
