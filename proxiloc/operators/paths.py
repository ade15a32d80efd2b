"""The most plausible path of each beacon, judging neighbouring windows together.

A path names one of the sniffers that heard the beacon in each window. Its total is the sum of their scores
minus a cost for each change, so a short burst of noise does not move a resting beacon. Two rules, which never
lower the highest total, leave little to search, and both run as Spark windows that split a busy beacon:

1. A sniffer other than the window's strongest is worth naming only within a run of neighbouring windows
   where it falls short of the strongest by so little that the changes saved outweigh it.
2. Where one sniffer is strongest in neighbouring windows and leads by twice the cost in total, a best path
   stays with it throughout.

What lies between such settled windows is searched for its best path in order, one gap at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxiloc.constants import CURRENT_TTL_MS, WINDOW
from proxiloc.functions.windows import interval_micros, stamp_from_start
from proxiloc.operators.scoring import strongest_sniffer

#: Sums of scores are rounded; sniffers and windows this close to a limit are searched.
_ROUNDING = 1e-6


def best_path(steps: list, before: str | None, after: str | None, cost: float) -> list:
    """One of each step's ``(sniffer_addr, score)`` so that scores minus changes are highest.

    ``before`` and ``after`` are the sniffers named next to the steps, None at the ends of a stretch. Only the
    best end of each step and the step where its sniffer took over are kept, so memory follows the steps.
    """
    totals, top, ends = {before: (0.0, 0)}, 0.0, []
    for n, step in enumerate(steps):
        changed = (top - cost, n)
        totals = {x: (base + score, since) for x, score in step for base, since in [max(totals.get(x, changed), changed, key=lambda t: t[0])]}
        end = max(totals, key=lambda x: totals[x][0])
        top = totals[end][0]
        ends.append((end, totals[end][1]))
    if after is not None:
        end = max(totals, key=lambda x: totals[x][0] - cost * (x != after))
        ends[-1] = (end, totals[end][1])
    named, n = [], len(steps) - 1
    while n >= 0:
        sniffer, since = ends[n]
        named += [sniffer] * (n - since + 1)
        n = since - 1
    return [(x, dict(map(tuple, step))[x]) for x, step in zip(reversed(named), steps, strict=True)]


def _stretches(scores: DataFrame, gap: str) -> DataFrame:
    """Each scored window of a beacon with its number ``i``, its strongest sniffer and the start of its stretch."""
    order = Window.partitionBy("adv_addr").orderBy("window_start")
    since = F.unix_micros("window_start") - F.unix_micros(F.lag("window_start").over(order))
    begins = F.when(F.coalesce(since >= F.lit(interval_micros(gap)), F.lit(True)), F.col("window_start"))
    windows = strongest_sniffer(scores).select(
        "adv_addr", "window_start", F.col("sniffer_addr").alias("strongest"), F.col("score").alias("most"), begins.alias("begins"), F.row_number().over(order).alias("i")
    )
    return windows.withColumn("stretch_start", F.last("begins", ignorenulls=True).over(order)).drop("begins")


def _worth_naming(scores: DataFrame, windows: DataFrame, cost: float) -> DataFrame:
    """The scores that a best path may use (rule 1), the strongest of each window among them."""
    keys = ["adv_addr", "sniffer_addr", "stretch_start"]
    run = F.col("i") - F.row_number().over(Window.partitionBy(*keys).orderBy("i"))
    heard = scores.join(windows, ["adv_addr", "window_start"]).withColumn("run", run)
    # What a window adds to a run: the change it saves less what it falls short by. The best part of the run
    # around a window is the highest sum from here on less the lowest one before.
    heard = heard.withColumn("gain", F.lit(cost) - (F.col("most") - F.col("score")))
    forth = Window.partitionBy(*keys, "run").orderBy("i")
    back = Window.partitionBy(*keys, "run").orderBy(F.desc("i"))
    heard = heard.withColumn("sum", F.sum("gain").over(forth))
    heard = heard.withColumn("low", F.min(F.col("sum") - F.col("gain")).over(forth)).withColumn("high", F.max("sum").over(back))
    return heard.where((F.col("sniffer_addr") == F.col("strongest")) | (F.col("high") - F.col("low") > F.lit(cost - _ROUNDING)))


def _settled(useful: DataFrame, cost: float) -> DataFrame:
    """One row per window with its ``choices``, and whether a best path names the strongest there (rule 2)."""
    other = F.when(F.col("sniffer_addr") != F.col("strongest"), F.col("score"))
    steps = useful.groupBy("adv_addr", "stretch_start", "i", "window_start", "strongest", "most").agg(
        F.collect_list(F.struct("sniffer_addr", "score")).alias("choices"), F.max(other).alias("second")
    )
    keys = ["adv_addr", "stretch_start", "strongest"]
    steps = steps.withColumn("run", F.col("i") - F.row_number().over(Window.partitionBy(*keys).orderBy("i")))
    alone = F.lit(2 * cost + 1)
    lead = F.sum(F.coalesce(F.col("most") - F.col("second"), alone)).over(Window.partitionBy(*keys, "run"))
    return steps.withColumn("settled", lead >= F.lit(2 * cost + _ROUNDING)).drop("run", "second")


def beacon_paths(scores: DataFrame, change_cost: float = 6.0, gap: str = f"{CURRENT_TTL_MS // 1000} seconds", size: str = WINDOW) -> DataFrame:
    """The sniffer each beacon was at in every scored window, along the path with the highest total.

    ``scores`` holds one row per beacon, sniffer and window, as ``sniffer_scores`` gives them. A stretch is a
    longest run of a beacon's scored windows, each starting less than ``gap`` after the one before; each has one
    path. ``total`` is the sum of the path's scores minus ``change_cost`` for each change of sniffer. Of several
    best paths, one is returned. No scores give no rows.
    """
    if change_cost < 0:
        raise ValueError(f"change_cost must not be negative: {change_cost}")
    scores = scores.select("adv_addr", "sniffer_addr", "window_start", "score")
    steps = _settled(_worth_naming(scores, _stretches(scores, gap), change_cost), change_cost)

    stretch = ["adv_addr", "stretch_start"]
    order, back = Window.partitionBy(*stretch).orderBy("i"), Window.partitionBy(*stretch).orderBy(F.desc("i"))
    fixed = F.when(F.col("settled"), F.col("strongest"))
    steps = steps.withColumn("part", F.count(fixed).over(order))
    steps = steps.withColumn("before", F.last(fixed, ignorenulls=True).over(order)).withColumn("after", F.last(fixed, ignorenulls=True).over(back))
    place = F.struct("i", "window_start", "choices")
    gaps = steps.where("not settled").groupBy(*stretch, "part", "before", "after").agg(F.sort_array(F.collect_list(place)).alias("steps"))
    search = F.udf(lambda steps, before, after: best_path(steps, before, after, change_cost), "array<struct<sniffer_addr: string, score: double>>")
    found = gaps.withColumn("named", search("steps.choices", "before", "after"))
    found = found.select(*stretch, F.explode(F.arrays_zip(F.col("steps.window_start").alias("window_start"), "named")).alias("x"))
    found = found.select(*stretch, "x.window_start", "x.named.*")
    path = steps.where("settled").select(*stretch, "window_start", F.col("strongest").alias("sniffer_addr"), F.col("most").alias("score")).unionByName(found)

    changed = F.lag("sniffer_addr").over(Window.partitionBy(*stretch).orderBy("window_start")) != F.col("sniffer_addr")
    worth = F.col("score") - F.when(changed, F.lit(change_cost)).otherwise(0.0)
    path = path.withColumn("worth", worth).withColumn("total", F.sum("worth").over(Window.partitionBy(*stretch)))
    return path.select("adv_addr", stamp_from_start(F.col("window_start"), size).alias("datetime"), "sniffer_addr", "score", "stretch_start", "total")
