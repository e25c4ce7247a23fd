"""Where leaving sessions cost purchases, from the steps that sessions take between funnel stages.

A session's next step is taken to depend on its current stage alone. Steps are counted on the cluster; what
reaches the driver is one number per pair of stages, from which the chances of purchase follow exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PURCHASE = "purchase"
LOSSES_SCHEMA = "stage string, starts bigint, leaves bigint, purchase_chance double, purchases_gained double"


def stage_steps(events: DataFrame) -> DataFrame:
    """How often sessions step from one stage to another: ``stage, next_stage, steps``.

    ``events`` has each event once. A session's path ends with its first purchase, or by leaving after its
    last event (a NULL ``next_stage``); a NULL ``stage`` is its beginning. Steps are looked for within each
    day of a session, then between its days, so no task sorts a very long session as a whole.
    """
    place = F.struct("stage_timestamp", "stage_order", "event_id")
    placed = events.select("session_id", "stage", place.alias("place"), F.to_date("stage_timestamp").alias("day"))
    bought = placed.where(F.col("stage") == PURCHASE).groupBy("session_id").agg(F.min("place").alias("bought"))
    paths = placed.join(bought, "session_id", "left").where("bought is null or place <= bought")
    within = F.lead("stage").over(Window.partitionBy("session_id", "day").orderBy("place"))
    steps = paths.select("stage", within.alias("next_stage")).where("next_stage is not null")
    days = paths.groupBy("session_id", "day").agg(
        F.min_by("stage", "place").alias("first"), F.max_by("stage", "place").alias("last")
    )
    in_order = Window.partitionBy("session_id").orderBy("day")
    days = days.select(
        "first", "last", F.lead("first").over(in_order).alias("following"), (F.row_number().over(in_order) == 1).alias("begins")
    )
    between = days.where(F.col("last") != PURCHASE).selectExpr("last as stage", "following as next_stage")
    begins = days.where("begins").selectExpr("cast(null as string) as stage", "first as next_stage")
    return steps.unionByName(between).unionByName(begins).groupBy("stage", "next_stage").agg(F.count(F.lit(1)).alias("steps"))


def purchase_chances(steps: np.ndarray, buys: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Chance of ever purchasing from each stage, given the numbers of its steps to stages, purchase and leaving."""
    able = buys > 0
    while True:  # stages from which some way leads to a purchase; elsewhere the chance is 0
        wider = able | (steps[:, able] > 0).any(axis=1)
        if (wider == able).all():
            break
        able = wider
    total = (steps.sum(axis=1) + buys + leaves)[able]
    chances = np.zeros(len(buys))
    onward = steps[np.ix_(able, able)] / total[:, None]
    chances[able] = np.linalg.solve(np.eye(len(total)) - onward, buys[able] / total)
    return chances


def purchases_lost_by_stage(events: DataFrame) -> DataFrame:
    """Per stage: sessions that start and leave there, the chance of purchase, and purchases gained if nobody left.

    Without leaving, the stage's other steps keep their proportions; a stage that sessions only leave has no
    such figure.
    """
    counts = {(row["stage"], row["next_stage"]): row["steps"] for row in stage_steps(events).collect()}
    stages = sorted({stage for pair in counts for stage in pair} - {None, PURCHASE}, key=str) if counts else []
    steps = np.array([[counts.get((a, b), 0) for b in stages] for a in stages], dtype=float).reshape(len(stages), len(stages))
    buys, leaves = (np.array([counts.get((stage, end), 0) for stage in stages], dtype=float) for end in (PURCHASE, None))
    starts = np.array([counts.get((None, stage), 0) for stage in stages], dtype=float)
    chances, rows = purchase_chances(steps, buys, leaves), []
    for i, stage in enumerate(stages):
        gained = None
        if steps[i].sum() + buys[i]:
            kept = leaves.copy()
            kept[i] = 0
            gained = float(starts @ (purchase_chances(steps, buys, kept) - chances))
        rows.append((stage, int(starts[i]), int(leaves[i]), float(chances[i]), gained))
    return events.sparkSession.createDataFrame(rows, LOSSES_SCHEMA)
