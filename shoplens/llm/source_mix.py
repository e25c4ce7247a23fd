"""Mix documents of many sources in given proportions, by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish time is the number of
words in its queue up to its end, divided by the words its source should give. Taking documents of
all queues by finish time keeps every source in step with its share at any moment, and each source
has given its part at time 1; to stop there is to stop at the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

_QUEUE_ROWS = 20_000  # rows of a queue that one window sorts


def source_targets(sources: DataFrame, budget: float, most_copies: int) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sources`` has one row per source with its ``source_size`` and ``weight``. The budget, a multiple of
    all sizes, is shared out by weight; a source can give ``most_copies`` times its size at most, and
    what is left over is shared among the others in the same way.
    """
    most = F.col("source_size") * most_copies
    # the sources that reach their limit are those with the lowest limit for their weight
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_first())
    total = Window.partitionBy()
    level = (
        F.sum("source_size").over(total) * budget - F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= most)
    shared = F.min(F.when(F.col("open"), F.struct(most / F.col("weight"), "level"))).over(total)["level"]
    target = F.when(shared.isNull(), most).otherwise(F.least(most.cast("double"), shared * F.col("weight")))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, budget: float = 1.5, most_copies: int = 2, seed: int = 7
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, finish``.

    ``weights`` has a positive ``weight`` for each ``source``; without it, sources by code point (null
    last) weigh 3, 1, 2, and so on again. Sizes are words. ``target`` is what the document's source should
    give, ``copies`` (0 to ``most_copies``) how often the document is taken, and ``finish`` the time of its
    first copy; a queue that ends early starts again from its front. A document on the border is taken
    if at least half of it fits. The same rows and seed give the same mix.

    Null or empty texts have size 0 and don't count. A null source is a source. Rows without ``doc_id`` and
    repeated rows queue like any other. Sources without a weight give nothing. Other columns are ignored.
    """
    sized = stored(
        docs.select(
            docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"),
            word_count(docs["text"].cast("string")).alias("size"),
        ).withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")),
        "document-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place % 3 + 1).cast("int")))
    else:
        given = weights.select(F.col("source").alias("of"), "weight").where("weight > 0")
        weighted = sources.join(given, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = source_targets(weighted, budget, most_copies).select(F.col("source").alias("of"), "source_size", "target")

    # queues are cut into stretches of similar length, so that no window holds a whole large source
    stretches = 1 + (sized.count() // _QUEUE_ROWS)
    queued = sized.withColumn("stretch", F.floor((F.col("turn") / 2.0**64 + 0.5) * stretches))
    ahead = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lengths = queued.groupBy("source", "stretch").agg(F.sum("size").alias("length"))
    lengths = lengths.select(
        F.col("source").alias("of"), F.col("stretch").alias("part"), F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("ahead")
    )
    lengths = lengths.join(targets.withColumnRenamed("of", "source"), F.col("of").eqNullSafe(F.col("source")), "left").drop("source")
    inside = Window.partitionBy("source", "stretch").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = queued.withColumn("inside", F.sum("size").over(inside)).join(
        lengths, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part"))
    )
    end = F.col("ahead") + F.col("inside")
    rounds = F.floor(F.try_divide(F.col("target") - end + F.col("size") / 2, F.col("source_size"))) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(most_copies), rounds))).otherwise(0)
    return placed.select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce(copies, F.lit(0)).cast("int").alias("copies"),
        F.try_divide(end.cast("double"), F.col("target")).alias("finish"),
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents that a mix takes, once per copy, with the time at which each is taken.

    The time is the last column; its name is ``taken_at``, or that and a number if ``docs`` has such a column.
    Sorted by it, then by ``doc_id``, the documents are in step with the weights from the first to the last.
    All columns of ``docs`` stay as they are. Texts are joined to the mix where they are read if it is small.
    """
    taken = mix.where("copies > 0 and doc_id is not null").dropDuplicates(["doc_id"])
    times = F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1), lambda copy: F.col("finish") + copy * F.col("source_size") / F.col("target")
    )
    taken = stored(taken.select(F.col("doc_id").alias("taken_id"), times.alias("times")), "taken-documents")
    rows = docs.select(docs["doc_id"].cast("long").alias("id"), F.struct("*").alias("row"))
    used = {name.lower() for name in docs.columns}
    time = next(name for name in ("taken_at", *(f"taken_at_{i}" for i in range(2, len(used) + 3))) if name not in used)
    return rows.join(taken, F.col("id") == F.col("taken_id")).select("row", F.explode("times").alias("time")).select(
        "row.*", F.col("time").alias(time)
    )
