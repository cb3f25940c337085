"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again up to the repeat limit.  A
copy's virtual finish time is the words its source has sent by then, over the source's target.
Copies are taken in the order of these times until the total budget is used up.

Running sums are built from sums per bucket, so no task orders a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import stored

BUCKET = 2000  # documents of a source that one window orders


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than space and \\x09-\\x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Per source: number, rows, source_size and target.

    Sources in code point order, null last, take the weights in turn and share ``budget`` times all
    words by weight.  A target stops at ``repeats`` times its source; what is over goes to the others
    by weight, until none is above.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(repeats)
    by_limit = Window.orderBy("full_at", "number")
    left = F.sum("source_size").over(Window.partitionBy()) * budget - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("number", number).withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy()))
            .select("source", "number", "rows", "source_size",
                    F.coalesce(F.least("limit", F.col("weight") * F.col("level")), "limit").alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns a row per row of ``docs``: doc_id, size
    (words), source_size, target (of its source), copies (0 to ``repeats``) and taken (copies * size).
    The order is a hash of doc_id and ``seed``, so reruns agree.  Null is a source of its own; null and
    empty texts have size 0 and are copied with the words around them.  An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sized, weights, budget, repeats).withColumnRenamed("source", "name")
    buckets = F.ceil(F.col("rows") / BUCKET).cast("int")
    placed = (sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
              .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")).withColumn("bucket", F.pmod(F.xxhash64("turn"), buckets)))
    sums = placed.groupBy("number", "bucket").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("number", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("before") + F.sum("size").over(inside)
    queue = stored(placed.join(sums, ["number", "bucket"]).withColumn("sent", sent)
                   .select("doc_id", "size", "source_size", "target", "turn", "sent", "number"), "queue")

    finish = [F.when(F.col("target") > 0, (F.col("sent") + F.col("source_size") * k) / F.col("target")).otherwise(0.0) for k in range(repeats)]
    order = [F.struct(f.alias("finish"), "number", "turn", "doc_id") for f in finish]
    copies = queue.select("size", F.explode(F.array(*order)).alias("at"))
    slices = max(1, queue.count() * repeats // BUCKET)
    slot = F.least(F.floor(F.col("at.finish") * slices), F.lit(4 * slices))
    filled = copies.groupBy(slot.alias("slot")).agg(F.sum("size").alias("sum"))
    total = queue.agg(F.sum("size") * budget).first()[0] or 0.0
    filled = filled.withColumn("filled", F.sum("sum").over(Window.orderBy("slot")))
    full = filled.where(F.col("filled") > total).orderBy("slot").select("slot", F.col("filled") - F.col("sum")).first()
    if full is None:
        taken = F.lit(repeats)
    else:
        last = (copies.where(slot == full[0]).withColumn("filled", F.sum("size").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
                .where(F.col("filled") + full[1] <= total).agg(F.max("at")).first()[0])
        end = F.lit(full[0] / slices) if last is None else F.struct(F.lit(last["finish"]), *[F.lit(last[c]).cast("long") for c in ("number", "turn", "doc_id")])
        key = finish if last is None else [F.struct(f, F.col("number").cast("long"), "turn", F.col("doc_id").cast("long")) for f in finish]
        taken = sum(((k < end) if last is None else (k <= end)).cast("int") for k in key)
    return queue.withColumn("copies", taken).select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` (from ``mix_sources``) copies it; rows that repeat a doc_id are copied alike."""
    copies = mix.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies")).where("mixed_copies > 0")
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
            .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies")))).select(*[docs[c] for c in docs.columns]))
