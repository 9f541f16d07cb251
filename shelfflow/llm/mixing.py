"""Mixing sources to target weights: capped water-filling and seeded repetitions.

Every source gets a share of the word budget in proportion to its weight, but at
most ``max_epochs`` times its own size; what a capped source cannot take goes to
the others by weight.  A source's share is then taken as whole repetitions of all
its documents plus a seeded sample of documents for the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfflow.llm.storage import quoted, saved

WORD = r"[^\x20\x09-\x0D]+"

# Documents are ordered within their source by 24 hash bits, read 8 bits at a time.
ORDER_BITS = 24
DIGIT_BITS = 8


def word_count(text: str):
    """Words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def document_order(doc_id: str, seed: int):
    """A document's seeded place within its source, from 0 to 2^24 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 64 - ORDER_BITS)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source``, ``weight``: the given weights in turn, over the sources by code point, null last.

    The window holds one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(values, F.pmod(place, F.lit(len(weights)))).alias("weight"))


def water_filling(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``, ``weight`` (positive): words to take.

    Clamping sources at their capacity and resharing the excess until none is
    above ends at one common level of words per unit of weight.  With the
    sources ordered by the level at which each is full, running sums give that
    level at once.  All windows hold one row per source.
    """
    every = Window.partitionBy()
    rising = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, 0)
    capacity = F.col("source_size") * float(max_epochs)
    filled = (
        sources.withColumn("capacity", capacity)
        .withColumn("full_at", F.col("capacity") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(every) * float(share))
        .withColumn("weights", F.sum("weight").over(every))
        .withColumn(
            "needed",
            F.sum("capacity").over(rising) + F.col("full_at") * (F.col("weights") - F.sum("weight").over(rising)),
        )
        .withColumn("full", F.col("needed") <= F.col("budget"))
    )
    held = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(every)
    spent = F.sum(F.when(F.col("full"), F.col("weight")).otherwise(0.0)).over(every)
    level = F.try_divide(F.col("budget") - held, F.col("weights") - spent)
    target = F.when(F.col("full"), F.col("capacity")).otherwise(F.least(F.col("capacity"), F.col("weight") * level))
    return filled.select("source", "source_size", "weight", target.alias("target"))


def mixture(sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """How often to take each source's documents: one row per source.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and ``place`` (from
    ``document_order``); ``weights`` has ``source`` and ``weight``.  The result
    says how many ``whole`` repetitions to take, below which place (``cut``) a
    document is taken once more, and which document (``closing``) fills the rest
    best.  The cut is found digit by digit from sums per digit, so no task ever
    sorts a source's documents, however large the source is.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.join(weights.withColumnRenamed("source", "weighted"), F.col("source").eqNullSafe(F.col("weighted")))
    whole = F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0))
    plan = saved(
        water_filling(totals.drop("weighted"), share, max_epochs)
        .withColumn("whole", F.least(whole, F.lit(max_epochs)).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("cut", F.lit(0).cast("long"))
        .withColumn("below", F.lit(0).cast("long")),
        "mixture",
    )
    # Sources without words have no place where their share ends, and are not searched.
    wordless = plan.where(F.col("source_size") == 0)
    plan = plan.where(F.col("source_size") > 0)
    fixed = ["source", "source_size", "weight", "target", "whole", "rest"]
    for shift in range(ORDER_BITS, 0, -DIGIT_BITS):
        slot = F.shiftright("place", shift - DIGIT_BITS)
        sums = (
            _with_plan(sizes, plan)
            .where(F.shiftright("place", shift) == F.col("cut"))
            .groupBy(*fixed, "below", slot.alias("slot"))
            .agg(F.sum("size").alias("size"))
        )
        running = F.sum("size").over(Window.partitionBy("source").orderBy("slot"))
        reached = sums.withColumn("reached", F.col("below") + running)
        ends = F.when(F.col("reached") > F.col("rest"), F.struct("slot", (F.col("reached") - F.col("size")).alias("below")))
        last = F.max(F.struct((F.col("slot") + 1).alias("slot"), F.col("reached").alias("below")))
        plan = saved(
            reached.groupBy(*fixed).agg(F.coalesce(F.min(ends), last).alias("end")).select(
                *fixed, F.col("end.slot").alias("cut"), F.col("end.below").alias("below")
            ),
            "mixture",
        )
    plan = plan.unionByName(wordless.select(plan.columns))
    left = F.col("rest") - F.col("below")
    miss = F.abs(F.col("size") - left)
    closing = F.min(F.when((F.col("place") >= F.col("cut")) & (miss < left), F.struct(miss.alias("miss"), "place", "doc_id")))
    return saved(
        _with_plan(sizes, plan).groupBy(*fixed, "cut").agg(closing.alias("best")).select(
            *fixed, "cut", F.col("best.doc_id").alias("closing")
        ),
        "mixture",
    )


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents beside their source's row; null is a source like any other."""
    named = plan.withColumnRenamed("source", "planned_source")
    joined = docs.join(named, F.col("source").eqNullSafe(F.col("planned_source")))
    return joined.drop("planned_source")


def with_repetitions(docs: DataFrame, plan: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``copies``: how often the mix takes each document (0 to ``max_epochs``).

    ``docs`` needs ``doc_id``, ``source`` and ``place``.  Rows that share an id
    are taken equally often.
    """
    more = (F.col("place") < F.col("cut")) | F.col("doc_id").eqNullSafe(F.col("closing")) & F.col("closing").isNotNull()
    return _with_plan(docs, plan).withColumn(
        "copies", F.least(F.lit(max_epochs), F.col("whole") + more.cast("int")).cast("int")
    )


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_epochs: int = 3, seed: int = 42
) -> DataFrame:
    """The mixed corpus: ``docs`` with every row as often as the mix takes it.

    Texts are read twice, for their sizes and for the result, and not shuffled
    while the table of sources is small enough to broadcast.  An empty table
    gives an empty table.  A null text has size 0.
    """
    keys = docs.select("doc_id", "source", word_count("text").alias("size"), document_order("doc_id", seed).alias("place"))
    sizes = saved(keys, "sizes")
    plan = mixture(sizes, cyclic_weights(sizes.select("source").distinct(), weights), share, max_epochs)
    keyed = docs.select(
        F.struct(*quoted(docs.columns)).alias("row"),
        "doc_id",
        "source",
        document_order("doc_id", seed).alias("place"),
    )
    taken = with_repetitions(keyed, plan, max_epochs).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_sizes(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_epochs: int = 3, seed: int = 42
) -> DataFrame:
    """What the mix takes of each document: its size, its source's size and target, and the words taken."""
    sizes = saved(
        docs.select("doc_id", "source", word_count("text").alias("size"), document_order("doc_id", seed).alias("place")),
        "sizes",
    )
    plan = mixture(sizes, cyclic_weights(sizes.select("source").distinct(), weights), share, max_epochs)
    return with_repetitions(sizes, plan, max_epochs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
