"""Mix sources to target weights with Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surfrank.llm.joins import broadcast_if_small
from surfrank.session import cut_lineage

# Words of a text whose preference is one half.
HALF_LIKED = 100
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_copies: int) -> DataFrame:
    """Share ``budget`` times all words among the sources by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Weights
    repeat over the sources in code-point order, null last.  No target passes
    ``max_copies`` times its source; what lies above is shared again by weight
    among the others.  That ends at one level, a number of words per unit of
    weight, below which every uncapped source is filled.  Sources sorted by the
    level at which they are full give it with two running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    listed = sizes.select(
        "source",
        "source_size",
        F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * float(max_copies)).alias("most"),
    )
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * float(budget) - F.coalesce(F.sum("most").over(full), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    levels = listed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("reached", reached).select(
        "source", "source_size", F.coalesce(F.least("most", F.col("reached") * F.col("weight")), F.col("most")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 20240601,
    preference: str | None = None,
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A source's target over
    its size is the mean number of copies of its documents.  The whole part of
    that number is certain for each.  The fraction is the mean probability of
    one copy more, which a document's preference raises or lowers: by up to
    the distance to 0 or 1, whichever is nearer, so that the mean stays and no
    probability leaves that range.  The preference lies between 0 and 1; by
    default it grows with a text's length, so that scraps give way to texts
    with context, and is one half at ``HALF_LIKED`` words.  The column named by
    ``preference`` replaces it (null as 0, values outside are moved to the
    nearer end).

    The extra copies are a Pareto sample: documents are ranked by the odds of a
    random number over their inclusion odds, and taken from the top until the
    words still missing to the target are filled.  The sample's size is thus
    fixed in words, to within half a document.

    Returns the columns of ``docs`` plus ``size``, ``source_size``, ``target``
    and ``copies``; columns of those names in the input are replaced.  Random
    numbers are hashes of the document, so reruns agree, and rows that repeat
    both id and text are taken or left together.  Null texts have size 0 and a
    null source is a source of its own.  An empty table gives an empty result.

    The ranking needs no global sort of texts: narrow keys are range
    partitioned once, partition totals show in which partition each source's
    sample ends, and only that partition's rows are summed one by one.  A
    source that holds most rows simply spans more partitions.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        *([F.col(f"`{preference}`").cast("double").alias("given")] if preference else []),
    )
    liking = F.coalesce("given", F.lit(0.0)) if preference else F.col("size") / (F.col("size") + float(HALF_LIKED))
    sized = sized.withColumn("liking", F.greatest(F.lit(0.0), F.least(F.lit(1.0), liking)))
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"))
    sums = cut_lineage(sums)
    targets = source_targets(sums.select("source", "source_size"), weights, budget, max_copies)
    means = targets.join(sums.select(F.col("source").alias("s"), "liked"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"),
        "source_size",
        "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("mean_copies"),
        F.coalesce(F.try_divide("liked", "source_size"), F.lit(0.0)).alias("mean_liking"),
    )
    means = broadcast_if_small(cut_lineage(means))

    fraction = F.col("mean_copies") - F.floor("mean_copies")
    chance = fraction + F.least(fraction, 1 - fraction) * (F.col("liking") - F.col("mean_liking"))
    digest = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))
    ranked = (
        sized.join(means, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("certain", F.floor("mean_copies"))
        .withColumn("chance", chance)
        .withColumn("draw", (F.shiftrightunsigned(digest, 11) + 0.5) / float(1 << 53))
        .withColumn("odds", F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.greatest("chance", F.lit(1e-300)))
        .withColumn("place", F.struct("odds", F.col("row.doc_id").alias("id"), digest.alias("digest")))
    )
    cuts = _sample_ends(ranked.select("s", "place", "size", "certain", "target", F.lit(max_copies).alias("most")))
    cuts = broadcast_if_small(cut_lineage(cuts.withColumnRenamed("s", "cut_source")))
    sampled = F.col("last").isNotNull() & (F.col("place") <= F.col("last")) & (F.col("certain") < max_copies)
    return ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept],
        "size",
        "source_size",
        "target",
        (F.col("certain") + sampled.cast("long")).cast("int").alias("copies"),
    )


def _sample_ends(ranked: DataFrame) -> DataFrame:
    """The last place that each source's sample takes; no row where it takes none."""
    parts = cut_lineage(
        ranked.repartitionByRange(F.col("s"), F.col("place")).withColumn("part", F.spark_partition_id())
    )
    free = F.when(F.col("certain") < F.col("most"), F.col("size")).otherwise(F.lit(0))
    sums = parts.groupBy("s", "part").agg(
        F.sum(free).alias("words"),
        F.sum(F.col("certain") * F.col("size")).alias("certain_words"),
        F.max("place").alias("last_place"),
        F.first("target").alias("target"),
    )
    in_source = Window.partitionBy("s").orderBy("part")
    before = in_source.rowsBetween(Window.unboundedPreceding, -1)
    everything = in_source.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spread = sums.select(
        "s",
        "part",
        "words",
        "last_place",
        (F.col("target") - F.sum("certain_words").over(everything) - F.coalesce(F.sum("words").over(before), F.lit(0))).alias("left"),
    )
    spread = cut_lineage(spread)
    # Whole partitions that fit, and the row-by-row rest of the one where the words run out.
    whole = spread.filter(F.col("left") >= F.col("words")).select("s", F.col("last_place").alias("place"))
    ending = spread.filter((F.col("left") > 0) & (F.col("left") < F.col("words"))).select(F.col("s").alias("e"), F.col("part").alias("p"), "left")
    running = Window.partitionBy("s", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        parts.join(ending, F.col("s").eqNullSafe(F.col("e")) & (F.col("part") == F.col("p")))
        .withColumn("free", free)
        .withColumn("middle", F.coalesce(F.sum("free").over(running), F.lit(0)) + F.col("free") / 2)
        .filter(F.col("middle") <= F.col("left"))
        .select("s", "place")
    )
    return whole.unionByName(rows).groupBy("s").agg(F.max("place").alias("last"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_copies: int = 2) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    packed = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    mixed = mix_sources(packed, weights, budget, max_copies)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )
