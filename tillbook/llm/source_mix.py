"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, but at most ``MAX_REPEATS`` times what
it has; what it can't take is shared among the others by weight. Within a source, a
document is due ``target / size`` copies on average, more or less by its own weight. Whole
copies are certain. For the rest, documents are ranked by random odds divided by
inclusion odds, and taken in this order as long as they fit into the words that the source
still has to give. The last place goes to the document whose size comes nearest to what is
then missing. So the number of words is fixed, and the chance of each document follows its share.

The cut in the order is found from sums over ``BINS`` ranges of rank, and then within the one
range it falls into. Sources whose certain copies meet the target need no cut and aren't
ranked. So no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BINS = 4096
WHITE = " \t\n\x0b\x0c\r"


def word_count(text: str) -> Column:
    """Words between white space; null has none."""
    trimmed = F.btrim(F.col(text), F.lit(WHITE))
    words = F.size(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0)).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``sizes`` (``source``, ``source_size`` and any others) with ``target``, the words that each source
    contributes. Sources in ascending order, null last, take the ``weights`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)
    cap = max_repeats * F.col("source_size").cast("double")
    ranked = sizes.withColumn("source_weight", weight).withColumn("cap", cap)
    # Sources reach their cap in the order of cap / weight. Those before hold their caps, and
    # the words left go to the others by weight; the first one that this leaves below its cap
    # fixes the level for all.
    full = Window.orderBy(F.col("cap") / F.col("source_weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_words = F.sum("source_size").over(Window.partitionBy())
    left = all_words - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("source_weight").over(after))
    fits = F.when(F.col("level") * F.col("source_weight") <= F.col("cap"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(Window.partitionBy())).select(
        *sizes.columns,
        F.least(F.col("cap"), F.coalesce("level", F.lit(0.0)) * F.col("source_weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
    document_weight: Column | None = None,
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``copies`` to take, and ``taken`` words.

    A document's chance of an uncertain copy grows with ``document_weight``, an expression over
    ``size`` with values above 0 and up to 1; by default, documents under 50 words weigh half.
    Null sources form one source; null and empty texts have size 0 and are never taken.
    Reruns with the same ``seed`` agree. Other columns are ignored.
    """
    if document_weight is None:
        document_weight = F.when(F.col("size") < 50, 0.5).otherwise(1.0)
    sized = stored(
        docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes"
    )
    # summed as decimals, so that the order of rows doesn't matter
    weighed = F.sum((F.col("size") * document_weight).cast("decimal(28,6)")).cast("double")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), weighed.alias("weighed"))
    targets = stored(source_targets(totals, weights, max_repeats), "mix-targets")

    # 53 random bits from the document's id, strictly between 0 and 1
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # within half a word of whole copies, these are all there is to take
    whole = F.round("share")
    is_whole = F.abs(F.col("target") - whole * F.col("source_size")) < 0.5
    certain = F.least(F.when(is_whole, whole).otherwise(F.floor("share")), F.lit(max_repeats)).cast("long")
    wanted = F.col("target") - F.col("certain") * F.col("source_size")
    # chances add up to the words wanted: the sum of chance times size is that number
    chance = F.when(F.col("weighed") > 0, wanted / F.col("weighed")).otherwise(0.0) * document_weight
    chance = F.least(F.greatest(chance, F.lit(1e-12)), F.lit(1 - 1e-6))
    odds = (F.col("random") / (1 - F.col("random"))) / (F.col("chance") / (1 - F.col("chance")))
    ranked = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("share", share)
        .withColumn("is_whole", is_whole)
        .withColumn("certain", certain)
        .withColumn("random", random)
        .withColumn("chance", chance)
        .withColumn("odds", odds)
        .withColumn("rank", F.col("odds") / (1 + F.col("odds")))
        .withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)).cast("int"))
    )
    closed = F.col("is_whole") | (F.col("certain") >= max_repeats)
    open_ = ranked.where((F.col("size") > 0) & ~closed)
    up_to = Window.partitionBy("source").orderBy("bin")
    bins = (
        open_.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted"))
        .withColumn("until", F.sum("words").over(up_to))
    )
    cut_bins = bins.where("until > wanted").groupBy("source").agg(
        F.min(F.struct("bin", (F.col("wanted") - F.col("until") + F.col("words")).alias("rest"))).alias("cut")
    )
    cut_bins = stored(cut_bins.select(F.col("source").alias("of"), "cut.bin", "cut.rest"), "mix-bins")
    inside = open_.join(
        cut_bins.withColumnRenamed("bin", "cut_bin"),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("cut_bin")),
    )
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        inside.withColumn("until", F.sum("size").over(in_order))
        .where("until <= rest")
        .groupBy(F.col("source").alias("last_of"))
        .agg(F.max("rank").alias("last"), F.max("until").alias("filled"))
    )
    cuts = stored(
        cut_bins.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").select(
            "of",
            F.coalesce("last", F.col("bin") / BINS).alias("last"),
            (F.col("rest") - F.coalesce("filled", F.lit(0))).alias("missing"),
        ),
        "mix-cuts",
    )
    off = F.abs(F.col("size") - F.col("missing"))
    nearest = (
        open_.join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("rank") > F.col("last")) & (off < F.col("missing")))
        .groupBy(F.col("source").alias("last_of"))
        .agg(F.min_by("doc_id", F.struct(off, "rank", "doc_id")).alias("last_doc"))
    )
    ends = stored(cuts.join(nearest, F.col("of").eqNullSafe(F.col("last_of")), "left").drop("last_of"), "mix-ends")
    is_taken = (F.col("rank") <= F.coalesce("last", F.lit(1.0))) | F.col("doc_id").eqNullSafe(F.col("last_doc"))
    extra = F.when(closed, 0).when(is_taken, 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("certain") + extra).otherwise(0).cast("long")
    return (
        ranked.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
