"""Mixing document sources to target word counts by random samples within size classes.

Every source gets a share of all words by its weight, at most ``MAX_COPIES`` times its own
size; what is above that is shared again by weight. A source that is to give more words than
it has contributes whole copies of every document first. The rest is a sample of fixed size:
documents are ranked by their random odds divided by the odds of their inclusion
probability, and the first ones are taken. All documents of a size class have the same
probability, so this is a simple random sample of each class. The random number is a hash of
the document id, so reruns agree.

Document sizes vary by orders of magnitude, so the sample is drawn within narrow size
classes of each source, and the words that rounding leaves over in a class of large
documents are passed on to the next smaller class. That keeps the words taken near the
target and gives the classes unequal inclusion probabilities.

No task sees a whole source: the sample's threshold is found from counts per slice of the
random number and an exact ranking inside the one slice that holds it. Where a table has one
row per source or size class, it is small by nature.

Null sources are a source of their own, after all others. Texts without words have size 0
and are taken as often as their source is copied whole. Documents that share an id share the
decision. An empty table gives an empty plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.llm.text import word_count
from wardrobe.session import materialize

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
CLASSES_PER_DOUBLING = 8
SLICES = 4096


def _uniform(*values: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, group, size, size_class, draw) per document; ``group`` wraps the source so
    that null equals null in joins."""
    sized = docs.select("doc_id", F.struct("source").alias("group"), word_count(F.col("text")).alias("size"))
    return sized.select("*", F.floor(F.log2(F.greatest("size", F.lit(1))) * CLASSES_PER_DOUBLING)
                        .cast("int").alias("size_class"), _uniform(F.col("doc_id")).alias("draw"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """``sizes`` (one row per ``group`` with ``source_size``) with the ``target`` words.

    The target is ``min(MAX_COPIES * source_size, level * weight)``. With sources ordered by
    the level at which they reach their limit, the common level is the largest of the levels
    obtained by taking the sources before each one as full.
    """
    order = Window.orderBy(F.col("group.source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limit = MAX_COPIES * F.col("source_size")
    rows = sizes.select("*", weight.alias("weight"))
    full = Window.orderBy(limit / F.col("weight"), "group")
    total = F.sum("source_size").over(Window.partitionBy())
    before = F.sum(limit).over(full) - limit
    weight_left = F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(full) + F.col("weight")
    levels = rows.select("*", ((total - before) / weight_left).alias("level"))
    level = F.max("level").over(Window.partitionBy())
    return levels.select("*", F.least(limit, level * F.col("weight")).cast("double").alias("target")) \
                 .drop("weight", "level")


def _allocate(classes: Column, share: Column, group: Column) -> Column:
    """How many documents each size class gives, from the largest class down."""
    def step(state: Column, c: Column) -> Column:
        due = state["over"] + share * c["words"]
        mean = F.greatest(c["words"] / c["n"], F.lit(1.0))
        start = _uniform(group, c["size_class"])
        take = F.least(F.greatest(F.floor(due / mean + start), F.lit(0)), c["n"]).cast("long")
        row = F.struct(c["size_class"].alias("size_class"), c["n"].alias("n"), take.alias("take"))
        return F.struct((due - take * mean).alias("over"),
                        F.concat(state["rows"], F.array(row)).alias("rows"))

    empty = F.array().cast("array<struct<size_class:int,n:bigint,take:bigint>>")
    state = F.struct(F.lit(0.0).alias("over"), empty.alias("rows"))
    return F.aggregate(F.sort_array(classes, asc=False), state, step, lambda s: s["rows"])


def _pareto(draw: Column, chance: Column) -> Column:
    """Random odds divided by inclusion odds; a certain document ranks first, and an
    impossible one has no rank."""
    return F.when(chance > 0, (draw * (1 - chance)) / ((1 - draw) * chance))


def mixing_plan(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """One row per source and size class: ``source_size``, ``target``, the number of whole
    copies, the inclusion ``chance`` and the largest ``rank`` that is taken besides them."""
    sized = materialize(measured(docs), "sizes")
    strata = sized.groupBy("group", "size_class").agg(F.count(F.lit(1)).alias("n"),
                                                      F.sum("size").alias("words"))
    sources = strata.groupBy("group").agg(
        F.sum("words").alias("source_size"),
        F.collect_list(F.struct("size_class", "n", "words")).alias("classes"))
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    planned = source_targets(sources, weights).select(
        "*", F.floor(ratio + 1e-9).cast("int").alias("copies"), ratio.alias("ratio"))
    rest = F.greatest(F.col("ratio") - F.col("copies"), F.lit(0.0))
    planned = planned.select("group", "source_size", "target", "copies",
                             F.inline(_allocate(F.col("classes"), rest, F.col("group"))))
    planned = materialize(planned.withColumn("chance", F.col("take") / F.col("n")), "mixing")
    key = ["group", "size_class"]
    sampled = planned.where((F.col("take") > 0) & (F.col("take") < F.col("n"))).select(*key, "take", "chance")
    slice_of = F.floor(F.col("draw") * SLICES).cast("int").alias("slice")
    slices = sized.groupBy(*key, slice_of).agg(F.count(F.lit(1)).alias("in_slice"))
    upto = F.sum("in_slice").over(Window.partitionBy(*key).orderBy("slice"))
    last = (slices.withColumn("upto", upto).join(sampled, key)
                  .withColumn("left", F.col("take") - F.col("upto") + F.col("in_slice"))
                  .where("left > 0 and take <= upto").select(*key, "slice", "left", "chance"))
    ranked = (sized.select(*key, "draw", slice_of).join(last, [*key, "slice"])
                   .withColumn("rank", _pareto(F.col("draw"), F.col("chance"))))
    nth = F.row_number().over(Window.partitionBy(*key, "slice").orderBy("rank"))
    limits = ranked.withColumn("nth", nth).where("nth = left").select(*key, F.col("rank").alias("limit"))
    whole = F.when(F.col("take") == F.col("n"), F.lit(0.0))
    return planned.join(limits, key, "left").select(
        *key, "source_size", "target", "copies", "chance", F.coalesce("limit", whole).alias("limit"))


def _planned(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with the plan's columns and ``times``, how often each document is taken."""
    extra = F.coalesce(_pareto(F.col("draw"), F.col("chance")) <= F.col("limit"), F.lit(False))
    return sized.join(plan, ["group", "size_class"]).withColumn(
        "times", F.col("copies") + extra.cast("int"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, or repeated up to three times."""
    plan = mixing_plan(docs, weights)
    rows = docs.select(F.struct("*").alias("row"))
    sized = rows.select("row", F.inline(F.array(F.struct(*_measures("row.")))))
    return _planned(sized, plan).where("times > 0").select(
        F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")


def _measures(prefix: str) -> list[Column]:
    size = word_count(F.col(prefix + "text"))
    return [F.struct(F.col(prefix + "source").alias("source")).alias("group"),
            F.floor(F.log2(F.greatest(size, F.lit(1))) * CLASSES_PER_DOUBLING).cast("int").alias("size_class"),
            _uniform(F.col(prefix + "doc_id")).alias("draw")]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return _planned(measured(docs), mixing_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
