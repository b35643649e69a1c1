"""Texts and item sets that are much alike: plans for unplanned orders, and schedules that repeat each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUGGESTIONS = 3
REDUNDANT = 0.5
# Half of the last decimal that scores are rounded to, with some room.
ROUNDING = 1e-6


def text_words(text: str) -> Column:
    """Distinct words of a text in lower case: its longest runs of letters and digits."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.coalesce(words, F.array().cast("array<string>")))


# -- plans for unplanned orders ---------------------------------------------------


def _squares(words: str | Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w.weight * w.weight)


def _weighted(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Distinct word sets in ``words`` with weights, rarest first, in ``weighted``; words without weight are left out."""
    return (
        texts.select("words", F.explode("words").alias("word")).join(weights, "word")
        .groupBy("words").agg(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("weighted"))
    )


def _best_plans(orders: DataFrame, plans: DataFrame, k: int) -> DataFrame:
    """The ``k`` best plans for each order text among those that hold one of its ``probes``."""
    score = _squares(F.array_intersect("weighted", "plan_weighted")) / F.sqrt(_squares("weighted") * _squares("plan_weighted"))
    found = (
        orders.select("words", "weighted", F.explode("probes.word").alias("word"))
        .join(plans.select("jpnums", F.col("weighted").alias("plan_weighted"), F.explode("weighted.word").alias("word")), "word")
        .select("words", F.round(score, 6).alias("score"), F.explode("jpnums").alias("jpnum"))
        .where(F.col("score") > 0)
        .groupBy("words", "jpnum").agg(F.max("score").alias("score"))
    )
    best = F.row_number().over(Window.partitionBy("words").orderBy(F.desc("score"), "jpnum"))
    return found.withColumn("rank", best).where(F.col("rank") <= k)


def plan_suggestions(workorder: DataFrame, jobplan: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` job plans whose descriptions are most like that of each order without a schedule.

    Descriptions are compared by their common words, rare ones weighing most (the cosine of tf-idf vectors).
    Orders and plans with the same words are compared once.

    Common words would pair most orders with most plans. So each order is first matched by its rarest word
    alone. The score of the last plan wanted then tells which of its other words can still lead to a better
    plan: the common ones, even all together, mostly can't. The result is that of comparing all pairs.
    """
    active = jobplan.where(F.col("status") == "ACTIVE").select("jpnum", F.sort_array(text_words("description")).alias("words"))
    active = active.where(F.size("words") > 0)
    n = active.select(F.count(F.lit(1))).scalar()
    weights = (
        active.select(F.explode("words").alias("word")).groupBy("word").agg(F.ln(n / F.count(F.lit(1))).alias("weight"))
        .where(F.col("weight") > 0)
    )
    # Of plans with the same words, the first k by number are enough.
    first = F.row_number().over(Window.partitionBy("words").orderBy("jpnum"))
    numbered = active.distinct().withColumn("_n", first).where(F.col("_n") <= k)
    jpnums = numbered.groupBy("words").agg(F.collect_list("jpnum").alias("jpnums"))
    plans = _weighted(jpnums, weights).join(jpnums, "words").select("jpnums", "weighted")

    orders = workorder.where(F.col("pmnum").isNull()).select("wonum", F.sort_array(text_words("description")).alias("words"))
    texts = _weighted(orders.select("words").distinct(), weights)
    reached = _best_plans(texts.withColumn("probes", F.slice("weighted", 1, 1)), plans, k).groupBy("words").agg(
        F.min(F.when(F.col("rank") == k, F.col("score"))).alias("reached")
    )
    # A plan without the first words scores at most what the words after them weigh in the order.
    after = lambda i: F.sqrt(_squares(F.slice("weighted", i + 1, F.size("weighted"))) / _squares("weighted"))
    needed = F.filter("weighted", lambda _, i: after(i) + ROUNDING >= F.coalesce("reached", F.lit(0.0)))
    probing = texts.join(reached, "words", "left").withColumn("probes", needed)
    return orders.join(_best_plans(probing, plans, k), "words").select("wonum", "rank", "jpnum", "score")


# -- schedules that repeat each other -----------------------------------------------


def schedule_items(pm: DataFrame, jobplan: DataFrame, joblabor: DataFrame) -> DataFrame:
    """What describes each active schedule with a location: its words, its plan and the crafts of that plan."""
    crafts = (
        jobplan.where(F.col("status") == "ACTIVE").join(joblabor.where(F.col("craft").isNotNull()), "jobplanid")
        .groupBy("jpnum").agg(F.collect_set("craft").alias("crafts"))
    )
    named = lambda kind, values: F.transform(
        F.coalesce(values, F.array().cast("array<string>")), lambda v: F.concat(F.lit(kind), v)
    )
    items = F.concat(
        named("word ", text_words("description")), named("plan ", F.array_compact(F.array("jpnum"))), named("craft ", F.col("crafts"))
    )
    return (
        pm.where((F.col("status") == "ACTIVE") & F.col("location").isNotNull())
        .join(crafts, "jpnum", "left")
        .select("pmnum", "location", F.sort_array(items).alias("items"))
        .where(F.size("items") > 0)
    )


def redundant_schedules(schedules: DataFrame, threshold: float = REDUNDANT) -> DataFrame:
    """Each schedule of :func:`schedule_items` that shares ``threshold`` of its items with another at its location.

    Names the most similar one, ties to the smallest number; the similarity is the share of common items
    among those of either.

    Schedules with the same items are compared once. Of the others, two can only be similar enough if they
    share one of the rarest items of each, with enough items after it, so only schedules that do are compared.
    """
    group = ["location", "items"]
    first = F.row_number().over(Window.partitionBy(*group).orderBy("pmnum"))
    alike = schedules.withColumn("_n", first).where(F.col("_n") <= 2).groupBy(*group).agg(
        F.min("pmnum").alias("id"), F.max("pmnum").alias("second")
    )
    items = alike.select("location", "id", F.explode("items").alias("item"))
    seen = items.groupBy("location", "item").agg(F.count(F.lit(1)).alias("n"))
    size = F.size("items")
    rarest = (
        items.join(seen, ["location", "item"])
        .groupBy("location", "id").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items"))
        .select("location", "id", F.col("items.item").alias("items"))
        .select("*", F.posexplode(F.slice("items", F.lit(1), (size - F.ceil(threshold * size) + 1).cast("int"))).alias("place", "item"))
    )
    one, other = rarest.alias("one"), rarest.alias("other")
    sizes = F.size("one.items") + F.size("other.items")
    needed = threshold / (1 + threshold) * sizes - ROUNDING
    # From the first item that two schedules share, all they have in common lies ahead in both.
    ahead = F.least(F.size("one.items") - F.col("one.place"), F.size("other.items") - F.col("other.place"))
    common = F.size(F.array_intersect("one.items", "other.items"))
    same_item = (F.col("one.location") == F.col("other.location")) & (F.col("one.item") == F.col("other.item"))
    # Exploded as an array of one, the common items are counted once; every use of a plain column would count them again.
    pairs = (
        one.join(other, same_item & (F.col("one.id") < F.col("other.id")) & (ahead >= needed))
        .select(F.col("one.id").alias("id"), F.col("other.id").alias("other_id"), sizes.alias("sizes"), F.explode(F.array(common)).alias("common"))
        .select("id", "other_id", (F.col("common") / (F.col("sizes") - F.col("common"))).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    turned = F.struct(F.col("other_id").alias("id"), F.col("id").alias("other_id"), "similarity")
    both = pairs.select(F.inline(F.array(F.struct("id", "other_id", "similarity"), turned)))
    best = both.groupBy("id").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "other_id")).alias("best"))
    twin = F.when(F.col("pmnum") != F.col("id"), F.col("id")).when(F.col("second") != F.col("id"), F.col("second"))
    return (
        schedules.join(alike, group).join(best, "id", "left")
        .select(
            "pmnum", "location",
            F.coalesce(twin, "best.other_id").alias("similar_pmnum"),
            F.when(twin.isNotNull(), 1.0).otherwise(-F.col("best.order")).alias("similarity"),
        )
        .where(F.col("similar_pmnum").isNotNull())
    )
