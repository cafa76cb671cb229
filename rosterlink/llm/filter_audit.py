"""How text filters interact: what each removes in every order in which they can run.

A filter removes less if others ran before it, so its own count says little.
Documents are first reduced to a mask of the filters that they fail, and equal
masks are counted.  Each of these few cells then runs through all orders of the
filters, and the cells' results are added up position by position.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.tables import stored

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
# All orders of six filters have 4,320 steps; beyond that a cell's results get large.
MOST_FILTERS = 6


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of single texts: short (A), repetitive (B), shouting (C), with symbols (D)."""
    words = F.array_remove(F.split(text, BETWEEN_WORDS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def flagged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, A, B, C, D, E, good, toxic): one row per document, with the filters that it fails.

    E: another document with a smaller doc_id has the same text.  `part` is the
    language.  A NULL text or language is an empty one.  A row without an id never
    fails E and makes no other fail; neither do rows that repeat an id.  `good` and
    `toxic` come from `labels` (quality = 1, toxic = 1; any row of an id counts).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = stored(
        docs.select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
            *[fails.alias(name) for name, fails in text_failures(text).items()],
        ),
        "judged",
    )
    # Joined by text and id, so that a text with any number of copies isn't one join key.
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    return (
        judged.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
        .join(marks, "doc_id", "left")
        .select(
            "part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"),
            F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"),
        )
    )


def _walk(order: Column) -> Column:
    """What each step of `order` (places in `fails`) does to a cell of `n` documents."""
    n = lambda condition: F.when(condition, F.col("n")).otherwise(F.lit(0).cast("long"))
    alone = F.size(F.filter("fails", lambda f: f)) == 1

    def step(seen: Column, at: Column) -> Column:
        fails = F.get(F.col("fails"), at)
        removed = seen["here"] & fails
        return F.struct(
            (seen["here"] & ~fails).alias("here"),
            F.array_append(seen["steps"], F.struct(
                n(seen["here"] & ~fails).alias("kept"), n(removed).alias("removed"),
                n(~seen["here"] & fails).alias("redundant"), n(fails & alone).alias("unique_fails"),
                n(removed & F.col("good")).alias("good_lost"), n(removed & F.col("toxic")).alias("toxic_lost"),
            )).alias("steps"),
        )

    none = F.array().cast(f"array<struct<{','.join(f'{m}:bigint' for m in MEASURES)}>>")
    start = F.struct(F.lit(True).alias("here"), none.alias("steps"))
    return F.aggregate(order, start, step, lambda seen: seen["steps"])


def interactions(flagged: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step (from 1): documents that the step affects.

    `flagged` has the columns `part`, `good`, `toxic` and one boolean column for each
    letter of `filters`; NULL counts as false.  kept and removed are this step's,
    redundant fail its filter but are gone already, unique_fails fail no other
    filter, good_lost and toxic_lost are parts of removed.  `shapley` is what the
    step's filter removes, summed over all orders.  An empty table has no parts.
    """
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be compared in all orders")
    orders = list(permutations(range(len(filters))))
    no = F.lit(False)
    cells = flagged.select(
        "part", F.array(*[F.coalesce(f, no) for f in filters]).alias("fails"),
        F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"),
    ).groupBy("part", "fails", "good", "toxic").agg(F.count("*").alias("n"))
    steps = F.flatten(F.transform(F.lit([list(o) for o in orders]), _walk))
    summed = (
        cells.select("part", F.posexplode(steps).alias("at", "step"))
        .groupBy("part", "at").agg(*[F.sum(f"step.{m}").alias(m) for m in MEASURES])
    )
    order = F.get(F.lit(["".join(filters[i] for i in o) for o in orders]), F.floor(F.col("at") / len(filters)).cast("int"))
    named = summed.select(
        "part", order.alias("filter_order"), (F.col("at") % len(filters) + 1).alias("step"), *MEASURES
    ).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    share = named.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return named.join(share, ["part", "filter"]).select("part", "filter_order", "step", *MEASURES, "shapley")
