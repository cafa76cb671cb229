"""Suggesting review decisions from past reviewer decisions.

A person's profile is the sorted set of their overall statuses and review
notes in the report.  The share of each decision is estimated from all labelled
people, then for the person's first note, then for the whole profile; each
estimate counts the wider one as if it were `PRIOR` more labelled people.  So a
rare profile leans on its note and on the overall shares, and a frequent one
speaks for itself.  Another decision than the most frequent one is suggested
where its share is larger by more than chance would explain.  Training and
scoring are aggregations and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.reports import latest_decisions

PRIOR = 200.0
# Standard errors by which a decision must beat the most frequent one.
ERRORS = 3.0
HOLDOUT_MODULUS = 5


def person_profiles(gold: DataFrame) -> DataFrame:
    """emplid, fine profile (statuses and notes) and coarse profile (first note)."""
    people = (
        gold.where(F.col("emplid").isNotNull())
        .groupBy("emplid")
        .agg(
            F.array_sort(F.collect_set("Overall_Status")).alias("statuses"),
            F.array_sort(F.collect_set("Review_Notes")).alias("notes"),
            F.max((F.col("Overall_Status") == "Needs Review").cast("int")).alias("needs_review"),
        )
    )
    return people.select(
        "emplid",
        "needs_review",
        F.concat_ws("|", F.array_join("statuses", ";"), F.array_join("notes", ";")).alias("fine"),
        F.coalesce(F.get("notes", F.lit(0)), F.lit("")).alias("coarse"),
    )


def _counts(train: DataFrame, key: str) -> DataFrame:
    """Per profile value: labelled people by decision."""
    counted = train.groupBy(key, "decision").agg(F.count("*").alias("n"))
    return counted.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("decision", "n"))).alias(f"{key}_counts"),
        F.sum("n").alias(f"{key}_people"),
    )


def _blended(key: str, decision: Column, wider: Column) -> Column:
    """The decision's share in a profile, the wider share counting as PRIOR people."""
    seen = F.coalesce(F.element_at(F.col(f"{key}_counts"), decision), F.lit(0))
    return (seen + PRIOR * wider) / (F.coalesce(F.col(f"{key}_people"), F.lit(0)) + PRIOR)


def fit_and_predict(profiles: DataFrame, labels: DataFrame, targets: DataFrame) -> DataFrame:
    """emplid, decision and confidence for `targets` (emplid, fine, coarse) from labelled `profiles`."""
    train = profiles.join(labels, "emplid")
    per_decision = train.groupBy("decision").agg(F.count("*").alias("n"))
    overall = per_decision.select(F.sort_array(F.collect_list(F.struct("n", "decision")), asc=False)).scalar()
    shares = F.transform(
        "overall",
        lambda d, i: F.struct(
            _blended(
                "fine", d["decision"], _blended("coarse", d["decision"], d["n"] / F.col("people"))
            ).alias("confidence"),
            d["decision"].alias("decision"),
            (i == 0).alias("usual"),
        ),
    )
    error = lambda d: ERRORS * F.sqrt(2 * d["confidence"] / (F.coalesce("fine_people", F.lit(0)) + 1))
    scored = F.transform(
        "shares",
        lambda d: F.struct(
            (d["confidence"] - F.when(d["usual"], 0.0).otherwise(error(d))).alias("score"), d["decision"], d["confidence"]
        ),
    )
    people = F.aggregate("overall", F.lit(0).cast("long"), lambda total, d: total + d["n"])
    return (
        targets.join(_counts(train, "fine"), "fine", "left")
        .join(_counts(train, "coarse"), "coarse", "left")
        .withColumn("overall", overall)
        .withColumn("people", people)
        .withColumn("shares", shares)
        .withColumn("best", F.array_max(scored))
        .select("emplid", "best.decision", "best.confidence")
    )


def split_labels(gold: DataFrame, decisions: DataFrame):
    """(profiles, train labels, held-out labels); people with emplid % 5 == 0 are held out."""
    labels = latest_decisions(decisions)
    held = F.pmod(F.col("emplid"), F.lit(HOLDOUT_MODULUS)) == 0
    return person_profiles(gold), labels.where(~held), labels.where(held)


def suggest_decisions(gold: DataFrame, decisions: DataFrame) -> DataFrame:
    """A decision and confidence for every person needing review who has no decision yet."""
    profiles, train, _ = split_labels(gold, decisions)
    decided = latest_decisions(decisions).select("emplid")
    targets = profiles.where(F.col("needs_review") == 1).join(decided, "emplid", "left_anti")
    return fit_and_predict(profiles, train, targets)


def holdout_accuracy(gold: DataFrame, decisions: DataFrame) -> tuple[float, float]:
    """(model accuracy, majority-baseline accuracy) on the held-out people."""
    profiles, train, held = split_labels(gold, decisions)
    truth = held.select("emplid", F.col("decision").alias("truth"))
    majority = train.groupBy("decision").count().orderBy(F.desc("count"), F.desc("decision")).first()[0]
    predicted = fit_and_predict(profiles, train, profiles.join(held.select("emplid"), "emplid"))
    scored = predicted.join(truth, "emplid").agg(
        F.avg((F.col("decision") == F.col("truth")).cast("double")),
        F.avg((F.col("truth") == majority).cast("double")),
    ).first()
    return float(scored[0] or 0.0), float(scored[1] or 0.0)
