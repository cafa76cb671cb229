"""Directory accounts for people whose id finds none, by names that needn't be written alike.

1. Names are compared once, however many people and accounts share them.  Two
   names meet if they have a pair of letter groups in common, one from the last
   and one from the first name, that is among the rarest of the person's name.
   So typing errors and swapped names do no harm, and few names meet by chance.
2. How alike the parts of two names are makes a pattern.  How often each occurs,
   compared with how often chance alone would make it, tells how likely such names
   are one person's.  So it holds for any number of people.
3. People that could own the same account, and accounts that could belong to one
   person, share the probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.functions.keys import normalize_key
from rosterlink.operators import reconcile
from rosterlink.session import cut_lineage

# So many of a name's rarest pairs of letter groups lead to accounts.
RAREST = 8
# Parts of names are different (0), alike (1), differ by one typing error (2), or are equal (3).
LEVELS = 4
LEAST_PROBABILITY = 0.5
# Names on each side from which the frequencies by chance are learned.
RANDOM_NAMES = 2000


def _folded(name: str | Column) -> Column:
    return F.trim(F.lower(name))


def _sorted_letters(name: str) -> Column:
    return F.array_join(F.sort_array(F.split(name, "")), "")


def _letter_groups(name: str) -> Column:
    """Groups of three neighbouring letters, ends marked, and all letters in order: ^an ann nna na$ =aann.

    The latter is what a short name keeps if two of its letters change places.
    """
    marked = F.concat(F.lit("^"), F.col(name), F.lit("$"))
    groups = F.transform(F.sequence(F.lit(1), F.length(marked) - 2), lambda i: F.substring(marked, i, F.lit(3)))
    return F.array_distinct(F.array_append(groups, F.concat(F.lit("="), _sorted_letters(name))))


def _keys(names: DataFrame) -> DataFrame:
    """(last, first, key): a hash for each pair of a letter group of the last and one of the first name.

    A name has dozens of keys, which Spark's size estimate leaves out.  So joins of
    keys are merge joins, or names that look small would be broadcast with all of them.
    """
    pairs = F.flatten(F.transform(_letter_groups("last"), lambda a: F.transform(
        _letter_groups("first"), lambda b: F.xxhash64(F.least(a, b), F.greatest(a, b))
    )))
    return names.select("last", "first", F.explode(F.array_distinct(pairs)).alias("key")).hint("merge")


def _level(a: str, b: str) -> Column:
    edits = F.levenshtein(F.col(a), F.col(b))
    few = (edits <= 2) & (3 * edits <= F.greatest(F.length(a), F.length(b)))
    changed_places = (edits == 2) & (_sorted_letters(a) == _sorted_letters(b))
    return F.when(edits == 0, 3).when((few & (edits == 1)) | changed_places, 2).when(few, 1).otherwise(0)


def learn_patterns(
    met: dict[tuple[int, int], int], at_random: list[dict[tuple[int, int], int]], pairs: int
) -> dict[tuple[int, int], float]:
    """The probability that two names are one person's, for each pattern of (last, first) in `met`.

    It is the share of the names that met beyond what chance makes of all `pairs`.
    Names of two people are alike in both parts as often as the parts are alike by
    themselves, which the patterns `at_random` tell, for names as written and for
    swapped ones.  A single part proves nothing.
    """
    def by_chance(last, first, counts):
        # A little is added, so that no pattern becomes impossible.
        seen = lambda *pattern: counts.get(pattern, 0) + 0.01
        return pairs * seen(last, 0) * seen(0, first) / seen(0, 0) / (sum(counts.values()) + 0.01 * LEVELS**2)

    return {
        (last, first): max(0.0, 1 - sum(by_chance(last, first, c) for c in at_random) / count) if last and first else 0.0
        for (last, first), count in met.items()
    }


def _leveled(pairs: DataFrame) -> DataFrame:
    """(last, first, a_last, a_first, l, f): how alike two names are, compared the better way round."""
    levels = pairs.select(
        "*", _level("last", "a_last").alias("l"), _level("first", "a_first").alias("f"),
        _level("last", "a_first").alias("sl"), _level("first", "a_last").alias("sf"),
    )
    swapped = F.col("sl") + F.col("sf") > F.col("l") + F.col("f")
    return levels.select(
        "last", "first", "a_last", "a_first", F.when(swapped, F.col("sl")).otherwise(F.col("l")).alias("l"),
        F.when(swapped, F.col("sf")).otherwise(F.col("f")).alias("f"),
    )


def _counted(leveled: DataFrame) -> dict[tuple[int, int], int]:
    """How many pairs have each pattern; there are LEVELS x LEVELS."""
    return {(r["l"], r["f"]): r["count"] for r in leveled.groupBy("l", "f").count().collect()}


def _at_random(people: DataFrame, accounts: DataFrame) -> list[dict[tuple[int, int], int]]:
    """The patterns of some names, whether they meet or not, as written and swapped."""
    some = lambda names: names.orderBy(F.xxhash64("last", "first"), "last", "first").limit(RANDOM_NAMES)
    others = some(accounts).withColumnsRenamed({"last": "a_last", "first": "a_first"})
    pairs = some(people).repartition(16, "last", "first").crossJoin(F.broadcast(others))
    return [
        _counted(pairs.select(_level("last", a).alias("l"), _level("first", b).alias("f")))
        for a, b in (("a_last", "a_first"), ("a_first", "a_last"))
    ]


def _compared(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """`_leveled` for names that meet."""
    known = _keys(accounts).withColumnsRenamed({"last": "a_last", "first": "a_first"})
    holders = known.groupBy("key").agg(F.count("*").alias("holders"))
    by_name = Window.partitionBy("last", "first").orderBy("holders", "key")
    rare = _keys(people).join(holders, "key").withColumn("rank", F.row_number().over(by_name)).where(
        F.col("rank") <= RAREST
    ).select("last", "first", "key")
    return _leveled(rare.join(known, "key").select("last", "first", "a_last", "a_first").distinct())


def probable_accounts(silver_credentials: DataFrame, directory: DataFrame) -> DataFrame:
    """(emplid, samaccountname, probability): at most one row per person, the most probable account.

    People are ids with a credential but no directory account; candidates are
    accounts without a usable id whose display name is "last, first".  Names are
    compared without case and outer spaces.  Accounts that are less likely than not
    aren't proposed.  Of equally likely ones the first by name is.
    """
    keyed = directory.select(normalize_key(F.col("employeeid")).alias("emplid"), "samaccountname", "displayname")
    people = cut_lineage(
        reconcile.keyed_credentials(silver_credentials).where("emplid IS NOT NULL")
        .select("emplid", _folded("Last_Name").alias("last"), _folded("First_Name").alias("first"))
        .where("last != '' AND first != ''").distinct()
        .join(keyed.select("emplid").where("emplid IS NOT NULL").distinct(), "emplid", "left_anti")
    )
    parts = F.split("displayname", ",", 2)
    accounts = cut_lineage(
        keyed.where("emplid IS NULL AND samaccountname IS NOT NULL")
        .select("samaccountname", _folded(F.get(parts, F.lit(0))).alias("a_last"), _folded(F.get(parts, F.lit(1))).alias("a_first"))
        .where("a_last != '' AND a_first != ''").groupBy("a_last", "a_first").agg(F.min("samaccountname").alias("samaccountname"))
    )
    names = people.groupBy("last", "first").agg(F.count("*").alias("people"))
    sides = names.select("last", "first"), accounts.selectExpr("a_last AS last", "a_first AS first")
    compared = cut_lineage(_compared(*sides))
    learned = learn_patterns(_counted(compared), _at_random(*sides), sides[0].count() * sides[1].count())
    learned = people.sparkSession.createDataFrame([(*pattern, p) for pattern, p in learned.items()], "l int, f int, p double")
    likely = compared.join(F.broadcast(learned), ["l", "f"]).where("p > 0.01").join(names, ["last", "first"])
    owners = likely.groupBy("a_last", "a_first").agg(F.sum(F.col("p") * F.col("people")).alias("owners"))
    owned = likely.groupBy("last", "first").agg(F.sum("p").alias("owned"))
    shared = likely.join(owners, ["a_last", "a_first"]).join(owned, ["last", "first"]).select(
        "last", "first", "a_last", "a_first", (F.col("p") / F.greatest(F.lit(1.0), "owners", "owned")).alias("probability")
    ).where(F.col("probability") >= LEAST_PROBABILITY)
    return (
        people.join(shared, ["last", "first"]).join(accounts, ["a_last", "a_first"]).groupBy("emplid")
        .agg(F.min(F.struct((-F.col("probability")).alias("minus"), "samaccountname")).alias("best"))
        .select("emplid", "best.samaccountname", (-F.col("best.minus")).alias("probability"))
    )
