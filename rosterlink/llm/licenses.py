"""License notices in texts, by diagonal voting of word pairs.

Every pair of neighbouring words of a text is joined with its positions in
phrases of known licenses.  A pair at word p of the text and position q of a
phrase votes for the diagonal p - q, which is where the phrase would start.  A
short phrase must win all votes of a diagonal.  For longer notices neighbouring
diagonals are merged, since an added or missing word shifts the rest.  The place
is then compared with the notice: the share of its word pairs that stand there in
the notice's order decides.  A whole license text is a notice of many passages, each
of which is searched for itself; together they decide.

Texts are reduced to word pairs inside their own rows, and a bitmap of the few
phrase pairs lets only promising ones out; the join then decides.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.llm.tables import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that must stand word by word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Notices that may differ in some words, by label.
NOTICES = {
    "apache": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ],
    "mpl": ["subject to the terms of the mozilla public license"],
    "gpl": ["this work is licensed under the gnu general public license"],
}
# Share of a notice's word pairs that must be found, and how far its diagonals may drift.
LEAST_SHARE = 0.7
DRIFT = 3
# Words of a passage, the most that are compared in order at once.
PASSAGE_WORDS = 40
BITMAP_WORDS = 1024  # of 64 bits each


def _pairs(words: str) -> Column:
    """Hashes of all pairs of neighbouring words; none for fewer than two."""
    at = lambda i: F.get(F.col(words), i)
    return F.when(
        F.size(words) > 1,
        F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(at(i), at(i + 1))),
    ).otherwise(F.array().cast("array<long>"))


def _passages(notice: str) -> list[list[str]]:
    """The words of a notice in passages, each with two words at least if the notice has as many."""
    lower = notice.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = [w for w in re.split(BETWEEN_WORDS, lower) if w]
    # Passages share a word, so that no pair of neighbours is lost between them.
    return [words[i : i + PASSAGE_WORDS] for i in range(0, max(len(words) - 1, 1), PASSAGE_WORDS - 1)]


def _templates(spark, phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """(template, notice, label, exact, votes, size, pair, position): one row per word pair of a passage.

    `votes` counts the pairs of the passage, `size` those of the whole notice.
    """
    known = [(label, True, [phrase.split()]) for phrase, label in phrases.items()]
    known += [(label, False, _passages(notice)) for label, texts in notices.items() for notice in texts]
    rows = [
        (number, label, exact, sum(len(p) - 1 for p in passages), words)
        for number, (label, exact, passages) in enumerate(known) for words in passages
    ]
    if any(size < 1 for _, _, _, size, _ in rows):
        raise ValueError("phrases and notices need two words at least")
    templates = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "template int, notice int, label string, exact boolean, size int, words array<string>",
    )
    return templates.select(
        "template", "notice", "label", "exact", (F.size("words") - 1).alias("votes"), "size",
        F.posexplode(_pairs("words")).alias("position", "pair"),
    )


def _in_order(votes: Column, size: Column) -> Column:
    """The most of (at, -position) `votes` that rise in both the text and a phrase of `size` pairs."""
    # best[q]: the longest such row that ends with the phrase's pair q.  A pair of the text
    # comes with its last position first, so that it can't follow itself.
    best = F.aggregate(
        F.sort_array(votes),
        F.array_repeat(F.lit(0), size),
        lambda best, vote: F.transform(best, lambda length, q: F.when(
            q == -vote["back"], F.coalesce(F.array_max(F.slice(best, 1, q)), F.lit(0)) + 1
        ).otherwise(length)),
    )
    return F.when(F.size(votes) == 1, F.lit(1)).otherwise(F.array_max(best))


def license_notices(
    docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
    phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES,
) -> DataFrame:
    """(row, n_words, n_exact, first_word, last_word, exact_labels, labels, score) per row of `docs`.

    `row` holds the columns of `docs` that `keep` names.  `phrases` maps lower-case words to
    labels, `notices` labels to sentences or whole license texts; their word pairs are
    broadcast, so pass texts of a few MB at most.  n_exact counts the places of phrases,
    first_word and last_word are the smallest and largest of them (words count
    from 0; NULL without any).  The label lists are distinct and sorted;
    `labels` has those of notices, too.  `score` is the largest share of a phrase's or
    notice's word pairs found in order, 0 without any.  NULL and empty
    texts have no words.  Repeated rows give repeated rows, an empty table none.
    """
    templates = _templates(docs.sparkSession, phrases, notices)
    # Bounded by the phrases and notices: a few dozen hashes unless the caller brings more.
    bits = [0] * BITMAP_WORDS
    for (pair,) in templates.select("pair").distinct().collect():
        place = pair % (64 * BITMAP_WORDS)
        bits[place // 64] |= 1 << place % 64
    signed = [b - (1 << 64) if b >= 1 << 63 else b for b in bits]
    bitmap = F.lit(signed).cast("array<long>")

    # \A and \z, since ^ and $ also match beside some line separators, which belong to words.
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    split = docs.select(
        F.struct(*keep).alias("row"),
        F.regexp_replace(lower, r"\A" + BETWEEN_WORDS + "|" + BETWEEN_WORDS + r"\z", "").alias("text"),
    )
    worded = split.select(
        "row",
        F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split("text", BETWEEN_WORDS)).alias("words"),
    )
    paired = worded.select("row", F.size("words").cast("long").alias("n_words"), _pairs("words").alias("pairs"))
    place = lambda pair: F.pmod(pair, F.lit(64 * BITMAP_WORDS)).cast("int")
    promising = F.filter(
        F.transform("pairs", lambda p, i: F.when(
            F.getbit(F.get(bitmap, F.shiftright(place(p), 6)), place(p).bitwiseAND(63)) == 1,
            F.struct(i.cast("long").alias("at"), p.alias("pair")),
        )),
        lambda x: x.isNotNull(),
    )
    marked = stored(
        paired.select("row", "n_words", promising.alias("found")).withColumn("id", F.monotonically_increasing_id()),
        "license_pairs",
    )
    votes = (
        marked.select("id", F.inline("found"))
        .join(F.broadcast(templates), "pair")
        .withColumn("diagonal", F.col("at") - F.col("position"))
    )
    exact = votes.where("exact").groupBy("id", "template", "label", "exact", "votes", "diagonal").agg(
        F.count("*").alias("won")
    ).select("id", "label", "exact", "diagonal", (F.col("won") / F.col("votes")).alias("share"))
    # Votes on this and the next few diagonals: a few for each pair of the passage at most.
    merged = Window.partitionBy("id", "template").orderBy("diagonal").rangeBetween(Window.currentRow, DRIFT)
    passages = votes.where("not exact").select(
        "id", "notice", "template", "label", "exact", "votes", "size",
        F.collect_list(F.struct("at", (-F.col("position")).alias("back"))).over(merged).alias("near"),
    ).groupBy("id", "notice", "template", "label", "exact", "size").agg(F.max(_in_order(F.col("near"), F.col("votes"))).alias("won"))
    loose = passages.groupBy("id", "notice", "label", "exact", "size").agg(F.sum("won").alias("won")).select(
        "id", "label", "exact", F.lit(None).cast("long").alias("diagonal"), (F.col("won") / F.col("size")).alias("share")
    )
    whole = F.col("exact") & (F.col("share") == 1)
    found = exact.unionByName(loose).groupBy("id").agg(
        F.count_if(whole).alias("n_exact"),
        F.min(F.when(whole, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(whole, F.col("diagonal"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(whole, F.col("label")))).alias("exact_labels"),
        F.sort_array(F.collect_set(
            F.when(whole | (~F.col("exact") & (F.col("share") >= LEAST_SHARE)), F.col("label"))
        )).alias("labels"),
        F.max("share").alias("score"),
    )
    none = F.array().cast("array<string>")
    return marked.select("id", "row", "n_words").join(found, "id", "left").select(
        "row", "n_words", F.coalesce("n_exact", F.lit(0).cast("long")).alias("n_exact"), "first_word", "last_word",
        F.coalesce("exact_labels", none).alias("exact_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
