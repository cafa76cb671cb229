"""Near-duplicate documents, by fast similarity sketches and exact verification.

1. Each text becomes its set of hashed word shingles.  Documents with equal
   sets form one class, so any number of exact copies costs one comparison.
2. A sketch of a set has COORDINATES bins.  In each round all shingles are
   hashed into bins, and a bin keeps the smallest value of the first round
   that reaches it; a last series of rounds aims at one bin each, so that every
   bin fills.  Two sets agree in a bin with a probability equal to their
   similarity.  Equal bands of bins make two classes candidates; two sets
   share no band in about 2 of 10^9 cases at a similarity of 0.85, and in 3
   of 10^6 at 0.8.
3. In every band bucket all members are compared with its most typical member,
   and the links confirmed on the full sets join them.  Members of buckets that
   still hold several components are compared across these, as far as their
   rarest shingles allow a link.  So no link is missed, while a large group of
   near copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rosterlink.llm.bitmaps import MOST_BITS, bitmap_of, passes
from rosterlink.llm.tables import stored, without_ids
from rosterlink.llm.words import gram_hashes, mixed, word_hashes
from rosterlink.operators.components import component_roots
from rosterlink.session import ship_package

BANDS, ROWS = 42, 6
COORDINATES = BANDS * ROWS
# Shingles that are sketched together; bounds a task's memory.
CHUNK = 400_000
# Documents with possible partners that a bitmap can tell from the rest: 16 bits for each.
MOST_MEMBERS = (1 << MOST_BITS) // 16


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the k-word shingles of a text, its ASCII letters lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(gram_hashes(words, min(k, len(words)))) if len(words) else words


def sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """One row of `coordinates` values for each of the (non-empty) sets."""
    t = coordinates
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    empty = np.uint64(2**64 - 1)
    bins = np.full(len(sets) * t, empty)
    seeds = np.arange(1, 2 * t + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    for i in range(2 * t):
        h = mixed(items + seeds[i])
        at = ((h >> np.uint64(32)) * np.uint64(t) >> np.uint64(32)).astype(np.int64) if i < t else i - t
        # The round stands above the value, so earlier rounds win.
        np.minimum.at(bins, owner * t + at, np.uint64(i << 32) | (h & np.uint64(2**32 - 1)))
        unfilled = (bins.reshape(-1, t) == empty).any(axis=1)
        if not unfilled.any():
            break
        left = unfilled[owner]
        owner, items = owner[left], items[left]
    return bins.reshape(-1, t)


def band_keys(sketched: np.ndarray) -> np.ndarray:
    """(sets, BANDS) keys, each of one band's number and coordinates."""
    parts = sketched.reshape(len(sketched), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def _signatures(k: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sketched(ids, sets):
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(sketches(full)).tolist())
            return pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            })

        for batch in source:
            ids, sets, size = [], [], 0
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(i)
                sets.append(shingle_set(text.as_py(), k))
                size += len(sets[-1]) + 100
                if size > CHUNK:
                    yield sketched(ids, sets)
                    ids, sets, size = [], [], 0
            if ids:
                yield sketched(ids, sets)

    return batches


def _sets(k: int, bitmap: np.ndarray | None):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if bitmap is not None:
                ids = batch.column(0).to_numpy().view(np.uint64)
                batch = batch.filter(pa.array(passes(bitmap, ids)))
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(text.as_py(), k).view(np.int64) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "items"]
                )

    return batches


def _member_sets(texts: DataFrame, members: DataFrame, k: int, repeated: bool) -> DataFrame:
    """(id, items): the shingle sets of the documents in `members`, each id once.

    Up to MOST_MEMBERS ids are sent to the tasks as a bitmap, so that no text is
    moved; the few other documents that it lets through do no harm.  More ids
    are joined with the texts.
    """
    bitmap = None
    if members.count() <= MOST_MEMBERS:
        bitmap = bitmap_of(members, "id")
    else:
        texts = texts.join(members, "id", "left_semi")
    sets = texts.mapInArrow(_sets(k, bitmap), "id long, items array<long>")
    return sets.dropDuplicates(["id"]) if repeated else sets


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    x = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(x, "a").join(y, "b")
        .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sizes"))
        .where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def _prefix_pairs(labelled: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that can still be similar enough.

    Shingles are ranked from rare to common.  Two similar sets have a first
    common shingle, and it stands so early in both that what follows can make up
    the overlap they need; other pairs never meet, such as texts that share one
    frequent passage.  For each shingle only the members outside its largest
    component are paired with the rest.
    """
    items = labelled.select("id", "label", F.size("items").alias("n"), F.explode("items").alias("item"))
    shared = labelled.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count("*").alias("holders")
    ).where("holders > 1")
    of_text = Window.partitionBy("id")
    # Shingles that nobody else holds are the rarest, so they come first.
    ranked = items.join(shared, "item").select(
        "id", "label", "n", "item",
        (F.col("n") - F.count("*").over(of_text) + F.row_number().over(of_text.orderBy("holders", "item"))).alias("rank"),
    ).where(100 * (F.col("n") - F.col("rank") + 1) >= percent * F.col("n"))
    early = stored(ranked, "rare_shingles")
    largest = early.groupBy("item", "label").count().groupBy("item").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"), F.count("*").alias("labels")
    ).where("labels > 1").select("item", "main")
    meeting = early.join(largest, "item")
    outside = meeting.where("label != main").select(
        "item", F.col("id").alias("a"), F.col("label").alias("a_label"), F.col("n").alias("a_n"), F.col("rank").alias("a_rank")
    )
    overlap = 1 + F.least(F.col("n") - F.col("rank"), F.col("a_n") - F.col("a_rank"))
    return (
        outside.join(meeting, "item")
        .where((F.col("label") != F.col("a_label")) & ((F.col("label") == F.col("main")) | (F.col("a") < F.col("id"))))
        .where((100 + percent) * overlap >= percent * (F.col("n") + F.col("a_n")))
        .select("a", F.col("id").alias("b"))
        .distinct()
    )


def _alike_in_size(m: str, n: str, percent: int):
    """Sets of these sizes can reach the similarity at all."""
    return 100 * F.least(m, n) >= percent * F.greatest(m, n)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component): one row for each document that has an id.

    Documents are linked when their sets of k-word shingles have a similarity
    of `percent` or more (80 at least, for which the bands are made);
    `component` is the smallest id that links lead to.  Documents without words
    are linked with nothing.  Repeated rows give repeated rows.  Empty tables
    give empty results.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = stored(
        texts.mapInArrow(_signatures(k), "id long, n long, set_id binary, bands array<long>"),
        "shingle_signatures",
    )
    # The smallest id stands for all documents with its set.
    classes = signed.where("n > 0").groupBy("set_id").agg(
        F.min("id").alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    buckets = classes.select("first", "n", F.explode("bands").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    crowded = stored(buckets.join(sizes, "key").select("key", "first", "n", "members"), "shared_bands")
    # Who meets most others is the most typical of a group of near copies.
    typical = crowded.groupBy("first").agg(F.sum("members").alias("met"))
    pivots = crowded.join(typical, "first").groupBy("key").agg(
        F.max(F.struct("met", "first", "n")).alias("pivot")
    )
    pairs = (
        crowded.join(pivots, "key")
        .where((F.col("first") != F.col("pivot.first")) & _alike_in_size("n", "pivot.n", percent))
        .select(F.col("first").alias("a"), F.col("pivot.first").alias("b"))
        .distinct()
    )
    members = stored(crowded.select(F.col("first").alias("id")).distinct(), "members")
    repeated = signed.select("id").distinct().count() < signed.count()
    sets = stored(_member_sets(texts, members, k, repeated), "shingle_sets")
    links = stored(_links(pairs, sets, percent), "near_links")
    roots = component_roots(links)

    # Members of buckets that still hold several components.
    labelled = crowded.join(roots, F.col("first") == F.col("node"), "left").select(
        "key", "first", F.coalesce("component", "first").alias("label")
    )
    open_keys = labelled.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    ).where("low != high").select("key")
    apart = labelled.join(open_keys, "key").select("first", "label").distinct()
    more = _prefix_pairs(apart.join(sets, F.col("first") == F.col("id")).select("id", "label", "items"), percent)
    all_links = links.unionByName(stored(_links(more, sets, percent), "late_links"))
    roots = component_roots(all_links)

    first_of = classes.select("set_id", "first").join(
        roots, F.col("first") == F.col("node"), "left"
    ).select("set_id", F.coalesce("component", "first").alias("component"))
    return signed.join(first_of, "set_id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents without all but one of each group of near duplicates.

    The one with the smallest doc_id stays.  Of rows that repeat an id one
    stays, too; rows without an id can't be named and stay.
    """
    found = stored(near_duplicates(docs, **settings), "near_duplicates")
    surplus = found.where("id != component").select(F.col("id").alias("doc_id")).distinct()
    left = without_ids(docs, stored(surplus, "surplus"))
    if found.groupBy("id").count().where("count > 1").isEmpty():
        return left
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))
