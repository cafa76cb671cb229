"""Phrases whose words stand together more often than their parts would suggest.

Counting all phrases of a corpus is costly, since most are rare.  A phrase can
only be frequent if the phrases it consists of are, so candidates of all lengths
are found interleaved:

1. The texts are dealt into shards, which are scanned in turns, over and over.
   Single words are counted from the first scan on.
2. A longer phrase joins in as soon as both its parts (all but its last word, all
   but its first) have reached their share of the threshold in some shard, and is
   done after one full cycle, when it has met every shard once.
3. The scans end when a full cycle has brought in no new phrases.  A last one
   counts the candidates themselves.

What is frequent overall reaches its share in one shard at least, so no phrase is
missed.  The scans count hashes in a bounded number of places.  Phrases that share
a place can join in needlessly, which costs time only: exact counts decide.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rosterlink.llm.bitmaps import LEAST_BITS, MOST_BITS, passes, set_places
from rosterlink.llm.tables import short_lived_shuffles, stored
from rosterlink.llm.words import gram_hashes, word_hashes
from rosterlink.session import ship_package

SHARDS = 4
# Words that a task counts at once; bounds its memory.
BLOCK_WORDS = 500_000
# Counts travel with the last bits of their places, in one number; beyond MOST_COUNTED they needn't be exact.
RANGE_BITS, MOST_COUNTED = 16, 32767

# Between pieces, which phrases don't cross, stands a byte that UTF-8 never uses.
_BORDER = b"\xff"
BORDER_HASH = np.uint64(xxh3_64_intdigest(_BORDER))
_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?" or 10 <= b <= 13 else 32 if b == 9 else b for b in range(256)
)
_COUNTS = pa.schema([
    ("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64()),
])


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_BYTES).replace(_BORDER, b" \xff ").split() + [_BORDER]


def _hashed(langs: list[str], texts: list[list[bytes]]) -> np.ndarray:
    """A hash for each word of all texts, different in each language; borders have one of their own."""
    hashes = word_hashes([word for text in texts for word in text])
    # Another seed, since languages can be words, too.
    seeds = np.repeat(np.array([xxh3_64_intdigest(name, seed=1) for name in langs], np.uint64), [len(t) for t in texts])
    return np.where(hashes == BORDER_HASH, hashes, hashes ^ seeds)


def _phrases(hashes: np.ndarray, longest: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(keys, inside) for each size from 1 on: hashes of the phrases from each word on, and which cross no border."""
    inside = [hashes != BORDER_HASH]
    for size in range(1, longest):
        inside.append(inside[-1][:-1] & inside[0][size:])
    return [gram_hashes(hashes, size) for size in range(1, longest + 1)], inside


def _in_blocks(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[list[bytes]]]]:
    langs, texts, held = [], [], 0
    for batch in source:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            langs.append(name)
            texts.append(_tokens(text.as_py()))
            held += len(texts[-1])
            if held > BLOCK_WORDS:
                yield langs, texts
                langs, texts, held = [], [], 0
    if texts:
        yield langs, texts


def _words_hashed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(words, hashes) for each text."""
    for langs, texts in _in_blocks(source):
        hashes, sizes = _hashed(langs, texts), [len(text) for text in texts]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(hashes.view(np.int64)))
        for start in range(0, len(texts), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(sizes[start : start + 1000], pa.int64()), lists.slice(start, 1000)], names=["words", "hashes"]
            )


def _both_parts(reached: np.ndarray) -> np.ndarray:
    """For the phrases one word longer: whether those without the last and the first word are there."""
    return reached[:-1] & reached[1:]


def _packed(bitmap: np.ndarray) -> bytes:
    """Few bits are set, so tasks are sent much less than the bitmap's size."""
    return zlib.compress(bitmap.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def _scan(longest: int, first_cycle: bool, packed_now: bytes, packed_before: bytes, most: int):
    """Counts active phrases by place: (range of places, list of place in the range + count * 2 ** RANGE_BITS)."""

    def counts(hashes: np.ndarray, now: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
        keys, inside = _phrases(hashes, longest)
        active = [keys[0][inside[0]]] if first_cycle else []
        for size in range(1, longest):
            joined = _both_parts(passes(now, keys[size - 1])) & ~_both_parts(passes(before, keys[size - 1]))
            active.append(keys[size][joined & inside[size]])
        places, n = np.unique(np.concatenate(active) & np.uint64(8 * len(now) - 1), return_counts=True)
        offsets = (places & np.uint64((1 << RANGE_BITS) - 1)).astype(np.int32)
        ranges, first = np.unique(places >> np.uint64(RANGE_BITS), return_index=True)
        lists = pa.ListArray.from_arrays(
            pa.array([*first.tolist(), len(places)], pa.int32()),
            pa.array(offsets | (np.minimum(n, most) << RANGE_BITS).astype(np.int32)),
        )
        return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int64)), lists], names=["range", "counts"])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = _unpacked(packed_now), _unpacked(packed_before)
        held, size = [], 0
        for batch in source:
            for text in range(0, batch.num_rows, 200):
                held.append(batch.column(0).slice(text, 200).flatten().to_numpy().view(np.uint64))
                size += len(held[-1])
                if size > BLOCK_WORDS:
                    yield counts(np.concatenate(held), now, before)
                    held, size = [], 0
        if size:
            yield counts(np.concatenate(held), now, before)

    return batches


def _count(longest: int, packed: bytes):
    """Counts candidates exactly, and all words of a language under size 0."""

    def counts(langs: list[str], texts: list[list[bytes]], reached: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, inside = _phrases(_hashed(langs, texts), longest)
        names = sorted(set(langs))
        lang = np.repeat([names.index(name) for name in langs], [len(text) for text in texts])
        totals = np.bincount(lang[inside[0]], minlength=len(names))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array(np.zeros(len(names), np.int32)), pa.array([""] * len(names)), pa.array(totals)], schema=_COUNTS
        )
        words = pa.array([word for text in texts for word in text], pa.binary())
        known = [passes(reached, k) for k in keys[: longest - 1]]
        known.append(_both_parts(known[-1]))
        for size in range(1, longest + 1):
            places = np.flatnonzero(known[size - 1] & inside[size - 1])
            _, first, n = np.unique(keys[size - 1][places], return_index=True, return_counts=True)
            for start in range(0, len(first), 50_000):
                at = places[first[start : start + 50_000]]
                parts = [words.take(pa.array(at + i)) for i in range(size)]
                phrases = pc.binary_join_element_wise(*parts, b" ") if size > 1 else parts[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names).take(pa.array(lang[at])), pa.array(np.full(len(at), size, np.int32)),
                     phrases.cast(pa.string()), pa.array(n[start : start + 50_000])],
                    schema=_COUNTS,
                )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = _unpacked(packed)
        for langs, texts in _in_blocks(source):
            yield from counts(langs, texts, reached)

    return batches


def _candidates(texts: DataFrame, least: int, longest: int, shards: int) -> np.ndarray:
    """The bitmap of phrases, up to a word shorter than `longest`, that can be frequent."""
    hashed = stored(
        texts.mapInArrow(_words_hashed, "words long, hashes array<long>")
        .withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int")),
        "shards", by="shard", compression="zstd",  # words repeat, but not next to each other
    )
    words = hashed.agg(F.sum("words")).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, (2 * words).bit_length()))
    share = min(-(-least // shards), MOST_COUNTED)
    none = np.zeros((1 << bits) // 8, np.uint8)
    # What had reached its share before this scan, and before each of the last full cycle.
    reached, cycle, t = none, [none] * shards, 0
    # Phrases of the longest size bring in no others, so they are left to the last count.
    while t < shards or t < shards * (longest - 1) and (reached != cycle[0]).any():
        scan = _scan(longest - 1, t < shards, _packed(reached), _packed(cycle[0]), share)
        counts = (
            hashed.where(F.col("shard") == t % shards).select("hashes")
            .mapInArrow(scan, "range long, counts array<int>").repartition("range")
            .select("range", F.explode("counts").alias("count"))
            .groupBy("range", F.col("count").bitwiseAND((1 << RANGE_BITS) - 1).alias("at"))
            .agg(F.sum(F.shiftright("count", RANGE_BITS)).alias("n")).where(F.col("n") >= share)
        )
        places = counts.select((F.col("range") * (1 << RANGE_BITS) + F.col("at")).alias("place"))
        cycle = [*cycle[1:], reached]
        reached, t = reached | set_places(places, "place", bits), t + 1
    return reached


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = SHARDS) -> DataFrame:
    """(lang, size, phrase, n): all phrases of up to `longest` words (2 at least) that occur `least` times in a language.

    Words are runs without blanks and tabs, in lower case (A-Z only); phrases are
    words joined by a blank that follow each other without a line break or one of
    . , ; : ! ? between them.  Overlapping occurrences all count.  The empty phrase,
    of size 0, counts all words of a language.  A NULL language is `und`, a NULL text
    an empty one.  Repeated rows count repeatedly; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )
    reached = _candidates(texts, least, longest, shards)
    return (
        texts.mapInArrow(_count(longest, _packed(reached)), "lang string, size int, phrase string, n long")
        .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | (F.col("size") == 0))
    )


def _exact(number: str | Column) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)")


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, salts: int = 32) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's strongest phrases of 2 to `longest` words.

    `a` counts the phrase, `l` and `r` the two parts of its weakest cut and `n` all words
    of the language; `score` is 2,000,000 a / (l + r), rounded down: 1,000,000 for
    parts that never stand alone.  A phrase that mostly (80 %) occurs inside a longer
    one is left out.  Ties go to the more frequent, then to the first phrase in byte
    order.  Texts and languages are read as in `frequent_phrases`.
    """
    with short_lived_shuffles(docs.sparkSession):
        known = stored(frequent_phrases(docs, least, longest), "frequent_phrases")
    phrases = known.where("size > 1").withColumn("words", F.split("phrase", " "))
    parts = known.where("size > 0").select("lang", F.col("phrase").alias("part"), "n")
    cuts = phrases.select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
        _part(F.col("k") + 1, F.size("words")).alias("right"),
    )
    scored = (
        cuts.join(parts.withColumnsRenamed({"part": "left", "n": "l"}), ["lang", "left"])
        .join(parts.withColumnsRenamed({"part": "right", "n": "r"}), ["lang", "right"])
        .withColumns({"twice": _exact("a") * 2_000_000, "both": _exact("l") + _exact("r")})
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("twice div both").alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Every phrase of two words or more inside longer ones, with the most frequent of these.
    inner = (
        phrases.where("size > 2")
        .select("lang", "words", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
        .select("lang", "words", "n", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
        .groupBy("lang", _part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    )
    left = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * _exact("longer") < 80 * _exact("a"))
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # First the best of each salt, so that no task orders all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(salts))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    words = known.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
