"""Finding benchmark passages in a corpus, by winnowed fingerprints.

Of every run of WINDOW consecutive words both sides keep the smallest hash of
its K-word grams.  Two texts that share WINDOW words share that fingerprint,
so joining the fingerprints finds every shared passage; each hit is extended
word by word to see whether WINDOW words agree.  An item of fewer words
counts as one window, and its only fingerprint is the whole item.

Documents first test their fingerprints against a bitmap of the benchmark's.
The bitmap's size has a fixed bound; a larger benchmark makes it let more
through, and the join decides all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.bitmaps import bitmap_of, passes
from rosterlink.llm.tables import stored, without_ids
from rosterlink.llm.words import gram_hashes, mixed, word_hashes
from rosterlink.session import ship_package

WINDOW = 13
K = 8

# Words are runs of letters and digits, ASCII letters in lower case; all characters
# beyond ASCII belong to words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _sliding(x: np.ndarray, w: int, pick) -> np.ndarray:
    out = x[: len(x) - w + 1].copy()
    for i in range(1, w):
        pick(out, x[i : len(x) - w + 1 + i], out=out)
    return out


def fingerprints(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, values) kept for shared runs of `length` words: in each run the smallest grams."""
    k = K if length == WINDOW else length
    grams = gram_hashes(hashes, k)
    w = length - k + 1
    if len(grams) < w:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    if w == 1:
        kept = np.arange(len(grams))
    else:
        least = np.pad(_sliding(grams, w, np.minimum), w - 1)
        kept = np.flatnonzero(_sliding(least, w, np.maximum) == grams)
    return kept, mixed(grams[kept] + np.uint64(length))


def _around(hashes: np.ndarray, at: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that can complete a run around a gram, nearest first."""
    k = K if length == WINDOW else length
    reach = length - k
    return hashes[max(0, at - reach) : at][::-1].view(np.int64), hashes[at + k : at + k + reach].view(np.int64)


_SCHEMA = (
    "row long, id long, n_words long, "
    "seeds array<struct<length:int,at:long,gram:long,before:array<long>,after:array<long>>>"
)
_SEED_TYPE = pa.struct([
    ("length", pa.int32()), ("at", pa.int64()), ("gram", pa.int64()),
    ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64())),
])


def _seeds(hashes: np.ndarray, lengths: list[int], known) -> list[dict]:
    found = []
    for length in lengths:
        at, grams = fingerprints(hashes, length)
        kept = np.flatnonzero(known(grams))
        for p, gram in zip(at[kept].tolist(), grams[kept].view(np.int64).tolist(), strict=True):
            before, after = _around(hashes, p, length)
            found.append({"length": length, "at": p, "gram": gram, "before": before, "after": after})
    return found


def _seeded(lengths: list[int] | None, bitmap: np.ndarray | None):
    """Batches of (id, text) to (row, id, n_words, seeds); without `lengths`, each text's own."""

    known = (lambda grams: np.ones(len(grams), bool)) if bitmap is None else partial(passes, bitmap)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in source:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                counts, seeds = [], []
                for text in part.column(1):
                    hashes = word_hashes(words(text.as_py()))
                    counts.append(len(hashes))
                    own = lengths if lengths is not None else [min(len(hashes), WINDOW)] if len(hashes) else []
                    seeds.append(_seeds(hashes, own, known))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(counts))), part.column(0), pa.array(counts, pa.int64()),
                     pa.array(seeds, pa.list_(_SEED_TYPE))],
                    names=["row", "id", "n_words", "seeds"],
                )
                row += len(counts)

    return batches


def _texts(df: DataFrame, row_id: str, text: str) -> DataFrame:
    return df.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").cast("binary").alias("text"))


def _agreeing(x: str, y: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(x, y, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(id, n_words, n_hit, items) for each document, repeated rows and rows without an id included.

    n_hit counts the words that lie in any passage of WINDOW words (or a whole
    shorter item) that the benchmark holds, too; `items` are the sorted distinct
    ids of those items.  Items without an id count as hits but aren't listed.
    NULL and empty texts have no words.  With an empty benchmark nothing is hit.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = stored(
        _texts(benchmark, item_id, item_text).mapInArrow(_seeded(None, None), _SCHEMA)
        .select("id", F.inline("seeds")).drop("at").distinct(),
        "benchmark_fingerprints",
    )
    lengths = sorted(x["length"] for x in items.select("length").distinct().collect())
    marked = stored(
        _texts(docs, doc_id, text).mapInArrow(_seeded(lengths, bitmap_of(items, "gram")), _SCHEMA), "seeded_documents"
    )
    of_item = items.select(
        F.col("id").alias("item"), "length", "gram",
        F.col("before").alias("item_before"), F.col("after").alias("item_after"),
    )
    left, right = _agreeing("before", "item_before"), _agreeing("after", "item_after")
    hits = stored(
        marked.select("row", F.inline("seeds"))
        .join(of_item, ["gram", "length"])
        .select("row", "item", "length", "at", left.alias("left"), right.alias("right"),
                F.when(F.col("length") == WINDOW, K).otherwise(F.col("length")).alias("k"))
        .where(F.col("left") + F.col("k") + F.col("right") >= F.col("length"))
        .select("row", "item", (F.col("at") - F.col("left")).alias("start"),
                (F.col("at") + F.col("k") + F.col("right")).alias("end")),
        "benchmark_hits",
    )
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, x: F.struct(
            (seen["n"] + F.greatest(x["end"] - F.greatest(x["start"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(x["end"], seen["end"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )
    spans = hits.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")).select(
        "row", covered.alias("n_hit")
    )
    found = hits.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return marked.select("row", "id", "n_words").join(spans.join(found, "row"), "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"),
    )


def contaminated() -> Column:
    """At least a twentieth of a document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated; rows without an id can't be named and stay."""
    found = stored(
        benchmark_overlap(docs, benchmark).where(contaminated()).select(F.col("id").alias("doc_id")).distinct(),
        "contaminated",
    )
    return without_ids(docs, found)
