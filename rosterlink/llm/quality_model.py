"""A learned text quality score that can be read: an additive model of lookup tables.

Every measure of a text is cut into bins, and each bin adds a number to the
score; some pairs of measures have tables of their own.  The tables are learned
by boosting in turns: each measure in its turn gets a shallow tree, of a few cuts
between its bins, fitted to what the model still misses, and adds a small part of
it to its table.  Scoring a text is then a lookup and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.session import ship_package

# Labelled documents that a model is fitted on at most: those whose ids hash lowest.
MOST_EXAMPLES = 40_000
BINS, PAIR_BINS = 32, 8
TURNS, PAIRS, PAIR_TURNS = 150, 6, 60
RATE = 0.1
# Keeps leaves of few examples close to zero.
SHRINK = 5.0

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "symbols": b"#$%&*|<>{}[]=+^~@_\\/",
    "exclamations": b"!",
    "breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_IN_CLASS = np.array([[b in members for members in _CLASSES.values()] for b in range(256)], float)
MEASURES = (
    "words", "bytes_per_word", "distinct_words", "repeats_in_a_row", "commonest_word", "repeated_lines", "words_per_line",
    *_CLASSES,
)


def measures(text: str | None) -> list[float]:
    """The values of MEASURES for a text; all are 0 for None and for an empty text."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(MEASURES)
    words = raw.split()
    n = max(len(words), 1)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in raw.split(b"\n") if line.strip()]
    by_class = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _IN_CLASS / len(raw)
    return [
        float(len(words)), len(raw) / n, len(counts) / n, sum(map(eq, words, words[1:])) / n,
        max(counts.values(), default=0) / n, 1 - len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1),
        *by_class.tolist(),
    ]


@dataclass
class Model:
    """`edges` cut each measure into bins; `tables` and `pairs` hold what the bins add to the log-odds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of measures."""
        total = np.full(len(values), self.base)
        for column, edges, table in zip(values.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, "right")]
        for (a, b), table in self.pairs.items():
            total += table[
                np.searchsorted(self.coarse[a], values[:, a], "right"), np.searchsorted(self.coarse[b], values[:, b], "right")
            ]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins, method="lower")) if len(column) else column


def _leaf(miss, weight):
    return miss / (weight + SHRINK)


def _tree(miss: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin: the bins are cut where the halves differ most, `depth` times over."""
    total_miss, total_weight = miss.sum(), weight.sum()
    if depth and len(miss) > 1:
        m, w = np.cumsum(miss)[:-1], np.cumsum(weight)[:-1]
        gain = m * _leaf(m, w) + (total_miss - m) * _leaf(total_miss - m, total_weight - w)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total_miss * _leaf(total_miss, total_weight) + 1e-9:
            return np.concatenate([_tree(miss[:cut], weight[:cut], depth - 1), _tree(miss[cut:], weight[cut:], depth - 1)])
    return np.full(len(miss), _leaf(total_miss, total_weight))


def _cross(miss: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, values) of the best tree that cuts a table of two measures once along each."""
    rows, columns = miss.shape
    if rows < 2 or columns < 2:
        return 0.0, np.zeros_like(miss)

    def quarters(x):
        up_left = x.cumsum(0).cumsum(1)
        top, left, all_ = up_left[:-1, -1:], up_left[-1:, :-1], up_left[-1, -1]
        corner = up_left[:-1, :-1]
        return np.stack([corner, top - corner, left - corner, all_ - top - left + corner])

    values = _leaf(quarters(miss), quarters(weight))
    gain = (quarters(miss) * values).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    out = np.empty_like(miss)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values[:, i, j]
    return float(gain[i, j]), out


def fit(values: np.ndarray, good: np.ndarray) -> Model:
    """A model for rows of measures and their labels (0 or 1).

    Labels of one kind alone give every text their share, moved towards a half by
    two made-up examples; so without any examples all scores are a half.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    edges = [_edges(column, BINS) for column in values.T]
    coarse = [_edges(column, PAIR_BINS) for column in values.T]
    model = Model(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    if good.min(initial=1) == good.max(initial=0):
        return model
    places = [np.searchsorted(e, c, "right") for e, c in zip(edges, values.T, strict=True)]
    total = np.full(len(good), model.base)

    def turn(place: np.ndarray, table: np.ndarray, tree) -> None:
        expected = 1 / (1 + np.exp(-total))
        miss = np.bincount(place, good - expected, table.size).reshape(table.shape)
        weight = np.bincount(place, expected * (1 - expected), table.size).reshape(table.shape)
        step = RATE * tree(miss, weight)
        table += step
        total[:] += step.ravel()[place]

    for _ in range(TURNS):
        for place, table in zip(places, model.tables, strict=True):
            turn(place, table, _tree)

    # Pairs whose crossed cuts explain most of what single measures miss.
    rough = [np.searchsorted(e, c, "right") for e, c in zip(coarse, values.T, strict=True)]
    expected = 1 / (1 + np.exp(-total))
    crossed = {}
    for a, b in combinations(range(len(places)), 2):
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        place = rough[a] * shape[1] + rough[b]
        miss = np.bincount(place, good - expected, shape[0] * shape[1]).reshape(shape)
        weight = np.bincount(place, expected * (1 - expected), shape[0] * shape[1]).reshape(shape)
        crossed[a, b] = _cross(miss, weight)[0], place, shape
    for pair in sorted(crossed, key=lambda p: -crossed[p][0])[:PAIRS]:
        model.pairs[pair] = np.zeros(crossed[pair][2])
    for _ in range(PAIR_TURNS):
        for pair, table in model.pairs.items():
            turn(crossed[pair][1], table, lambda miss, weight: _cross(miss, weight)[1])
    return model


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are for testing only; false for NULL."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string")) % 3 == 1, F.lit(False))


def _measured(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        found = [measures(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["good", "found"])


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> Model:
    """A model from the labelled documents that aren't held out.

    Of more than `most` labelled ids those with the lowest hashes are used, so what
    the tasks and the driver hold is bounded: a few numbers for each of them.  An
    id that `labels` names twice is good if any of its rows says so.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(F.col("quality") == 1).cast("int").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    examples = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("good", "text")
    found = examples.mapInArrow(_measured, "good int, found array<double>").toPandas()
    values = np.array(found["found"].tolist(), float).reshape(-1, len(MEASURES))
    return fit(values, found["good"].to_numpy(float))


def with_scores(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row of `docs`: how likely its text is good, from 0 to 1.

    NULL texts score as empty ones.  Rows without an id and repeated rows are
    scored like others; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def scored(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.array([measures(t.as_py()) for t in batch.column(1)]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(scored, "doc_id long, score double")
