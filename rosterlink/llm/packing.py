"""Packing documents into training sequences of one length, by best-fit decreasing.

Documents are encoded and closed with an end token.  Full windows are cut off
first; the tails are packed longest first, each into the open sequence with
the least room that still holds it.  Every task packs its own share in blocks
of bounded size, so nothing is shuffled, and a lost task repeats only its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.tokens import encoder
from rosterlink.session import ship_package

# Tokens that a task holds and packs at once.
BLOCK_TOKENS = 6_000_000
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


class OpenSequences:
    """Open sequences in a segment tree whose leaves are the amounts of room left."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._at[room].append(sequence)
        self._change(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Takes out (room, sequence) with the least room of at least `length`."""
        count, node = self._count, self._leaves + length
        if not count[node]:
            # Up to the first right-hand neighbour that has any, then down its left side.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return room, self._at[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(sequence, offset) for each length from 1 to `window`; sequences count from 0."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    open_, opened = OpenSequences(window), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[i]
        room, sequence = open_.tightest(length) or (window, opened)
        opened += sequence == opened
        placed[i] = sequence, window - room
        if room > length:
            open_.add(room - length, sequence)
    return placed


def _packer(tokenizer: str, window: int, end: bytes):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 32
        pieces: list[tuple] = []
        held = 0

        def packed():
            nonlocal sequence
            placed = best_fit([p[2] for p in pieces], window)
            rows = sorted(
                (sequence + s, offset, *p) for (s, offset), p in zip(placed, pieces, strict=True)
            )
            sequence = rows[-1][0] + 1
            for at in range(0, len(rows), 2000):
                s, offset, doc, start, length, total, ids = zip(*rows[at : at + 2000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip((doc, start, length, total, s, offset, ids), _ARROW, strict=True)],
                    schema=_ARROW,
                )

        for batch in source:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        pieces.append((doc, start, len(piece) // 4, total, piece))
                    held += total
                    if held > BLOCK_TOKENS:
                        yield from packed()
                        pieces, held = [], 0
        if pieces:
            yield from packed()

    return batches


def pack(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    doc_id, start (tokens of the document before the piece), length, doc_tokens
    (all of the document's, its end token included), sequence_id, offset (in
    the sequence, without gaps from 0), ids (little-endian unsigned 32-bit).
    A NULL or empty text is an end token alone.  Rows without an id and
    repeated rows are packed like others.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(_packer(tokenizer, window, end_id.to_bytes(4, "little")), SCHEMA)


SEQUENCES = "sequence_id long, length long, doc_ids array<long>, offsets array<long>, ids binary"


def padded_length(length: int, window: int) -> int:
    """Sequences are padded to `window`, but a length that is a power of two stays as it is."""
    return length if length & (length - 1) == 0 else window


def _sequences(pieces: Iterator[pa.RecordBatch], window: int, pad: bytes) -> Iterator[pa.RecordBatch]:
    """Joins pieces, which come sequence by sequence and in order of their offsets."""
    rows: list[tuple] = []
    parts: list[bytes] = []

    def close():
        length = sum(map(len, parts)) // 4
        parts.append(pad * (padded_length(length, window) - length))
        rows[-1] = (rows[-1][0], length, *rows[-1][2:], b"".join(parts))
        parts.clear()

    def batch():
        columns = zip(*rows, strict=True)
        types = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
        names = ["sequence_id", "length", "doc_ids", "offsets", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for found in pieces:
        for doc, sequence, offset, ids in zip(*(found.column(c).to_pylist() for c in ("doc_id", "sequence_id", "offset", "ids")), strict=True):
            if not parts or rows[-1][0] != sequence:
                if parts:
                    close()
                if len(rows) >= 1000:
                    yield batch()
                    rows.clear()
                rows.append((sequence, 0, [], []))
            rows[-1][2].append(doc)
            rows[-1][3].append(offset)
            parts.append(ids)
    if parts:
        close()
        yield batch()


def training_sequences(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, pad_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(sequence_id, length, doc_ids, offsets, ids): the sequences that `pack` describes, whole.

    `length` counts the tokens before padding (see `padded_length`), `doc_ids` and
    `offsets` tell whose tokens start where.  Odd rows are treated as in `pack`.
    """
    ship_package(docs.sparkSession)
    packed, pad = _packer(tokenizer, window, end_id.to_bytes(4, "little")), pad_id.to_bytes(4, "little")
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(lambda source: _sequences(packed(source), window, pad), SEQUENCES)
