"""Finding credentials in texts, by patterns and by token efficiency.

Three patterns find assignments of a password or key, access-key ids and long
hexadecimal strings.  Beside them, a long string that a tokenizer needs many
tokens for is random rather than language: its characters per token are few.
Digests of known lengths, UUIDs and identifiers made of plain words are left out.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.session import ship_package

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
LEAST_VALUE = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
# Hexadecimal lengths of MD5, SHA-1 and the SHA-2 family; UUIDs; dates and numbers.
_KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[-_/+]*(?:[0-9]+|[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}(?:[-_/+]+[0-9]{4}\1[0-9]{2}\1[0-9]{2})*)[-_/+]*"
)
# Letters of one case, or with a capital first, and short numbers, joined by _ - / or +.
_WORDS = re.compile(
    r"(?=[^A-Za-z]*[A-Za-z])[-_/+]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})[-_/+]+)*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[-_/+]*"
)
_LETTERS = re.compile(r"[A-Za-z]+")
CHARS_PER_TOKEN = 2.2
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def default_ranks() -> tuple[str, str]:
    """The rank files in the folder that TOKENIZER_DIR names: the usual one, and one for many languages."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def encoding(path: str) -> tiktoken.Encoding:
    if path not in _ENCODINGS:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODINGS[path] = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[path]


def _covered(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Where `spans` lie, merged and in order.

    A span that ends amid ASCII letters and digits has only part of something
    longer, so it is cut back to where these begin.
    """
    merged: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, last = merged.pop()
            end = max(end, last)
        merged.append((start, end))
    amid = lambda at: at > 0 and len(pair := text[at - 1 : at + 1]) == 2 and pair.isascii() and pair.isalnum()
    whole = []
    for start, end in merged:
        while start < end and amid(end):
            end -= 1
        while start < end and amid(start):
            start += 1
        if start < end:
            whole.append((start, end))
    return whole


def _long_strings(text: str, covered: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of long strings, or of what `covered` leaves of them if that could be a credential."""
    ends = [end for _, end in covered]
    for m in _LONG.finditer(text):
        if _KNOWN.fullmatch(m[0]):
            continue
        at, i = m.start(), bisect_right(ends, m.start())
        while at < m.end():
            start, end = covered[i] if i < len(covered) else (m.end(), m.end())
            start = min(start, m.end())
            if start - at >= LEAST_VALUE and not _KNOWN.fullmatch(text, at, start):
                yield at, start
            at, i = end, i + 1


def is_random(string: str, ranks: tuple[str, str], chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a string has fewer characters per token than language has."""
    few = lambda parts, path: sum(map(len, parts)) < chars_per_token * sum(
        len(encoding(path).encode_ordinary(part)) for part in parts
    )
    if not _WORDS.fullmatch(string):
        return few([string], ranks[0])
    letters = _LETTERS.findall(string)
    return few(letters, ranks[0]) and few(letters, ranks[1])


def secret_spans(
    text: str | None, ranks: tuple[str, str], chars_per_token: float = CHARS_PER_TOKEN
) -> list[tuple[int, int, int]]:
    """Sorted (start, number of the kind, end) in code points, ends exclusive; none for None."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for start, end in _long_strings(text, _covered(text, spans)):
        if is_random(text[start:end], ranks, chars_per_token):
            spans.append((start, 3, end))
    return sorted(spans)


def redact(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """`text` with each group of overlapping spans replaced by `mark`."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, ranks: tuple[str, str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans) for every row of `docs`; `spans` holds (kind, start, end) in order of start and kind.

    NULL and empty texts have no spans; rows without an id and repeated rows
    are scanned like others.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secret_spans(t.as_py(), ranks)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=["id", "spans"])

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(batches, "id long, spans array<struct<kind:string,start:long,end:long>>")


def without_secrets(docs: DataFrame, ranks: tuple[str, str], mark: str = "[REDACTED]") -> DataFrame:
    """The documents with `mark` in place of every secret, and `n_chars` (if there) adjusted."""
    ship_package(docs.sparkSession)
    names = docs.columns
    at = names.index("text")
    length_at = names.index("n_chars") if "n_chars" in names else None

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column(at).to_pylist()
            columns = list(batch.columns)
            spans = [secret_spans(t, ranks) for t in texts]
            clean = [redact(t, s, mark) if s else t for t, s in zip(texts, spans, strict=True)]
            columns[at] = pa.array(clean, columns[at].type)
            if length_at is not None:
                kept = columns[length_at]
                lengths = [len(t) if s else n.as_py() for t, s, n in zip(clean, spans, kept, strict=True)]
                columns[length_at] = pa.array(lengths, kept.type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(batches, docs.schema)
