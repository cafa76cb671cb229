import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlink.llm import packing, token_files
from rosterlink.llm.tokens import Encoder, default_tokenizer, encoder

ODD = [
    None, "", " ", "\n", "a  b", " lead", "trail ", "trail\n", "\n\nx", "a\nb \nc", "tab\there it's", "nul\0here",
    "a<|endoftext|>b <|endoftext|> c", "don't  stop\r\nnow", "日本 語 x", "x " * 9000,
]


@pytest.fixture(scope="module")
def direct():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_whole_texts_do(direct, prose):
    encoder = Encoder(default_tokenizer(), most_words=20)
    for text in [*ODD, prose(400), prose(400)]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == direct(text)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="ab' \n\t\r é1.<|", max_size=30))
def test_any_mix_of_blanks_encodes_alike(direct, text):
    assert np.frombuffer(encoder(default_tokenizer()).encode([text])[0], "<u4").tolist() == direct(text)


def test_best_fit_takes_the_tightest_open_sequence():
    placed = packing.best_fit([6, 5, 4, 3, 2], 10)
    assert placed == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 65, 3000).tolist()
    used = {}
    for (sequence, offset), length in sorted(zip(packing.best_fit(lengths, 64), lengths, strict=True)):
        assert used.get(sequence, 0) == offset
        used[sequence] = offset + length
    assert max(used.values()) <= 64
    # No packing needs fewer sequences than there are tokens for, or lengths over a half.
    assert len(used) <= 1.02 * max(sum(lengths) / 64, sum(n > 32 for n in lengths))


def test_pieces_hold_every_token_once(make_docs, direct, prose):
    texts = dict(enumerate([*ODD, prose(3000), *(prose(n) for n in range(1, 90))]))
    rows = packing.pack(make_docs(texts.items()), default_tokenizer(), window=256).toPandas()
    for i, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*direct(texts[i]), 1]
        assert (pieces.doc_tokens == len(ids)).all()
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() <= 256
    assert packing.pack(make_docs([(1, "a")]).limit(0), default_tokenizer()).count() == 0


def test_sequences_hold_their_pieces_and_are_padded(make_docs, prose):
    docs = make_docs(enumerate([*ODD, prose(3000), *(prose(n) for n in range(1, 200))])).coalesce(2)
    pieces = packing.pack(docs, default_tokenizer(), window=256).toPandas().sort_values("offset")
    rows = packing.training_sequences(docs, default_tokenizer(), window=256, pad_id=9).collect()
    assert len(rows) == pieces.sequence_id.nunique() > 50
    by_sequence = dict(iter(pieces.groupby("sequence_id")))
    for row in rows:
        own = by_sequence[row["sequence_id"]]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert (row["length"], row["doc_ids"], row["offsets"]) == (len(ids), own.doc_id.tolist(), own.offset.tolist())
        padding = 0 if len(ids) in (1, 2, 4, 8, 16, 32, 64, 128, 256) else 256 - len(ids)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids + [9] * padding
    assert [packing.padded_length(n, 2048) for n in (1, 3, 1024, 1025, 2048)] == [1, 2048, 1024, 2048, 2048]


def test_token_files_round_trip_in_document_order(spark, make_docs, direct, prose, scratch):
    texts = {i * 7 % 101: t for i, t in enumerate([*ODD, *(prose(n) for n in range(1, 60))])}
    token_files.write_token_files(make_docs(texts.items()), f"{scratch}/tokens", default_tokenizer())
    read = token_files.read_token_files(spark, f"{scratch}/tokens")
    start = 0
    for row in sorted(read.collect()):
        ids = [*direct(texts[row["doc_id"]]), 0]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        start += len(ids)
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.with_checksums(read).collect()}
    assert sums == {i: zlib.crc32(np.array([*direct(t), 0], "<u4").tobytes()) for i, t in texts.items()}
    token_files.write_token_files(make_docs([(1, "a")]).limit(0), f"{scratch}/none", default_tokenizer())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
