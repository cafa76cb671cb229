import random
import re
from collections import Counter, defaultdict

import pytest

from rosterlink.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(docs):
    found, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in range(1, 5):
                found[lang].update(zip(*[piece[i:] for i in range(size)], strict=False))
    return found, words


def strongest(docs, least, top):
    rows = []
    found, words = counted(docs)
    for lang, counts in found.items():
        known = {phrase: n for phrase, n in counts.items() if n >= least}
        longer = Counter()
        for phrase, n in known.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    part = phrase[i : i + size]
                    longer[part] = max(longer[part], n)
        ranked = []
        for phrase, a in known.items():
            if len(phrase) > 1 and 100 * longer[phrase] < 80 * a:
                cuts = [(known[phrase[:k]], known[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(rows)


@pytest.fixture()
def talk():
    """Made-up texts with set phrases, of words that are languages, too."""
    rng = random.Random(11)
    phrases = ["en de", "de en fr", "New york CITY hall", "é ß", "a a", "x y z", "…", "one\ttwo"]
    ends = [" ", "  ", ".", "\n", "\x0b", ", ", " ", " "]
    text = lambda: "".join(rng.choice(phrases) + rng.choice(ends) for _ in range(rng.choice([0, 3, 40])))
    return [(rng.choice(["en", "en", "de", None, ""]), text()) for _ in range(150)] + [("en", None), ("fr", "a b c d " * 60)]


@pytest.mark.parametrize("shards,block,least_bits", [(4, 1_000_000, 20), (3, 50, 15), (1, 200, 20)])
def test_phrases_equal_a_count_of_all(spark, talk, monkeypatch, shards, block, least_bits):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "LEAST_BITS", least_bits)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in talk], "lang string, text string, n long, phrase string")
    rows = collocations.frequent_phrases(docs, least=12, shards=shards).collect()
    found, words = counted(talk)
    expected = {(lang, " ".join(p)): n for lang, counts in found.items() for p, n in counts.items() if n >= 12}
    assert {(r["lang"], r["phrase"]): r["n"] for r in rows if r["size"]} == expected
    assert {r["lang"]: r["n"] for r in rows if not r["size"]} == dict(words)


def test_ranks_equal_a_full_sort(spark, talk):
    docs = spark.createDataFrame(talk, "lang string, text string")
    rows = collocations.collocations(docs, least=8, top=9, salts=3).collect()
    assert sorted(map(tuple, rows)) == strongest(talk, 8, 9)
    assert collocations.collocations(docs.limit(0)).count() == 0
