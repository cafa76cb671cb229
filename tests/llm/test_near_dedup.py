import random

import numpy as np
import pytest

from rosterlink.llm import near_dedup


def components(texts, k, percent):
    """Smallest linked id by comparing all pairs."""
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and root[a] < root[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    return root, {i: len(s) for i, s in sets.items()}


def edited(text, edits, rng):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("most_members", [near_dedup.MOST_MEMBERS, 0])
def test_groups_equal_a_comparison_of_all_pairs(make_docs, prose, monkeypatch, most_members):
    monkeypatch.setattr(near_dedup, "MOST_MEMBERS", most_members)
    rng = random.Random(3)
    base, other = prose(150, 10**6), prose(90, 10**6)
    texts = dict(enumerate([None, "", "  ", "one two", "One  TWO", "one", base, base.upper().lower(), prose(5000)]))
    # Copies with more and more edits: some are similar to the first text, some only to each other.
    for i in range(10, 70):
        texts[i] = edited(base, rng.randrange(9), rng)
    chain = other
    for i in range(70, 80):
        texts[i] = chain = edited(chain, 2, rng)
    expected, sizes = components(texts, 3, 85)
    rows = near_dedup.near_duplicates(make_docs(texts.items()), k=3, percent=85).collect()
    assert {r["id"]: r["component"] for r in rows} == expected
    assert {r["id"]: r["n_shingles"] for r in rows} == sizes
    assert len(set(expected.values())) > 8


def test_one_document_of_each_group_stays(make_docs, prose):
    text = prose(80)
    docs = make_docs([(5, text), (3, text), (3, text), (9, prose(80)), (None, text), (7, None), (8, "")])
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 7, 8, 9]
    assert near_dedup.one_of_each(docs.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1000).astype(np.uint64)
    a, b = np.sort(pool[:800]), np.sort(pool[200:])
    x, y, tiny = near_dedup.sketches([a, b, pool[:1]], 4000)
    assert abs((x == y).mean() - 0.6) < 0.04
    assert (tiny != np.uint64(2**64 - 1)).all()
