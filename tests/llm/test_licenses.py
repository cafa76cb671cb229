import random
import re

import pytest

from rosterlink.llm import licenses


def test_phrases_and_notices(make_docs):
    cases = {
        None: (0, 0, None, None, [], []),
        "": (0, 0, None, None, [], []),
        "... !": (0, 0, None, None, [], []),
        "CC-BY cc by": (4, 2, 0, 2, ["cc-by"], ["cc-by"]),
        "by cc all rights are reserved": (6, 0, None, None, [], []),
        "é All rights\nreserved. GNU General Public License": (8, 2, 1, 5, ["gpl", "reserved"], ["gpl", "reserved"]),
        "Licensed under the Apache License, Version 2.0.": (8, 0, None, None, [], ["apache"]),
        "Released here under the MIT license": (6, 0, None, None, [], ["mit"]),
        "Released under the usual license": (5, 0, None, None, [], []),
        "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software": (
            17, 0, None, None, [], ["mit"]),
        "word " * 30_000 + "cc by": (30_002, 1, 30_000, 30_000, ["cc-by"], ["cc-by"]),
    }
    texts = list(cases)
    rows = licenses.license_notices(make_docs([*enumerate(texts), (3, texts[3])])).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r["row"]["doc_id"]]
        got = (r["n_words"], r["n_exact"], r["first_word"], r["last_word"], r["exact_labels"], r["labels"])
        assert got == cases[text], text
        assert 0 <= r["score"] <= 1 and (r["score"] == 1 or not r["n_exact"])
    assert licenses.license_notices(make_docs([(1, "a")]).limit(0)).count() == 0


def test_a_notice_counts_each_word_pair_once_and_in_order(make_docs):
    cases = {
        "subject to the subject to the terms of use": ([], 4 / 8),
        "subject to the terms of the mozilla public license": (["mpl"], 1),
        "subject to these terms of the mozilla public license": (["mpl"], 6 / 8),
        "subject to all the terms of the mozilla public license": (["mpl"], 7 / 8),
        "the mit license under the released under": ([], 2 / 4),
    }
    texts = list(cases)
    for r in licenses.license_notices(make_docs(enumerate(texts))).collect():
        assert (r["labels"], r["score"]) == cases[texts[r["row"]["doc_id"]]], texts[r["row"]["doc_id"]]


def test_phrases_equal_a_search_word_by_word(make_docs):
    # Made-up texts of phrase parts between ordinary and unusual separators.
    rng = random.Random(8)
    parts = ["cc", "BY", "General", "public", "LICENSE", "all rights", "reserved", "\u212a", "\u0130", "é", "7"]
    between = [" ", "\n", "-", ". ", "\u2028", "\u2029", "\u0085", "\x00", "\x7f", ""]
    texts = ["".join(rng.choice(parts) + rng.choice(between) for _ in range(rng.choice([1, 4, 40]))) for _ in range(400)]
    texts += ["All rights reserved." + end for end in ("\u2028", "\u2029", "\u0085", "\n", "\r\n")]
    texts += [start + "cc by" for start in ("\u2028", "\u0085", "\n")]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in licenses.license_notices(make_docs(enumerate(texts))).collect():
        text = texts[r["row"]["doc_id"]]
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(lower))
        places = [
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        at = [i for i, _ in places]
        expected = len(words), len(places), min(at, default=None), max(at, default=None), sorted({label for _, label in places})
        assert (r["n_words"], r["n_exact"], r["first_word"], r["last_word"], r["exact_labels"]) == expected, repr(text)


def test_whole_license_texts_are_found_despite_small_changes(make_docs):
    # A made-up license of 300 different words, so that its passages can't be mixed up.
    words = [f"term{i}" for i in range(300)]
    license_text = ", ".join(words).upper()
    changed = [w for i, w in enumerate(words) if i % 50]
    texts = {
        "Copyright 2026.\n" + "\n".join(words): (["own"], 1.0),
        " ".join(["intro"] * 500 + changed[:150] + ["added"] * 30 + changed[150:]): (["own"], None),
        " ".join(words[:150]): ([], 149 / 299),
        " ".join(reversed(words)): ([], None),
        "licensed under the apache license version 2 0": ([], 0.0),
        "as is": (["short"], 1.0),
    }
    docs = make_docs(enumerate(texts))
    found = licenses.license_notices(docs, phrases={"all rights": "all"}, notices={"own": [license_text], "short": ["As is!"]})
    for r in found.collect():
        labels, score = list(texts.values())[r["row"]["doc_id"]]
        assert r["labels"] == labels, r
        assert score is None or abs(r["score"] - score) < 1e-9, r
    with pytest.raises(ValueError, match="two words"):
        licenses.license_notices(docs, notices={"none": ["word"]})
