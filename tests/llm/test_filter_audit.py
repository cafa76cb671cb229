import random
import re
from itertools import permutations

import pytest

from rosterlink.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int, lang string"


def audited(docs, labels):
    """All orders, document by document."""
    marks = {}
    for i, quality, toxic, _ in (label for label in labels if label[0] is not None):
        good, bad = marks.get(i, (False, False))
        marks[i] = good or quality == 1, bad or toxic == 1
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = {}
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        good, toxic = marks.get(i, (False, False))
        for order in map("".join, permutations("ABCDE")):
            here = True
            for step, name in enumerate(order, 1):
                row = rows.setdefault((lang or "", order, step), [0] * 6)
                gone = here and fails[name]
                row[0] += here and not fails[name]
                row[1] += gone
                row[2] += fails[name] and not here
                row[3] += fails[name] and sum(fails.values()) == 1
                row[4] += gone and good
                row[5] += gone and toxic
                here = here and not fails[name]
    total = {}
    for (part, order, step), row in rows.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + row[1]
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_counts_equal_running_every_order(spark):
    # Made-up texts around the limits of each filter.
    rng = random.Random(5)
    texts = [None, "", " \n", "A", "# a", "\x0b".join(["w x", *map(str, range(198))])]
    for size in (199, 200, 201, 400):
        for distinct in (size // 2 - 1, size // 2, size):
            words = [f"w{i % distinct}" for i in range(size)]
            texts += [" ".join(words), "\t".join(words) + " TITLE" * rng.randrange(30), "\r\n".join(words) + "|"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(150)]
    docs += [docs[0], (None, texts[7], "en"), (None, texts[7], "en"), (docs[3][0], "other", "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "x") for i in range(0, 150, 2)]
    labels += [(0, 1, 1, "x"), (None, 1, 1, "x")]
    table = spark.createDataFrame([(*d, "web", True) for d in docs], "doc_id long, text string, lang string, part string, good boolean")
    flagged = filter_audit.flagged_documents(table, spark.createDataFrame(labels, LABELS))
    rows = filter_audit.interactions(flagged, "ABCDE").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == audited(docs, labels)
    assert len(rows) == 3 * 600


def test_no_documents_and_too_many_filters(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string")
    flagged = filter_audit.flagged_documents(table, spark.createDataFrame([], LABELS))
    assert filter_audit.interactions(flagged, "ABCDE").count() == 0
    with pytest.raises(ValueError):
        filter_audit.interactions(flagged, "ABCDEFG")
