import random
import re

from rosterlink.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def overlap(text, items):
    """(n_words, n_hit, items), by looking every window up everywhere."""
    found, hit, mine = set(), set(), words(text)
    for item, item_text in items:
        theirs = words(item_text)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(mine), len(hit), sorted(i for i in found if i is not None)


def test_hits_equal_a_search_for_every_window(spark, make_docs, prose):
    rng = random.Random(5)
    items = [(i, prose(rng.randint(13, 60))) for i in range(12)]
    items += [(12, "Only Five-words, here: ok"), (13, "single"), (14, None), (15, ""), (None, prose(20)), (16, items[0][1])]
    items += [(17, "again " * 30), items[1]]
    texts = [None, "", "single", "a only five words here ok b", "again " * 12, "again " * 40, prose(20_000)]
    for _ in range(80):
        own = prose(rng.randint(0, 80)).split()
        for _ in range(rng.randint(0, 3)):
            source = words(rng.choice(items)[1])
            start = rng.randint(0, max(0, len(source) - 5))
            own[rng.randint(0, len(own)) : 0] = source[start : start + rng.randint(5, 40)]
        texts.append(" ".join(own).title())
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.benchmark_overlap(make_docs(enumerate(texts)), benchmark).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["n_words"], row["n_hit"], row["items"]) == overlap(texts[row["id"]], items), row["id"]


def test_contaminated_documents_go(spark, make_docs, prose):
    passage = prose(30)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = make_docs([(1, passage), (2, prose(50)), (3, prose(900) + " " + passage), (4, None), (None, passage)])
    kept = decontaminate.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 4]
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == 5
    assert decontaminate.without_benchmark(docs.limit(0), benchmark).count() == 0
