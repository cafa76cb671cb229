import random

import numpy as np
import pytest

from rosterlink.llm import quality_model
from rosterlink.llm.queries import quality_scores
from rosterlink.llm.tables import read_table


def share_in_order(scores, good):
    """How often a good text scores above a bad one; ties count half."""
    good, scores = np.array(good, bool), np.array(scores)
    above = scores[good][:, None] - scores[~good][None, :]
    return ((above > 0) + (above == 0) / 2).mean()


def test_held_out_labels_are_found(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = quality_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert share_in_order([r["score"] for r in rows], [r["quality"] for r in rows]) > 0.97
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.95 * len(rows)


def test_pairs_of_measures_are_learned():
    # Good if exactly one of two measures is high, which neither shows alone.
    rng = np.random.default_rng(2)
    values = rng.random((4000, len(quality_model.MEASURES)))
    good = ((values[:, 2] > 0.5) != (values[:, 5] > 0.4)).astype(float)
    model = quality_model.fit(values[:3000], good[:3000])
    assert (2, 5) in model.pairs
    assert share_in_order(model.score(values[3000:]), good[3000:]) > 0.95


def test_labels_held_out_do_not_count(spark, prose):
    rng = random.Random(1)
    texts = [(i, prose(60) if i % 2 else " ".join(["##"] * rng.randrange(20, 90))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (docs.doc_id % 2).alias("quality"), quality_model.held_out(docs.doc_id).alias("out"))
    turned = labels.selectExpr("doc_id", "if(out, 1 - quality, quality) AS quality")
    scores = lambda l: [r["score"] for r in quality_model.with_scores(docs, quality_model.learn_quality(docs, l)).orderBy("doc_id").collect()]
    assert scores(labels) == pytest.approx(scores(turned))
    assert share_in_order(scores(labels), [i % 2 for i in range(200)]) == 1


def test_odd_rows_and_missing_labels(spark, prose):
    docs = spark.createDataFrame(
        [(1, None, 3), (1, "", 3), (None, " \n", 3), (2, prose(30000), 3), (3, "é" * 10**6, 3)], "doc_id long, text string, score int"
    )
    for rows in ([], [(1, 1), (2, 1)], [(None, 0), (3, None)], [(1, 0), (2, 1), (2, 0), (3, 1)]):
        model = quality_model.learn_quality(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        scored = quality_model.with_scores(docs, model).collect()
        assert sorted(r["doc_id"] or 0 for r in scored) == [0, 1, 1, 2, 3]
        assert all(0 <= r["score"] <= 1 for r in scored)
        if not rows:
            assert {r["score"] for r in scored} == {0.5}
    assert quality_model.with_scores(docs.limit(0), model).count() == 0
