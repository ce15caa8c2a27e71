"""Accuracy of the classifier chain on texts it has not seen.  All texts and labels are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa

from tidewise.llm import toxicity

PLAIN = [f"plain{k}" for k in range(60)]
RUDE = ["blorp", "grumft", "zonk"]
THREATS = ["skreel", "vashk"]


def labelled(count: int, seed: int) -> list[tuple]:
    """A text is a threat only if it is rude as well."""
    draw, rows = random.Random(seed), []
    for k in range(count):
        rude, threat = draw.random() < 0.4, draw.random() < 0.5
        words = draw.choices(PLAIN, k=12) + [draw.choice(RUDE)] * rude + [draw.choice(THREATS)] * threat
        draw.shuffle(words)
        rows.append((k, " ".join(words), int(rude), int(rude and threat)))
    return rows


def test_held_out_accuracy_and_use_of_earlier_categories(spark):
    rows = labelled(3000, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows] + [(1, None, 1), (None, 0, 0)], "doc_id long, rude int, threat int")
    chain = toxicity.trained(docs, labels, ["rude", "threat"])
    assert [len(x) for x in chain.earlier] == [0, 1] and chain.earlier[1][0] > 0
    unseen = labelled(1000, 2)
    texts = [(k, text) for k, text, *_ in unseen] + [(2000, None), (2001, ""), (2002, "plain1 " * 50_000)]
    found = {r["doc_id"]: r for r in toxicity.screened(spark.createDataFrame(texts, "doc_id long, text string"), chain).collect()}
    assert len(found) == len(texts)
    for place, name in ((2, "rude"), (3, "threat")):
        assert sum((found[r[0]][name] >= 0.5) == bool(r[place]) for r in unseen) >= 950
        assert all(0 <= r[name] <= 1 for r in found.values()) and found[2000][name] == found[2001][name] < 0.5


def test_no_labels_teach_that_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "blorp")], "doc_id long, text string")
    chain = toxicity.trained(docs, spark.createDataFrame([], "doc_id long, rude int, threat int"), ["rude", "threat"])
    assert toxicity.screened(docs, chain).where("rude > 0.5 or threat > 0.5").count() == 0


def test_probabilities_do_not_depend_on_the_batch(spark):
    rows = labelled(600, 3)
    sample = pa.table({"text": [r[1] for r in rows], "rude": [r[2] for r in rows], "threat": [r[3] for r in rows]})
    chain = toxicity.fitted_chain(sample, ["rude", "threat"])
    texts = pa.array([r[1] for r in rows[:50]])
    together = chain.probabilities(texts)
    assert all((chain.probabilities(texts.slice(k, 1))[0] == together[k]).all() for k in range(50))
