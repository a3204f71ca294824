"""Toxicity scores on held-out texts, and odd input. All texts and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starledger.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, toxic string, score int"  # with names that the operator uses inside


@pytest.fixture(scope="module")
def labelled(spark):
    """Two invented languages with two insults and one insulting phrase each."""
    draw = random.Random(4)
    docs, labels = [], []
    for doc_id in range(900):
        lang = doc_id % 2
        words = [f"{'ab'[lang]}{draw.randrange(300)}" for _ in range(draw.randint(20, 200))]
        toxic = draw.random() < 0.3
        if toxic:
            at = draw.randrange(len(words))
            words[at:at] = draw.choice([["Grub" + "xy"[lang] + "!"], ["mopp" + "xy"[lang]], ["go", "away" + "xy"[lang]]])
        docs.append((doc_id, " ".join(words), f"l{lang}", "x", 1))
        labels.append((doc_id, int(toxic), 1))
    docs += [(900, None, None, None, None), (901, "", "l0", "x", 1), (902, "\n!?", "l9", "x", 1), (903, "b5 " * 200_000 + "grubx", "l0", "x", 1)]
    docs += [docs[0], (904, docs[0][1], "l1", "x", 1)]
    labels += [labels[1], (905, None, 1), (None, 1, 1)]
    return spark.createDataFrame(docs, SCHEMA).repartition(4), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")


def test_held_out_texts(labelled):
    docs, labels = labelled
    found = toxicity.score_documents(docs, labels).toPandas()
    assert len(found) == 906 and found.score.between(0, 1).all()
    assert ((found.score >= 0.3) == (found.predicted == 1)).all()
    known = found.merge(labels.toPandas().dropna(), on="doc_id").query("held_out").drop_duplicates()
    assert len(known) > 150
    assert (known.predicted == known.toxic).mean() > 0.95
    assert (known.flagged == known.toxic).mean() > 0.95
    odd = found.set_index("doc_id").score
    assert odd[900] == odd[901] == odd[902] == 0 and odd[903] > 0.3  # the insult ends a very long text
    assert set(odd[[0]]) == {odd[904]}


def test_parts_of_a_long_text_miss_no_window(monkeypatch, labelled):
    docs, labels = labelled
    net = toxicity.train(docs, labels)
    whole = docs.select(toxicity.toxicity_of(docs, net)).toPandas()
    monkeypatch.setattr(toxicity, "TOGETHER", 7)
    text = docs.first().text
    tables = net.tables()
    own = toxicity.padded(toxicity.words(text))
    parts = [toxicity.pooled(own[at : at + 7], tables)[0] for at in range(0, len(own) - 2, 5)]
    assert np.allclose(np.max(parts, axis=0), toxicity.pooled(own, tables)[0])
    assert whole.notna().all().all()


def test_without_both_labels(spark, labelled):
    docs, labels = labelled
    assert {r.score for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert {r.score for r in toxicity.score_documents(docs, labels.filter("toxic = 1")).collect()} == {1.0}
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0
