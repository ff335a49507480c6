import random

import numpy as np

from layercake.llm import toxicity as t
from tests.llm.documents import no_documents, odd_documents, prose

LABELS = "doc_id long, toxic int"


def made_up(k, toxic):
    """Made-up prose; toxic texts get insults, some of them in a made-up language with its own stem."""
    draw = random.Random(k)
    words = prose(k, 60).split()
    for _ in range(3 * toxic):
        words.insert(draw.randrange(len(words)), draw.choice(["you idiot", "zugroba", "zugromi", "zugrodo"]))
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, made_up(k, k % 3 == 0), int(k % 3 == 0)) for k in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5000, None)], LABELS)
    model = t.train(docs, labels)
    found = t.score(docs, model).withColumn("part", t.part_of("doc_id")).where(f"part = {t.HELD_OUT}").collect()
    assert len(found) > 100
    wrong = [r for r in found if (r.score >= 0.5) != (r.doc_id % 3 == 0)]
    assert len(wrong) <= 0.05 * len(found)
    odd, texts = odd_documents(spark)
    scored = t.score(odd.withColumnRenamed("ledger", "features"), model)
    assert scored.columns == ["doc_id", "text", "shard", "features", "score"]
    scores = [r.score for r in scored.collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_features_count_what_they_name():
    found = dict(zip(t.FEATURES, t.Lexicon({"zug": 2.0}).features("YOU are an idiot! zugabe *** 1d1ot far away from here and there")))
    assert (found["insults"], found["stem_weight"], found["heaviest_stem"]) == (1, 2, 2)
    assert np.isclose(found["aimed"], 2 / 12) and np.isclose(found["second_person"], 1 / 12)
    assert found["disguised_insults"] == 1
    assert not any(t.Lexicon({}).features(" \n"))


def test_nothing_to_learn_from_gives_a_constant(spark):
    docs, texts = odd_documents(spark)
    for labels in ([], [(k, 1) for k in range(8)]):
        model = t.train(docs, spark.createDataFrame(labels, LABELS))
        assert {r.score for r in t.score(docs, model).collect()} == {float(bool(labels))}
    assert t.score(no_documents(spark), model).count() == 0
