import random

import numpy as np

from layercake.llm import passage_quality as q
from tests.llm.documents import no_documents, odd_documents, prose

LABELS = "doc_id long, quality int"


def made_up(k, good):
    """Made-up prose of one to eight passages; bad texts have one passage of repeated or cluttered words."""
    draw = random.Random(k)
    words = prose(k, draw.randint(60, 500)).split()
    if not good:
        at = draw.randrange(len(words) - 40)
        words[at : at + 40] = [words[at]] * 40 if k % 2 else [w + "$$$" for w in words[at : at + 40]]
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, made_up(k, k % 4 != 0), int(k % 4 != 0)) for k in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5000, None)], LABELS)
    model = q.train(docs, labels)
    found = q.score(docs, model).where(q.part_of("doc_id") == q.HELD_OUT).collect()
    assert len(found) > 200
    wrong = [r for r in found if (r.score >= 0.7) != (r.doc_id % 4 != 0)]
    assert len(wrong) <= 0.05 * len(found)
    odd, texts = odd_documents(spark)
    scored = q.score(odd, model)
    assert scored.columns == ["doc_id", "text", "shard", "ledger", "score"]
    scores = [r.score for r in scored.collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    # A clean text of many passages turns bad by one passage of junk, and attention points at it.
    clean = prose(7, 640).split()
    bags = q.encode(" ".join([*clean[:320], *["zap"] * 64, *clean[320:]]))
    assert int(np.argmax(model.forward(bags, np.array([0]))["attention"])) in (4, 5, 6)


def test_slopes_equal_small_differences():
    draw = np.random.default_rng(3)
    bags = [draw.random((n, q.WIDTH)).astype(np.float32) for n in (1, 4, 7, 2)]
    labels = np.array([1.0, 0, 0, 1])
    model = q.fit(bags, labels, steps=3)
    passages, starts = np.concatenate(bags).astype(float), np.array([0, 1, 5, 12])

    def loss():
        found = model.forward(passages, starts)["score"]
        return -np.mean(labels * np.log(found) + (1 - labels) * np.log(1 - found))

    for name, slope in model.gradients(passages, starts, labels).items():
        flat = model.weights[name].reshape(-1)
        for k in range(0, len(flat), max(1, len(flat) // 5)):
            kept = flat[k]
            flat[k] = kept + 1e-5
            up = loss()
            flat[k] = kept - 1e-5
            assert np.isclose((up - loss()) / 2e-5, slope.reshape(-1)[k], atol=1e-7)
            flat[k] = kept


def test_nothing_to_learn_from_gives_a_constant(spark):
    docs, texts = odd_documents(spark)
    for labels, constant in ([], 0.5), ([(k, 1) for k in range(8)], 1.0):
        model = q.train(docs, spark.createDataFrame(labels, LABELS))
        assert {r.score for r in q.score(docs, model).collect()} == {constant}
    assert q.score(no_documents(spark), model).count() == 0


def test_document_scores(spark, small_root):
    found = q.document_quality(spark, small_root)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = found.join(spark.read.parquet(f"{small_root}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
