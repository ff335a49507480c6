import re
from collections import Counter

from layercake.llm import quality_ledger as q
from tests.llm.documents import no_documents, odd_documents, prose


def counted(text):
    """The base measurements as their definitions say, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside))


def test_measures_match_their_definitions(spark):
    passage = prose(1, 12)
    extra = [f"{prose(2, 30)} {passage}\n{prose(3, 9)} {passage}", f"{passage}\n{passage}\nx\nx\n", "of%% the## a*** <b> | &"]
    docs, texts = odd_documents(spark, extra)
    rows = q.ledger(docs, into="ledger").select("doc_id", "shard", *[f"ledger.{m}" for m in q.MEASURES[:5]]).collect()
    assert sorted(tuple(r[2:]) for r in rows) == sorted(counted(t) for t in texts)
    assert {r.shard for r in rows} == {"own"}


def test_policies_and_ablation_agree_with_the_rules(spark):
    texts = [prose(5, 60), "short", "AH NO " * 30, " ".join(f"w{i}%%" for i in range(40)), " ".join("aabbccdd")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = q.ledger(docs).where(q.passes("web-1"))
    assert [r.doc_id for r in kept.collect()] == [0]
    report = {r.rule: (r.failing, r.only_this_rule) for r in q.ablation(q.ledger(docs), "web-1").collect()}
    assert report["symbols"] == (1, 1)
    assert report["too_few_words"][0] == 2
    assert report["shouting"] == (1, 0)


def test_no_documents(spark):
    assert q.ledger(no_documents(spark)).count() == 0
