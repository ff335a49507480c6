import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from layercake.llm.packing import read_definition
from tests.llm.documents import odd_documents, prose


def test_every_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    passage, item = prose(900, 90), prose(901, 30)
    texts = {
        "plain": prose(1, 200),
        "copy": prose(1, 200),
        "first with passage": f"{prose(2, 120)}\n{passage}",
        "second with passage": f"{passage}\n{prose(3, 120)}",
        "leak": f"{prose(4, 120)}\n{item}",
        "shouted": prose(5, 100).upper(),
    }
    docs, _ = odd_documents(spark, texts.values())
    docs = docs.withColumn("n_chars", docs.doc_id * 0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.schema.names == docs.schema.names
    kept = [texts["plain"], texts["first with passage"], prose(3, 120)]
    assert sorted(r.text for r in rows.collect()) == sorted(kept)
    assert all(r.n_chars == len(r.text) for r in rows.collect())

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    found = {}
    for p in pieces:
        found[p.doc_id] = found.get(p.doc_id, b"") + p.ids
    tokenizer = Tokenizer.from_str(read_definition())
    assert sorted(tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for ids in found.values()) == sorted(kept)
