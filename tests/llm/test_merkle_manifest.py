import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from layercake.llm import merkle_manifest as m
from tests.llm.documents import no_documents, odd_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root and, per leaf, its sibling digests, level by level; a leaf's digest is replaced by None in them."""
    steps, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, p in enumerate(at):
            run = nodes[p // 16 * 16 : p // 16 * 16 + 16]
            steps[k].append(("".join(run[: p % 16]), "".join(run[p % 16 + 1 :])))
        nodes = [sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        at = [p // 16 for p in at]
    return nodes[0], steps


def plain_manifest(rows):
    """Rows are (group, key, leaf)."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = [plain_tree([leaf for _, leaf in leaves]) for leaves in groups.values()]
    root, last = plain_tree([subroot for subroot, _ in trees])
    return sorted(
        (group or "", key or 0, leaf, subroot, root, [tuple(s) for s in (*steps, *above)])
        for (group, leaves), (subroot, each), above in zip(groups.items(), trees, last)
        for (key, leaf), steps in zip(leaves, each)
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 16, "é": 17, "B": 4097}, {f"s{k}": 2 for k in range(40)}])
def test_every_row_equals_a_plain_tree(spark, sizes):
    rows = [(group, k * 3 % 10007, f"text {k}") for group, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "source string, doc_id long, text string").repartition(5)
    found = m.manifest(df, m.digest_of(F.col("text")), "source", "doc_id").collect()
    got = sorted((r.source or "", r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in found)
    assert got == plain_manifest([(g, k, plain_digest([t])) for g, k, t in rows])


def test_odd_rows(spark):
    docs, texts = odd_documents(spark)
    docs = docs.withColumnsRenamed({"ledger": "Root", "shard": "tree"}).withColumn("doc_id", F.expr("nullif(doc_id, 5)"))
    found = m.manifest(docs, m.digest_of(F.col("doc_id"), F.col("text")), "tree", "doc_id")
    assert found.columns == ["doc_id", "text", "tree", "leaf", "subroot", "root", "witness"]
    rows = found.withColumn("back", m.folded(F.col("leaf"), F.col("witness"))).collect()
    assert len(rows) == len(texts) and len({r.root for r in rows}) == 1 and all(r.back == r.root for r in rows)
    assert sorted(r.leaf for r in rows) == sorted(plain_digest([r.doc_id, r.text]) for r in rows)
    assert m.manifest(no_documents(spark), m.digest_of(F.col("text")), "shard", "doc_id").count() == 0


def test_changed_documents_are_noticed(spark, small_root):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    rows = m.document_manifest(spark, small_root).collect()
    leaves = [(r.source, r.doc_id, plain_digest([r.doc_id, r.source, r.lang, r.n_chars, r.text])) for r in docs.values()]
    expected = {key: (leaf, subroot, root, steps) for _, key, leaf, subroot, root, steps in plain_manifest(leaves)}
    assert len(rows) == len(docs) == len(expected)
    for r in rows:
        leaf, subroot, root, steps = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, sha("".join(a + b for a, b in steps)))
        d = docs[r.doc_id]
        text = d.text
        if text is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        node = plain_digest([d.doc_id, d.source, d.lang, d.n_chars, text])
        for before, after in steps:
            node = sha(before + node + after)
        assert (r.folded_root, r.verified) == (node, text == d.text)
    assert not all(r.verified for r in rows)
