import re

import numpy as np
import xxhash

from layercake.llm.components import components
from layercake.llm.simhash_groups import fingerprint, fingerprint_links, keep_one_per_group, near_duplicate_groups
from tests.llm.documents import no_documents, odd_documents, prose


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, bits):
    """Smallest index reachable, by comparing all pairs."""
    root = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for a, p in enumerate(points):
            for b, q in enumerate(points):
                if (p ^ q).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_those_of_all_pairs(spark):
    base = [prose(k, 300) for k in range(20)]
    near = [t.replace(" ", "  ", 3) + " more" for t in base[:8]] + [base[2].upper(), base[3]]
    docs, texts = odd_documents(spark, base + near)
    texts = texts[:-2]
    prints = [plain_fingerprint(t, 4) for t in texts]
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert [rows[k].fingerprint % 2**64 for k in range(len(texts))] == prints
    assert [rows[k].component_id for k in range(len(texts))] == plain_groups(prints, 4)


def test_trees_lose_no_link(spark):
    draw = np.random.default_rng(7)
    centres = draw.integers(0, 2**64, 250, np.uint64)
    points = [int(c) for c in centres]
    for c in centres:
        for flips in (1, 3, 4, 5, 6):
            bits = draw.choice(64, flips, replace=False)
            points.append(int(c) ^ sum(1 << int(b) for b in bits))
    dense = [int(centres[0]) ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    points = sorted({*points, *dense})
    signed = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in points], "fingerprint long")
    roots = components(fingerprint_links(signed, 4, shard_points=100)).collect()
    found = {r.node % 2**64: r.root % 2**64 for r in roots}
    expected = plain_groups(points, 4)
    groups = {}
    for p, r in zip(points, expected):
        groups.setdefault(r, set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({found.get(p, p) for p in points}) == len(set(expected))


def test_long_chains_are_one_component(spark):
    edges = [(k, k + 1) for k in range(300)] + [(5, 5), (None, 3), (7, 6), (1000, 999)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {**{k: 0 for k in range(1, 301)}, 1000: 999}


def test_one_of_each_group_stays_whole(spark):
    text = prose(1, 200)
    rows = [(4, text, "a"), (2, text + " more", "b"), (2, text + " more", "b"), (9, prose(2, 200), None), (None, "x", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    assert sorted(keep_one_per_group(docs).collect(), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert fingerprint("", 4) == fingerprint(None, 4) == 0


def test_no_documents(spark):
    assert near_duplicate_groups(no_documents(spark)).count() == 0
