import random

import numpy as np
import pytest

from layercake.llm.decontamination import benchmark_overlaps, document_overlaps, without_benchmark
from layercake.llm.words import longest_stretch
from tests.llm.documents import no_documents, odd_documents, prose

ITEMS = [(k, prose(100 + k, 14 + 3 * k)) for k in range(10)]


def benchmark(spark):
    odd = [(50, None), (51, ""), (52, "too short"), (53, ITEMS[3][1].upper()), (None, None)]
    return spark.createDataFrame([*ITEMS, *odd], "item_id long, text string")


def changed(text, share, seed):
    """The text with this share of its words replaced by others."""
    draw = random.Random(seed)
    words = text.split()
    for at in draw.sample(range(1, len(words) - 1), int(share * len(words))):
        words[at] = "other"
    return " ".join(words)


def test_exact_and_changed_items_are_found_and_others_left(spark):
    leaks = [f"{prose(k, 50)} {changed(text, 0.12 * (k % 2), k)} {prose(k + 20, 60)}" for k, text in ITEMS]
    halves = [f"{prose(40, 30)}\n{' '.join(ITEMS[9][1].split()[:20]).upper()}!"]
    clean = [prose(200 + k, 300) for k in range(10)] + [" ".join(ITEMS[9][1].split()[:9]) + " " + prose(7, 50)]
    docs, texts = odd_documents(spark, leaks + halves + clean)
    first = next(k for k, t in enumerate(texts) if t == leaks[0])
    for block in (1_000_000, 20):
        found = sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark(spark), block_words=block).collect())
        assert found == [*((first + k, k) for k in range(10)), (first + 10, 9)]
        kept = without_benchmark(docs, benchmark(spark), block_words=block)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(first), *range(first + 11, len(texts) - 2), 3, 3])


def test_places_are_words_of_the_document(spark):
    docs = spark.createDataFrame([(1, f"one, two {ITEMS[5][1]} three")], "doc_id long, text string")
    row = benchmark_overlaps(docs, benchmark(spark)).first()
    words = len(ITEMS[5][1].split())
    assert (row.start, row.length, row.matches, row.item_start) == (2, words, words, 0)


def test_empty_tables(spark):
    assert benchmark_overlaps(no_documents(spark), benchmark(spark)).count() == 0
    docs, texts = odd_documents(spark)
    nothing = benchmark(spark).where("false")
    assert benchmark_overlaps(docs, nothing).count() == 0
    assert without_benchmark(docs, nothing).count() == len(texts)


@pytest.mark.parametrize("share, least, most", [(0.2, 0.99, 1.0), (0.6, 0.0, 0.02)])
def test_items_with_a_fifth_of_their_words_changed_are_found(spark, share, least, most):
    """Also the control: with most words changed, an item is another text."""
    items = [(k, " ".join(f"w{k}x{i}" for i in range(n))) for k, n in enumerate([8, 10, 13, 15, 20, 30, 50] * 60)]
    docs = []
    for k, text in items:
        draw, words = random.Random(k), text.split()
        for at in draw.sample(range(len(words)), int(share * len(words) + 1e-9)):
            words[at] = "other"
        docs.append((k, f"{prose(k, 20)} {' '.join(words)} {prose(k + 1, 20)}"))
    pairs = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(*pairs).collect()}
    assert all(a == b for a, b in found) and least <= len(found) / len(items) <= most


def test_short_items_are_found_exactly(spark):
    items = [("a", "Who was Ada?"), ("b", "zap"), ("c", "one two three four five six seven"), ("d", " ?! ")]
    docs = [(1, "so who was ada then"), (2, "who is ada"), (3, "Zap! one two three four five six seven zap"), (4, "one two three four five six"), (5, "?!")]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((r.doc_id, r.item_id, r.start, r.length) for r in found.collect()) == [(1, "a", 1, 3), (3, "b", 0, 1), (3, "c", 1, 7)]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_longest_stretch_equals_trying_all(similarity):
    draw = np.random.default_rng(2)
    for n in [1, 2, 3, *range(4, 40)] * 4:
        equal = draw.random(n) < 0.75
        ends = [(a, b) for a in range(n) for b in range(a + 1, n + 1) if equal[a] and equal[b - 1] and equal[a:b].mean() >= similarity - 1e-12]
        start, end = longest_stretch(equal, similarity)
        assert end - start == max((b - a for a, b in ends), default=0) and (not ends or (start, end) in ends)


def test_key_types_and_columns(spark, small_root):
    docs = spark.createDataFrame([(1, ITEMS[5][1])], "doc_id long, text string")
    for kind in "smallint", "decimal(20,0)", "date", "string":
        key = "date '2026-01-05'" if kind == "date" else f"cast(item_id as {kind})"
        items = benchmark(spark).where("item_id = 5").selectExpr(f"{key} as item_id", "text")
        assert benchmark_overlaps(docs, items).first().item_id == items.first().item_id
    assert document_overlaps(spark, small_root).columns == ["doc_id", "item_id", "start", "length", "matches", "item_start"]
