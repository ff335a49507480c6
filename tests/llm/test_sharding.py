from collections import Counter

import numpy as np

from layercake.llm.sharding import _hypergeometric, communication_matrix, shuffle_into_shards
from tests.llm.documents import no_documents, odd_documents


def test_matrix_has_exact_margins():
    rows = [0, 7, 1, 50, 13]
    matrix = communication_matrix(rows, 4, seed=3)
    assert matrix.sum(axis=1).tolist() == rows
    assert sorted(matrix.sum(axis=0).tolist()) == [17, 18, 18, 18]


def test_counts_follow_the_hypergeometric_law():
    draw = np.random.default_rng(1)
    found = Counter(_hypergeometric(draw, 5, 7, 4) for _ in range(20_000))
    expected = {0: 35 / 495, 1: 175 / 495, 2: 210 / 495, 3: 70 / 495, 4: 5 / 495}
    assert all(abs(found[k] / 20_000 - p) < 0.012 for k, p in expected.items())
    huge = _hypergeometric(draw, 30_000_000_000, 10_000_000_000, 1_000_000)
    assert abs(huge - 750_000) < 5_000


def test_every_row_gets_one_gapless_slot(spark):
    docs, texts = odd_documents(spark)
    rows = shuffle_into_shards(docs.repartition(3), 4).collect()
    assert Counter(r.text for r in rows) == Counter(texts)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_places_are_uniform(spark):
    places = Counter()
    rows = spark.range(6).coalesce(2)
    for seed in range(60):
        places.update((r.id, r.shard) for r in shuffle_into_shards(rows, 2, seed).collect())
    assert all(12 <= places[k, s] <= 48 for k in range(6) for s in range(2))


def test_fewer_rows_than_shards_and_none(spark):
    assert shuffle_into_shards(no_documents(spark), 4).count() == 0
    assert sorted(r.shard for r in shuffle_into_shards(spark.range(2), 5).collect()) == [0, 1]
