import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import to_multiset
from tillsift.llm.search import quantize, top_k

EDGE_CASE_VECTORS = [
    (2000, None),
    (2010, [1.0, None]),
    (2020, [math.nan]),
    (2030, [-math.inf, 1.0]),
    (2040, []),
    (2050, [0.0] * 6),
    (2060, [-0.001] * 9),
    (2071, [1.0] * 6),
    (2071, [1.0] * 6),
    (None, [5.0] * 6),
]
HUGE_VECTORS = [(100, [2.0**20] * 6), (110, [2.0**40, -(2.0**41)]), (111, [2.0**40])]


def brute_force_top_k(rows: list[tuple], query_id_modulus: int, k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    result = []
    for query_id, query in (row for row in vectors if row[0] % query_id_modulus == 0):
        dot_products = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        neighbors = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in dot_products
        )[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    return result


def generate_sparse_vectors(count: int) -> list[tuple]:
    """Generate sparse vectors with few distinct values so that tied scores are common."""
    rng = random.Random(8)
    return [
        (vec_id, rng.choices([0.0, 0.0, 0.0, -0.5, 0.25, 1.0], k=6))
        for vec_id in range(-20, count)
    ]


@pytest.mark.parametrize(
    "rows, sizes",
    [
        (generate_sparse_vectors(600) + EDGE_CASE_VECTORS, {}),
        (generate_sparse_vectors(600) + EDGE_CASE_VECTORS, {"block_rows": 4}),
        (generate_sparse_vectors(60) + HUGE_VECTORS, {"shard_rows": 3}),
        ([(0, [1.0]), (1, [-1.0]), (2, [0.0])], {}),
        ([(0, [1.0])], {}),
        ([], {}),
    ],
)
def test_top_k_matches_brute_force(spark, rows, sizes):
    input_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).coalesce(2)
    vectors_df = quantize(
        input_df.withColumns(dict.fromkeys(["vector", "score", "shard"], lit("extra")))
    )
    assert to_multiset(
        top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, **sizes)
    ) == to_multiset(brute_force_top_k(rows, 10, 5))
