import math
import random

from flowtide.llm.topk import top_k, whole_vectors


def test_matches_a_full_sort_with_ties_and_bad_vectors(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    vectors += [(i, [0.5] * 6) for i in range(1000, 1040)]  # equal vectors tie in every score
    bad = [(2000, None), (2001, [1.0, None]), (2002, [math.nan] * 6), (2003, [math.inf] * 6)]
    table = whole_vectors(spark.createDataFrame(vectors + bad, "vec_id long, e array<float>"), "vec_id", "e").repartition(5)
    whole = {r.id: r.v for r in table.collect()}
    assert set(whole) == {i for i, _ in vectors}
    queries = [i for i in whole if i % 50 == 0]
    expected = {
        q: sorted(((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q))[:7] for q in queries
    }
    for block_bytes in (1 << 20, 200):  # in one block and in several
        found = {q: [] for q in queries}
        for r in top_k(table.where("id % 50 = 0"), table, 7, block_bytes).orderBy("query_id", "rank").collect():
            found[r.query_id].append((-r.score, r.vec_id))
        assert found == expected


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(0, [2**40, 1]), (1, [-(2**20), 3]), (2, [])], "id long, v array<long>")
    found = [tuple(r) for r in top_k(table.where("id = 0"), table, 10).orderBy("rank").collect()]
    assert found == [(0, 1, 2, 0), (0, 2, 1, -(2**60) + 3)]
    assert top_k(table.where("false"), table.where("false"), 3).count() == 0
