import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import data_dir, table
from worthbook.llm import queries
from worthbook.llm.neighbours import GraphSettings, build_index, nearest_neighbours


def test_sharded_index_has_high_recall_and_exact_scores(spark):
    embeddings = queries.read_corpus_table(spark, data_dir("sf0.1"), "embeddings")
    settings = GraphSettings(shard_vectors=700, search_beam=32, block_queries=25)
    index = build_index(embeddings, settings)
    result = nearest_neighbours(
        index, embeddings.filter("vec_id % 50 = 0"), 5, settings
    ).collect()

    vectors = np.array(
        [row.embedding for row in embeddings.orderBy("vec_id").collect()]
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 9 * np.eye(len(normalized))
    expected = {
        (q, vec_id)
        for q in range(0, len(normalized), 50)
        for vec_id in np.argsort(-cosines[q])[:5]
    }
    assert index.count() == 3 and len(result) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in result}) >= 0.9 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-14)
        for row in result
    )


def test_handles_edge_case_vectors_and_ties(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(1000 + 50 * i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(vec_id, [3.0, 4.0]) for vec_id in [*range(47, 99), 48, None]]
    rows += [
        (1, [6.0, 8.0]),
        (2, [4.0, 3.0]),
        (0, [1.0, 0.0, 0.0]),
        (3, [-1e30, 0.0, 0.0]),
        (100, [1.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(queries.nearest_embeddings(spark, str(tmp_path)).collect()) == [
        (0, 1, 3, -1.0),
        *[
            (50, rank, vec_id, 1.0)
            for rank, vec_id in enumerate([1, 47, 48, 49, 51], start=1)
        ],
    ]
