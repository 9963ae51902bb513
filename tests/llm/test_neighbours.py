import math

import numpy as np
import pytest

from larder.llm import neighbours, queries
from larder.llm.neighbours import (
    compute_cosine_bounds,
    find_nearest_neighbours,
    quantise,
)
from tests.llm.corpora import make_dataframe, write_corpus
from tests.support import assert_matches_sql, collect_sorted


def test_sample_neighbours_match_brute_force(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.NEAREST_EMBEDDINGS_SQL)


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    unit_vectors = rng.standard_t(3, (80, width))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    tile = quantise(
        np.arange(80), unit_vectors * 10.0 ** rng.integers(-200, 200, (80, 1))
    )
    lower, upper = compute_cosine_bounds(tile, tile)
    assert tile.codes.dtype == np.int8
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
    assert np.median(upper - lower) < 0.15


def test_full_recall_across_blocks_tiles_clusters_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 400)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 7)
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 11)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[:200] = vectors[0] + vectors[:200] / 300
    vectors[200:400] = vectors[200]
    df = make_dataframe(
        spark, "embeddings", enumerate(vectors.tolist()), "id", "score", "rank", "row"
    )

    actual = collect_sorted(find_nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 4))
    vectors_f64 = vectors.astype(float)
    norms = np.linalg.norm(vectors_f64, axis=1)
    expected = []
    for query_id in range(0, 600, 5):
        cosines = (vectors_f64 * vectors_f64[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        top_k = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-cosines[vec_id], vec_id)
        )[:4]
        expected += [
            (query_id, rank, n, pytest.approx(cosines[n]))
            for rank, n in enumerate(top_k, 1)
        ]
    assert actual == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e30, 0.0]),
        (1, [-3.0, 4.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert collect_sorted(result_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -0.6),
    ]
