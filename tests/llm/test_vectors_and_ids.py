"""Clusters, whitening and byte-pair ids against brute force and round trips.

All vectors and texts here are made up for the tests.
"""

import hashlib
import math
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from postlens.llm import byte_pairs
from postlens.llm.clusters import cluster_vectors, lower_bound_loss
from postlens.llm.tokens import SPLIT
from postlens.llm.whitening import Spectrum, rank_one_update, whiten_vectors

VECTORS = "vec_id long, embedding array<float>, cluster string, x string, n int"


def vector_rows(n, dims, seed=5):
    """Clustered vectors with copies, a repeated row, and rows that hold no usable vector."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(5, dims))
    rows = [(i, (centres[i % 5] + draw.normal(size=dims) * 0.6).tolist()) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(n // 3)] + rows[:1]
    odd = [None, [], [1.0] * (dims - 1), [None] * dims, [math.nan] * dims, [math.inf] * dims]
    return [(*r, "a", None, 1) for r in rows], [(10**6 + i, v, None, "b", 2)
                                                for i, v in enumerate(odd)]


def brute_clusters(rows, k, rounds):
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int))
            for i, v, *_ in rows]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    x = np.array([v for _, v in kept])
    centroids = x[:k].copy()
    place = lambda: ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        at = place()
        for c in set(at.tolist()):
            centroids[c] = x[at == c].sum(axis=0) // (at == c).sum()
    at = place()
    far = ((x - centroids[at]) ** 2).sum(axis=1)
    sha = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((i, int(a), int(d), int(far[at == a].sum()), int(far.sum()), sha[a])
                  for (i, _), a, d in zip(kept, at, far, strict=True))


@pytest.mark.parametrize(("n", "k", "rounds"), [(300, 8, 10), (60, 1, 3), (5, 8, 4), (40, 4, 0)])
def test_clusters_equal_plain_k_means(spark, n, k, rounds):
    rows, odd = vector_rows(n, 6)
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(4)
    got = cluster_vectors(table, k=k, rounds=rounds, dims=6)
    assert sorted(map(tuple, got.collect())) == brute_clusters(rows, k, rounds)


def test_no_usable_vector_gives_no_cluster_and_no_component(spark):
    table = spark.createDataFrame(vector_rows(1, 6)[1], VECTORS)
    for rows in (table, table.where("false")):
        assert cluster_vectors(rows, dims=6, rounds=2).count() == 0
    assert whiten_vectors(table.where("vec_id in (1000000, 1000001, 1000003)")).count() == 0


def test_a_moving_centroid_comes_no_closer_than_the_bound_says():
    draw = np.random.default_rng(1)
    for _ in range(200):
        old = draw.normal(size=(3, 4)) * 5
        new = old + draw.normal(size=(3, 4)) * draw.choice([0, 0.1, 3])
        radii = draw.uniform(0, 6, size=3)
        losses = lower_bound_loss(old, new, radii)
        drift = np.linalg.norm(new - old, axis=1)
        for own in range(3):
            others = [c for c in range(3) if c != own]
            assert losses[own] <= drift[others].max() + 1e-12
            ways = draw.normal(size=(300, 4))
            ways /= np.linalg.norm(ways, axis=1)[:, None]
            x = old[own] + ways * radii[own] * draw.uniform(size=(300, 1))
            for c in others:
                fall = np.linalg.norm(x - old[c], axis=1) - np.linalg.norm(x - new[c], axis=1)
                assert fall.max() <= losses[own] + 1e-9


def test_rank_one_updates_keep_the_eigendecomposition():
    draw = np.random.default_rng(2)
    values, vectors, whole = np.zeros(9), np.eye(9), np.zeros((9, 9))
    for step in range(120):
        # single axes, repeats and vanishing entries leave equal and untouched eigenvalues
        v = np.eye(9)[step % 4] if step % 5 == 0 else draw.normal(size=9) * [1, 1, 1, 4, 4, 0, 0, 1e-5, 2]
        values, vectors = rank_one_update(values, vectors, v)
        whole += np.outer(v, v)
        assert np.allclose(vectors @ np.diag(values) @ vectors.T, whole, atol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-12)


def test_merged_spectra_equal_that_of_all_vectors():
    draw = np.random.default_rng(3)
    x = draw.integers(-90, 90, size=(500, 7)) + 10**6
    found = Spectrum.empty(7)
    for part in (x[:3], x[3:4], x[4:300], x[300:]):
        one = Spectrum.empty(7)
        one.add_block(part)
        found.merge(one)
    centred = x - x.mean(axis=0)
    assert found.n == 500 and found.sums.tolist() == x.sum(axis=0).tolist()
    assert np.allclose(found.values, np.linalg.eigvalsh(centred.T @ centred), rtol=1e-9)


def test_whitening_equals_a_direct_decomposition(spark):
    rows, odd = vector_rows(400, 6)
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(40)
    got = whiten_vectors(table, components=4).collect()
    x = {r[0]: np.floor(np.array(r[1], np.float32).astype(float) * 64).astype(int) + 10**6 for r in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        at = 6 - r.component
        want = (x[r.vec_id] - sums / n) @ vectors[:, at] / math.sqrt(values[at])
        sign = signs.setdefault(r.component, 1 if abs(r.whitened - want) < 1e-6 else -1)
        assert abs(sign * r.whitened - want) < 1e-8
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained - values[at] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark):
    flat = [(i, [float(i % 7), 1.0, 2.0], None, None, 0) for i in range(30)]
    table = spark.createDataFrame(flat, VECTORS)
    assert {r.component for r in whiten_vectors(table).collect()} == {1}
    assert whiten_vectors(table.where("vec_id = 1")).count() == 0


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=byte_pairs.read_ranks(),
                             special_tokens={})


def test_merged_pieces_equal_the_tokenizer_library(library):
    draw, ranks = random.Random(6), byte_pairs.read_ranks()
    for size in [1, 2, 3, 5, 8, 13, 40, 200] * 40 + [20_000]:
        piece = bytes(draw.choice(b"aeinrst \xc3\xa9") for _ in range(size))
        assert list(byte_pairs.merge_piece(piece, ranks)) == library._core_bpe.encode_single_piece(piece)


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(spark, library):
    draw = random.Random(7)
    parts = ["a", "the ", "  ", "\n", "é", "漢字", "12", "!", "'s", "'ll", "\t", "ing", "\U0001f600", "\0",
             "<|endoftext|>", "xyz" * 30, "\u00a0", "\u200b", "\r\n\r\n "]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "q" * 9_000, texts[0]]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                  "doc_id long, text string, ids string")
    coded = table.select("doc_id", byte_pairs.token_ids(F.col("text")).alias("codes"))
    got = coded.select("*", byte_pairs.token_bytes(F.col("codes")).alias("back")).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.codes == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_pieces_merged_together_equal_pieces_merged_alone():
    draw, ranks = random.Random(8), byte_pairs.read_ranks()
    pieces = byte_pairs.PieceIds(ranks, most=3)
    for size in [1, 2, 9, 80]:
        words = ["".join(draw.choice("aeinrsté漢 ") for _ in range(draw.randrange(1, size + 1)))
                 for _ in range(500)]
        got = pieces.encode([words, [], words[:9]])
        want = [i for w in words for i in byte_pairs.merge_piece(w.encode(), ranks)]
        assert got[0].tolist() == want and got[1].size == 0
        assert got[2].tolist() == want[:len(got[2])]
