"""Whitening and compression of vectors, against plain versions of the same arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from buyoutcf.llm.vector_codes import compress, nearest
from buyoutcf.llm.whitening import Whitening, cross_products, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, component int"  # the last two clash with columns made inside


def _table(spark, vectors, labels=None):
    labels = labels or [i % 3 for i in range(len(vectors))]
    return spark.createDataFrame([(i, v, label, "x", 5) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))], SCHEMA)


def _vectors(n, dims, seed=3):
    return np.random.default_rng(seed).normal(0, 0.3, (n, dims)).astype(np.float32).tolist()


ODD = [None, [0.5, None, 0.1, 0.2, 0.0, 0.0, 0.0, 0.0], [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [], [0.1, 0.2], [1e30] * 8]


@pytest.mark.parametrize("low, high", [(0, 2), (-5, 900), (-(2**36), 2**36)])
def test_products_from_bit_planes_are_exact(low, high):
    x = np.random.default_rng(1).integers(low, high, (777, 6))
    assert (cross_products(x) == x.T.astype(object) @ x.astype(object)).all()
    assert (cross_products(x[:1] * 0) == 0).all()


def test_whitening_equals_plain_arithmetic(spark):
    vectors = _vectors(300, 8)
    vectors += [vectors[0]] * 50  # copies count once towards the covariance
    got = whiten(_table(spark, vectors + ODD)).collect()
    x = np.floor(np.array(vectors, np.float64) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums, centred = len(fit), fit.sum(axis=0), fit - fit.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    rows = {(r.vec_id, r.component): r for r in got}
    assert len(got) == len(rows) == 350 * 8 and {r.n for r in got} == {n}
    assert all(rows[i, 1].deviation == int(((n * x[i] - sums) ** 2).sum()) for i in range(350))
    assert [rows[0, c].explained for c in range(1, 9)] == pytest.approx((values / values.sum()).tolist())
    whitened = np.array([[rows[i, c].whitened for c in range(1, 9)] for i in range(350)])
    # with all components, lengths are those of the inverse covariance
    inverse = np.linalg.inv(centred.T @ centred / n)
    apart = x - fit.mean(axis=0)
    assert (whitened**2).sum(axis=1) == pytest.approx(np.einsum("ij,jk,ik->i", apart, inverse, apart))
    _, once = np.unique(x, axis=0, return_index=True)
    assert np.abs(np.cov(whitened[once].T, bias=True) - np.eye(8)).max() < 1e-9 and got[0].identity_error < 1e-9


def test_deviation_beyond_64_bits_is_null():
    x = np.array([[0, 1], [3, 5]])
    n = 2**33
    whitening = Whitening(n, np.array([n, n], object), np.array([[2 * n, n], [n, 3 * n]], object), 2)
    assert whitening.deviations(x) == [None, None]
    assert whitening.deviations(np.array([[1, 1]])) == [0]


@pytest.mark.parametrize("vectors", [[], ODD[:5], [[0.5] * 8] * 3])
def test_vectors_without_variance_give_no_components(spark, vectors):
    assert whiten(_table(spark, vectors)).collect() == []


def _plain_codes(x, rounds=4):
    parts = np.split(x, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    for turn in range(rounds + 1):
        gaps = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books, strict=True)]
        index = [g.argmin(axis=1) for g in gaps]
        for p, b, i in zip(parts, books, index, strict=True):
            for e in set(i.tolist()) if turn < rounds else ():
                b[e] = p[i == e].sum(axis=0) // (i == e).sum()
    return ["".join(f"{i[r]:02x}" for i in index) for r in range(len(x))], sum(g.min(axis=1) for g in gaps), books


def test_codes_equal_plain_search(spark):
    vectors = _vectors(700, 8)
    vectors[300:340] = [vectors[7]] * 40
    labels = [None if i % 5 == 0 else i % 3 for i in range(700)]
    got = {r.vec_id: r for r in compress(_table(spark, vectors + ODD, labels + [1] * len(ODD))).collect()}
    codes, errors, books = _plain_codes(np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64))
    assert [got[i].code for i in range(len(got))] == codes and [got[i].error for i in range(700)] == errors.tolist()
    for i in (0, 1, 2, 3):
        assert got[i].label_error == sum(e for e, label in zip(errors.tolist(), labels, strict=True) if label == labels[i])
    text = ",".join(str(v) for b in books for v in b.ravel())
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(text.encode()).hexdigest()}


@pytest.mark.parametrize("spread", [1, 40, 2**33])
def test_nearest_entry_and_ties(spread):
    draw = np.random.default_rng(2)
    parts, book = draw.integers(-spread, spread + 1, (1500, 5)), draw.integers(-spread, spread + 1, (90, 5))
    gaps = ((parts[:, None].astype(object) - book[None]) ** 2).sum(axis=2)
    index, distance = nearest(parts, book)
    assert (index == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_few_or_no_vectors_make_small_codebooks(spark):
    assert compress(_table(spark, [])).collect() == []
    got = compress(_table(spark, [[0.5] * 6, [0.1] * 6, [0.5] * 6])).collect()  # six entries: parts of one and two
    assert sorted((r.vec_id, r.code, r.error) for r in got) == [(0, "00000000", 0), (1, "01010101", 0), (2, "00000000", 0)]
