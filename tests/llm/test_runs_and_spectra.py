"""Periodic runs, fingerprints and whitening, against plain versions on small made-up rows."""

import random
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from agripanel.llm import fingerprints, periodic_runs, whitening

CLASHING = "doc_id long, text string, print string, runs int, best string, component int"  # names used inside the operators


@pytest.fixture(scope="module")
def texts():
    # Made-up rows: null, empty and blank texts, odd white space, copies, a long repetition and nested ones.
    draw = random.Random(5)
    rows = [None, "", " \n", "one", "A b\tc  D", "a B c d", "x " * 30_000, "one two three four five " * 4, "ha " * 5, "Ha " * 6, "a a b " * 9 + "a a a a a a a a"]
    for _ in range(150):
        words = draw.choices("abcd"[: draw.randint(1, 4)], k=draw.randint(0, 30))
        at, turn = draw.randint(0, len(words)), draw.choices("abxy", k=draw.randint(1, 5))
        words[at:at] = (turn * 8)[: draw.randint(0, 8 * len(turn))]
        rows.append(" ".join(words))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], CLASHING)


def plain_runs(words):
    found = []
    for q in range(1, min(len(words) // 4, 50) + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            shorter = any(words[start : end + q - p] == words[start + p : end + q] for p in range(1, q)) if end + q - start >= max(6, 4 * q) else True
            if not shorter:
                found.append((start, end + q - start, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search(docs, texts):
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, len(words), 1)] if len(words) > 1000 else plain_runs(words)
        again = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)


def test_the_strongest_run_has_the_most_turns(docs, texts):
    for r in periodic_runs.run_digest(docs).collect():
        runs = plain_runs((texts[r.doc_id] or "").split()[:1000])
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        if r.doc_id != 6:
            assert (r.start, r.length, r.period) == (best or (None,) * 3)
            assert r.n_runs == len(runs) and r.exponent_milli == (best and 1000 * best[1] // best[2])


def groups(values, near):
    """The smallest index reachable over ``near`` for each of ``values``."""
    group = [None] * len(values)
    for first in range(len(values)):
        todo = [first] if group[first] is None else []
        while todo:
            k = todo.pop()
            if group[k] is None:
                group[k] = first
                todo += [j for j in range(len(values)) if group[j] is None and near(values[k], values[j])]
    return group


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_plain_search(docs, texts):
    found = {r.doc_id: r for r in fingerprints.group_by_fingerprint(docs, size=4).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].print % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)


@pytest.mark.parametrize("most", [1 << 20, 40])  # the second number makes crowded prefixes split again
def test_close_numbers_meet(spark, monkeypatch, most):
    monkeypatch.setattr(fingerprints, "MOST", most)
    draw = np.random.default_rng(2)
    values = [int(v) for v in draw.integers(0, 1 << 63, 12)]
    for _ in range(300):  # every value lies a few bits from an earlier one
        values.append(values[draw.integers(0, len(values))] ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 7), replace=False)))
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprints.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long")).collect()
    at = {v: i for i, v in enumerate(signed)}
    linked = {(at[r.a], at[r.b]) for r in links} | {(at[r.b], at[r.a]) for r in links}
    expected = groups(values, lambda a, b: (a ^ b).bit_count() <= 4)
    assert groups(range(len(values)), lambda a, b: (a, b) in linked) == expected
    assert 12 <= len(set(expected)) < len(values)
    with pytest.raises(ValueError):
        fingerprints.close_fingerprints(spark.createDataFrame([(1,)], "print long"), radius=3)


def test_whitening_equals_a_plain_decomposition(spark):
    draw = np.random.default_rng(4)
    x = np.rint(draw.standard_normal((300, 8)) * [900, 500, 200, 90, 40, 20, 9, 3]).astype(int) + 1_000_000
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)]
    rows += [(300, x[0].tolist(), None), (301, None, None), (302, [1, 2], None), (303, [], None)]  # a copy, and vectors that cannot take part
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n string"), components=5).collect()}
    assert sorted(found) == list(range(301))
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    white = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(white), np.abs((x - total / n) @ axes / np.sqrt(values)), atol=1e-9)
    assert [int(found[i].deviation) for i in range(300)] == [int(((n * v - total) ** 2).sum()) for v in x]
    assert found[0].n == n and found[0].identity_error < 1e-9 and found[300].whitened == found[0].whitened
    assert np.allclose(found[0].explained, values / np.trace(np.cov(distinct.T, bias=True)))


@pytest.mark.parametrize("spectrum", [[9, 9, 9, 4, 1, 1], [5, 1e-3, 1e-6, 0, 0, 0], [1, 1 - 1e-9, 0.5, 0.5, 0.1, 0.1], [0] * 6])
def test_components_of_hard_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = whitening.leading_components((matrix + matrix.T) / 2, 6)
    assert len(values) == np.count_nonzero(spectrum)
    assert np.allclose(values, spectrum[: len(values)], rtol=1e-9, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_tables_without_usable_rows(spark):
    assert periodic_runs.run_digest(spark.createDataFrame([], CLASHING)).isEmpty()
    assert fingerprints.group_by_fingerprint(spark.createDataFrame([], CLASHING)).isEmpty()
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [r.whitened for r in whitening.whiten(same).collect()] == [[], []]
    assert whitening.whiten(same.where("vec_id > 5")).isEmpty()
