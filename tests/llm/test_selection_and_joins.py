"""Sampling towards a target, the token-group join and whitening against direct computations, and the whole
pipeline on odd texts. All rows are made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from keyfold.llm import group_join, target_sampling, whitening

WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi") for b in ("lon", "mer", "nis", "pat", "rul", "sev", "tix", "wod")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", " \n", "One", "É ü-X 12", "ÀB", "x" * 4000, "a b " * 3000]


@pytest.mark.parametrize("longest", [1, 3])
def test_sampling_matches_a_direct_computation(spark, monkeypatch, longest):
    monkeypatch.setattr(target_sampling, "PIECE", 50)  # so that texts are split in pieces
    texts = [*ODD, *(prose(s, 5 + s) for s in range(60)), prose(3, 30), prose(3, 30)]
    target = [None, "", prose(7, 200), "coMer, colon; colon"]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]

    s, t = (np.bincount(sum((features(text)[1] for text in side), []), minlength=500).tolist() for side in (texts, target))
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 500) / ((a + 1) * (sum(t) + 500)))) for a, b in zip(s, t, strict=True)]
    expected, drawn = {}, []
    for i, text in enumerate(texts):
        n_words, found = features(text)
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[i] = [len(found), weight, score, None]
        drawn += [(-score, i)] * (n_words >= 20)
    for rank, (_, i) in enumerate(sorted(drawn)[: len(drawn) * 30 // 100], 1):
        expected[i][3] = rank
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, rank int").repartition(3)
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    options = {"longest": longest, "buckets": 500, "percent": 30, "seed": 5}
    got = target_sampling.resample_documents(docs, wanted, **options).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == expected
    assert target_sampling.resample_documents(docs.limit(0), wanted, **options).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 90), (2, 60)])
def test_group_join_finds_exactly_the_groups_of_all_links(spark, monkeypatch, words, percent):
    monkeypatch.setattr(group_join, "GROUP", 7)
    rng = random.Random(4)
    texts = list(ODD) + ["One", "ONE", "two words", "Two  words"]
    for family in range(4):
        page = prose(family, 120).split()
        for _ in range(60):  # near copies with up to a dozen changed words
            texts.append(" ".join(f"n{rng.getrandbits(30)}" if rng.random() < rng.choice([0, 0.02, 0.1]) else w for w in page))
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets.append({tuple(own[k : k + words]) for k in range(max(len(own) - words + 1, 1))} if own else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_join.similar_text_groups(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(texts))}
    assert group_join.similar_text_groups(docs.limit(0), words, percent).count() == 0


def test_group_join_keeps_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (7, "A b c d"), (8, None), (9, None), (10, "e f g h")]
    got = group_join.similar_text_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    expected = [(5, 2, 5), (5, 2, 5), (None, 2, None), (7, 2, 5), (8, 0, 8), (9, 0, 9), (10, 2, 10)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_texts_are_shuffled_once_for_all_joins_by_id(spark):
    ids = spark.createDataFrame([(5,), (7,)], "id long")
    texts = group_join._by_id(spark.createDataFrame([(5, "a"), (5, "a"), (6, "b"), (7, None)], "id long, text string"), ids)
    assert sorted(map(tuple, texts.collect())) == [(5, "a"), (7, None)]
    joined = texts.join(ids.hint("merge"), "id", "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert joined.count("Exchange hashpartitioning") == 1  # of the ids


def test_whitening_matches_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None, *[0.0] * 5]), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = whitening.whiten(vectors, components=4).collect()
    assert len(got) == 400 * 4 and {r.n for r in got} == {400}
    steps = np.floor(1024 * matrix).astype(int) + 100_000
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    white = (steps - steps.mean(0)) @ directions / np.sqrt(values)
    for r in got:
        assert abs(abs(r.whitened) - abs(white[r.vec_id, -r.component])) < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.deviation == ((400 * steps[r.vec_id] - steps.sum(0)) ** 2).sum() and r.identity_error < 1e-9
    flat = whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0])] * 3, "vec_id long, embedding array<double>")).collect()
    assert {(r.whitened, r.explained, r.deviation) for r in flat} == {(None, None, 0)} and len(flat) == 6
    assert whitening.whiten(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("matrix", [np.zeros((3, 3)), np.eye(4), np.diag([1.0, 2, 2, 3]), np.ones((5, 5)), np.diag([0.0, 1, 2])])
def test_spectrum_of_repeated_eigenvalues(matrix):
    values, vectors = whitening.spectrum(matrix)
    assert np.allclose(np.sort(values), np.linalg.eigvalsh(matrix)) and np.allclose(matrix @ vectors, vectors * values)


def test_pipeline_cuts_shared_passages_of_short_words(spark, tmp_path):
    shared = " ".join(f"w{k}" for k in range(52))  # fewer than 400 bytes
    docs = spark.createDataFrame([(i, f"{prose(i, 60)} {shared} {i}", 0) for i in range(3)], "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.remove_repeats(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in cut} == {i: f"{prose(i, 60)}  {i}" for i in range(3)}


def test_every_pipeline_stage_takes_odd_texts(spark, tmp_path):
    shared = prose(90, 100)
    good = [prose(s, 80) + ".\n" + (shared if s % 9 == 0 else "") for s in range(60)]
    texts = [*ODD, *good, good[5], good[5] + " more"]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, good[1], None, None, None)], columns)
    labels = spark.createDataFrame([(i, int(i >= len(ODD))) for i in range(len(texts))], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    cut = corpus_pipeline.remove_repeats(spark, docs, str(tmp_path)).where("doc_id IS NOT NULL")
    assert cut.count() == len(texts) and cut.where("doc_id = 13").first().text == ""
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).where(f"doc_id >= {len(texts) - 2}")
    assert unique.count() == 0
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
    assert {r.doc_id for r in packed} == {None, *range(len(texts))}
