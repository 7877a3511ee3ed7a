"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest

from keyfold.llm import (
    byte_pair_words,
    licenses,
    near_duplicates,
    nearest,
    packing,
    quality_model,
    quality_rules,
    repeated_spans,
    token_files,
    web_archives,
)

WORDS = ["the", "of", "and", "to", "in", *(f"wo{a}r{b}d" for a in "abcdefghij" for b in "klmnopqrst")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Ids and made-up texts: copies, near copies, shared passages, and odd ones."""
    base, passage = prose(1, 300), prose(2, 120)
    near = base.replace("woarkd", "changed", 2)
    odd = [None, "", " ", "one", "two words", "é ü'll don't  x　 y\n\n\nZ ", "a\x00b|<$>", "!!! ...", "x" * 3000, "ab " * 2000]
    rows = [base, base, near, prose(3, 200) + passage, passage + prose(4, 250), prose(5, 3000), *odd, *(prose(s, 90) for s in range(10, 40))]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, kept string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(texts) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    return {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], np.uint32) for i, t in texts}


def test_quality_measures_match_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 2500 else None
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        if repeated is not None:
            assert got[i].n_repeat_words == len(repeated)
            assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.judge(empty).count() == 0
    assert quality_rules.keep_prose(docs).columns == docs.columns


def test_licenses_prefer_the_widest_and_most_trusted_signature(spark, docs, empty):
    rows = [(1, "Released under the MIT License."), (2, "GNU General Public License v3, CC BY-NC 4.0"), (3, None), (4, "smith licenses")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].labels, got[1].score, got[1].first_word) == ("mit", 0.9, 3)
    assert (got[2].base_labels, got[2].labels, got[2].last_word) == ("cc-by,gpl", "cc-by,cc-by-nc,gpl,gpl-3.0", 5)
    assert (got[3].n_words, got[3].labels, got[3].score, got[4].n_base) == (0, "", 0.0, 0)
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).count() == 0


def test_licenses_are_known_by_short_names_and_by_their_wording(spark):
    """Made-up notices around the usual wording."""
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    notices = {
        "Released under the GPL.": ("gpl", 0.9),
        "uses LGPL and AGPL code": ("agpl,lgpl", 0.7),
        f"(c) A. All rights reserved.\n * {bsd}": ("bsd", 0.7),
        "MIT License. (c) A. All rights reserved.": ("mit", 0.7),
        "(c) A. All rights reserved.": ("proprietary", 0.7),
        f"All rights reserved. {'word ' * 200} {bsd}": ("bsd,proprietary", 0.7),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ("mit", 0.7),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above": ("isc", 0.7),
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 "
        "of the License": ("gpl,gpl-2.0", 0.7),
    }
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert [(r.labels, r.score) for r in got] == list(notices.values())


def test_token_files_round_trip(spark, docs, texts, empty):
    folder = tempfile.mkdtemp(prefix="keyfold-tokens-")
    files = token_files.write_token_files(docs, folder, tokenizer("byte_bpe_50k.json"), 2)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, folder, files).collect()}
    start = 0
    for i, ids in sorted(library_ids(texts).items()):
        assert got[i] == (start, ids.tobytes())
        start += len(ids)
    assert token_files.write_token_files(empty, folder + "-empty", tokenizer("byte_bpe_50k.json"), 2) == []


def test_packed_pieces_fill_sequences_without_gaps(docs, texts, empty):
    expected, sequences = library_ids(texts), {}
    for r in packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 2, 256).collect():
        assert zlib.crc32(expected[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
        total += at
    assert total == sum(map(len, expected.values()))
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json"), 2, 256).count() == 0


def test_plans_are_optimal_where_brute_force_can_tell():
    def fewest(items: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
        if not items:
            return len(rooms)
        first, rest = items[0], items[1:]
        options = [fewest(rest, tuple(sorted((*rooms, 12 - first))))]
        for k in {r: k for k, r in enumerate(rooms) if r >= first}.values():
            options.append(fewest(rest, tuple(sorted((*rooms[:k], rooms[k] - first, *rooms[k + 1 :])))))
        return min(options)

    rng, worse = random.Random(5), 0
    for _ in range(60):
        items = tuple(sorted((rng.randint(1, 12) for _ in range(7)), reverse=True))
        plan = packing.plan_packing({n: items.count(n) for n in set(items)}, 12)
        held = sorted(n for p in plan for n, times in p.items for _ in range(times * p.copies))
        assert held == sorted(items) and all(sum(n * t for n, t in p.items) <= 12 for p in plan)
        worse += sum(p.copies for p in plan) > fewest(items)
    assert worse <= 2


def test_repeated_passages_match_brute_force(docs, texts, empty):
    length, seen = 400, {}
    data = {i: (t or "").encode() for i, t in texts}
    for text in data.values():
        for p in range(len(text) - length + 1):
            seen[text[p : p + length]] = seen.get(text[p : p + length], 0) + 1
    got = repeated_spans.with_spans(docs, repeated_spans.repeated_spans(docs, length)).select("document.doc_id", "kept").collect()
    assert len(got) == len(texts)
    for r in got:
        text = data[r.doc_id]
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                gone[p : p + length] = True
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
    assert repeated_spans.remove_repeats(docs).columns == docs.columns
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_repeated_runs_of_words_match_brute_force(spark):
    rng = random.Random(3)
    made_up = [["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(rng.choice((20, 52, 70, 300)))] for _ in range(80)]
    shared = [made_up[k][:n] for k, n in ((0, 49), (1, 50), (2, 51), (3, 60), (4, 200))]
    texts = []
    for k, own in enumerate(made_up):
        at = rng.randrange(len(own))
        words = own[:at] + (shared[k % 5] if k % 3 == 0 else []) + own[at:]
        texts.append(rng.choice(("", " ")) + rng.choice((" ", "\n", " \t")).join(words))
    texts += ["x " * 49, "y " * 50, "z " * 51, "one " * 20, " ".join(made_up[5][:50]), " ".join(made_up[5][:50]), "", None]
    found = [list(re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())) for t in texts]
    seen: dict[tuple[bytes, ...], int] = {}
    for words in found:
        for p in range(len(words) - 49):
            run = tuple(m[0] for m in words[p : p + 50])
            seen[run] = seen.get(run, 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = repeated_spans.repeated_spans(docs, length=100_000, words=50)
    got = {r.doc_id: r.kept for r in repeated_spans.with_spans(docs, spans).select("document.doc_id", "kept").collect()}
    for i, words in enumerate(found):
        text = (texts[i] or "").encode()
        gone = np.zeros(len(text), bool)
        for p in range(len(words) - 49):
            if seen[tuple(m[0] for m in words[p : p + 50])] > 1:
                gone[words[p].start() : words[p + 49].end()] = True
        assert bytes(got[i]) == bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicate_groups(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_pairs_within_a_large_family_below_the_threshold_are_found(spark):
    """Made-up pages of one template, about 74 % alike, of which some have one much closer copy."""
    rng = random.Random(11)
    template = [f"t{k}" for k in range(300)]

    def changed(words: list[str], n: int) -> list[str]:
        places = set(rng.sample(range(300), n))
        return [f"x{rng.getrandbits(40)}" if k in places else w for k, w in enumerate(words)]

    pages = [changed(template, 8) for _ in range(1500)]
    pages += [changed(page, 5) for page in pages[:150]]
    numbers, rows, columns = {}, [], []
    for i, page in enumerate(pages):
        for k in range(298):
            rows.append(i)
            columns.append(numbers.setdefault(tuple(page[k : k + 3]), len(numbers)))
    counts = np.bincount(columns)
    common = np.flatnonzero(counts > 1)
    place = np.full(len(counts), -1)
    place[common] = np.arange(len(common))
    held = np.zeros((len(pages), len(common)), np.float32)
    kept = place[columns] >= 0
    held[np.array(rows)[kept], place[columns][kept]] = 1
    shared = held @ held.T
    component = list(range(len(pages)))
    for a, b in np.argwhere(np.triu(100 * shared >= 80 * (2 * 298 - shared), 1)).tolist():
        old, new = max(component[a], component[b]), min(component[a], component[b])
        component = [new if c == old else c for c in component]
    assert len(set(component)) > 1000
    docs = spark.createDataFrame([(i, " ".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, words=3, percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_byte_pairs_match_the_library_and_decode(docs, texts, empty):
    import tiktoken

    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pair_words.PATTERN, mergeable_ranks=byte_pair_words.read_ranks(ranks), special_tokens={})
    got = byte_pair_words.decode_ids(byte_pair_words.encode_texts(docs, ranks), ranks).collect()
    expected = {i: (np.array(library.encode_ordinary(t or ""), np.uint32).tobytes(), (t or "").encode()) for i, t in texts}
    assert {r.doc_id: (bytes(r.ids), bytes(r.decoded)) for r in got} == expected
    assert byte_pair_words.encode_texts(empty, ranks).count() == 0


def test_archives_round_trip_and_share_equal_payloads(spark):
    pages = [(3, "http://a.example/", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b.example/ x", "é\r\n\r\n"), (4, "u", None), (5, "v", "")]
    folder = tempfile.mkdtemp(prefix="keyfold-archives-")
    index = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in web_archives.read_archives(spark, folder, index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 4)
    }
    for i, _, html in pages:
        assert (got[i].payload_bytes, got[i].payload_digest) == (len((html or "").encode()), web_archives.digest_of((html or "").encode()))
    one = index.where("page_id = 2").first()
    with open(f"{folder}/{one.file}", "rb"):
        system, path = web_archives.file_system(folder)
        with system.open_input_file(f"{path}/{one.file}") as source:
            frame = web_archives.read_frame(source, *web_archives.frames_of(source)[one.frame])
    assert web_archives.parse_record(frame, one.offset)[0]["WARC-Record-ID"] == "<urn:page:2>"


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 24)))]
    rows += [(9000, None), (9050, [0.0] * 24), (9100, [float("nan")] * 24), (9150, [None] * 24), (9200, rows[0][1]), (9250, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    found = {(r.query_id, r["rank"]): r.vec_id for r in got}
    assert found[0, 1] == 9200 and found[0, 2] == 9250 and found[9250, 1] == 0
    ids, matrix = np.array([i for i, _ in rows[:3000]]), np.array([v for _, v in rows[:3000]])
    unit, hits = matrix / np.linalg.norm(matrix, axis=1)[:, None], 0
    for q in range(50, 3000, 50):
        exact = [i for i in ids[np.argsort(-unit @ unit[q])[:6]] if i != q][:5]
        hits += len({found[q, k] for k in range(1, 6)} & set(exact))
    assert hits >= 0.9 * 5 * 59
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_quality_model_on_held_out_labels(spark, docs, empty):
    good = [(i, prose(i, 80)) for i in range(200)]
    junk = [(i, " ".join(f"{w}!!" for w in prose(i, 30).upper().split()) + " $$ ### " * 9) for i in range(200, 400)]
    rows = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)] + [(7, None)], "doc_id long, quality int")
    held_out = quality_model.score_documents(rows, labels).where("held_out").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in held_out) and len(held_out) > 100
    assert np.mean([r.predicted == (r.doc_id < 200) for r in held_out]) > 0.95
    assert {r.score for r in quality_model.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_model.score_documents(empty, labels).count() == 0
