from collections import Counter

import numpy as np

from weightwise.llm.decontaminate import fingerprints, greedy_tiles, leaked_passages, without_leaks

PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards calmly boil green tea for nobody at all."


def brute_tiles(passage, document, shortest):
    """Covered words by comparing every pair of places."""
    free_p, free_d, covered = [True] * len(passage), [True] * len(document), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(passage)):
            for j in range(len(document)):
                n = 0
                while (i + n < len(passage) and j + n < len(document) and passage[i + n] == document[j + n] != 0
                       and free_p[i + n] and free_d[j + n]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < shortest:
            return covered
        covered += n
        free_p[i:i + n], free_d[j:j + n] = [False] * n, [False] * n


def test_tiles_against_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(150):
        passage, document = (draw.integers(0, 4, draw.integers(1, n)).astype(np.uint64) for n in (16, 40))
        tiles = greedy_tiles(passage, document, 3)
        assert sum(n for _, _, n in tiles) == brute_tiles(passage.tolist(), document.tolist(), 3)
        for p, d, n in tiles:
            assert (passage[p:p + n] == document[d:d + n]).all()


def test_fingerprints_agree_for_equal_windows():
    codes = np.tile(np.arange(1, 30, dtype=np.uint64), 3)
    for length in (3, 8, 9, 20):
        prints = fingerprints(codes, length)
        assert len(prints) == len(codes) - length + 1
        assert all(prints[i] == prints[i + 29] for i in range(29)) and len(set(prints[:29].tolist())) == 29


def test_finds_copies_in_any_order_and_keeps_the_rest(spark):
    words = PASSAGE.split()
    filler = " ".join(f"w{i}" for i in range(300))
    texts = {1: f"{filler} {PASSAGE.upper()} {filler}", 2: " ".join(words[10:]) + " and " + " ".join(words[:10]),
             3: " ".join(words[:9]), 4: " ".join(reversed(words)), 5: None, 6: "", 7: filler * 50, 8: f"{PASSAGE} {PASSAGE}"}
    docs = spark.createDataFrame([(k, t, "x", [k]) for k, t in texts.items()], "doc_id long, text string, item_id string, coverage array<long>")
    tests = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "too short"), (10, "")], "item_id int, text string")
    found = {r.doc_id: r for r in leaked_passages(docs, tests).collect()}
    assert set(found) == {1, 2, 8} and found[1].coverage == 1 and found[2].tiles == 2 and found[1].item_id == 7
    clean = without_leaks(docs, tests)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 5, 6, 7}
    assert leaked_passages(docs.limit(0), tests).collect() == [] == leaked_passages(docs, tests.limit(0)).collect()
    assert without_leaks(docs, tests.limit(0)).count() == 8


def test_short_passages_are_matched_whole(spark):
    docs = spark.createDataFrame([(1, "well, Forty-Two it is"), (2, "forty or two"), (3, "two forty"), (4, "forty")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "forty two"), (2, "?!"), (3, "Forty!")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in leaked_passages(docs, tests).collect()) == [
        (1, 1, 1.0, 1), (1, 3, 1.0, 1), (2, 3, 1.0, 1), (3, 3, 1.0, 1), (4, 3, 1.0, 1)]
    assert without_leaks(docs, tests.where("item_id < 3")).count() == 3


def test_all_pairs_against_brute_force(spark):
    """Passages that share phrases, and documents that hold them whole, cut up, changed and repeated."""
    draw = np.random.default_rng(5)
    word = lambda n, of=60: [f"w{i}" for i in draw.integers(0, of, n)]
    phrase = word(9)
    passages = [word(draw.integers(1, 30)) + (phrase if i % 3 == 0 else []) for i in range(25)]
    documents = []
    for i in range(120):
        body = list(passages[draw.integers(0, 25)])
        for _ in range(draw.integers(0, 4)):
            body[draw.integers(0, len(body))] = "changed"
        cut = draw.integers(0, len(body) + 1)
        documents.append(word(5) + body[cut:] + word(draw.integers(0, 3)) + body[:cut] + phrase * (i % 2))
    texts = [(i, " ".join(d)) for i, d in enumerate(documents)] + [(0, " ".join(documents[0])), (None, " ".join(passages[0]))]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(3, " ".join(passages[3]))]
    expected = Counter()
    for key, text in texts:
        for item, passage in items:
            words = passage.split()
            part = brute_tiles(words, text.split(), min(5, len(words))) / len(words)
            if part >= 0.8:
                expected[key, item, part] += 1
    docs, tests = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert Counter((r.doc_id, r.item_id, r.coverage) for r in leaked_passages(docs, tests).collect()) == expected
    leaking = {key for key, _, _ in expected}
    assert 20 < len(leaking) < 120
    assert Counter(r.doc_id for r in without_leaks(docs, tests).collect()) == Counter(k for k, _ in texts if k not in leaking)
