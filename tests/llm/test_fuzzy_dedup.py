import random
import re

import numpy as np
import xxhash

from weightwise.llm.fuzzy_dedup import (fingerprint, golay_keys, linked_prints, near_duplicates, one_of_each,
                                        smallest_reachable)


def components(links, nodes):
    """Smallest reachable node by plain search."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for n in nodes:
            best = min(low[m] for m in near[n])
            if best < low[n]:
                low[n], changed = best, True
    return low


def test_fingerprint_bit_by_bit():
    for text in ("", None, "One", "one TWO", "a b c d e a b c d e", "É \xa0x y z  \x0b Q", "w " * 50 + "v"):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_prints_within_three_bits_share_a_key():
    draw = random.Random(5)
    for flips in (1, 2, 3):
        a = np.array([draw.getrandbits(64) for _ in range(4000)], dtype=np.uint64)
        b = a ^ np.array([sum(1 << i for i in draw.sample(range(64), flips)) for _ in a], dtype=np.uint64)
        mine, theirs = (set(zip(*(x.tolist() for x in golay_keys(p)))) for p in (a, b))
        assert {row for row, _ in mine & theirs} == set(range(4000))


def test_links_join_everything_within_reach(spark):
    draw = random.Random(6)
    prints = {0, 1}
    for _ in range(40):
        at = draw.getrandbits(64)
        for _ in range(25):  # chains and crowds
            prints.add(at)
            at ^= sum(1 << i for i in draw.sample(range(64), draw.randint(1, 5)))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    true = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    for slice_rows in (4000, 5):
        links = [tuple(r) for r in linked_prints(frame, slice_rows).collect()]
        assert components(links, prints) == components(true, prints)
        assert len(links) < 30 * len(prints)


def test_smallest_reachable(spark):
    draw = random.Random(7)
    links = [(i, i + 1) for i in range(100)] + [(draw.randint(200, 400), draw.randint(200, 400)) for _ in range(150)] + [(500, 500)]
    links += [(900, i) for i in range(901, 1200)]
    nodes = {n for pair in links for n in pair}
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    low = components(links, nodes)
    assert all(found.get(n, n) == low[n] for n in nodes)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text), (4, text + " more"), (5, text.upper()), (2, None), (1, ""), (7, "\n"), (8, "short"), (8, "short"), (3, "x " * 30_000)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, component_id string")
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found >= {(2, 1), (1, 1), (7, 1), (8, 8), (3, 3), (5, 4), (4, 4), (9, 4)}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 8, 8]
    assert near_duplicates(docs.limit(0)).collect() == []
