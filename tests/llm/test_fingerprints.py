"""Text fingerprints and the groups of near ones, against plain computations."""

from __future__ import annotations

import random
import re

import xxhash

from arbora.llm.fingerprints import near_copies, near_fingerprints


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(x >> k & 1 for x in hashes) > len(hashes))


def plain_groups(prints: list[int]) -> list[int]:
    """The first place that links of at most two differing bits reach from each place."""
    group = list(range(len(prints)))
    for a, x in enumerate(prints):
        for b in range(a):
            if (x ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_and_groups_of_texts(spark):
    base = " ".join(f"w{k}" for k in range(400))
    texts = [None, "", " \t\n", "One", "one", "ONE two", "one  two\n", "a b c d", "Ärger ärger É x \x1f y", base, base.upper(), base + " end", base.replace("w7 ", "x "), "long " * 70_000, "a a a a b"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "y")], "doc_id long, text string, print string")
    found = near_copies(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = [(k, f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, plain_groups(prints)))]
    assert sorted(map(tuple, found)) == sorted([*expected, expected[3]])
    assert expected[10][2] == 9 and expected[2][2] == 0


def test_missing_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (5, "A B"), (None, "alone here")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_copies(docs).collect()} == {(5, 5), (7, 5), (None, 5), (None, None)}
    assert near_copies(docs.where("false")).count() == 0


def test_large_groups_link_like_small_ones(spark):
    """Hundreds of numbers that agree in most blocks, some exactly two and some three bits apart."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.choice([0, 1]) << rng.randrange(64)) for c in centres for _ in range(200)}
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in prints | {0, -1 % (1 << 64), 1 << 63}})
    links = near_fingerprints(spark.createDataFrame([(x,) for x in prints], "print long")).collect()
    unsigned = [x % (1 << 64) for x in prints]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    group = {x: x for x in prints}
    for a, b in links:
        old, new = group[a], group[b]
        group = {x: new if g == old else g for x, g in group.items()}
    expected = plain_groups(unsigned)
    assert len({(group[x], e) for x, e in zip(prints, expected)}) == len(set(group.values())) == len(set(expected))
