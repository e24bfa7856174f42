"""Linked documents and repeated lines against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from arbora.llm import set_links
from arbora.llm.line_dedup import remove_repeated_lines
from arbora.llm.set_links import ParitySketches, linked_documents, one_per_group, parity_sketch, possible_blocks

WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "en", "ir", "o", "ust")]


def runs(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups(sets: list[frozenset], percent: int) -> list[int]:
    root = list(range(len(sets)))

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                first, second = sorted((top(a), top(b)))
                root[second] = first
    return [top(k) for k in range(len(sets))]


def made_up_texts(seed: int) -> list[str | None]:
    """Random word texts, copies with a few changed words, a common passage and odd rows."""
    draw = random.Random(seed)
    passage = " ".join(draw.choices(WORDS, k=30))
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two three", "x " * 3000]
    for size in (5, 8, 40, 40, 200, 900):
        first = draw.choices(WORDS, k=size)
        for _ in range(12):
            copy = list(first)
            for _ in range(draw.randint(0, max(1, size // 25))):
                copy[draw.randrange(size)] = draw.choice(WORDS)
            texts.append(" ".join(copy))
        texts += [" ".join(first)] * 3 + [f"{passage} {' '.join(draw.choices(WORDS, k=size))}"]
    return texts


@pytest.mark.parametrize("cell", [4_000_000, 2_000])
def test_links_equal_those_of_all_pairs(spark, cell):
    texts = made_up_texts(cell)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as component")
    found = {r.doc_id: r for r in linked_documents(docs, cell_shingles=cell).collect()}
    sets = [runs(t, 4) for t in texts]
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    expected, least = groups(sets, 85), {}
    for k in range(len(texts)):
        least.setdefault(found[k].component, k)
    assert [least[found[k].component] for k in range(len(texts)) if sets[k]] == [expected[k] for k in range(len(texts)) if sets[k]]
    assert all(found[k].component is None for k in range(len(texts)) if not sets[k])


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e"), (2, "A b c d  e"), (2, "A b c d  e"), (None, "a b c d e"), (4, None), (5, ""), (5, ""), (6, "other words here")]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, "a b c d e"), (4, ""), (5, ""), (5, ""), (6, "other words here")]
    assert one_per_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_later_similar_lines_go(spark):
    lines = [t for t in made_up_texts(5) if t is not None]
    draw = random.Random(2)
    texts = ["\n".join(re.sub(r"\n", " ", t) for t in draw.sample(lines, 6)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = [(k, n, line) for k, t in enumerate(texts) for n, line in enumerate(t.split("\n"))]
    root = groups([runs(line, 5) for *_, line in places], 80)
    expected = ["\n".join(line for (k, _, line), r, at in zip(places, root, range(len(root))) if k == doc and r == at) for doc in range(len(texts))]
    assert [r.text for r in remove_repeated_lines(docs).orderBy("doc_id").collect()] == expected


def test_odd_lines_stay_as_they_are(spark):
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "same words\n\nsame words"), (None, "same words")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.removed_lines) for r in found} == {(1, None, 0), (2, "", 0), (3, "\n\n", 0), (4, "same words\n", 1), (None, "", 1)}


def test_sketches_miss_no_linked_set():
    draw = np.random.default_rng(4)
    for size in (5, 31, 33, 64, 700):
        first = draw.integers(0, 2**64, size, np.uint64)
        sets = [np.unique(np.concatenate([first[: size - out], draw.integers(0, 2**64, new, np.uint64)])) for out in range(0, size, 1 + size // 9) for new in range(0, size, 1 + size // 9)]
        found = set(ParitySketches([parity_sketch(s) for s in sets], 80).search(parity_sketch(first)).tolist())
        linked = {k for k, s in enumerate(sets) if 100 * len(np.intersect1d(first, s)) >= 80 * len(np.union1d(first, s))}
        assert linked <= found
    others = [draw.integers(0, 2**64, 300, np.uint64) for _ in range(50)]
    assert not len(ParitySketches([parity_sketch(s) for s in others[1:]], 80).search(parity_sketch(others[0])))


def test_sketches_group_the_sets_of_many_cells_at_once():
    draw = np.random.default_rng(6)
    sets, starts, expected = [], [], []
    for size in (40, 64, 128, 500):
        start = len(sets)
        one, two, three = (draw.integers(0, 2**64, size, np.uint64) for _ in range(3))
        starts.append(start)
        sets += [one, np.append(one, three[:2]), two, np.append(two[2:], three[:3]), three]
        expected += [start, start, start + 2, start + 2, start + 4]
    assert ParitySketches([parity_sketch(s) for s in sets], 80).group(np.array(starts)).tolist() == expected


def test_near_copies_in_several_blocks_are_searched_once(spark):
    draw = np.random.default_rng(7)
    copy = draw.integers(0, 2**64, 300, np.uint64)
    sets = {1: draw.integers(0, 2**64, 300, np.uint64), 2: draw.integers(0, 2**64, 300, np.uint64), 8: copy, 9: copy[3:]}
    sketches = spark.createDataFrame([(k, bytearray(parity_sketch(s).tobytes())) for k, s in sets.items()], "id long, found binary")
    blocks = spark.createDataFrame([(1, 1), (8, 1), (9, 1), (2, 2), (8, 2), (9, 2)], "id long, block long")
    assert sorted((r.id, r.block) for r in possible_blocks(sketches, blocks, 80).collect()) == [(8, 8), (9, 8)]


def test_linked_sets_share_enough_of_their_rarest_shingles():
    draw = np.random.default_rng(8)
    linked = 0
    for _ in range(4000):
        size, percent = int(draw.integers(2, 400)), int(draw.choice([80, 85]))
        every = draw.permutation(2 * size).astype(np.uint64)
        out, new = draw.integers(0, 1 + size // 5, 2)
        one, two = np.sort(every[:size]), np.sort(every[out : size + new])
        if np.array_equal(one, two) or 100 * len(np.intersect1d(one, two)) < percent * len(np.union1d(one, two)):
            continue
        linked += 1
        least = [int(set_links.shared_least(len(s), percent)) for s in (one, two)]
        first = [s[: set_links.prefix_length(len(s), percent, n)] for s, n in zip((one, two), least)]
        both = np.intersect1d(*first)
        assert len(both) >= max(least)
        # Whatever else they share with other sets, one is left when each drops its last ones.
        held = [s[np.isin(s, both) | (s % np.uint64(3) == 0)] for s in first]
        assert len(np.intersect1d(*(s[: len(s) - n + 1] for s, n in zip(held, least))))
    assert linked > 500


def test_texts_that_share_only_a_phrase_are_not_compared(spark, monkeypatch):
    draw, sent = random.Random(9), []

    def record(sketches, blocks, *rest):
        sent.extend(r.id for r in blocks.select("id").distinct().collect())
        return possible_blocks(sketches, blocks, *rest)

    monkeypatch.setattr(set_links, "possible_blocks", record)
    texts = [" ".join(draw.choices(WORDS, k=200)) for _ in range(60)]
    texts = [f"{text} {' '.join(following.split()[:5])}" for text, following in zip(texts, texts[1:] + texts[:1])]
    texts.append(f"{texts[0]} more")
    found = linked_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({r.component for r in found}) == 60
    assert len(sent) == 2


def test_filters_grow_with_the_number_of_ids(spark, monkeypatch):
    monkeypatch.setattr(set_links, "FILTER_BITS", (15, 29))
    ids = spark.range(40_000).selectExpr("xxhash64(id) as id")
    bits = set_links.membership_filter(ids, "id")
    assert set_links.in_filter(bits, np.array([r.id for r in ids.collect()])).all()
    assert set_links.in_filter(bits, np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 40_000)).mean() < 0.15
