"""Documents linked by the overlap of their shingle sets.

Two documents are linked when the Jaccard similarity of their sets reaches a threshold.
The join finds every link's documents without forming pairs within a group of copies:

1. Equal sets share an id made from their content, so copies count once.
2. With shingles ordered from rare to frequent, two linked sets share several of the first
   few of each. Sets that share fewer with all others together link to none. Of the shared
   ones, the rarest that linked sets must have in common are kept; all sets that share such
   a shingle form a block with the least id among them. A set may be in several blocks, and
   blocks are never joined to larger ones.
3. A parity sketch, at most 1/32 of a large set's size, bounds from below how many shingles two
   sets do not share. Sets that no other set of their block can link to leave it.
4. What is left of a block is searched by T-occurrence: a linked set must stand in at least
   T of the inverted lists of the searching set's shingles. Short lists are merged and
   counted, long ones are only probed for the sets that can still reach T. The block's first
   set searches first, and sets that link to it need no search of their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.llm.components import components
from arbora.llm.shingles import distinct, mix, shingles, signed, slices, words
from arbora.session import read_table, reliable_checkpoint

#: Least and largest size, as powers of two, of the filters that keep what is not shared out of the later steps.
FILTER_BITS = (26, 29)
#: Counters that shingle frequencies are estimated with; their number does not depend on the data.
_CELLS = 1 << 16
#: Inverted lists up to this length are merged, since that takes less time than a probe.
_PROBED = 2000
#: Pairs of sketches compared at once.
_PAIRS = 1 << 19


def set_ids(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ids of sets of sorted hashes: equal sets have equal ids, empty ones 0.

    The lowest five bits hold the size as a power of two.
    """
    sizes = np.diff(offsets)
    ids, full = np.zeros(len(sizes), np.int64), np.flatnonzero(sizes)
    if len(full):
        mixed = mix(np.add.reduceat(mix(found, 3), offsets[full]) ^ sizes[full].astype(np.uint64), 5)
        ids[full] = signed((mixed & np.uint64(2**64 - 32)) | np.ceil(np.log2(sizes[full])).astype(np.uint64))
    return ids


def shingle_order(docs: DataFrame, width: int) -> np.ndarray:
    """Frequency levels of shingle cells: 0 for ordinary ones, more for each doubling above the spread of the counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.int64)
        for batch in slices(batches, "text"):
            hashes, offsets, _, _ = words(batch.column("text"))
            found, _ = shingles(hashes, offsets, width)
            cells += np.bincount((found >> np.uint64(48)).astype(np.int64), minlength=_CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CELLS)), pa.array(cells)], ["cell", "n"])

    counts = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(_CELLS)
    for cell, n in counts.toLocalIterator():
        cells[cell] = n
    usual = np.median(cells)
    return np.clip(np.ceil(np.log2(np.maximum(cells - usual, 1) / (6 * np.sqrt(usual + 1)) + 1e-9)), 0, 15).astype(np.uint64)


def by_rarity(found: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Replace shingles by numbers that sort from rare to frequent."""
    return (order[(found >> np.uint64(48)).astype(np.int64)] << np.uint64(60)) | (mix(found, 41) >> np.uint64(4))


def prefix_length(n, percent: int, shared=1):
    """How many of a set's rarest shingles to compare, so that linked sets have ``shared`` of them in common.

    None if only an equal set can link to one of ``n``.
    """
    return (n - -(-n * percent // 100) + shared) * (n * 100 >= (n + 1) * percent)


def shared_least(n, percent: int):
    """How many of their rarest shingles a set of ``n`` and any linked one are to have in common.

    More of them tell chance from likeness, but are more to compare. The number must not
    grow faster than the overlap that a link needs, or sets of different sizes would be missed.
    """
    overlap = -(-n * percent // 100)
    return np.minimum(overlap, 4 + overlap // 32)


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """The set's size, then at least one bit for each shingle: whether an odd number of shingles falls on each."""
    bits = 64 << max(0, (len(found) - 1).bit_length() - 6)
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.concatenate([np.array([len(found)], np.uint64), np.packbits(odd, bitorder="little").view(np.uint64)])


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets of all texts in one array, their offsets in it, and their ids."""
    hashes, offsets, _, _ = words(texts)
    found, offsets = distinct(*shingles(hashes, offsets, width))
    return found, offsets, set_ids(found, offsets)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """Add ``n_shingles`` and ``set_id``, null for texts without words."""

    @F.arrow_udf("struct<n_shingles:long,set_id:long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_sets(part.column("text"), width)[1:] for part in slices([pa.record_batch([texts], ["text"])], "text")]
            sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(offsets) for offsets, _ in found)])
            ids = np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in found)])
            yield pa.StructArray.from_arrays([pa.array(sizes), pa.array(ids, mask=sizes == 0)], ["n_shingles", "set_id"])

    return docs.withColumn("_set", describe("text")).select(*docs.columns, "_set.*")


def blocks_of(keyed: Callable[[Callable | None], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Blocks ``(id, block)`` of sets that share a key, and the sketches ``(id, found)`` of these sets.

    ``keyed(test)`` gives rows ``(key, id)`` for keys that pass ``test``, and, where there is
    a test, rows ``(id, found)`` without a key for the sets that hold such keys. The first
    call finds the keys of several sets; the second sends little but these, and may leave
    some of them out. Hot keys are combined before the shuffle, and their join is split.
    """

    def shared(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.min("id").alias("block"), F.max("id").alias("last")).where("block != last").drop("last")

    keys = reliable_checkpoint(shared(keyed(None)).select("key"))
    bits = keys.sparkSession.sparkContext.broadcast(membership_filter(keys, "key"))
    rows = reliable_checkpoint(keyed(lambda keys: in_filter(bits.value, signed(keys))))
    held = rows.where("key is not null").select("key", "id")
    blocks = held.join(shared(held), "key").select("id", "block").distinct()
    return reliable_checkpoint(blocks), rows.where("key is null").select("id", "found")


def key_rows(keys: np.ndarray, owners: np.ndarray, ids: list[int], sketches: list[bytes]) -> pa.RecordBatch:
    """Rows for ``blocks_of``."""
    none = pa.nulls(len(ids), pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([pa.array(signed(keys), pa.int64()), none]),
            pa.concat_arrays([pa.array(owners, pa.int64()), pa.array(ids, pa.int64())]),
            pa.concat_arrays([pa.nulls(len(keys), pa.binary()), pa.array(sketches, pa.binary())]),
        ],
        ["key", "id", "found"],
    )


def membership_filter(ids: DataFrame, column: str) -> np.ndarray:
    """Bits set at the hashes of all ids: eight for each id or more, as far as ``FILTER_BITS`` allows."""
    size = 1 << min(max((8 * ids.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    at = F.shiftrightunsigned(column, 5).bitwiseAND(F.lit(size - 1))
    # Dealt out by page first: a task's own pages would be many and nearly empty.
    rows = ids.select(F.shiftright(at, 15).alias("page"), at.bitwiseAND(F.lit(32767)).alias("bit")).repartition("page")
    rows = rows.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros(size >> 3, np.uint8)
    for page, bits in rows.toLocalIterator():
        out[page << 12 : (page + 1) << 12] = np.frombuffer(bits, np.uint8)
    return out


def in_filter(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = (ids.view(np.uint64) >> np.uint64(5)) & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


class ParitySketches:
    """Search for sets that may be linked, by their sizes and parity sketches; it misses none that is."""

    def __init__(self, sketches: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([s[0] for s in sketches], np.int64)
        lengths = np.array([len(s) - 1 for s in sketches])
        self.lengths = lengths
        self.tables = [(k, np.stack([sketches[i][1:] for i in k])) for k in (np.flatnonzero(lengths == n) for n in np.unique(lengths))]

    def search(self, found: np.ndarray) -> np.ndarray:
        """Numbers of the sets that may be linked to the set of sketch ``found``."""
        n, percent, out = int(found[0]), self.percent, []
        for numbers, table in self.tables:
            sizes = self.sizes[numbers]
            fits = np.flatnonzero((sizes * 100 >= n * percent) & (n * 100 >= sizes * percent))
            if not len(fits):
                continue
            own, others = found[1:], table[fits]
            while len(own) > others.shape[1]:
                own = own[: len(own) // 2] ^ own[len(own) // 2 :]
            while others.shape[1] > len(own):
                others = others[:, : others.shape[1] // 2] ^ others[:, others.shape[1] // 2 :]
            apart = np.bitwise_count(others ^ own).sum(1, dtype=np.int64)
            out.append(numbers[fits[apart * (100 + percent) <= (sizes[fits] + n) * (100 - percent)]])
        return np.concatenate(out) if out else np.zeros(0, np.int64)


    def group(self, starts: np.ndarray) -> np.ndarray:
        """For each set the first of its cell that possible links lead to; cells begin at ``starts``.

        Sets that may be linked to the first of their cell are only compared with the others.
        """
        folded, place, table = {}, np.zeros(len(self.sizes), np.int64), np.zeros((0, 0), np.uint64)
        for numbers, own in reversed(self.tables):
            while table.shape[1] > own.shape[1]:
                table = table[:, : table.shape[1] // 2] ^ table[:, table.shape[1] // 2 :]
            # Shorter sketches come later, so places in the longer tables stay valid.
            place[numbers] = np.arange(len(table), len(table) + len(numbers))
            folded[own.shape[1]] = table = np.concatenate([table.reshape(-1, own.shape[1]), own])

        def linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            x, y = self.sizes[a], self.sizes[b]
            fits = (x * 100 >= y * self.percent) & (y * 100 >= x * self.percent)
            a, b, most = a[fits], b[fits], (x + y)[fits] * (100 - self.percent)
            length, near = np.minimum(self.lengths[a], self.lengths[b]), np.zeros(len(a), bool)
            for n, sketches in folded.items():
                k = np.flatnonzero(length == n)
                apart = np.bitwise_count(sketches[place[a[k]]] ^ sketches[place[b[k]]]).sum(1, dtype=np.int64)
                near[k] = apart * (100 + self.percent) <= most[k]
            return a[near], b[near]

        every = np.arange(len(self.sizes))
        counts = np.diff(np.append(starts, len(every)))
        hubs, counts = np.repeat(starts, counts), np.repeat(counts, counts)
        top = every.copy()
        for part in np.array_split(every, 1 + len(every) // _PAIRS):
            near, _ = linked(part, hubs[part])
            top[near] = hubs[near]
        left = np.flatnonzero(top != hubs)
        done = np.cumsum(counts[left]) // _PAIRS
        for part in np.split(left, np.flatnonzero(np.diff(done)) + 1):
            n = counts[part]
            a, b = np.repeat(part, n), np.arange(n.sum()) + np.repeat(hubs[part] - (np.cumsum(n) - n), n)
            apart = top[a] != top[b]
            join_groups(top, *linked(a[apart], b[apart]))
        return top


def join_groups(top: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a`` and ``b`` in ``top``, which holds the first member of everyone's group."""
    while len(a):
        x, y = top[a], top[b]
        np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
        while (top[top] != top).any():
            top[:] = top[top]
        apart = top[a] != top[b]
        a, b = a[apart], b[apart]


class InvertedLists:
    """Which sets hold each shingle, for T-occurrence searches."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        order = np.argsort(every, kind="stable")
        self.owner, every = owner[order], every[order]
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        self.keys, self.ends = every[first], np.append(first, len(every))

    def search(self, found: np.ndarray) -> np.ndarray:
        """Numbers of the sets linked to ``found``."""
        percent = self.percent
        least = -(-len(found) * percent // 100)  # any linked set shares so many
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        at = at[self.keys[at] == found]
        if len(at) < least:
            return np.zeros(0, np.int64)
        lengths = self.ends[at + 1] - self.ends[at]
        at = at[np.argsort(lengths, kind="stable")]
        n_long = min(least - 1, int(least / (0.1 * math.log2(lengths.max() + 1) + 1)), int((lengths > _PROBED).sum()))
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        counts = self.ends[short + 1] - self.ends[short]
        entries = np.arange(counts.sum()) + np.repeat(self.ends[short] - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(self.owner[entries], minlength=len(self.sizes))
        left = np.flatnonzero(shared >= least - n_long)
        shared = shared[left]
        for k, probed in enumerate(long):
            if not len(left):
                break
            held = self.owner[self.ends[probed] : self.ends[probed + 1]]
            place = np.searchsorted(held, left)
            shared = shared + (held[np.minimum(place, len(held) - 1)] == left)
            can = shared >= least - (n_long - 1 - k)
            left, shared = left[can], shared[can]
        return left[100 * shared >= percent * (len(found) + self.sizes[left] - shared)]


def _first(top: dict[int, int], x: int) -> int:
    while top[x] != x:
        top[x] = x = top[top[x]]
    return x


def group_by_search(sets: list[np.ndarray], percent: int, index: type) -> np.ndarray:
    """For each set of a cell the first that links lead to. Sets linked to the very first need no search."""
    lists = index(sets, percent)
    top = dict.fromkeys([0, *lists.search(sets[0]).tolist()], 0)
    left = [k for k in range(len(sets)) if k not in top]
    top |= {k: k for k in left}
    apart = len(left)
    for k in left:
        if not apart:
            break
        for other in lists.search(sets[k]).tolist():
            a, b = sorted((_first(top, k), _first(top, other)))
            apart -= a != b
            top[b] = a
    return np.array([_first(top, k) for k in range(len(sets))])


def _link_rows(a, b, block) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "block": pa.array(block, pa.int64())})


def _contents(found: pa.ChunkedArray, rows: np.ndarray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in found.take(pa.array(rows)).to_pylist()]


def links_in_cell(cell: pa.Table, percent: int, index: type) -> pa.Table:
    """Groups that the searching sets of a cell form with its other sets, as links to the least of each.

    A set counts as linked to its hub.
    """
    top, found = {}, []
    for part in (cell.filter(pc.invert(cell.column("searches"))), cell.filter(cell.column("searches"))):
        ids, rows = np.unique(part.column("id").to_numpy(), return_index=True)
        hubs = part.column("hub").to_numpy()[rows]
        top |= dict(zip(hubs.tolist(), hubs.tolist())) | dict(zip(ids.tolist(), hubs.tolist()))
        found.append((ids, _contents(part.column("found"), rows)))
    (ids, sets), (queries, contents) = found
    before = dict(top)
    if len(ids) and len(queries):
        lists = index(sets, percent)
        for x, content in zip(queries.tolist(), contents):
            for y in ids[lists.search(content)].tolist():
                a, b = sorted((_first(top, x), _first(top, y)))
                top[b] = a
    links = [(x, least) for x in top if (least := _first(top, x)) != before[x]]
    return _link_rows([x for x, _ in links], [y for _, y in links], np.full(len(links), cell.column("block")[0].as_py()))


def links_near_first(pack: pa.Table, percent: int, index: type) -> pa.Table:
    """Groups of sets within each cell of a pack, as links to the least set of each.

    Sets of divided blocks that are not in the group of their block's first set are also
    listed as open, with a link to themselves.
    """
    block, row, ids = (pack.column(name).to_numpy() for name in ("block", "row", "id"))
    order = np.lexsort((ids, row, block))
    block, row, ids = block[order], row[order], ids[order]
    begins = np.append(True, (block[1:] != block[:-1]) | (row[1:] != row[:-1]))
    once = begins | np.append(True, ids[1:] != ids[:-1])
    block, ids, order, starts = block[once], ids[once], order[once], np.flatnonzero(begins[once])
    sets = _contents(pack.column("found"), order)
    if index is ParitySketches:
        top = ParitySketches(sets, percent).group(starts)
    else:
        top = np.concatenate([start + group_by_search(sets[start:end], percent, index) for start, end in zip(starts, np.append(starts[1:], len(sets)))])
    is_open = (pack.column("rows").to_numpy()[order] > 1) & (ids[top] != block)
    a, b = (np.flatnonzero(x) for x in (top != np.arange(len(top)), is_open))
    return _link_rows(np.concatenate([ids[a], ids[b]]), np.concatenate([ids[top[a]], ids[b]]), np.concatenate([block[a], block[b]]))


def links_within_blocks(sets: DataFrame, blocks: DataFrame, percent: int, index: type = InvertedLists, cell_shingles: int = 2_000_000) -> DataFrame:
    """Links ``(a, b, block)`` that span the components of each block's sets; ``b`` is the lesser.

    ``sets`` holds ``id`` and ``found`` (the sorted hashes as bytes), ``blocks`` pairs of
    ``id`` and ``block``, which is named by its first set and holds it. Blocks are cut into
    cells of about ``cell_shingles``; sets outside the first one's group are also searched
    for in the block's other cells. Small blocks are searched many at a time. ``index`` is
    the search to use.
    """
    schema = "a long, b long, block long"
    size = F.pow(F.lit(2.0), F.col("id").bitwiseAND(F.lit(31)))
    weights = blocks.groupBy("block").agg(F.ceil(F.sum(size) / cell_shingles).cast("int").alias("rows"))
    blocks = reliable_checkpoint(blocks.join(weights, "block"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    row = F.pmod(F.xxhash64("id"), F.col("rows")).cast("int")
    own = F.when(F.col("id") == F.col("block"), F.sequence(F.lit(0), F.col("rows") - 1)).otherwise(F.array(row))
    packs = 64 + 16 * (blocks.agg(F.sum(size)).first()[0] or 0) // cell_shingles
    pack = F.when(F.col("rows") > 1, F.xxhash64("block", "row")).otherwise(F.pmod(F.xxhash64("block"), F.lit(int(packs))))
    cells = sets.join(blocks, "id").select("block", "rows", F.explode(own).alias("row"), "id", "found").withColumn("pack", pack)
    near = reliable_checkpoint(cells.groupBy("pack").applyInArrow(lambda cells: links_near_first(cells, percent, index), schema))
    links = near.where("a != b")
    large = blocks.where("rows > 1")
    if large.isEmpty():
        return links
    # Every cell's sets against every share of the open sets of its block.
    still_open = near.where("a = b").select("block", F.col("a").alias("id"), F.lit(True).alias("open")).distinct()
    state = large.join(still_open, ["block", "id"], "left").fillna(False, ["open"])
    shares = state.where("open").groupBy("block").agg(F.ceil(F.sum(size) / cell_shingles).cast("int").alias("columns"))
    members = sets.join(state.join(shares, "block"), "id").withColumn("hub", F.when(F.col("open"), F.col("id")).otherwise(F.col("block")))
    column = F.pmod(F.xxhash64("id"), F.col("columns")).cast("int")
    held = members.select("block", row.alias("row"), each("columns").alias("column"), "id", "hub", F.lit(False).alias("searches"), "found")
    open_sets = members.where("open").select("block", each("rows").alias("row"), column.alias("column"), "id", "hub", F.lit(True).alias("searches"), "found")
    searched = held.unionByName(open_sets).groupBy("block", "row", "column").applyInArrow(lambda cell: links_in_cell(cell, percent, index), schema)
    return links.union(searched)


def possible_blocks(sketches: DataFrame, blocks: DataFrame, percent: int, cell_shingles: int = 8_000_000) -> DataFrame:
    """The blocks cut into groups that possible links hold together.

    A group is named by its first set, so one that stands in several blocks is searched once.
    """
    links = links_within_blocks(sketches, blocks, percent, ParitySketches, cell_shingles)
    return reliable_checkpoint(links.select(F.explode(F.array("a", "b")).alias("id"), F.col("b").alias("block")).distinct())


def linked_documents(docs: DataFrame, width: int = 4, percent: int = 85, cell_shingles: int = 2_000_000) -> DataFrame:
    """Add ``n_shingles``, ``set_id`` and ``component`` to every document.

    A document's set holds its distinct runs of ``width`` words, or its whole sequence if
    that is shorter. Documents are in one component when links of similarity ``percent`` or
    more connect them; ``component`` is then the same set id. Null and wordless texts have
    no set, and null in both. Repeated rows stay and share a component; columns with the
    names of the results are replaced. ``cell_shingles`` bounds what one search holds in memory.
    """
    docs = docs.drop("n_shingles", "set_id", "component")
    sets = document_sets(docs, width)
    order = docs.sparkSession.sparkContext.broadcast(shingle_order(docs, width))

    def keyed(test: Callable | None) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in slices(batches, "text"):
                keys, owners, ids, sketches = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], []
                found, offsets, set_keys = _sets(batch.column("text"), width)
                rarity, least = by_rarity(found, order.value), shared_least(np.diff(offsets), percent)
                lengths = prefix_length(np.diff(offsets), percent, least)
                for k in np.flatnonzero(lengths).tolist():
                    if (key := int(set_keys[k])) in seen:
                        continue
                    seen.add(key)
                    own = slice(offsets[k], offsets[k + 1])
                    first = np.sort(rarity[own])[: lengths[k]]
                    if test:
                        # Linked sets have ``least`` of these in common, so one is left without the last ``least - 1``.
                        first = first[test(first)]
                        first = first[: max(0, len(first) - least[k] + 1)]
                        if not len(first):
                            continue
                        ids.append(key)
                        sketches.append(parity_sketch(found[own]).tobytes())
                    keys.append(first)
                    owners.append(np.full(len(first), key))
                yield key_rows(np.concatenate(keys), np.concatenate(owners), ids, sketches)

        return docs.select("text").mapInArrow(rows, "key long, id long, found binary")

    blocks, sketches = blocks_of(keyed)
    blocks = possible_blocks(sketches, blocks, percent, cell_shingles)
    bits = docs.sparkSession.sparkContext.broadcast(membership_filter(blocks, "id"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            rows = []
            found, offsets, ids = _sets(batch.column("text"), width)
            for k in np.flatnonzero(in_filter(bits.value, ids) & (np.diff(offsets) > 0)).tolist():
                if (key := int(ids[k])) not in seen:
                    seen.add(key)
                    rows.append((key, found[offsets[k] : offsets[k + 1]].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary()))], ["id", "found"])

    found = docs.select("text").mapInArrow(kept, "id long, found binary")
    links = links_within_blocks(found, blocks, percent, cell_shingles=cell_shingles)
    return sets.join(components(links).withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def one_per_group(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One document of each linked group, that with the smallest id; the others go.

    Columns stay as they are. Every document without words stays. Of documents with a null
    id, one stays only if its group has no other.
    """
    linked = linked_documents(docs, width, percent).where("component is not null")
    first = Window.partitionBy("component").orderBy(F.col("doc_id").asc_nulls_last())
    kept = linked.withColumn("_place", F.row_number().over(first)).where("_place = 1").select(*docs.columns)
    return kept.union(docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the smallest id among those that near-equal texts link them to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = reliable_checkpoint(linked_documents(docs).select("doc_id", "n_shingles", "component"))
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
