"""Word and shingle hashes of Arrow text columns, computed with numpy on whole batches.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Hashes
are 64 bits wide and depend on the text alone, so every task agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

_WIDE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values (a bijection for each seed)."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its rows; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time; each piece is scattered with its place, so their sum tells orders apart."""
    lower = np.zeros(len(data) + 8, np.uint8)
    lower[: len(data)] = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
    eight = np.ndarray(len(data) + 1, "<u8", lower, strides=(1,))
    held = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    lengths = ends - starts
    found = mix(eight[starts] & held[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    if len(long):
        pieces = (lengths[long] - 1) // 8
        firsts = np.cumsum(pieces) - pieces
        place = np.arange(pieces.sum()) - np.repeat(firsts, pieces) + 1
        at = np.repeat(starts[long], pieces) + 8 * place
        values = eight[at] & held[np.minimum(np.repeat(ends[long], pieces) - at, 8)]
        found[long] += np.add.reduceat(mix(values + mix(place.astype(np.uint64), 11)), firsts)
    return mix(found ^ lengths.astype(np.uint64), 7)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the rows' offsets among them, and each word's first byte and end."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = (data != 0x20) & (data - np.uint8(9) > 4)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return _word_hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each row, in text order, and the rows' offsets.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    if not len(hashes):
        return np.zeros(0, np.uint64), out
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(out[-1]) - out[row] + offsets[row]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    found = np.minimum(lengths[row], width).astype(np.uint64)
    for k in range(width):
        word = padded[at + k]
        found = found * np.uint64(_WIDE) + (word if k == 0 else np.where(at + k < offsets[row + 1], word, np.uint64(0)))
    return mix(found, width), out


def distinct(found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values and keep each once; returns them with the rows' new offsets."""
    found = found.copy()
    for row in np.flatnonzero(np.diff(offsets) > 1).tolist():
        found[offsets[row] : offsets[row + 1]].sort()
    new = np.ones(len(found) + 1, bool)
    new[1:-1] = found[1:] != found[:-1]
    new[offsets] = True
    kept = np.zeros(len(found) + 1, np.int64)
    np.cumsum(new[:-1], out=kept[1:])
    return found[new[:-1]], kept[offsets]


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return values.view(np.int64)
