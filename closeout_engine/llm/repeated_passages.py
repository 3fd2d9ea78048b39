"""Removal of passages that an earlier document already has.

A byte goes if a string of LENGTH bytes that covers it also starts in a document
with a smaller id. In a suffix array, equal strings are neighbours, and the
nearest entries of earlier documents before and after a suffix give its longest
earlier match. One array over a whole corpus can't be built in pieces that know
nothing of each other, so the suffixes are first dealt out such that equal
strings meet:

1. Every string of LENGTH bytes has an anchor, its 16-byte piece with the
   smallest hash. Neighbouring strings mostly share theirs, and are sent as one
   segment to the anchor's bucket. Equal segments within a task are settled on
   the spot, so that only the first of them travels.
2. Each bucket puts the suffixes of its segments in order and looks, for every
   suffix, whether an earlier document has a match of full length.
3. The matched stretches go back to their documents, which drop those bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout_engine.llm.common import read_table, slices, text_of
from closeout_engine.llm.hashed_words import BASE, BASE_INVERSE, powers, scrambled, text_bytes

LENGTH = 50
ANCHOR = 16
# Anchor positions in one string.
CHOICES = LENGTH - ANCHOR + 1
CODES = np.random.Generator(np.random.PCG64(23)).integers(1, 2**63, 256, dtype=np.uint64)
SLICE_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
# What travels is packed tightly, as it is a multiple of the texts.
PACKING = 6


def joined_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    stops = np.cumsum(lengths)
    return np.repeat(starts - stops + lengths, lengths) + np.arange(stops[-1] if len(stops) else 0)


def segments(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into stretches whose strings share an anchor.

    Returns each segment's text number, start, length, place of the anchor in the
    whole data, and own hash.
    """
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none.astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * powers(BASE, len(data)), out=sums[1:])
    back = powers(BASE_INVERSE, len(data))
    hashes = scrambled((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
    # The smallest of CHOICES neighbours, the leftmost of equals: hash above, position below.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(texts, np.arange(len(anchor)), side="right") - 1
    starts = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= texts[text + 1])
    if not len(starts):
        return none, none, none, none, none.astype(np.uint64)
    new = np.concatenate([[True], (np.diff(anchor[starts]) != 0) | (np.diff(text[starts]) != 0)])
    first = starts[new]
    last = starts[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])]
    length = last - first + LENGTH
    own = scrambled((sums[first + length] - sums[first]) * back[first] + length.astype(np.uint64))
    return text[first], first, length, anchor[first], own


def anchor_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for the anchor bytes at each of the given places."""
    pieces = data[at[:, None] + np.arange(ANCHOR)].view(np.uint64)
    return scrambled(scrambled(pieces[:, 0]) + pieces[:, 1])


def settled_here(data: np.ndarray, ids: np.ndarray, first: np.ndarray, length: np.ndarray,
                 own: np.ndarray) -> np.ndarray:
    """Which segments also lie, byte for byte, in an earlier document of the same slice."""
    if not len(ids):
        return np.zeros(0, bool)
    order = np.lexsort((ids, own))
    group = np.concatenate([[0], np.cumsum(own[order][1:] != own[order][:-1])])
    head = order[np.searchsorted(group, group)]
    later = ids[order] > ids[head]
    found = np.zeros(len(ids), bool)
    for i, j in zip(order[later].tolist(), head[later].tolist()):
        n = length[i]
        found[i] = n == length[j] and np.array_equal(data[first[i]:first[i] + n], data[first[j]:first[j] + n])
    return found


def packed(ids: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress columns of numbers: ids as differences, and equal places of all numbers together."""
    table = np.stack([np.diff(ids, prepend=0), *columns]).astype(np.int64)
    places = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(places).tobytes())


def unpacked(cells: pa.ChunkedArray | list[bytes], n: int) -> list[np.ndarray]:
    grow, parts = zstandard.ZstdDecompressor(), []
    for cell in cells if isinstance(cells, list) else cells.to_pylist():
        if cell:
            places = np.frombuffer(grow.decompress(cell), np.uint8).reshape(n, 8, -1)
            table = np.ascontiguousarray(places.transpose(0, 2, 1)).view(np.int64)[:, :, 0]
            parts.append(np.concatenate([np.cumsum(table[:1], axis=1), table[1:]]))
    return list(np.concatenate(parts, axis=1)) if parts else [np.empty(0, np.int64)] * n


def bucket_of(ids: np.ndarray, n: int) -> np.ndarray:
    return (scrambled(ids.astype(np.int64).view(np.uint64)) % np.uint64(n)).astype(np.int64)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the positions of its members, in order."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for members in np.split(order, cuts) if len(order) else []:
        yield int(buckets[members[0]]), members


SENT = pa.schema([("bucket", pa.int64()), ("found", pa.binary()), ("facts", pa.binary()), ("content", pa.binary())])


def deal_segments(n: int):
    """Send every slice's segments to the buckets of their anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrink = zstandard.ZstdCompressor(level=PACKING)
        for part in slices(batches, "text", SLICE_BYTES):
            data, texts = text_bytes(part.column("text"))
            text, first, length, anchor, own = segments(data, texts)
            ids, start = part.column("doc_id").to_numpy()[text], first - texts[text]
            here = settled_here(data, ids, first, length, own)
            rows = [(int(b), packed(ids[here][m], start[here][m], (start + length)[here][m]), None, None)
                    for b, m in by_bucket(bucket_of(ids[here], n))]
            rest = np.flatnonzero(~here)
            for bucket, members in by_bucket((anchor_hashes(data, anchor[rest]) % np.uint64(n)).astype(np.int64)):
                m = rest[members]
                rows.append((bucket, None, packed(ids[m], start[m], length[m], anchor[m] - first[m]),
                             shrink.compress(data[joined_ranges(first[m], length[m])].tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SENT)] if rows else
                                             [pa.array([], f.type) for f in SENT], schema=SENT)
    return run


def earlier_matches(ids: np.ndarray, length: np.ndarray, anchor: np.ndarray, data: bytes):
    """Stretches of segments that an earlier document has, as segment, start and end.

    ``anchor`` is the anchor's place in each segment.
    """
    offset = np.cumsum(length) - length
    anchor = anchor_hashes(np.frombuffer(data, np.uint8), offset + anchor)
    order = np.lexsort((ids, anchor))
    cuts = np.flatnonzero(np.concatenate([[True], anchor[order][1:] != anchor[order][:-1]]))
    sizes = np.diff(np.append(cuts, len(order)))
    several = np.repeat(ids[order][cuts] != ids[order][cuts + sizes - 1], sizes)
    shared = order[several]
    # Equal segments first: in order of ids, so the first one seen is the earliest.
    first_of: dict[bytes, int] = {}
    head = np.array([first_of.setdefault(data[a:a + n], i) for i, a, n in
                     zip(shared.tolist(), offset[shared].tolist(), length[shared].tolist())], np.int64)
    whole = ids[head] < ids[shared] if len(shared) else np.empty(0, bool)
    out = [(shared[whole], np.zeros(whole.sum(), np.int64), length[shared[whole]])]
    # The rest can still match in part: put the suffixes of all distinct segments in order.
    heads = np.array(sorted(first_of.values()), np.int64)
    if len(heads):
        _, group = np.unique(anchor[heads], return_inverse=True)
        heads = heads[np.bincount(group)[group] > 1]
    if len(heads):
        counts = length[heads] - LENGTH + 1
        segment, at = np.repeat(heads, counts), joined_ranges(np.zeros(len(heads), np.int64), counts)
        view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), LENGTH)
        strings = np.ascontiguousarray(view[offset[segment] + at])
        ranked = np.argsort(strings.view(f"V{LENGTH}").ravel(), kind="stable")
        changes = (strings[ranked[1:]] != strings[ranked[:-1]]).any(axis=1)
        runs = np.concatenate([[0], np.flatnonzero(changes) + 1])
        # The earliest document among neighbours with a match of full length.
        earliest = np.repeat(np.minimum.reduceat(ids[segment[ranked]], runs), np.diff(np.append(runs, len(ranked))))
        matched = np.zeros(len(segment), bool)
        matched[ranked] = earliest < ids[segment[ranked]]
        hit = np.flatnonzero(matched)
        if len(hit):
            new = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(segment[hit]) != 0)])
            last = np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)
            begin, end, source = at[hit[new]], at[hit[last]] + LENGTH, segment[hit[new]]
            # The same segment elsewhere in the same document has the same matches.
            mine = shared[~whole]
            copies, ordered = head[~whole], np.argsort(source, kind="stable")
            low, high = (np.searchsorted(source[ordered], copies, side) for side in ("left", "right"))
            pick = ordered[joined_ranges(low, high - low)]
            out.append((np.repeat(mine, high - low), begin[pick], end[pick]))
    return tuple(np.concatenate(c) for c in zip(*out))


def match_bucket(n: int):
    def run(table: pa.Table) -> pa.Table:
        rows = [(int(b), packed(*(c[m] for c in done))) for done in [unpacked(table.column("found"), 3)]
                for b, m in by_bucket(bucket_of(done[0], n))]
        ids, start, length, anchor = unpacked(table.column("facts"), 4)
        if len(ids):
            grow = zstandard.ZstdDecompressor()
            data = b"".join(grow.decompress(c) for c in table.column("content").to_pylist() if c)
            segment, begin, end = earlier_matches(ids, length, anchor, data)
            ids, begin, end = ids[segment], start[segment] + begin, start[segment] + end
            rows += [(b, packed(ids[m], begin[m], end[m])) for b, m in by_bucket(bucket_of(ids, n))]
        return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                        ["home", "found"])
    return run


def deal_texts(n: int):
    """Send whole texts, compressed together, to the buckets of their ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrink = zstandard.ZstdCompressor(level=PACKING)
        for part in slices(batches, "text", 4 * SLICE_BYTES):
            data, texts = text_bytes(part.column("text"))
            ids, length = part.column("doc_id").to_numpy(), np.diff(texts)
            rows = [(b, packed(ids[m], length[m]), shrink.compress(data[joined_ranges(texts[m], length[m])].tobytes()))
                    for b, m in by_bucket(bucket_of(ids, n))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in
                                              enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                             ["home", "facts", "content"])
    return run


def drop_matches(texts: pa.Table, matches: pa.Table) -> pa.Table:
    """Drop the matched bytes of one bucket's documents."""
    ids, begin, end = unpacked(matches.column("found"), 3)
    order = np.argsort(ids, kind="stable")
    ids, begin, end = ids[order], begin[order], end[order]
    grow, out = zstandard.ZstdDecompressor(), []
    for facts, content in zip(texts.column("facts").to_pylist(), texts.column("content").to_pylist()):
        data, at = np.frombuffer(grow.decompress(content), np.uint8), 0
        for doc_id, length in zip(*(c.tolist() for c in unpacked([facts], 2))):
            text = data[at:at + length]
            at += length
            a, b = np.searchsorted(ids, doc_id), np.searchsorted(ids, doc_id, "right")
            if a == b:
                out.append((doc_id, length, 0, 0, text.tobytes()))
                continue
            depth = np.zeros(length + 1, np.int64)
            np.add.at(depth, begin[a:b], 1)
            np.add.at(depth, end[a:b], -1)
            gone = np.cumsum(depth)[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((doc_id, length, int(gone.sum()), spans, text[~gone].tobytes()))
    return pa.table([pa.array([r[i] for r in out], kind) for i, kind in
                     enumerate((*[pa.int64()] * 4, pa.binary()))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every document what a document with a smaller id already says.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    stretches) and ``kept``, the remaining bytes of the UTF-8 text. They are
    binary, because a match may end within a character. Texts are judged as they
    came, not after removal. Null texts count as empty; texts of under LENGTH
    bytes lose nothing. Documents with null ids are left out. Rows that repeat an
    id with the same text are one document, so none removes the other. Other
    columns are not read.
    """
    texts = docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"].cast("long").alias("doc_id"),
                                                          text_of(docs["text"]).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(8, math.ceil(total / BUCKET_BYTES))
    found = (texts.mapInArrow(deal_segments(n), "bucket long, found binary, facts binary, content binary")
             .groupBy("bucket").applyInArrow(match_bucket(n), "home long, found binary"))
    dealt = texts.mapInArrow(deal_texts(n), "home long, facts binary, content binary")
    return (dealt.groupBy("home").cogroup(found.groupBy("home"))
            .applyInArrow(drop_matches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated passages are gone."""
    return (without_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
