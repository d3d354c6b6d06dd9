"""Remove passages that an earlier document already holds, byte for byte.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id is removed.  The work is split by content, so no
task ever sees the whole corpus:

1. Texts are packed by a hash of their id.  In every window of ``length`` bytes
   the smallest hashed run of ``ANCHOR_BYTES`` bytes is its anchor; equal
   windows have equal anchors.  Only anchors leave a pack.
2. Anchors met in two documents or more are reported back to their packs.
3. Packs send the text around such anchors, each distinct piece once, to the
   anchor's bucket.  Where that could be more than ``SLICE_BYTES`` of text for one
   anchor, its windows are sent one by one instead, each distinct hash once, to
   the hash's bucket.
4. A bucket puts its pieces in suffix order and extends intervals of the
   Burrows-Wheeler transform backwards, breadth first: common prefixes appear
   by increasing length, and the search stops at ``length``.  The intervals
   left over are the strings of ``length`` bytes; each has a smallest document.
5. Packs mark and cut the covered bytes.

Packs and buckets hold a few megabytes whatever the corpus size.  A passage in
very many documents leaves each pack once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from admitlens.llm import text_arrays as ta
from admitlens.llm.tables import text_bytes

ANCHOR_BYTES = 24
PACK_BYTES = 4_000_000
BUCKET_BYTES = 5_000_000
SLICE_BYTES = 250_000
LIGHT_BYTES = 200
BLOCK = 32_768
_LOW = np.uint64(0xFFFFFFFF)
_NO_ID = np.iinfo(np.int64).max


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of all ranges, one after the other."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every position on, computed in blocks that fit the cache."""
    result = np.empty(max(len(data) - width + 1, 0), dtype=np.uint64)
    forward, back = ta.powers("base", BLOCK + width), ta.powers("inverse", BLOCK)
    sums = np.zeros(BLOCK + width, dtype=np.uint64)
    for at in range(0, len(result), BLOCK):
        part = data[at : at + BLOCK + width - 1]
        np.cumsum(ta.BYTE_CODES[part] * forward[: len(part)], out=sums[1 : len(part) + 1])
        count = len(part) - width + 1
        np.multiply(sums[width : width + count] - sums[:count], back[:count], out=result[at : at + count])
    return result


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    result = np.empty(len(values) - width + 1, dtype=values.dtype)
    for at in range(0, len(result), BLOCK):
        low, span = values[at : at + BLOCK + width - 1], 1
        while 2 * span <= width:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        count = min(BLOCK, len(result) - at)
        np.minimum(low[:count], low[width - span :][:count], out=result[at : at + count])
    return result


class Pack:
    """Texts of one pack in id order, with the anchors of all their windows."""

    def __init__(self, rows: pa.Table, length: int, buckets: int):
        order = pc.sort_indices(rows.select(["id", "text"]), sort_keys=[("id", "ascending"), ("text", "ascending")])
        self.rows, self.length = rows.take(order), length
        _, self.data, self.offsets = next(ta.text_chunks(self.rows["text"], 2**62))
        self.ids = pc.fill_null(self.rows["id"], _NO_ID).to_numpy()
        self.starts = self.ends = self.docs = np.zeros(0, dtype=np.int64)
        self.width = min(ANCHOR_BYTES, length)
        self.hashes = run_hashes(self.data, self.width)
        anchor_keys, windows = np.zeros(0, dtype=np.uint64), len(self.data) - length + 1
        if windows > 0:
            anchors = window_minima(self.hashes, length - self.width + 1)
            first, last = self.offsets[:-1], self.offsets[1:] - length
            held = (last >= first) & (self.ids != _NO_ID)
            inside, begins = np.zeros(windows + 1, dtype=np.int8), np.zeros(windows + 1, dtype=bool)
            inside[first[held]] += 1
            inside[last[held] + 1] -= 1
            np.not_equal(anchors[1:], anchors[:-1], out=begins[1:windows])
            begins[first[held]] = begins[last[held] + 1] = begins[0] = True
            at = np.flatnonzero(begins[:windows])
            until = np.append(at[1:], windows) - 1
            valid = np.cumsum(inside, dtype=np.int8)[at] > 0
            self.starts, self.ends = at[valid], until[valid] + length
            self.docs = np.searchsorted(self.offsets, self.starts, side="right") - 1
            found = ta.mix(anchors[self.starts])
            anchor_keys = ((((found >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)) << np.uint64(32)) | (found & _LOW)
        self.order = np.argsort(anchor_keys, kind="stable")
        ordered = anchor_keys[self.order]
        self.firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        self.anchors = ordered[self.firsts]

    def bucket_slices(self, keys: np.ndarray):
        """(bucket, from, to) of sorted keys."""
        buckets = (keys >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)])
        return [(int(buckets[a]), int(a), int(b)) for a, b in zip(cuts, np.append(cuts[1:], len(keys)), strict=True)]

    def repeated(self) -> np.ndarray:
        """Whether each anchor occurs in two documents of this pack."""
        lasts = np.append(self.firsts[1:], len(self.order)) - 1
        return self.ids[self.docs[self.order[self.firsts]]] != self.ids[self.docs[self.order[lasts]]]

    def volumes(self) -> np.ndarray:
        """Bytes of text around each anchor."""
        return np.add.reduceat((self.ends - self.starts)[self.order], self.firsts) if len(self.order) else self.firsts

    def windows(self, frequent: np.ndarray, buckets: int) -> None:
        """Group the windows of frequent anchors by content, ordered by bucket."""
        runs = np.sort(self.order[np.repeat(frequent, np.diff(np.append(self.firsts, len(self.order))))])
        at = ranges(self.starts[runs], self.ends[runs] - self.starts[runs] - self.length + 1)
        found = np.zeros(len(at), dtype=np.uint64)
        for step in [*range(0, self.length - self.width, self.width), self.length - self.width]:
            found = ta.mix(found + self.hashes[at + step])
        order = np.argsort(found, kind="stable")
        found, self.window_at = found[order], at[order]
        self.window_firsts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        self.window_counts = np.diff(np.append(self.window_firsts, len(found)))
        self.window_keys = found[self.window_firsts]
        cuts = np.searchsorted(((self.window_keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
        self.window_slices = [(int(k), int(cuts[k]), int(cuts[k + 1])) for k in np.flatnonzero(np.diff(cuts))]

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, positions, side="right") - 1]

    def pieces(self, shared: np.ndarray) -> None:
        """Group the texts around shared anchors by content, ordered by bucket."""
        sizes = np.diff(np.append(self.firsts, len(self.order)))
        runs = np.sort(self.order[np.repeat(shared, sizes)])
        anchor_of = np.zeros(len(self.order), dtype=np.uint64)
        anchor_of[self.order] = np.repeat(self.anchors, sizes)
        starts, ends = self.starts[runs], self.ends[runs]
        content = (ends - starts).astype(np.uint64)
        for step in [*range(0, self.length - self.width, self.width), self.length - self.width]:
            content = ta.mix(content + self.hashes[starts + step]) + self.hashes[ends - self.width - step]
        longer, step = np.flatnonzero(ends - starts > 2 * self.length), self.length
        while len(longer):  # the middle of pieces longer than both ends together
            content[longer] = ta.mix(content[longer] + self.hashes[starts[longer] + step])
            step += self.width
            longer = longer[ends[longer] - starts[longer] > step + self.length]
        keys = anchor_of[runs]
        order = np.lexsort((content, keys))
        keys, content, self.piece_runs = keys[order], content[order], runs[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (content[1:] != content[:-1]))[: len(keys)]
        self.piece_firsts = np.flatnonzero(new)
        self.piece_counts = np.diff(np.append(self.piece_firsts, len(keys)))
        self.piece_keys = keys[self.piece_firsts]


def _flags(pack: Pack, replies: pa.Table, name: str) -> np.ndarray:
    flags = np.zeros(len(pack.anchors), dtype=bool)
    slices = {bucket: (a, b) for bucket, a, b in pack.bucket_slices(pack.anchors)}
    for bucket, bits in zip(replies["bucket"].to_pylist(), replies[name].to_pylist(), strict=True):
        a, b = slices[bucket]
        if bits:
            flags[a:b] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a).astype(bool)
    return flags


def _group(pack: Pack, replies: pa.Table, buckets: int) -> None:
    frequent = _flags(pack, replies, "frequent")
    pack.pieces(_flags(pack, replies, "shared") & ~frequent)
    pack.windows(frequent, buckets)


def _shared_anchors(rows: pa.Table) -> pa.Table:
    """Of one bucket: per pack, which of its anchors occur in two documents or more, and which of these with much text."""
    lists = [np.frombuffer(x, dtype=np.uint32) for x in rows["anchors"].to_pylist()]
    twice = [np.unpackbits(np.frombuffer(x, dtype=np.uint8), count=len(y)).astype(bool) for x, y in zip(rows["repeated"].to_pylist(), lists, strict=True)]
    everything = np.sort(np.concatenate([*lists, *(x[y] for x, y in zip(lists, twice, strict=True))]))
    common = np.unique(everything[1:][everything[1:] == everything[:-1]])
    # An anchor without a stated volume has less than LIGHT_BYTES in its pack.
    volume, bits, frequent = np.zeros(len(common), dtype=np.int64), [], []
    places = [np.minimum(np.searchsorted(common, anchors), max(len(common) - 1, 0)) for anchors in lists]
    held = [common[at] == anchors if len(common) else np.zeros(len(anchors), dtype=bool) for at, anchors in zip(places, lists, strict=True)]
    for at, own, heavy, sizes in zip(places, held, rows["heavy"].to_pylist(), rows["volumes"].to_pylist(), strict=True):
        size = np.full(len(at), LIGHT_BYTES, dtype=np.int64)
        size[np.frombuffer(heavy, dtype=np.int32)] = np.frombuffer(sizes, dtype=np.int32)
        volume[at[own]] += size[own]
    much = volume > SLICE_BYTES
    for at, own in zip(places, held, strict=True):
        bits.append(np.packbits(own).tobytes())
        frequent.append(np.packbits(own & much[at]).tobytes() if much.any() else None)
    return pa.table({"pack": rows["pack"], "bucket": rows["bucket"], "shared": pa.array(bits, pa.binary()), "frequent": pa.array(frequent, pa.binary())})


def _window_owners(rows: pa.Table) -> pa.Table:
    """Of one bucket: the smallest document of every window sent by itself, reported where a later document holds it."""
    keys, firsts, lasts = ([np.frombuffer(x, dtype=kind) for x in rows[name].to_pylist()] for name, kind in (("windows", np.uint64), ("firsts", np.int64), ("lasts", np.int64)))
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    lowest = np.full(len(known), _NO_ID)
    np.minimum.at(lowest, place, np.concatenate(firsts))
    entries, owners, at = [], [], 0
    for last in lasts:
        own = lowest[place[at : at + len(last)]]
        at += len(last)
        later = np.flatnonzero(own < last)
        entries.append(later.astype(np.int32).tobytes())
        owners.append(own[later].tobytes())
    return pa.table({"pack": rows["pack"], "bucket": rows["bucket"], "windows": pa.array(entries, pa.binary()), "owners": pa.array(owners, pa.binary())})


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Positions ordered by the ``length`` bytes that follow, zeros past the end (prefix doubling)."""
    padded = np.concatenate([data, np.zeros(length + 8, dtype=np.uint8)])
    span = min(8, length)
    keys = np.zeros(len(padded) - span + 1, dtype=np.uint64)
    for k in range(span):
        keys = (keys << np.uint64(8)) | padded[k : k + len(keys)]
    while True:
        order = np.argsort(keys)
        if span >= length:
            return order[order < len(data)]
        ordered = keys[order]
        ranks = np.empty(len(keys), dtype=np.uint64)
        ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])).astype(np.uint64)
        step = min(span, length - span)
        keys, span = (ranks[:-step] << np.uint64(32)) | ranks[step:], span + step


def interval_starts(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where, in suffix order, the next ``length`` bytes differ from those of the suffix before.

    The intervals of one-byte strings are known from the first bytes.  Each level
    extends all intervals of the level before by one byte to the left: two
    neighbouring suffixes part at level ``n`` when a cut of level ``n - 1`` lies
    between the suffixes that follow them by one byte.  Cuts therefore appear by
    increasing common prefix, and the search ends at ``length``.
    """
    size = len(order)
    place = np.empty(size + 1, dtype=np.int32)
    place[order], place[size] = np.arange(1, size + 1, dtype=np.int32), 0
    follows = place[order + 1]
    first = data[order]
    cut = np.zeros(size, dtype=bool)
    cut[:1] = True
    cut[1:] = first[1:] != first[:-1]
    newest, waiting = cut.copy(), np.flatnonzero(~cut)
    low, high = follows[waiting - 1], follows[waiting]
    for _ in range(length - 1):
        passed = np.zeros(size + 1, dtype=np.int32)
        np.cumsum(newest, out=passed[1:])
        parts = passed[low] != passed[high]
        newest = np.zeros(size, dtype=bool)
        newest[waiting[parts]] = True
        cut |= newest
        if not parts.any():
            break
        waiting, low, high = waiting[~parts], low[~parts], high[~parts]
    return cut


def earliest_owners(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Per byte position the smallest owner of a piece that holds the ``length`` bytes starting there.

    ``data`` is the pieces one after the other.  Positions with fewer bytes left in
    their piece have no such string and get the largest integer.
    """
    order = suffix_order(data, length)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    own = np.where(left >= length, np.repeat(owners, sizes), _NO_ID)
    cut = interval_starts(data, order, length)
    lowest = np.minimum.reduceat(own[order], np.flatnonzero(cut))
    result = np.empty(len(data), dtype=np.int64)
    result[order] = lowest[np.cumsum(cut) - 1]
    return np.where(left >= length, result, _NO_ID)


def _piece_owners(rows: pa.Table, length: int) -> pa.Table:
    """Of one bucket: the smallest document of every string, reported to the packs where a later document holds it."""
    read = {name: [np.frombuffer(x, dtype=kind) for x in rows[name].to_pylist()] for name, kind in (("anchors", np.uint32), ("sizes", np.int32), ("firsts", np.int64), ("lasts", np.int64), ("bytes", np.uint8))}
    counts = np.array([len(x) for x in read["anchors"]])
    anchors, sizes, firsts, lasts, data = (np.concatenate(read[k]) for k in ("anchors", "sizes", "firsts", "lasts", "bytes"))
    entry, source = np.concatenate([np.arange(n) for n in counts]), np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(sizes, dtype=np.int64) - sizes
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(ta.BYTE_CODES[data] * ta.powers("base", len(data)), out=sums[1:])
    content = ta.mix((sums[begins + sizes] - sums[begins]) * ta.powers("inverse", len(data) + 1)[begins] + sizes.astype(np.uint64))
    order = np.lexsort((content, anchors))
    new_anchor = np.append(True, anchors[order][1:] != anchors[order][:-1])
    new_piece = new_anchor | np.append(True, content[order][1:] != content[order][:-1])
    piece_at = np.flatnonzero(new_piece)
    piece = np.empty(len(order), dtype=np.int64)
    piece[order] = np.cumsum(new_piece) - 1
    owners = np.minimum.reduceat(firsts[order], piece_at)
    kept = order[piece_at]
    group = np.cumsum(new_anchor)[piece_at] - 1
    alone = np.bincount(group)[group] == 1
    # Segments of window starts with one smallest owner: (piece, from, to, owner).
    found = [(np.flatnonzero(alone), np.zeros(alone.sum(), dtype=np.int64), sizes[kept[alone]] - length, owners[alone])]
    mixed = np.flatnonzero(~alone)
    volume = np.cumsum(sizes[kept[mixed]], dtype=np.int64)
    at = 0
    while at < len(mixed):
        end = max(int(np.searchsorted(volume, (volume[at - 1] if at else 0) + SLICE_BYTES)), at + 1)
        while end < len(mixed) and group[mixed[end]] == group[mixed[end - 1]]:
            end += 1
        part = mixed[at:end]
        own_sizes = sizes[kept[part]].astype(np.int64)
        text = data[ranges(begins[kept[part]], own_sizes)]
        lowest = earliest_owners(text, own_sizes, owners[part], length)
        where, starts = np.repeat(np.arange(len(part)), own_sizes), np.cumsum(own_sizes) - own_sizes
        turn = np.append(True, (lowest[1:] != lowest[:-1]) | (where[1:] != where[:-1]))
        low = np.flatnonzero(turn)
        high = np.append(low[1:], len(lowest)) - 1
        real = lowest[low] != _NO_ID
        low, high = low[real], high[real]
        found.append((part[where[low]], low - starts[where[low]], high - starts[where[low]], lowest[low]))
        at = end
    pieces, lows, highs, lowest = (np.concatenate([x[k] for x in found]) for k in range(4))
    by_piece = np.argsort(pieces, kind="stable")
    pieces, lows, highs, lowest = pieces[by_piece], lows[by_piece], highs[by_piece], lowest[by_piece]
    from_, to = np.searchsorted(pieces, piece), np.searchsorted(pieces, piece, side="right")
    member, segment = np.repeat(np.arange(len(piece)), to - from_), ranges(from_, to - from_)
    later = lowest[segment] < lasts[member]
    member, segment = member[later], segment[later]
    cuts = np.searchsorted(source[member], np.arange(len(counts) + 1))
    columns: dict[str, list] = {"entries": [], "lows": [], "highs": [], "owners": []}
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        columns["entries"].append(entry[member[a:b]].astype(np.int32).tobytes())
        for name, values, kind in (("lows", lows, np.int32), ("highs", highs, np.int32), ("owners", lowest, np.int64)):
            columns[name].append(values[segment[a:b]].astype(kind).tobytes())
    table = pa.table({"pack": rows["pack"], "bucket": rows["bucket"]} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})
    return table.filter(pa.array(cuts[1:] > cuts[:-1]))


def remove_repeated_spans(documents: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    ``documents`` has ``id`` (long), ``text`` and any other columns, which come
    back unchanged.  Added are ``n_bytes`` of the text, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``remaining`` (binary), in place of
    columns so named before.  Strings are
    judged on the input, may overlap, and never cross documents.  With
    ``whole_characters`` a character goes only if all its bytes would, so the
    rest stays valid UTF-8.  A null text is empty.  Rows with equal ids take
    nothing from each other; a row without an id neither loses nor causes
    removals.
    """
    spark = documents.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = text_bytes(documents, "text")
    packs, buckets = max(least, -(-size // PACK_BYTES)), max(least, -(-size // BUCKET_BYTES))
    others = [c for c in documents.columns if c not in ("id", "text", "n_bytes", "n_removed", "n_spans", "remaining")]
    carried = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("boolean")
    packed = documents.select(F.pmod(F.xxhash64("id", F.substring("text", 1, 64)), F.lit(packs)).alias("pack"), "id", "text", carried.alias("carried"))
    texts = packed.groupBy("pack")

    def anchors(rows: pa.Table) -> pa.Table:
        pack = Pack(rows, length, buckets)
        repeated, slices, volumes = pack.repeated(), pack.bucket_slices(pack.anchors), pack.volumes()
        heavy = [np.flatnonzero(volumes[a:b] >= LIGHT_BYTES) for _, a, b in slices]
        return pa.table({
            "bucket": pa.array([s[0] for s in slices], pa.int64()),
            "pack": pa.array([rows["pack"][0].as_py()] * len(slices), pa.int64()),
            "anchors": pa.array([(pack.anchors[a:b] & _LOW).astype(np.uint32).tobytes() for _, a, b in slices], pa.binary()),
            "repeated": pa.array([np.packbits(repeated[a:b]).tobytes() for _, a, b in slices], pa.binary()),
            "heavy": pa.array([at.astype(np.int32).tobytes() for at in heavy], pa.binary()),
            "volumes": pa.array([volumes[a:b][at].astype(np.int32).tobytes() for at, (_, a, b) in zip(heavy, slices, strict=True)], pa.binary()),
        })

    def pieces(rows: pa.Table, replies: pa.Table) -> pa.Table:
        pack = Pack(rows, length, buckets)
        _group(pack, replies, buckets)
        run = pack.piece_runs[pack.piece_firsts]
        last = pack.piece_runs[pack.piece_firsts + pack.piece_counts - 1]
        sizes = pack.ends[run] - pack.starts[run]
        columns: dict[str, list] = {k: [] for k in ("bucket", "pack", "anchors", "sizes", "firsts", "lasts", "bytes", "windows")}
        for bucket, a, b in pack.bucket_slices(pack.piece_keys):
            columns["bucket"].append(bucket)
            columns["pack"].append(rows["pack"][0].as_py())
            columns["anchors"].append((pack.piece_keys[a:b] & _LOW).astype(np.uint32).tobytes())
            columns["sizes"].append(sizes[a:b].astype(np.int32).tobytes())
            columns["firsts"].append(pack.ids[pack.docs[run[a:b]]].tobytes())
            columns["lasts"].append(pack.ids[pack.docs[last[a:b]]].tobytes())
            columns["bytes"].append(pack.data[ranges(pack.starts[run[a:b]], sizes[a:b])].tobytes())
            columns["windows"].append(None)
        for bucket, a, b in pack.window_slices:
            first = pack.window_firsts[a:b]
            columns["bucket"].append(bucket)
            columns["pack"].append(rows["pack"][0].as_py())
            columns["windows"].append(pack.window_keys[a:b].tobytes())
            columns["firsts"].append(pack.ids_at(pack.window_at[first]).tobytes())
            columns["lasts"].append(pack.ids_at(pack.window_at[first + pack.window_counts[a:b] - 1]).tobytes())
            for name in ("anchors", "sizes", "bytes"):
                columns[name].append(None)
        return pa.table({k: pa.array(v, pa.int64() if k in ("bucket", "pack") else pa.binary()) for k, v in columns.items()})

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        pack = Pack(rows, length, buckets)
        _group(pack, replies.filter(pc.is_valid(replies["shared"])), buckets)
        change = np.zeros(len(pack.data) + 1, dtype=np.int32)
        slices = {bucket: a for bucket, a, _ in pack.bucket_slices(pack.piece_keys)}
        for reply in replies.filter(pc.is_valid(replies["entries"])).to_pylist():
            piece = np.frombuffer(reply["entries"], dtype=np.int32) + slices[reply["bucket"]]
            low, high = np.frombuffer(reply["lows"], dtype=np.int32), np.frombuffer(reply["highs"], dtype=np.int32)
            counts = pack.piece_counts[piece]
            run = pack.piece_runs[ranges(pack.piece_firsts[piece], counts)]
            later = pack.ids[pack.docs[run]] > np.repeat(np.frombuffer(reply["owners"], dtype=np.int64), counts)
            np.add.at(change, (pack.starts[run] + np.repeat(low, counts))[later], 1)
            np.add.at(change, (pack.starts[run] + np.repeat(high, counts))[later] + length, -1)
        begins_at = {bucket: a for bucket, a, _ in pack.window_slices}
        for reply in replies.filter(pc.is_valid(replies["windows"])).to_pylist():
            window = np.frombuffer(reply["windows"], dtype=np.int32) + begins_at[reply["bucket"]]
            counts = pack.window_counts[window]
            at = pack.window_at[ranges(pack.window_firsts[window], counts)]
            at = at[pack.ids_at(at) > np.repeat(np.frombuffer(reply["owners"], dtype=np.int64), counts)]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        if whole_characters and len(gone):
            heads = np.flatnonzero((pack.data & 0xC0) != 0x80)
            heads = heads if len(heads) and heads[0] == 0 else np.append(0, heads)
            gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.append(heads, len(gone))))
        before = np.append(0, np.cumsum(gone))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = pack.offsets[:-1][pack.offsets[:-1] < len(gone)]
        begins[edge] = gone[edge]
        spans = np.append(0, np.cumsum(begins))
        rest = pack.data[~gone]
        remaining = pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer((pack.offsets - before[pack.offsets]).astype(np.int64)), pa.py_buffer(rest)])
        return pa.table({
            "id": pack.rows["id"], "carried": pack.rows["carried"], "n_bytes": np.diff(pack.offsets),
            "n_removed": np.diff(before[pack.offsets]), "n_spans": np.diff(spans[pack.offsets]), "remaining": remaining.cast(pa.binary()),
        })

    anchor_lists = texts.applyInArrow(anchors, "bucket long, pack long, anchors binary, repeated binary, heavy binary, volumes binary")
    shared = anchor_lists.groupBy("bucket").applyInArrow(_shared_anchors, "pack long, bucket long, shared binary, frequent binary")
    piece_lists = texts.cogroup(shared.groupBy("pack")).applyInArrow(
        pieces, "bucket long, pack long, anchors binary, sizes binary, firsts binary, lasts binary, bytes binary, windows binary"
    )

    def bucket_owners(rows: pa.Table) -> pa.Table:
        single = pc.is_valid(rows["windows"])
        found = [answer(part) for part, answer in ((rows.filter(pc.invert(single)), lambda part: _piece_owners(part, length)), (rows.filter(single), _window_owners)) if part.num_rows]
        whole = pa.concat_tables(found, promote_options="default")
        return pa.table({k: whole[k] if k in whole.column_names else pa.nulls(whole.num_rows, pa.binary()) for k in ("pack", "bucket", "entries", "lows", "highs", "owners", "windows")})

    owners = piece_lists.groupBy("bucket").applyInArrow(
        bucket_owners, "pack long, bucket long, entries binary, lows binary, highs binary, owners binary, windows binary"
    )
    replies = shared.unionByName(owners, allowMissingColumns=True)
    result = texts.cogroup(replies.groupBy("pack")).applyInArrow(
        cut, StructType([packed.schema["id"], packed.schema["carried"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("remaining", "binary")
    )
    return result.select("id", *[F.col("carried")[c].alias(c) for c in others], "n_bytes", "n_removed", "n_spans", "remaining")


__all__ = ["remove_repeated_spans", "suffix_order", "interval_starts", "earliest_owners"]
