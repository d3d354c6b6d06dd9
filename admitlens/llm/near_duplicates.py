"""Near-duplicate documents with an LSH forest over MinHash signatures.

1. Every document becomes its set of word shingles, a MinHash signature and a
   fingerprint of the set.  Documents with equal sets are one representative.
2. The signature is read in several orders (rotations), and each order is sorted.
   Neighbours whose longest common prefix has at least ``MIN_DEPTH`` values are
   candidates; candidates joined over all orders form regions.
3. Within a region of up to ``REGION_DOCS`` documents the full shingle sets are
   compared; a long text counts as several documents.  A denser region goes
   deeper: its documents are sorted by ``DEEP_LABEL`` values in ``DEEP_ORDERS``
   orders, so that those with the longest common prefixes are compared first.
   Links between the components found so far are then searched exactly: two
   similar sets share one of their rarest shingles, so only documents that share
   one with another component are left.  These are compared in full, in pairs of
   bounded blocks.
4. Links confirmed on full sets give the components.

With the defaults a pair at similarity 0.85 misses every order with
probability 5e-7 (at 0.80: 5e-5).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm import text_arrays as ta
from admitlens.llm.tables import connected_components, stored

MIN_DEPTH = 5
ORDERS = 25
DEEP_ORDERS = 8
DEEP_LABEL = 16
REGION_DOCS = 2048
DOC_SHINGLES = 2048
SAMPLED_DOCS = 4096
FREQUENT_SHINGLES = 100_000
_FACTORS = np.random.default_rng(7).integers(0, 2**31, MIN_DEPTH * ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its word shingles, A-Z lower-cased."""
    for _, data, offsets in ta.text_chunks(column):
        starts, ends, first = ta.word_spans(data, offsets)
        words = ta.word_hashes(data, starts, ends, ta.FOLDED_CODES)
        for low, high in zip(first[:-1], first[1:], strict=True):
            yield np.unique(ta.shingle_hashes(words[low:high], shingle_words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set, one per hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(lowest, (values[at : at + 2048, None] * _FACTORS).min(axis=0), out=lowest)
    return lowest


def order_labels(values: np.ndarray, orders: int = ORDERS, step: int = MIN_DEPTH, depth: int = MIN_DEPTH) -> list[bytes]:
    """The first ``depth`` values of each signature order as sortable bytes; an order begins ``step`` values after the one before."""
    turned = np.tile(values, 2).astype(">u4").tobytes()
    return [turned[4 * step * k :][: 4 * depth] for k in range(orders)]


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            counts, high, low, labels = [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                counts.append(len(shingles))
                high.append(int(ta.mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
                low.append(int(ta.mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
                labels.append(order_labels(signature(shingles)) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(labels, pa.list_(pa.binary()))],
                names=["id", "n_shingles", "set_high", "set_low", "labels"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(
        sketch, f"id {kind}, n_shingles long, set_high long, set_low long, labels array<binary>"
    )


def prefix_neighbours(sketches: DataFrame, kind: str) -> DataFrame:
    """Candidate links (``a``, ``b``) from the sorted signature orders of ``sketches`` (``id``, ``labels``).

    Every task scans one range of an order.  Documents in a row whose labels agree
    are linked with the first of them.  A row that may go on in the next range is
    also returned under its label, and the few such rows of all ranges are joined.
    """

    def scan(batches):
        last = head = None
        for batch in (b for b in batches if b.num_rows):
            labels = pa.table({"order": batch.column(1), "label": batch.column(2)})
            same = np.append(False, pc.and_(*(pc.equal(c.slice(1), c.slice(0, len(c) - 1)) for c in batch.columns[1:3])).to_numpy(zero_copy_only=False))
            if last is not None:
                same[0] = labels.slice(0, 1).to_pylist()[0] == last
            begins = np.flatnonzero(~same)
            at = np.cumsum(~same)
            heads = pa.concat_arrays([pa.array([head], batch.column(0).type), batch.column(0).take(pa.array(begins))])
            firsts = heads.take(pa.array(at))
            edge = np.zeros(batch.num_rows, dtype=bool)
            edge[0] = last is None
            linked = pa.array(same | edge)
            shown = pc.if_else(pa.array(edge), batch.column(2), pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), firsts, batch.column(1), shown], names=["a", "b", "order", "label"]).filter(linked)
            last, head = labels.slice(batch.num_rows - 1).to_pylist()[0], firsts[-1].as_py()
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"a": head, "b": head, **last}], schema=pa.schema([("a", heads.type), ("b", heads.type), ("order", pa.int32()), ("label", pa.binary())]))

    ranges = sketches.select("id", F.posexplode("labels").alias("order", "label")).repartitionByRange("order", "label", "id")
    found = stored(
        ranges.sortWithinPartitions("order", "label", "id").mapInArrow(scan, f"a {kind}, b {kind}, order int, label binary"), "prefix_neighbours"
    )
    ends = found.where("label IS NOT NULL")
    onward = ends.join(ends.groupBy("order", "label").agg(F.min("b").alias("first")), ["order", "label"]).select("b", "first")
    return found.select("a", "b").union(onward)


def _doc_slices(sizes: np.ndarray, docs: int) -> list[tuple[int, int]]:
    """Runs of consecutive sets that count as about ``docs`` documents each."""
    part = np.cumsum(np.maximum(1, sizes / DOC_SHINGLES)) // docs
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(sizes)]])
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by similarity of at least ``percent`` / 100.

    A search from set to set: each set is compared in full with all sets not
    reached yet, so every component is found while dense groups shrink fast.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(codes) + 1, dtype=np.uint8)
    waiting, waiting_codes, found, queue = np.arange(len(sets)), codes, [], []
    while len(waiting):
        if not queue:
            queue.append(int(waiting[0]))
            waiting, waiting_codes = waiting[1:], waiting_codes[sizes[waiting[0]] :]
            continue
        own = queue.pop()
        mine = codes[bounds[own] : bounds[own + 1]]
        marked[mine] = 1
        begins = np.concatenate([[0], np.cumsum(sizes[waiting])[:-1]])
        common = np.add.reduceat(marked[waiting_codes], begins, dtype=np.int64)
        marked[mine] = 0
        linked = 100 * common >= percent * (sizes[own] + sizes[waiting] - common)
        if linked.any():
            found += [(own, int(other)) for other in waiting[linked]]
            queue += waiting[linked].tolist()
            waiting_codes = waiting_codes[np.repeat(~linked, sizes[waiting])]
            waiting = waiting[~linked]
    return found


def joining_links(sets: list[np.ndarray], components: np.ndarray, split: int, percent: int) -> list[tuple[int, int]]:
    """Links that join different ``components`` (a number per set) over a similarity of at least ``percent`` / 100.

    The first ``split`` sets are compared with the others; with 0 all are compared with each other.
    """
    sizes, components = np.array([len(s) for s in sets]), components.copy()
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked, found = np.zeros(len(codes) + 1, dtype=np.uint8), []
    for own in range(split or len(sets) - 1):
        begin = max(own + 1, split)
        if (components[begin:] == components[own]).all():
            continue
        mine = codes[bounds[own] : bounds[own + 1]]
        marked[mine] = 1
        common = np.add.reduceat(marked[codes[bounds[begin] :]], bounds[begin:-1] - bounds[begin], dtype=np.int64)
        marked[mine] = 0
        linked = 100 * common >= percent * (sizes[own] + sizes[begin:] - common)
        for other in begin + np.flatnonzero(linked):
            if components[other] != components[own]:
                found.append((own, int(other)))
                components[components == components[other]] = components[own]
    return found


def prefix_lengths(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's first shingles are sure to meet a similar set, in an order common to all sets.

    Of two similar sets, the first number of the smaller one's shingles and the
    second number of the larger one's have a shingle in common.
    """
    return size + 1 + -2 * percent * size // (100 + percent), size + 1 + -percent * size // 100


def _sets(column: pa.Array) -> list[np.ndarray]:
    flat, bounds = column.values.to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _link_table(ids: pa.Array, found: list[tuple[int, int]]) -> pa.Table:
    left, right = ([pair[k] for pair in found] for k in (0, 1))
    return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})


def _plain(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks != 1 else column.chunk(0)


def _neighbour_links(dense: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links within large regions between neighbours in sorted signature orders: most of them, not all."""

    def labelled(batches):
        for batch in batches:
            labels = [order_labels(signature(s), DEEP_ORDERS, 3 * MIN_DEPTH, DEEP_LABEL) for s in _sets(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.list_(pa.binary()))], names=["id", "region", "shingles", "labels"])

    def compare(batches):
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for low, high in _doc_slices(batch.column(1).value_lengths().to_numpy(), REGION_DOCS // 2):
                part = rows.slice(low, high - low)
                both = pa.concat_tables([kept, part]) if kept is not None else part
                yield from _link_table(_plain(both["id"]), spanning_links(_sets(_plain(both["shingles"])), percent)).to_batches()
                kept = part

    orders = (
        dense.select("id", "region", "shingles")
        .mapInArrow(labelled, f"id {kind}, region {kind}, shingles array<long>, labels array<binary>")
        .select("id", "region", "shingles", F.posexplode("labels").alias("order", "label"))
    )
    ordered = stored(orders, "signature_orders").repartitionByRange("order", "region", "label", "id")
    return ordered.sortWithinPartitions("order", "region", "label", "id").select("id", "shingles").mapInArrow(compare, f"a {kind}, b {kind}")


def _open_documents(dense: DataFrame, kind: str, percent: int) -> DataFrame:
    """Documents of large regions that can have a link to another component: ``id``, ``region``, ``component``, ``docs``.

    Shingles frequent in a sample come last in the common order.  The order decides
    how many documents are left, never whether a link is found.
    """
    sample = dense.where(F.pmod(F.xxhash64("id"), F.lit(-(-dense.count() // SAMPLED_DOCS))) == 0)
    counted = sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow().sort_by("shingle")
    frequent, times = np.append(top["shingle"].to_numpy(), np.iinfo(np.int64).max), np.append(top["n"].to_numpy(), 0)

    def begin(batches):
        for batch in batches:
            firsts, smaller = [], []
            for shingles in _sets(batch.column(3)):
                shingles = shingles.view(np.int64)
                at = np.searchsorted(frequent, shingles)
                order = np.lexsort((shingles, np.where(frequent[at] == shingles, times[at], 0)))
                short, long = prefix_lengths(len(shingles), percent)
                firsts.append(shingles[order[:long]])
                smaller.append(short)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(firsts, pa.list_(pa.int64())), pa.array(smaller, pa.int32()), batch.column(4)],
                names=["id", "region", "component", "firsts", "short", "docs"],
            )

    begun = dense.select("id", "region", "component", "shingles", "docs").mapInArrow(
        begin, f"id {kind}, region {kind}, component {kind}, firsts array<long>, short int, docs double"
    )
    entries = stored(
        begun.select("id", "region", "component", "docs", "short", F.posexplode("firsts").alias("place", "shingle")).withColumn("early", F.col("place") < F.col("short")).drop("place", "short"),
        "rare_shingles",
    )
    early = F.when(F.col("early"), F.col("component"))
    met = (
        entries.groupBy("region", "shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(early).alias("early_low"), F.max(early).alias("early_high"))
        .where("low < high AND early_low IS NOT NULL").drop("low", "high")
    )
    return (
        entries.join(met, ["region", "shingle"]).where("early OR early_low != component OR early_high != component")
        .select("id", "region", "component", "docs").distinct()
    )


def _joining_links(dense: DataFrame, kind: str, percent: int) -> DataFrame:
    """All links that join different components within large regions, from comparing blocks of documents in pairs.

    A component larger than a block has blocks of its own, which are not compared with each other.
    """
    block_docs = REGION_DOCS // 2
    documents = stored(_open_documents(dense, kind, percent), "open_documents")
    members = documents.groupBy("region", "component").agg(F.sum("docs").alias("members"))
    rest = members.groupBy("region").agg(F.sum(F.when(F.col("members") <= block_docs, F.col("members"))).alias("rest"))
    large = F.col("members") > block_docs
    part = F.when(large, F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / block_docs))).otherwise(F.pmod(F.xxhash64("component"), F.ceil(F.col("rest") / block_docs)))
    placed = stored(
        documents.join(members.join(rest, "region"), ["region", "component"])
        .select("id", "region", "component", F.when(large, F.col("component")).alias("whole"), part.alias("part"))
        .withColumn("block", F.xxhash64(F.col("whole").isNull(), "whole", "part")),
        "blocks",
    )
    blocks = placed.groupBy("region").agg(F.collect_set(F.struct("block", "whole")).alias("others"))
    pairs = (
        placed.join(dense.select("id", "shingles"), "id").join(blocks, "region")
        .select("id", "region", "component", "shingles", "block", "whole", F.explode("others").alias("other"))
        .where("whole IS NULL OR other.whole IS NULL OR whole != other.whole")
        .select("id", "region", "component", "shingles", "block", F.least("block", "other.block").alias("low"), F.greatest("block", "other.block").alias("high"))
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("id", "ascending")])
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        split = int((rows["block"].to_numpy() == low).sum()) if low != high else 0
        components = _plain(rows["component"]).dictionary_encode().indices.to_numpy()
        return _link_table(_plain(rows["id"]), joining_links(_sets(_plain(rows["shingles"])), components, split, percent))

    return pairs.groupBy("region", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def _dense_links(dense: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links that connect all similar documents of regions too large for one comparison."""
    near = stored(_neighbour_links(dense, kind, percent).where("a != b"), "neighbour_links")
    joined = dense.join(connected_components(near), "id", "left").withColumn("component", F.coalesce("component", "id"))
    return near.union(_joining_links(stored(joined, "dense_sets"), kind, percent))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets are at least ``percent`` / 100 similar (Jaccard).

    ``documents`` has ``id`` and ``text``.  Returns one row per input row:
    ``id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest
    id reachable over links, its own included.  A text without words has an
    empty set and is linked with nothing.  A text shorter than a shingle is one
    shingle.  Rows with equal ids are one document.  A row without an id takes
    no part; its ``component_id`` is null.
    """
    kind = documents.schema["id"].dataType.simpleString()
    sketches = stored(_sketches(documents, shingle_words), "sketches")
    own_set = ["n_shingles", "set_high", "set_low"]
    sets = sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(*own_set).agg(F.min("id").alias("representative"))
    distinct = sketches.join(sets.select(F.col("representative").alias("id")), "id", "left_semi")
    regions = connected_components(prefix_neighbours(distinct, kind)).withColumnRenamed("component", "region")

    def with_shingles(batches):
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(4), shingle_words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.list_(pa.int64()))], names=["id", "region", "docs", "n_docs", "shingles"])

    docs = F.greatest(F.lit(1.0), F.col("n_shingles") / DOC_SHINGLES).alias("docs")
    members = stored(regions.join(sketches.select("id", docs).dropDuplicates(["id"]), "id"), "regions")
    sized = members.join(members.groupBy("region").agg(F.sum("docs").alias("n_docs")), "region")
    compared = stored(
        # Texts are shuffled at every size: a plan that broadcasts small regions would change with the data.
        documents.select("id", "text").hint("merge").join(sized, "id").select("id", "region", "docs", "n_docs", "text")
        .mapInArrow(with_shingles, f"id {kind}, region {kind}, docs double, n_docs double, shingles array<long>")
        .where(F.size("shingles") > 0),
        "region_sets",
    )

    def compare_region(rows: pa.Table) -> pa.Table:
        return _link_table(_plain(rows["id"]), spanning_links(_sets(_plain(rows["shingles"])), percent))

    small = compared.where(F.col("n_docs") <= REGION_DOCS).select("id", "region", "shingles")
    links = small.groupBy("region").applyInArrow(compare_region, f"a {kind}, b {kind}")
    dense = compared.where(F.col("n_docs") > REGION_DOCS)
    if not dense.isEmpty():
        links = links.union(_dense_links(dense, kind, percent))
    components = connected_components(links.where("a != b")).withColumnRenamed("id", "representative")
    groups = (
        sets.join(components, "representative", "left")
        .select(*own_set, F.coalesce("component", "representative").alias("component_id"))
    )
    known = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sketches.join(groups, own_set, "left").select("id", "n_shingles", known.alias("component_id"))


__all__ = ["near_duplicates", "shingle_sets", "signature", "order_labels", "prefix_neighbours", "spanning_links", "joining_links", "prefix_lengths"]
