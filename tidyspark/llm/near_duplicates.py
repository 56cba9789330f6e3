"""Near-duplicate documents by the exact Jaccard similarity of word shingles.

1. A document becomes its set of shingle hashes. Equal sets become one node.
2. The hash range is cut into more parts than two similar sets can have
   differences, so some part must be equal in both. Sets of a size band that
   agree in a part are candidates; unrelated documents practically never do.
3. Each set is compared with the most central one of every group it is in. Only
   groups that these links do not connect are compared further, in tiles of
   bounded size. Differing bits of small bitmaps bound the overlap from above;
   sets that may still have a partner get the exact intersection.
4. Links that pass give the components.

No step gathers a group in one task, and none lists all pairs of a group: sets
that are linked already are not compared again. Groups are not joined into larger
ones: chance agreements would chain most of a large corpus together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.components import components
from tidyspark.llm.staging import written
from tidyspark.llm.words import LOWER, mix, slices, words_of

# A pair at the very limit of similarity agrees in a given part with a chance of
# 0.37, so 48 parts miss it once in four thousand million times.
PARTS = 48
# With so few parts, the only equal one may be empty in both sets; those sets are
# matched by their least shingles as well.
FEW_PARTS = 24
BITS = 4  # of a bitmap for each shingle, at least
BLOCK = 256  # sets on each side of a tile, on average at most


def _number(x: int) -> np.uint64:
    return np.uint64(x & (1 << 64) - 1)


@cache
def _band_starts(percent: int) -> np.ndarray:
    """Least set size of each band; similar sets lie in the same or adjacent bands."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@cache
def _tile(band: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of parts for pairs whose smaller set is in ``band``, the bounds
    of the parts in use, and a number to mark each of them with."""
    parts = int(_band_starts(percent)[band + 1] - 1) * (100 - percent) // percent + 1
    used = min(parts, PARTS)
    bounds = np.array([_number((k << 64) // parts) for k in range(used)] + [_number(min((used << 64) // parts, (1 << 64) - 1))], np.uint64)
    return parts, bounds, mix(np.arange(used, dtype=np.uint64) + _number(band * 1_000_003 + 17))


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar, unequal sets (sorted hashes) share at least one."""
    band = int(np.searchsorted(_band_starts(percent), len(found), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
    out = []
    for b in (band, band - 1):
        if b < 0 or (tile := _tile(b, percent))[0] == 1:  # no difference allowed
            continue
        parts, bounds, marks = tile
        cut = np.searchsorted(found, bounds)
        if len(bounds) == parts + 1:
            cut[-1] = len(found)
        full = cut[1:] > cut[:-1]
        out.append(mix((sums[cut[1:]] - sums[cut[:-1]] + marks)[full]))
        if parts <= FEW_PARTS and not full.all():
            least = found[: len(found) * (100 - percent) // 100 + 1]
            out.append(mix(mix(marks[~full] + np.uint64(1))[:, None] + least).ravel())
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text. A text of fewer words is one
    shingle; one without words has none."""
    words = words_of(texts, LOWER)
    hashes = words.runs(size)[0]
    short = {k: words.runs(k)[0] for k in set(words.counts[words.counts < size].tolist()) - {0}}
    for a, n in zip(words.first.tolist(), words.counts.tolist()):
        yield np.unique(hashes[a : a + n - size + 1]) if n >= size else short[n][a : a + 1] if n else hashes[:0]


def _digest(found: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(found ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def _lists(values: list[np.ndarray], type_: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type_))


def _sketch(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets need their signatures once; forgetting only repeats them
        for batch in batches:
            for some in slices(batch):
                counts, digests, keys = [], [], []
                for found in shingle_sets(some.column("text"), size):
                    digest = _digest(found) if len(found) else None
                    counts.append(len(found))
                    digests.append(digest)
                    keys.append(signatures(found, percent) if len(found) and digest not in seen else found[:0])
                    if len(seen) > 1_000_000:
                        seen.clear()
                    seen.add(digest)
                yield pa.record_batch([some.column("row"), some.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.int64()),
                                       _lists(keys, pa.int64())], ["row", "doc_id", "n_shingles", "node", "keys"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"row bigint, doc_id {id_type}, n_shingles bigint, node bigint, keys array<bigint>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``node``, the shingles and their bitmap for documents that stand for a node."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                found = list(shingle_sets(some.column("text"), size))
                yield pa.record_batch([some.column("node"), _lists(found, pa.int64()), _lists([bitmap(f) for f in found], pa.int64())], ["node", "shingles", "bits"])

    return docs.select("node", "text").mapInArrow(read, "node bigint, shingles array<bigint>, bits array<bigint>")


def _arrays(column: pa.Array) -> list[np.ndarray]:
    flat, offsets = column.flatten().to_numpy().view(np.uint64), column.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0])] if len(column) else []


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets (sorted hashes) are similar enough, by exact intersection."""
    both = np.sort(np.concatenate([x, y]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(x) + len(y) - common)


def bitmap(found: np.ndarray) -> np.ndarray:
    """Bits that the shingles set, in a number of 64-bit words that is a power of two."""
    bits = np.zeros(max(64, 1 << (BITS * len(found) - 1).bit_length()), bool)
    bits[found & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def folded(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps brought to the length of the shortest."""
    least = min(len(m) for m in maps)
    return np.stack([np.bitwise_or.reduce(m.reshape(-1, least), axis=0) for m in maps])


def maybe_similar(maps: np.ndarray, sizes: np.ndarray, i: int, other: np.ndarray, percent: int) -> np.ndarray:
    """Those of the sets ``other`` whose bitmaps do not rule out that they are similar to set ``i``."""
    apart = np.bitwise_count(maps[i] & ~maps[other]).sum(axis=1, dtype=np.int64)  # shingles that the other surely lacks
    apart_too = np.bitwise_count(~maps[i] & maps[other]).sum(axis=1, dtype=np.int64)
    most = np.minimum(sizes[i] - apart, sizes[other] - apart_too)
    return other[100 * most >= percent * (sizes[i] + sizes[other] - most)]


def tile_links(nodes: np.ndarray, sets: list[np.ndarray], maps: np.ndarray, group: np.ndarray, first: np.ndarray, second: np.ndarray, percent: int
               ) -> list[tuple[int, int]]:
    """Links between the sets at ``first`` and those at ``second`` that join
    what neither ``group`` nor an earlier link has joined."""
    sizes, group = np.array([len(s) for s in sets]), group.copy()
    links = []
    for i in first.tolist():
        for j in maybe_similar(maps, sizes, i, second[group[second] != group[i]], percent).tolist():
            if group[i] != group[j] and similar(sets[i], sets[j], percent):
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def _with_hub(met: DataFrame) -> DataFrame:
    """Name the ``hub`` of each group ``key``: the set that meets the most others in all its groups."""
    weight = met.groupBy("node").agg(F.sum("sets").alias("weight"))
    hubs = met.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    return met.join(hubs, "key").select("key", "node", F.col("hub.node").alias("hub"))


def _similar_pairs(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(x, y, percent) for x, y in zip(_arrays(batch.column("one")), _arrays(batch.column("other")))]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a bigint, b bigint")


def tiles(met: DataFrame, linked: DataFrame) -> DataFrame:
    """What is left to compare once every ``node`` has met the ``hub`` of each
    group ``key`` it is in and ``linked`` holds the similar pairs.

    A group whose other sets are all connected is done. The rest is cut into
    blocks; sets connected with the hub meet only those that are not. Returns the
    sets of each tile with their block and ``root``, equal for connected sets."""
    roots = written(components(linked), "roots")
    root = lambda name: roots.select(F.col("id").alias(name), F.col("component").alias(f"{name}_root"))
    members = met.where("node != hub").join(root("node"), "node", "left").join(root("hub"), "hub", "left").select(
        "key", "node", F.coalesce("node_root", "node").alias("root"), F.coalesce(F.col("node_root") == F.col("hub_root"), F.lit(False)).alias("joined"))
    groups = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.count_if("joined").alias("n_joined"),
                                        F.expr("bit_xor(xxhash64(node))").alias("content")).where("low < high")
    groups = groups.groupBy("content", "n").agg(F.min_by(F.struct("key", "n_joined"), "key").alias("g")).select("n", "g.*")  # equal groups once
    small = F.col("n") <= BLOCK
    groups = groups.select("key", F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("n_joined")) / BLOCK)).alias("open"),
                           F.when(small, 0).otherwise(F.ceil(F.col("n_joined") / BLOCK)).alias("done"))
    second = F.col("joined") & (F.col("done") > 0)
    place = F.xxhash64("node")
    block = F.when(second, F.col("open") + F.pmod(place, F.greatest("done", F.lit(1)))).otherwise(F.pmod(place, "open"))
    meets = F.sequence(F.lit(0).cast("bigint"), F.when(second, F.col("open")).otherwise(F.col("open") + F.col("done")) - 1)
    placed = members.join(groups, "key").select("key", "node", "root", block.alias("block"), F.explode(meets).alias("other"))
    return placed.select("key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "node", "root")


def _sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = tile.column("block").to_numpy()
    return np.flatnonzero(block == tile.column("first")[0].as_py()), np.flatnonzero(block == tile.column("second")[0].as_py())


def _links(sets: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links within groups, enough to connect whatever is similar."""
    with_hub = written(_similar_pairs(sets, met.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), percent), "linked_with_hub")

    def with_partner(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        (first, second), root, sizes = _sides(tile), tile.column("root").to_numpy(), tile.column("size").to_numpy()
        maps, found = folded(_arrays(tile.column("bits").chunk(0))), np.zeros(len(tile), bool)
        for i in first.tolist():
            near = maybe_similar(maps, sizes, i, second[root[second] != root[i]], percent)
            found[near] = True
            found[i] |= len(near) > 0
        return tile.select(["key", "first", "second", "block", "node", "root"]).filter(pa.array(found))

    def within(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        found = tile_links(tile.column("node").to_numpy(), _arrays(tile.column("shingles").chunk(0)), folded(_arrays(tile.column("bits").chunk(0))),
                           tile.column("root").to_numpy(), *_sides(tile), percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    tile = ["key", "first", "second"]
    maps = sets.select("node", "bits", F.size("shingles").cast("bigint").alias("size"))
    left = tiles(met, with_hub)
    left = written(left.join(maps, "node").groupBy(tile).applyInArrow(with_partner, left.schema), "tiles")
    rest = left.join(sets, "node").groupBy(tile).applyInArrow(within, "a bigint, b bigint")
    return with_hub.unionByName(rest)


def row_key(id_column: str, text_column: str):
    """Names a row by its content, also where ids repeat or are null."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near-duplicates of each document.

    Two documents are linked when their sets of ``words``-word shingles (A-Z in
    lower case) have a Jaccard similarity of ``percent`` hundredths or more; a
    group is what links connect. Returns one row per document with ``row`` (see
    ``row_key``), ``doc_id``, ``n_shingles``, ``component`` (null without words)
    and ``component_id``, the least id of the group. Null and empty texts have
    no shingles and stay alone. Other columns are not read."""
    keyed = docs.select(row_key(id_column, text_column).alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketch = written(_sketch(keyed, words, percent), "sketches")
    keys = sketch.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("sets"), F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = written(keys.join(shared, "key").select("key", "node", "sets").distinct(), "candidates")
    met = written(_with_hub(met), "groups")
    stands = sketch.groupBy("node").agg(F.min("row").alias("row")).join(met.select("node").distinct(), "node")
    sets = written(_sets(keyed.join(stands, "row").dropDuplicates(["node"]), words), "shingle_sets")
    joined = components(_links(sets, met, percent))
    result = sketch.select("row", "doc_id", "n_shingles", "node").join(joined, F.col("node") == F.col("id"), "left")
    result = result.withColumn("component", F.coalesce("component", "node"))
    least = result.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (result.join(least, "component", "left")
            .select("row", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")))
