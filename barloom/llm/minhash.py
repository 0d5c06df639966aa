"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. A scan hashes each text's shingles, keeps the minimum of every hash function, and packs
   two low bits of each minimum into a signature. Texts with equal shingle sets are one
   node from here on, so groups of exact copies cost nothing.
2. Nodes that agree in a band of minima meet in a task. Equal signature bits, corrected for
   chance agreement, estimate their similarity; pairs five standard errors below the
   threshold are dropped, the others form clusters.
3. The texts of clusters are read again, and links are confirmed on their full sets.

Buckets and clusters beyond a size that fits a task are dealt out as pairs of parts, so
every pair is still compared. No pair lists are written, only each node's root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .graph import components, linked_nodes, sized
from .textscan import Words, blocks, mix, random_words, shingles, utf8

FUNCTIONS = 128
BAND_ROWS = 3
#: Nodes of one bucket compared in one task; a larger bucket is dealt out in parts.
BUCKET_NODES = 4096
#: Shingles of one cluster held by one task (8 bytes each), likewise.
CLUSTER_SHINGLES = 4_000_000
_ODD_BITS = np.uint64(0x5555555555555555)
_SKETCH = ("row_key long, doc_id long, n_shingles long, node long, bands array<long>, "
           "s0 long, s1 long, s2 long, s3 long")
_SIGNATURE = ["s0", "s1", "s2", "s3"]


def band_count(threshold: float) -> int:
    """Bands that miss a pair at the threshold once in 100,000 times at most."""
    return int(np.ceil(np.log(1e-5) / np.log1p(-threshold ** BAND_ROWS)))


def least_matches(threshold: float) -> float:
    """Equal 2-bit minima below which a pair lies five standard errors under the threshold."""
    chance = 0.25 + 0.75 * threshold
    return FUNCTIONS * chance - 5 * np.sqrt(FUNCTIONS * chance * (1 - chance))


def text_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: its shingles' hashes, and where each text's begin."""
    data, offsets = utf8(column)
    for first, last in blocks(offsets):
        words = Words(data[offsets[first]:offsets[last]],
                      offsets[first:last + 1] - offsets[first])
        yield shingles(words, width)


def set_hash(members: np.ndarray) -> np.uint64:
    """One hash of a set of distinct hashes, whatever their order."""
    return mix(np.array([mix(members).sum(dtype=np.uint64)
                         + np.uint64(len(members))], np.uint64))[0]


def sketch_block(h: np.ndarray, at: np.ndarray, bands: int) -> dict[str, np.ndarray]:
    """Distinct counts, set hashes, band keys and packed signatures of a block's texts."""
    n = len(at) - 1
    some = at[:-1] < at[1:]
    begin = at[:-1][some]
    out = {"n": np.zeros(n, np.int64), "node": np.zeros(n, np.uint64), "some": some,
           "bands": np.zeros((n, bands), np.uint64), "packed": np.zeros((n, 4), np.uint64)}
    for i in np.flatnonzero(some):
        members = np.unique(h[at[i]:at[i + 1]])
        out["n"][i], out["node"][i] = len(members), set_hash(members)
    if not len(begin):
        return out
    factors = random_words(FUNCTIONS, 3) | np.uint64(1)
    for k in range(FUNCTIONS):
        least = mix(np.minimum.reduceat(h * factors[k], begin))
        out["packed"][some, k // 32] |= (least & np.uint64(3)) << np.uint64(2 * (k % 32))
        if k < bands * BAND_ROWS:
            out["bands"][some, k // BAND_ROWS] += mix(least + np.uint64(k))
    return out


def _sketcher(width: int, bands: int):
    def run(batches):
        for batch in batches:
            parts = [sketch_block(h, at, bands) for h, at in text_sets(batch["text"], width)]
            if not parts:
                continue
            got = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
            n = len(got["n"])
            signed = {"node": got["node"].view(np.int64)}
            signed |= {f"s{i}": np.ascontiguousarray(got["packed"][:, i]).view(np.int64)
                       for i in range(4)}
            keys = pa.ListArray.from_arrays(
                np.arange(0, n * bands + 1, bands, dtype=np.int32),
                np.ascontiguousarray(got["bands"]).reshape(-1).view(np.int64))
            arrays = [batch["row_key"], batch["doc_id"], pa.array(got["n"]),
                      pa.array(signed["node"], mask=~got["some"]), keys]
            arrays += [pa.array(signed[f"s{i}"]) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                arrays, names=["row_key", "doc_id", "n_shingles", "node", "bands", *_SIGNATURE])
    return run


def similar_in_runs(key: np.ndarray, node: np.ndarray, packed: np.ndarray,
                    matches: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within runs of equal keys whose signatures agree often enough, as each linked
    node and its root. All runs advance together: pass k compares rows k places apart."""
    a, b = [], []
    left = np.arange(len(key))
    for lag in range(1, len(key)):
        left = left[left + lag < len(key)]
        left = left[key[left] == key[left + lag]]
        if not len(left):
            break
        x = packed[left] ^ packed[left + lag]
        differ = np.bitwise_count((x | (x >> np.uint64(1))) & _ODD_BITS).sum(axis=1)
        near = left[FUNCTIONS - differ >= matches]
        a.append(node[near])
        b.append(node[near + lag])
        if sum(map(len, a)) > 1_000_000:
            a, b = ([x] for x in linked_nodes(np.concatenate(a), np.concatenate(b)))
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return linked_nodes(np.concatenate(a), np.concatenate(b))


def _bucket_links(matches: float, limit: int | None):
    """Over rows sorted by band key: (a, b, null) links, and (node, null, key) for each node
    of a bucket that has more than ``limit``."""
    names = ["key", "node", *_SIGNATURE]

    def rows(table, deferred):
        n = table.num_rows
        if deferred:
            columns = [table["node"], pa.nulls(n, pa.int64()), table["key"]]
            columns += [table[s] for s in _SIGNATURE]
        else:
            key, node = (table[c].to_numpy() for c in ("key", "node"))
            packed = np.stack([table[s].to_numpy().view(np.uint64) for s in _SIGNATURE], 1)
            a, b = similar_in_runs(key, node, packed, matches)
            columns = [pa.array(a), pa.array(b)] + [pa.nulls(len(a), pa.int64())] * 5
        return pa.Table.from_arrays(columns, names=["a", "b", "key", *_SIGNATURE]).to_batches()

    def run(batches):
        held, held_rows, hot = [], 0, None
        for batch in batches:
            held.append(batch)
            held_rows += batch.num_rows
            if held_rows < 200_000 and not (limit and held_rows > limit and hot is not None):
                continue
            table = pa.Table.from_batches(held).select(names)
            key = table["key"].to_numpy()
            begin, end = 0, int(np.searchsorted(key == key[-1], True))
            if hot is not None:
                begin = int((key == hot).sum())
                yield from rows(table.slice(0, begin), True)
                end = max(begin, end)
            yield from whole(table.slice(begin, end - begin))
            rest = table.slice(end)
            hot = key[-1] if begin == len(key) else None
            if limit and rest.num_rows > limit:
                yield from rows(rest, True)
                hot, rest = key[-1], rest.slice(0, 0)
            held, held_rows = rest.to_batches(), rest.num_rows
        if held_rows:
            table = pa.Table.from_batches(held).select(names)
            begin = int((table["key"].to_numpy() == hot).sum()) if hot is not None else 0
            yield from rows(table.slice(0, begin), True)
            yield from whole(table.slice(begin))

    def whole(table):
        """Complete buckets; those beyond the limit are put off."""
        if not table.num_rows:
            return
        _, code, n = np.unique(table["key"].to_numpy(), return_inverse=True, return_counts=True)
        large = n[code] > limit if limit else np.zeros(len(code), bool)
        if large.any():
            yield from rows(table.filter(pa.array(large)), True)
            table = table.filter(pa.array(~large))
        yield from rows(table, False)
    return run


def dealt(rows: DataFrame, key: str, member: str, parts: DataFrame) -> DataFrame:
    """Each row once for every pair of parts that its part is in.

    ``parts`` (key, parts) says how many parts a key's rows are split into, by hash of
    ``member``. Rows of one (key, pair) meet in a task: every two rows of a key meet.
    """
    rows = rows.join(parts, key).withColumn(
        "part", F.expr(f"pmod(xxhash64({member}, 5), parts)"))
    return rows.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).withColumn(
        "pair", F.expr("least(part, other) * parts + greatest(part, other)")).drop("part", "other")


def linked_sets(nodes: np.ndarray, sets: list[np.ndarray],
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of nodes whose sets overlap by ``percent`` of their union, as node and root.

    One node at a time is compared with all others, through a sorted list of everyone's
    members. It ends when the nodes not yet compared are all linked already, so large
    groups of copies take few steps.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    root, waiting = np.arange(n), np.ones(n, bool)
    while True:
        groups, count = np.unique(root[waiting], return_counts=True)
        if len(groups) < 2 and not (waiting.all() and n > 1):
            break
        i = np.flatnonzero(waiting & (root == groups[np.argmin(count)]))[0]
        low, high = (np.searchsorted(members, sets[i], side) for side in ("left", "right"))
        runs = high - low
        at = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
        common = np.bincount(owner[at], minlength=n)
        near = 100 * common >= percent * (sizes[i] + sizes - common)
        joined = np.isin(root, root[near])
        root[joined] = root[joined].min()
        waiting[i] = False
    linked = root != np.arange(n)
    return nodes[linked], nodes[root[linked]]


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        held = table["members"].take(pa.array(first)).to_pylist()
        a, b = linked_sets(nodes, [np.frombuffer(x, np.uint64) for x in held], percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _full_sets(width: int):
    def run(batches):
        for batch in batches:
            nodes, held = [], []
            for h, at in text_sets(batch["text"], width):
                for i, j in zip(at[:-1], at[1:]):
                    members = np.unique(h[i:j])
                    held.append(members.tobytes())
                    nodes.append(set_hash(members))
            right = np.array(nodes, np.uint64).view(np.int64) == batch["node"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["cluster"], batch["node"], pa.array(held, pa.binary())],
                names=["cluster", "node", "members"]).filter(pa.array(right))
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by shingle sets that share ``percent`` of their union.

    ``docs`` needs doc_id and text. Returns one row per document: row_key (a hash of the
    text, which tells rows with one doc_id apart), doc_id, n_shingles (size of the set of
    distinct runs of ``width`` words), component_id (the smallest doc_id reachable over
    links), kept (doc_id = component_id) and component (a number that only the group has,
    null for empty sets). A text with fewer words has its whole sequence
    as its one shingle. Null texts and texts without words have an empty set, are linked
    with nothing and are kept. A null doc_id comes after all others: its row is kept only if
    its whole group has none. Repeated rows with the smallest doc_id of a group are all kept.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("text").alias("row_key"))
    bands, matches = band_count(percent / 100), least_matches(percent / 100)
    sketch = materialize(spark, docs.mapInArrow(_sketcher(width, bands), _SKETCH), "sketch")

    texts = sketch.where("node IS NOT NULL")
    nodes = (texts.select("node", "bands", *_SIGNATURE).dropDuplicates(["node"])
             .select(F.explode("bands").alias("key"), "node", *_SIGNATURE))
    found = "a long, b long, key long, s0 long, s1 long, s2 long, s3 long"
    links = materialize(
        spark, nodes.repartition("key").sortWithinPartitions("key")
        .mapInArrow(_bucket_links(matches, BUCKET_NODES), found), "bucket-links")
    put_off = links.where("key IS NOT NULL").select("key", F.col("a").alias("node"), *_SIGNATURE)
    parts = put_off.groupBy("key").agg(
        F.ceil(F.count("*") / (BUCKET_NODES // 2)).alias("parts"))
    in_parts = dealt(put_off, "key", "node", parts).withColumn("key", F.xxhash64("key", "pair"))
    in_parts = (in_parts.select("key", "node", *_SIGNATURE).repartition("key")
                .sortWithinPartitions("key").mapInArrow(_bucket_links(matches, None), found))
    near = links.where("key IS NULL").select("a", "b").union(in_parts.select("a", "b"))
    clusters = components(spark, near)

    sizes = texts.groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")).alias("of"),
        F.first("n_shingles").alias("n_shingles"))
    members = materialize(spark, sizes.join(clusters, "node").select(
        "node", F.col("component").alias("cluster"), "n_shingles",
        F.col("of.doc_id").alias("of_id"), F.col("of.row_key").alias("of_key")), "clusters")
    texts_of = docs.join(sized(members.drop("n_shingles")),
                         F.col("row_key").eqNullSafe(F.col("of_key"))
                         & F.col("doc_id").eqNullSafe(F.col("of_id")))
    sets = texts_of.select("text", "node", "cluster").mapInArrow(
        _full_sets(width), "cluster long, node long, members binary")
    parts = members.groupBy("cluster").agg(F.expr(
        f"CASE WHEN sum(n_shingles) > {CLUSTER_SHINGLES} "
        f"THEN ceil(2 * sum(n_shingles) / {CLUSTER_SHINGLES}) ELSE 1 END").alias("parts"))
    confirmed = (dealt(sets, "cluster", "node", parts).groupBy("cluster", "pair")
                 .applyInArrow(_confirm(percent), "a long, b long"))
    groups = components(spark, confirmed)

    least = (sizes.select("node", F.col("of.doc_id").alias("doc_id")).join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = least.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = materialize(spark, least.join(smallest, "component")
                          .select("node", "component_id", "component"), "groups")
    return (sketch.join(sized(of_node), "node", "left")
            .select("row_key", "doc_id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"), "component")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
