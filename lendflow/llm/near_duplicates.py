"""Exact near-duplicate groups: a Jaccard join on sets of five-word shingles, verified behind a count-vector R-tree.

Two texts are linked if their sets share at least three quarters of all their shingles. The join finds every link that
matters for the groups, in five steps:

1. Each text becomes a set of shingle hashes; equal sets are one node from here on.
2. If two sets are linked, they share one of the rarest ``n - 0.75 n + 1`` shingles of each. Sets of like size that
   share such a shingle form clusters. Most texts share none and are done.
3. A cluster's sets meet in one group of bounded size. Their shingles are hashed into groups, and the counts per group
   are points of an R-tree: the summed minima of two points bound the overlap of their sets, and pairs that survive are
   verified. Sets that are linked already, directly or through others, aren't compared again.
4. Shingles that only some texts share can still tie many together. Where a cluster is too large for one group, its
   shingles are counted exactly among its own sets, and step 2 is done again with these counts.
5. A cluster that is still too large is cut into parts, with some of its sets in all parts so that the parts
   grow together. Then every set outside the cluster's largest group is compared with all parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lendflow.llm.common import ragged, ship_package, text_slices
from lendflow.llm.components import connected_components
from lendflow.settings import fresh_run_dir

SHINGLE_WORDS = 5
#: Counters for how common shingles are. They only order shingles, so collisions cost time but no links.
COUNTERS_LOG, COUNTER_PARTS = 24, 1024
MOST = np.iinfo(np.uint16).max
#: Shingles of a part of a large cluster, about, and of a bin of small clusters; sets that all parts of a cluster have.
GROUP_SHINGLES, BIN_SHINGLES, SHARED_SETS = 1_500_000, 500_000, 64
#: Texts are looked for by these slots of their doc_id before they are joined, so that few others are moved.
DOC_SLOTS = 1 << 20
COUNT_GROUPS, LEAF, FANOUT = 256, 16, 16

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer words than a shingle has one
    for the whole; a text without words has none.
    """
    words: list[bytes] = []
    n_words = []
    for text in texts:
        found = text.encode("utf-8", "replace").translate(LOWER).split()
        words += found
        n_words.append(len(found))
    number = dict(zip(dict.fromkeys(words), count()))
    hashes = np.fromiter(map(xxh3_64_intdigest, number), np.uint64, len(number))
    hashes = hashes[np.fromiter(map(number.__getitem__, words), np.int64, len(words))]
    shingles = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
    for at in range(SHINGLE_WORDS):
        shingles = shingles * MIX + hashes[at : at + len(shingles)]
    shingles = (shingles ^ (shingles >> np.uint64(31))) * MIX
    sets, start = [], 0
    for n in n_words:
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[start : start + n - SHINGLE_WORDS + 1]))
        else:
            whole = xxh3_64_intdigest(hashes[start : start + n].tobytes(), seed=n)
            sets.append(np.array([whole] if n else [], np.uint64))
        start += n
    return sets


def _set_id(shingles: np.ndarray) -> int | None:
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _facts(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of every text (null without words), and rows with parts of the shingle counters."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTERS_LOG, np.uint16)
        names = ["doc_id", "n_shingles", "set_id", "part", "counts"]
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            sizes, ids = [], []
            for texts in text_slices([batch["text"]]):
                sets = shingle_sets(texts)
                sizes += map(len, sets)
                ids += map(_set_id, sets)
                places = (np.concatenate(sets) >> np.uint64(64 - COUNTERS_LOG)).astype(np.int64)
                places, more = np.unique(places, return_counts=True)
                counters[places] = np.minimum(counters[places] + more, MOST)
            nothing = [pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())]
            found = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            yield pa.RecordBatch.from_arrays([*found, *nothing], names)
        # Most counters are 0 or 1, so a part shrinks to about as many bytes as it has counted shingles, or fewer.
        parts = {at: compress(part.astype("<u2").tobytes(), 1) for at, part in enumerate(np.split(counters, COUNTER_PARTS)) if part.any()}
        if parts:
            nothing = [pa.nulls(len(parts), kind) for kind in (id_type, pa.int64(), pa.int64())]
            columns = pa.array(parts.keys(), pa.int32()), pa.array(parts.values(), pa.binary())
            yield pa.RecordBatch.from_arrays([*nothing, *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_id long, part int, counts binary"
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _commonness(facts: DataFrame) -> np.ndarray:
    """For each counter, how common its shingles are: a step for every doubling of a quarter."""

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(decompress(part.as_py()), "<u2").astype(np.uint64) for part in parts["counts"])
        steps = np.minimum(4 * np.log2(total + 1.0), 255).astype(np.uint8)
        return pa.table([pa.array([parts["part"][0].as_py()], pa.int32()), pa.array([steps.tobytes()])], ["part", "steps"])

    counts = facts.where("part is not null").select("part", "counts")
    parts = counts.groupBy("part").applyInArrow(add, "part int, steps binary")
    steps = np.zeros((COUNTER_PARTS, (1 << COUNTERS_LOG) // COUNTER_PARTS), np.uint8)
    for row in parts.collect():  # as many rows, of one size, for any corpus
        steps[row.part] = np.frombuffer(row.steps, np.uint8)
    return steps.ravel()


def _rare_shingles(docs: DataFrame, steps: np.ndarray) -> DataFrame:
    """set_id, size and ``shingle`` for the rarest shingles of each set, of which two linked sets share one at least."""
    sent = docs.sparkSession.sparkContext.broadcast(steps)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in text_slices([batch["text"]]):
                ids, sizes, kept = [], [], []
                for shingles in shingle_sets(texts):
                    set_id = _set_id(shingles)
                    if set_id is None or set_id in seen:
                        continue
                    seen.add(set_id)
                    step = sent.value[(shingles >> np.uint64(64 - COUNTERS_LOG)).astype(np.int64)].astype(np.uint64)
                    ordered = step << np.uint64(56) | shingles & np.uint64((1 << 56) - 1)
                    n = len(shingles) - -(-3 * len(shingles) // 4) + 1
                    kept.append(np.partition(ordered, n - 1)[:n])
                    ids.append(set_id)
                    sizes.append(len(shingles))
                if ids:
                    n_kept = [len(part) for part in kept]
                    columns = np.repeat(np.array(ids, np.int64), n_kept), np.repeat(np.array(sizes, np.int32), n_kept)
                    arrays = [pa.array(x) for x in (*columns, np.concatenate(kept).view(np.int64))]
                    yield pa.RecordBatch.from_arrays(arrays, ["set_id", "size", "shingle"])

    return docs.select("text").mapInArrow(rarest, "set_id long, size int, shingle long")


def _rare_among(members: DataFrame, docs: DataFrame) -> DataFrame:
    """The same as `_rare_shingles` for some sets only, by exact counts among them."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["set_id"].to_numpy(), 0
            for texts in text_slices([batch["text"]]):
                sets = shingle_sets(texts)
                own = [i for i, one in enumerate(sets) if _set_id(one) == ids[at + i]]  # a doc_id may have other texts
                some, sets, at = ids[at : at + len(sets)][own], [sets[i] for i in own], at + len(sets)
                if not sets:
                    continue
                sizes = np.array([len(one) for one in sets])
                columns = np.repeat(some, sizes), np.repeat(sizes.astype(np.int32), sizes)
                arrays = [pa.array(x) for x in (*columns, np.concatenate(sets).view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, ["set_id", "size", "shingle"])

    texts = _with_texts(members.select("doc_id", "set_id"), docs).select("set_id", "text")
    shingles = texts.mapInArrow(spread, "set_id long, size int, shingle long")
    # A set comes as often as its row is in the table, but counts once.
    before = F.lag("set_id").over(Window.partitionBy("shingle").orderBy("set_id"))
    once = shingles.withColumn("before", before).where("before is null or before <> set_id").drop("before")
    counted = once.withColumn("sets", F.count("*").over(Window.partitionBy("shingle")))
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy("sets", "shingle"))
    return counted.withColumn("rank", rank).where("sets > 1 and rank <= size - ceil(0.75 * size) + 1")


def _clusters(rare: DataFrame) -> DataFrame:
    """set_id and cluster of the sets that share a rare shingle with another set of like size."""
    # Along a shingle's sets in order of size, a step of more than a third parts sets that can't be linked.
    smaller = F.lag(F.struct("set_id", "size")).over(Window.partitionBy("shingle").orderBy("size", "set_id"))
    steps = rare.select(F.col("set_id").alias("a"), "size", smaller.alias("other")).where("4 * other.size >= 3 * size")
    found = connected_components(steps.select("a", F.col("other.set_id").alias("b")).distinct())
    return found.select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def _sized(members: DataFrame) -> DataFrame:
    """Members (set_id, doc_id, size, cluster) with their cluster's shingles, sets and the parts it has to be cut into."""
    sizes = members.groupBy("cluster").agg(F.sum("size").alias("shingles"), F.count("*").alias("sets"))
    return members.join(sizes.withColumn("parts", _share("shingles", GROUP_SHINGLES)), "cluster")


class CountTree:
    """A packed R-tree over count vectors. Points are in order of set size, so a box spans few sizes."""

    def __init__(self, counts: np.ndarray):
        self.levels = [counts]
        while len(self.levels[-1]) > FANOUT:
            below, step = self.levels[-1], LEAF if len(self.levels) == 1 else FANOUT
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), step)))

    def search(self, point: np.ndarray, needed: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Points from ``begin`` to ``end`` whose summed minima with ``point`` reach ``needed``, which grows with the order."""
        nodes = np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            width = LEAF * FANOUT ** (level - 1) if level else 1
            nodes = nodes[(nodes * width < end) & ((nodes + 1) * width > begin)]
            bound = np.minimum(self.levels[level][nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[bound >= needed[nodes * width]]
            if level:
                step = FANOUT if level > 1 else LEAF
                nodes = (nodes[:, None] * step + np.arange(step)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1])]
        return nodes


def links(sets: list[np.ndarray], group: np.ndarray, probe: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the sets into their groups: enough of them to connect what is linked, not all.

    The list of sets is emptied. Sets with an equal ``group`` are connected from the start. Only pairs with at least one ``probe`` are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    start = np.cumsum(size) - size
    flat = np.concatenate([sets[i] for i in order])
    sets.clear()  # the shingles are held once from here on
    group, probe = np.unique(group[order], return_inverse=True)[1], probe[order]
    places = np.repeat(np.arange(len(size)) * COUNT_GROUPS, size) + (flat % np.uint64(COUNT_GROUPS)).astype(np.int64)
    counts = np.bincount(places, minlength=len(size) * COUNT_GROUPS).reshape(-1, COUNT_GROUPS).astype(np.int32)
    smallest = np.searchsorted(4 * size, 3 * size)
    distinct, local = np.unique(flat, return_inverse=True)
    tree, marked, local = CountTree(counts), np.zeros(len(distinct), bool), local.astype(np.int32)
    del places, flat, distinct
    for one in range(1, len(size)):
        needed = -(-3 * (size[one] + size) // 7)
        near = tree.search(counts[one], needed, smallest[one], one)
        near = near[probe[near] | probe[one]]
        own = local[start[one] : start[one] + size[one]]
        marked[own] = True
        while len(near := near[group[near] != group[one]]):
            some, near = near[:64], near[64:]
            hits = marked[ragged(local, start[some], size[some])].astype(np.int64)
            shared = np.add.reduceat(hits, np.cumsum(size[some]) - size[some])
            for other in some[100 * shared >= 75 * (size[one] + size[some] - shared)]:
                if group[other] != group[one]:
                    yield int(order[one]), int(order[other])
                    group[group == group[other]] = group[one]
        marked[own] = False


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(DOC_SLOTS)).alias("slot")
    slots = F.broadcast(members.select(slot).distinct())  # no more than DOC_SLOTS rows
    likely = docs.select("doc_id", "text", slot).join(slots, "slot", "left_semi").drop("slot")
    return members.join(likely, "doc_id")


def _join(members: DataFrame, docs: DataFrame, *keys: str) -> DataFrame:
    """Links (a, b) within each group of ``keys`` of ``members`` (doc_id, set_id, cluster, linked, probe)."""

    def compare(rows: pa.Table) -> pa.Table:
        ids, cluster = rows["set_id"].to_numpy(), rows["cluster"].to_numpy()
        group, probe = rows["linked"].to_numpy(), rows["probe"].to_numpy()
        found: list[tuple[int, int]] = []
        by_cluster = np.argsort(cluster, kind="stable")
        for part in np.split(by_cluster, np.flatnonzero(np.diff(cluster[by_cluster])) + 1):
            part = part[np.argsort(~probe[part], kind="stable")]  # of a set that came twice, the probe stays
            texts = rows["text"].take(pa.array(part)).combine_chunks()
            own: dict[int, tuple[int, np.ndarray]] = {}
            every = (one for some in text_slices([texts]) for one in shingle_sets(some))
            for at, one in zip(part, every):
                if ids[at] not in own and _set_id(one) == ids[at]:  # a doc_id may have other texts
                    own[ids[at]] = at, one
            if not own:
                continue
            part, sets = np.array([at for at, _ in own.values()]), [one for _, one in own.values()]
            own.clear()
            found += ((ids[part[a]], ids[part[b]]) for a, b in links(sets, group[part], probe[part]))
        return pa.table([pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    texts = _with_texts(members.select(*dict.fromkeys(["doc_id", "set_id", "cluster", "linked", "probe", *keys])), docs)
    return texts.groupBy(*keys).applyInArrow(compare, "a long, b long")


def _share(size: str, most: int) -> Column:
    """Into how many parts of ``most`` a size has to be cut."""
    return F.greatest(F.ceil(F.col(size) / most), F.lit(1))


def _each(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links lead to, the row's own included. Null and empty texts have no
    shingles and are linked with nothing. Rows without a doc_id are compared but never name a group.
    """
    spark = docs.sparkSession
    ship_package()
    folder = fresh_run_dir(spark, "near-duplicates")
    _facts(docs).write.option("compression", "zstd").parquet(f"{folder}/facts")
    facts = spark.read.parquet(f"{folder}/facts")
    known = facts.where("part is null").select("doc_id", "n_shingles", "set_id")

    clusters = _clusters(_rare_shingles(docs, _commonness(facts)))
    sets = known.where("set_id is not null and doc_id is not null").groupBy("set_id")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    _sized(sets.join(clusters, "set_id")).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    large = members.where("parts > 1").select("set_id", "doc_id", "size")
    if large.limit(1).count():
        again = _sized(large.join(_clusters(_rare_among(large, docs)), "set_id"))
        members.where("parts = 1").unionByName(again).write.parquet(f"{folder}/members-again")
        members = spark.read.parquet(f"{folder}/members-again")
    members = members.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))

    total = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bins = F.pmod(F.xxhash64("cluster"), F.lit(total // BIN_SHINGLES + 1))
    bin_of = F.when(F.col("shingles") <= BIN_SHINGLES, bins).otherwise(F.col("cluster"))
    first = members.withColumns({"bin": bin_of, "linked": F.col("set_id"), "probe": F.lit(True)})
    drawn = F.pmod(F.xxhash64("set_id", "cluster"), _share("sets", SHARED_SETS)) == 0
    shared = first.where((F.col("parts") > 1) & drawn)
    everywhere = shared.drop("part").withColumn("part", _each("parts")).select(*first.columns)
    _join(first.union(everywhere), docs, "bin", "part").write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")

    large = members.where("parts > 1")
    if large.limit(1).count():
        found = found.union(_between_parts(large, connected_components(found), docs))

    group = connected_components(found).select(F.col("node").alias("set_id"), "component")
    grouped = known.join(group, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _between_parts(large: DataFrame, group: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between parts of large clusters: sets outside a cluster's largest group meet all its parts, in blocks."""
    joined = large.join(group.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
    joined = joined.withColumn("linked", F.coalesce("component", "set_id")).drop("component")
    counts = joined.groupBy("cluster", "linked").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"))
    largest = counts.groupBy("cluster").agg(
        F.max_by("linked", F.struct("n", "linked")).alias("largest"),
        (F.sum("shingles") - F.max_by("shingles", F.struct("n", "linked"))).alias("outside"),
    )
    open_clusters = largest.where("outside > 0").withColumn("blocks", _share("outside", GROUP_SHINGLES))
    joined = joined.join(open_clusters, "cluster").withColumn("probe", F.col("linked") != F.col("largest"))
    probes = joined.where("probe").drop("part").withColumns(
        {"part": _each("parts"), "block": F.pmod(F.xxhash64("set_id", "part"), "blocks")}
    )
    rest = joined.withColumn("probe", F.lit(False)).withColumn("block", _each("blocks"))
    return _join(probes.select(*rest.columns).union(rest), docs, "cluster", "part", "block")
