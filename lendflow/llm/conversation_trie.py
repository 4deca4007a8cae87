"""The trie of conversations that open alike: how much a prompt cache could save, and where conversations branch.

Identical conversations are collapsed into one weighted sequence first, so what many users said alike is walked once.
A prefix is known by the combined digests of its turns. Each node belongs to its smallest member, so the node at one depth
of one conversation is a unique key, and no step has to bring all members of a node together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.common import join_unique
from lendflow.settings import fresh_run_dir

#: Running totals are taken in blocks of so many turns, so one endless conversation is spread over many tasks.
BLOCK_LOG = 12
#: The ids of members are joined in chunks of this range of ids before their digest is taken.
IDS_LOG = 16
NODE = ["depth", "a", "b"]
NO_BLOCK = -(1 << 60)


def _running(rows: DataFrame, order: list[Column], values: dict[str, Column], total=F.sum) -> DataFrame:
    """``rows`` (conv_id, block, ...) with running totals of ``values`` along each conversation; total is sum or bit_xor."""
    within = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*(total(value).alias(name) for name, value in values.items()))
    before = {name: F.col(f"_{name}") for name in values}
    offsets = blocks.select("conv_id", "block", *(total(name).over(earlier).alias(f"_{name}") for name in values))
    offsets = offsets.where(before[next(iter(values))].isNotNull())  # few: the first block of a conversation has none
    joined = rows.withColumns({name: total(value).over(within) for name, value in values.items()})
    joined = joined.join(offsets, ["conv_id", "block"], "left")
    for name in values:
        known = F.coalesce(before[name], F.lit(0))
        joined = joined.withColumn(name, F.col(name).bitwiseXOR(known) if total is F.bit_xor else F.col(name) + known)
    return joined.drop(*(f"_{name}" for name in values))


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns`` with ``position``, from 1 in each conversation, in order of turn (null first), then of ``ties``."""
    block = F.coalesce(F.shiftright(F.col("turn").cast("long"), BLOCK_LOG), F.lit(NO_BLOCK))
    order = [F.col(name).asc_nulls_first() for name in ("turn", *ties)]
    return _running(turns.withColumn("block", block), order, {"position": F.lit(1)}).drop("block")


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, the digests a and b of the conversation up to there and before that turn, and the turn's length."""
    said = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    digests = {side: F.xxhash64(F.lit(side), *said) for side in "ab"}
    short = turns.where("conv_id is not null").select("conv_id", "turn", F.length(said[1]).cast("long").alias("chars"), *(
        digest.alias(side) for side, digest in digests.items()
    ))
    numbered = number_turns(short, "a", "b").withColumnRenamed("position", "depth")
    own = numbered.select(
        "conv_id", "depth", "chars", F.shiftright("depth", BLOCK_LOG).alias("block"),
        *(F.xxhash64("depth", side).alias(f"own_{side}") for side in "ab"),
    )
    upto = _running(own, [F.col("depth")], {side: F.col(f"own_{side}") for side in "ab"}, F.bit_xor)
    before = (F.col(side).bitwiseXOR(F.col(f"own_{side}")).alias(f"before_{side}") for side in "ab")
    return upto.select("conv_id", "block", *NODE, "chars", *before)


def _sequences(whole: DataFrame) -> DataFrame:
    """Distinct whole conversations: their node, smallest conv_id, number of conversations and digest of the conv_ids."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = whole.groupBy(*NODE, F.shiftright("conv_id", IDS_LOG).alias("chunk")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), ids.alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, n, ends = None, 0, 0, sha256()
        names = [*NODE, "conv_id", "n", "ends_sha256"]
        for batch in batches:
            done = []
            for *key, conv_id, more, text in zip(*(batch[name].to_pylist() for name in [*NODE, "conv_id", "n", "ids"])):
                if key == node:
                    ends.update(b",")
                else:
                    if node:
                        done.append((*node, first, n, ends.hexdigest()))
                    node, first, n, ends = key, conv_id, 0, sha256()
                n += more
                ends.update(text.encode())
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))
        if node:
            yield pa.RecordBatch.from_pydict(dict(zip(names, ([x] for x in (*node, first, n, ends.hexdigest())))))

    ordered = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return ordered.mapInArrow(digest, "depth long, a long, b long, conv_id long, n long, ends_sha256 string")


def _parents(nodes: DataFrame) -> DataFrame:
    """conv_id, depth and parent_conv_id of the nodes whose parent belongs to another conversation."""
    owner = nodes.select("conv_id", (F.col("depth") + 1).alias("depth"))
    branches = nodes.where("depth > 0").join(owner, ["conv_id", "depth"], "left_anti").select(
        "conv_id", (F.col("depth") - 1).alias("depth"), F.col("before_a").alias("a"), F.col("before_b").alias("b")
    )
    found = join_unique(branches, nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), NODE)
    return found.select("conv_id", (F.col("depth") + 1).alias("depth"), "parent_conv_id")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (the first ``depth`` turns) of the conversations in ``turns``, from the empty one on.

    ``turns`` has conv_id, turn, role and text. Turns stand in order of turn, null first; those with equal numbers in an
    order that depends on their content only. Null roles and texts count as "", repeated rows as repeated turns; rows
    without a conv_id take no part. ``conversations`` may name further conv_ids, which have no turns. Without any
    conversation there are no rows.

    ``conv_id`` is the smallest conversation that opens so and ``parent_conv_id`` that of the opening one turn shorter (null
    for the root); ``n_convs`` counts conversations, ``n_children`` the ways to go on by one turn, ``n_leaves`` the ends
    that nothing goes on from, at or below the node. ``saved_tokens`` is the number of characters at or below the node that
    a cache of openings spares: each node's last text once for every conversation but one. ``ends_sha256`` is the digest
    of the conv_ids that end here, in ascending order and joined by commas.
    """
    spark = turns.sparkSession
    folder = fresh_run_dir(spark, "conversations")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prefixes = stored(_prefixes(turns), "prefixes")
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    if conversations is not None:
        nothing = (F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in NODE)
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        whole = ids.join(whole, "conv_id", "full").select("conv_id", *nothing)
    sequences = stored(_sequences(whole), "sequences")

    # The openings of each distinct sequence, with its weight; the root stands at depth 0.
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright("depth", BLOCK_LOG))).alias("block")
    weights = sequences.select("conv_id", "n", F.col("depth").alias("length"), blocks)
    zero = F.lit(0).cast("long")
    root = sequences.select("conv_id", zero.alias("block"), *(zero.alias(name) for name in NODE), zero.alias("chars"),
                            zero.alias("before_a"), zero.alias("before_b"), "n", F.col("depth").alias("length"))
    paths = prefixes.join(weights, ["conv_id", "block"]).unionByName(root)
    nodes = stored(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.first("chars").alias("chars"),
        F.first("before_a").alias("before_a"), F.first("before_b").alias("before_b"),
    ), "nodes")

    # Sequences that others go on from are no leaves. What a node adds is counted once, on the path of its smallest member,
    # and summed from each path's end, so a long conversation isn't walked once per turn.
    inner = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("a"), F.col("before_b").alias("b"))
    children = inner.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    leaves = sequences.join(children, NODE, "left_anti").select("conv_id", "depth", F.lit(1).alias("leaf"))
    adds = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    marked = paths.select("conv_id", (-F.col("block")).alias("block"), *NODE)
    marked = marked.join(adds, ["conv_id", "depth"], "left").join(leaves, ["conv_id", "depth"], "left")
    below = {"saved_tokens": F.coalesce("saved", F.lit(0)), "n_leaves": F.coalesce("leaf", F.lit(0))}
    subtree = _running(marked, [F.col("depth").desc()], below).groupBy(*NODE)
    subtree = subtree.agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    ends = sequences.select(*NODE, "ends_sha256")
    full = nodes.join(subtree, NODE).join(children, NODE, "left").join(ends, NODE, "left")
    full = full.join(_parents(nodes), ["conv_id", "depth"], "left")
    return full.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
