"""Exact top-k search by inner product with two cover trees.

Vectors are cut into blocks by hash, and every block of queries meets every block of candidates in one group of bounded
size. There both are indexed by a cover tree, and pairs of nodes are searched together, most promising first: a pair is
left out if no member can beat the worst k-th score that the query node's members have so far. The best k of all
blocks are merged in a last step, so the result is exact whatever the trees look like.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.common import ship_package

CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 2048
LEAF = 128


@dataclass
class Node:
    """Rows of a block within ``radius`` of ``center``; an inner node's rows are those of its children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Children cover their parent's rows within half its radius, and their centres lie further apart than that.

    A node stays a leaf if it is small, if its vectors are all equal, or if they lie so evenly apart that covering them
    would take a centre for every few rows.
    """
    center = vectors[rows[0]]
    distance = np.linalg.norm(vectors[rows] - center, axis=1)
    node = Node(rows, center, float(distance.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, covered = rows, []
    while len(left):
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= node.radius / 2
        covered.append(left[near])
        left = left[~near]
        if len(covered) > 4 + len(rows) // LEAF:
            return node
    node.children = [cover_tree(vectors, part) for part in covered]
    return node


def most_possible(a: Node, b: Node) -> float:
    """No member of one node has a greater inner product with one of the other."""
    lengths = np.linalg.norm(a.center), np.linalg.norm(b.center)
    return float(a.center @ b.center + a.radius * lengths[1] + b.radius * lengths[0] + a.radius * b.radius)


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, candidate number, score) of each query's k best in one block; ties go to smaller ids.

    Scores are whole numbers. A query's own id is no candidate.
    """
    order = np.argsort(ids, kind="stable")
    vectors, sorted_ids, n = vectors[order], ids[order], len(ids)
    # Score and place in one number, so that its order is the order of the result.
    best = np.full((len(queries), k), np.iinfo(np.int64).min)

    def compare(a: Node, b: Node) -> None:
        scores = np.rint(queries[a.rows] @ vectors[b.rows].T).astype(np.int64)
        ranked = scores * n + (n - 1 - b.rows)
        ranked[sorted_ids[b.rows] == query_ids[a.rows][:, None]] = np.iinfo(np.int64).min
        merged = np.concatenate([best[a.rows], ranked], axis=1)
        best[a.rows] = np.partition(merged, -k, axis=1)[:, -k:]

    def search(a: Node, b: Node, most: float) -> None:
        worst = best[a.rows].min()
        if worst != np.iinfo(np.int64).min and most + 1e-6 * abs(most) + 0.5 < worst // n:
            return
        if not a.children and not b.children:
            compare(a, b)
            return
        if b.children and (b.radius >= a.radius or not a.children):
            pairs = [(a, child) for child in b.children]
        else:
            pairs = [(child, b) for child in a.children]
        bounds = [most_possible(*pair) for pair in pairs]
        for at in np.argsort(bounds)[::-1]:
            search(*pairs[at], bounds[at])

    trees = cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(n))
    search(*trees, most_possible(*trees))
    query, column = np.nonzero(best != np.iinfo(np.int64).min)
    score, place = np.divmod(best[query, column], n)
    return query, order[n - 1 - place], score


def _one_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding, an array of whole numbers (sums of products below 2^53). Ties go to the smaller
    vec_id; with fewer than k others a query gets all. Null vectors and such with null components take no part, and
    vectors are compared with those of their own length only. Rows with the same vec_id are one vector in several versions:
    it has one rank at most, by the best product of any versions.
    """
    ship_package()
    usable = vectors.where("vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null)").select(
        "vec_id",
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("width"),
        is_query.alias("query"),
    )
    counted = usable.agg(F.count("*").alias("all"), F.count_if("query").alias("queries")).first()
    blocks, query_blocks = -(-counted["all"] // CANDIDATE_BLOCK) or 1, -(-counted["queries"] // QUERY_BLOCK) or 1
    columns = ["vec_id", "embedding", "width"]
    candidates = usable.select(
        *columns, F.lit(False).alias("query"), _one_of(blocks).alias("block"), _every(query_blocks).alias("query_block")
    )
    queries = usable.where("query").select(
        *columns, F.lit(True).alias("query"), _every(blocks).alias("block"), _one_of(query_blocks).alias("query_block")
    )

    def search(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        matrix = group["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        ids = group["vec_id"].to_numpy()
        asked = group["query"].to_numpy()
        found = ([], [], [])
        if asked.any() and not asked.all():
            others, versions = np.flatnonzero(~asked), np.unique(ids[~asked], return_counts=True)[1].max()
            if versions > 1:
                others = np.array(list({(ids[at], matrix[at].tobytes()): at for at in others}.values()))
                versions = np.unique(ids[others], return_counts=True)[1].max()
            # The k best vectors are among so many best versions.
            most = max(k, min(k * int(versions), len(others)))
            query, place, score = search_block(matrix[asked], ids[asked], matrix[others], ids[others], most)
            found = ids[asked][query], ids[others][place], score
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    by_block = candidates.union(queries).groupBy("width", "block", "query_block")
    best = by_block.applyInArrow(search, "query_id long, vec_id long, score long")
    best = best.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
