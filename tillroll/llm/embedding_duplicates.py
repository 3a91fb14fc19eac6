"""Groups near duplicates among embeddings with a graph index per shard.

Vectors are dealt over shards of bounded size. Each shard is indexed by a
navigable small-world graph whose nodes stand for balls of near copies; then
every vector searches every shard. Beams widen until planted neighbours are
found. Each link is confirmed by its cosine in double precision, but a ball
whose members all lie close enough is counted as a whole, so a crowd of copies
never pairs up member by member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.llm.sides import counted_side
from tillroll.llm.vector_graph import AT_ONCE, LINKS, Graph, build, search
from tillroll.llm.vectors import matrix, sound_vectors
from tillroll.session import materialize

#: Vectors in a shard. Every vector searches every shard, so the fewer there are the better; memory sets the bound.
SHARD = 65_536
#: Vectors that search a shard in one task.
SEARCHING = 8192
#: First width of the beams; share of planted neighbours that a beam must find; how many are planted.
WIDTH = 32
RECALL = 0.99
AUDITED = 256
#: Cosines and angles this close to a limit are computed pair by pair.
_SLACK = 1e-6


def _units(column: pa.ChunkedArray) -> np.ndarray:
    vectors = matrix(column)
    vectors = vectors / np.maximum(np.abs(vectors).max(1, initial=0, keepdims=True), np.finfo(float).tiny)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index_shard(least: float):
    """Adds each vector's ``ball`` (its least id) and node; the vector at a node comes with the node's links."""
    def index(shard: pa.Table) -> pa.Table:
        graph, at, node = build(_units(shard["embedding"]), least)
        ball = np.full(len(at), np.iinfo(np.int64).max)
        np.minimum.at(ball, node, shard["vec_id"].to_numpy())
        links = [None] * len(node)
        for i, vector in enumerate(at.tolist()):
            links[vector] = np.concatenate([layer[i] for layer in graph.layers if i < len(layer)])
        return shard.append_column("ball", pa.array(ball[node])).append_column("node", pa.array(node)).append_column(
            "links", pa.array(links, pa.list_(pa.int64())))
    return index


def _read_graph(vectors: np.ndarray, nodes: pa.ChunkedArray, links: pa.ChunkedArray) -> Graph:
    at = np.flatnonzero(links.is_valid().to_numpy())
    at = at[np.argsort(nodes.to_numpy()[at])]
    linked = [x.values.to_numpy().reshape(-1, LINKS) for x in links.take(pa.array(at))]
    layers = [np.stack([x[height] for x in linked if height < len(x)]) for height in range(len(linked[0]))]
    return Graph(vectors[at].astype(np.float32), layers)


def audited_width(graph: Graph, least: float) -> int:
    """The first beam width that finds nodes from as far away as a link may reach."""
    rng = np.random.default_rng(1)
    nodes = rng.choice(len(graph.points), min(AUDITED, len(graph.points)), replace=False)
    away = rng.normal(size=(len(nodes), graph.points.shape[1]))
    away -= np.einsum("ij,ij->i", away, graph.points[nodes])[:, None] * graph.points[nodes]
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    queries = (least * graph.points[nodes] + np.sqrt(1 - least**2) * away).astype(np.float32)
    width = WIDTH
    while width < len(graph.points) and (search(graph, queries, width)[0] == nodes[:, None]).any(1).mean() < RECALL:
        width *= 2
    return width


def _near_nodes(graph: Graph, queries: np.ndarray, width: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) for nodes within ``reach``; a beam that is full of them widens."""
    pairs, waiting = [], np.arange(len(queries))
    while len(waiting):
        full = []
        step = max(1, AT_ONCE * WIDTH // width)
        for start in range(0, len(waiting), step):
            some = waiting[start:start + step]
            ids, cosines = search(graph, queries[some], width)
            near = (cosines >= reach) & (ids >= 0)
            more = near.all(1) & (width < len(graph.points))
            row, column = np.nonzero(near & ~more[:, None])
            pairs.append((some[row], ids[row, column]))
            full.append(some[more])
        waiting, width = np.concatenate(full), 2 * width
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2


def count_links(queries: np.ndarray, members: np.ndarray, least: float) -> np.ndarray:
    """For each query the number of ``members`` at a cosine of ``least`` or more, all unit vectors.

    Angles to the members' middle settle most of them: two vectors are at most
    as far apart as their angles to it add up to, and at least as they differ.
    """
    if len(members) < 3:
        return (queries @ members.T >= least).sum(1)
    middle = members.sum(0)
    middle /= max(np.linalg.norm(middle), 1e-9)
    angle = np.arccos(np.clip(members @ middle, -1, 1))
    order = np.argsort(angle)
    angle, members = angle[order], members[order]
    own, limit = np.arccos(np.clip(queries @ middle, -1, 1)), np.arccos(least)
    sure = np.searchsorted(angle, limit - own - _SLACK)
    possible = np.maximum(np.searchsorted(angle, limit + own + _SLACK), sure)
    count = sure.copy()
    for start in range(0, len(queries), AT_ONCE):
        some = np.arange(start, min(start + AT_ONCE, len(queries)))
        some = some[possible[some] > sure[some]]
        for low in range(0, len(members), AT_ONCE) if len(some) else ():
            at = np.arange(low, min(low + AT_ONCE, len(members)))
            asking = some[(sure[some] <= at[-1]) & (possible[some] > low)]
            open_ = (at >= sure[asking, None]) & (at < possible[asking, None])
            count[asking] += (open_ & (queries[asking] @ members[at].T >= least)).sum(1)
    return count


def _search_shard(least: float):
    def find(shard: pa.Table, asking: pa.Table) -> pa.Table:
        names = ["row", "vec_id", "ball"]
        if not shard.num_rows or not asking.num_rows:
            return asking.select(names).slice(0, 0).append_column("links", pa.array([], pa.int64())).append_column(
                "balls", pa.array([], pa.list_(pa.int64())))
        vectors, queries = _units(shard["embedding"]), _units(asking["embedding"])
        graph, node = _read_graph(vectors, shard["node"], shard["links"]), shard["node"].to_numpy()
        # A member may lie one link from its node, and the query another link from the member.
        reach = 2 * least**2 - 1 - _SLACK if least > 0 else -1.0
        query, near = _near_nodes(graph, queries.astype(np.float32), audited_width(graph, least), reach)
        home = np.flatnonzero(asking["shard"].to_numpy() == shard["shard"][0].as_py())
        place = dict(zip(shard["row"].to_pylist(), node.tolist()))
        own = np.array([place[r] for r in asking["row"].take(pa.array(home)).to_pylist()], np.int64)
        query, near = np.unique(np.stack([np.concatenate([query, home]), np.concatenate([near, own])], 1), axis=0).T
        order = np.argsort(near, kind="stable")
        query, near = query[order], near[order]
        members = np.argsort(node, kind="stable")
        first = np.searchsorted(node[members], np.arange(len(graph.points) + 1))
        count = np.empty(len(query), np.int64)
        single = first[near + 1] - first[near] == 1
        count[single] = np.einsum("ij,ij->i", queries[query[single]], vectors[members[first[near[single]]]]) >= least
        several, start, size = np.unique(near[~single], return_index=True, return_counts=True)
        place = np.flatnonzero(~single)
        for ball, low, n in zip(several.tolist(), start.tolist(), size.tolist()):
            at = place[low:low + n]
            count[at] = count_links(queries[query[at]], vectors[members[first[ball]:first[ball + 1]]], least)
        query, near, count = query[count > 0], near[count > 0], count[count > 0]
        order = np.argsort(query, kind="stable")
        ball = shard["ball"].to_numpy()[members[first[near[order]]]]
        cut = np.searchsorted(query[order], np.arange(len(queries) + 1))
        links = np.bincount(query, count, len(queries)).astype(np.int64)
        # Every vector is linked to itself.
        links[home] -= 1
        return asking.select(names).append_column("links", pa.array(links)).append_column(
            "balls", pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ball)))
    return find


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Rows are linked if their cosine is ``least`` or more. ``n_links`` counts the
    others linked directly, repeated rows included; ``component_id`` is the least
    vec_id that links lead to, and one row's id for each group is kept. Rows that
    share an id share a component. Rows without an id and vectors that are null,
    zero, shorter than the longest or hold a null or non-finite component link
    with nothing. Ids are integers; other columns are ignored.
    """
    rows = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding"), "vectors")
    sound = sound_vectors(rows.where("vec_id is not null"), "embedding").where(F.exists("embedding", lambda x: x != 0))
    n = sound.count()
    shards, parts = (max(1, -(-n // size)) for size in (SHARD, SEARCHING))
    dealt = sound.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    index = materialize(dealt.groupBy("shard").applyInArrow(
        _index_shard(least), f"row long, vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, shard long, "
                             "ball long, node long, links array<long>"), "vector_index")
    every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    # Searching vectors are grouped whatever shard they are in.
    part = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(parts))
    asking = index.select("row", "vec_id", "embedding", "shard", "ball", part.alias("part"), every(shards).alias("of"))
    found = materialize(index.withColumn("part", every(parts)).groupBy("shard", "part").cogroup(asking.groupBy("of", "part")).applyInArrow(
        _search_shard(least), "row long, vec_id long, ball long, links long, balls array<long>"), "vector_links")
    component = materialize(connected_components(
        found.select("ball", F.explode("balls").alias("other")).distinct(), "ball", "other"), "vector_components")
    linked = found.groupBy("row", "vec_id", "ball").agg(F.sum("links").alias("n_links")).join(
        counted_side(component), F.col("ball") == F.col("node"), "left").select(
        "row", "vec_id", "n_links", F.coalesce("component", "ball").alias("component_id"))
    alone = rows.join(linked.select("row"), "row", "left_anti").select("row", "vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
