"""Clusters of vectors around centroids, by Lloyd's method on blocks of columns.

Vectors are cut into blocks of components, and each block is stored by itself. A task adds up the
squared distances within its block to its slice of each centroid. These sums are added over the blocks,
which gives exact distances and so the nearest centroid. The choice goes back to the blocks, each of
which makes its own slice of the new centroids. Only distances and choices are shuffled, never vectors.

All arithmetic is on whole numbers, so the result does not depend on how rows are dealt out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.storage import stored
from portolan.session import shared_folder

COMPONENTS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Components count in steps of 1 / SCALE, up to LIMIT steps from zero, so that distances fit 64 bits.
SCALE = 1024
LIMIT = 2**27
BLOCK = 16
#: Vectors that are stored together.
CHUNK = 4096


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(vectors.astype(np.float64) * SCALE, -LIMIT, LIMIT)).astype(np.int64)


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows) if rows else [], kind))


def store_blocks(vectors: DataFrame, components: int) -> str:
    """Store ``vectors`` (``id``, ``vector``) as a table ``(chunk, block, ids, numbers)``; return its name.

    The table is bucketed by chunk, so that later joins by chunk leave it in place. The first block
    of each chunk has the ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                numbers = whole_numbers(part["vector"].flatten().to_numpy()).reshape(len(part), components)
                for block in range(0, components, BLOCK):
                    ids = pa.ListArray.from_arrays([0, len(part) if block == 0 else 0], part["id"])
                    own = lists([numbers[:, block : block + BLOCK].ravel()], pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([block], pa.int32()), ids, own], ["chunk", "block", "ids", "numbers"])
                chunk += 1

    spark, name = vectors.sparkSession, f"vector_blocks_{uuid.uuid4().hex[:12]}"
    id_type = vectors.schema["id"].dataType.simpleString()
    blocks = vectors.mapInArrow(run, f"chunk long, block int, ids array<{id_type}>, numbers array<int>")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.repartition(buckets, "chunk").write.bucketBy(buckets, "chunk").sortBy("chunk")
    dealt.option("path", shared_folder(spark, "vector-blocks")).saveAsTable(name)
    return name


def nearest(blocks: DataFrame, centroids: np.ndarray, with_ids: bool = False) -> DataFrame:
    """``(chunk, ids, clusters, distances)``: the nearest centroid of each vector, the first of several.

    ``ids`` is empty unless asked for.
    """
    ids_type = blocks.schema["ids"].dataType.simpleString()

    def within_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                block = row["block"][0].as_py()
                slices = centroids[:, block : block + BLOCK]
                numbers = row["numbers"].flatten().to_numpy().astype(np.int64).reshape(-1, slices.shape[1])
                sums = np.stack([((numbers - c) ** 2).sum(1) for c in slices], 1)
                ids = row["ids"] if with_ids else pa.ListArray.from_arrays([0, 0], row["ids"].flatten())
                yield pa.RecordBatch.from_arrays([row["chunk"], ids, lists([sums.ravel()], pa.int64())], ["chunk", "ids", "sums"])

    def over_blocks(parts: pa.Table) -> pa.Table:
        sums = sum(part.values.to_numpy() for part in parts["sums"]).reshape(-1, len(centroids))
        ids = parts["ids"].combine_chunks().flatten()
        columns = [parts["chunk"][:1].combine_chunks(), pa.ListArray.from_arrays([0, len(ids)], ids)]
        columns += [lists([sums.argmin(1)], pa.int32()), lists([sums.min(1)], pa.int64())]
        return pa.Table.from_arrays(columns, ["chunk", "ids", "clusters", "distances"])

    sums = blocks.mapInArrow(within_block, f"chunk long, ids {ids_type}, sums array<long>")
    return sums.groupBy("chunk").applyInArrow(over_blocks, f"chunk long, ids {ids_type}, clusters array<int>, distances array<long>")


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those that are nearest to no vector stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                clusters = row["clusters"].flatten().to_numpy()
                numbers = row["numbers"].flatten().to_numpy().astype(np.int64).reshape(len(clusters), -1)
                found = np.unique(clusters)
                sums = lists([numbers[clusters == c].sum(0) for c in found], pa.int64())
                n = np.bincount(clusters)[found]
                columns = [pa.array([row["block"][0].as_py()] * len(found), pa.int32()), pa.array(found, pa.int32()), sums, pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "cluster", "sums", "n"])

    chosen = blocks.join(nearest(blocks, centroids).select("chunk", "clusters"), "chunk").select("block", "numbers", "clusters")
    parts = chosen.mapInArrow(run, "block int, cluster int, sums array<long>, n long")
    each = parts.select("block", "cluster", "n", F.posexplode("sums").alias("place", "sum"))
    totals = each.groupBy("block", "cluster", "place").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    centroids = centroids.copy()
    for row in totals.collect():  # one row for each component of each centroid
        centroids[row.cluster, row.block + row.place] = row.sum // row.n
    return centroids


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of each vector, and the centroids in steps of 1 / 1024.

    Left out are vectors that are null, don't have ``components`` components, or have a null or
    infinite one or one that is no number. Components count rounded down to a step, and as 131,072 if
    they are further from zero. ``distance`` is squared, in steps. The first centroids are the vectors
    whose ids have the smallest hashes with ``seed``; a null id hashes as an empty text, and of vectors
    with the same id the one that sorts first comes first. With fewer vectors than ``clusters`` each
    starts a cluster; repeated vectors stay apart rows. Without vectors the result is empty. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger
    kept = vectors.where((F.size(vector) == components) & usable).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in kept.orderBy(order, "vector").limit(clusters).collect()]
    if not first:
        return kept.selectExpr("id AS vec_id", "0 AS cluster", "0L AS distance"), np.zeros((0, components), np.int64)
    centroids = whole_numbers(np.array(first))
    table = store_blocks(kept, components)
    blocks = spark.table(table)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)
    found = nearest(blocks, centroids, with_ids=True).select(F.inline(F.arrays_zip("ids", "clusters", "distances")))
    found = stored(found.toDF("vec_id", "cluster", "distance"), "vector-clusters")
    spark.sql(f"DROP TABLE {table}")  # the name only; the result is stored
    return found, centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, with the spread of its cluster and of all, and the centroid's digest."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    facts = spread.crossJoin(total).join(named, "cluster")  # one row for each cluster
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
