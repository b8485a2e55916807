"""Similarity join of documents by the Jaccard index of their word n-grams.

Overlaps are counted by multiplying the sparse document-by-n-gram matrix with its transpose,
block by block. Bounds that follow from the sizes of the sets keep most of the matrix out:

1. Two sets of similarity t share at least t times the size of the larger one. So they also share
   some of their lowest fingerprints, and documents for which too few of those occur in any other
   set have no partner. Most documents end here.
2. Of the shared low fingerprints the rarest are enough to bring each pair together. They are the
   non-zero pattern by which documents are put into blocks, and by which a block meets only those
   documents of another that it shares something with.
3. For each block, and each pair of blocks that meet, one task multiplies the whole sets and drops
   pairs below the threshold. It returns what is connected, never the pairs themselves.

Equal sets count as one throughout. Nothing is capped or sampled; sets are compared by 64-bit
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.filters import without
from portolan.llm.skew import join_groups
from portolan.llm.storage import stored
from portolan.llm.words import byte_slices, mix, spans, word_hashes
from portolan.operators.components import connected_components
from portolan.operators.joins import broadcast_if_bounded

NGRAM_WORDS = 5
MIN_PERCENT = 80
#: Low fingerprints read beyond the fewest that suffice, as a percentage of a set's size. More of
#: them leave fewer documents for the exact comparison.
EVIDENCE_PERCENT = 5
#: N-grams in a block, each document counting as DOCUMENT_COST more: some 60 MB in a task for two blocks.
BLOCK_NGRAMS = 500_000
DOCUMENT_COST = 200


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram fingerprints of each text, and where each text's begin.

    A text with fewer words than ``words`` has all of them as its one n-gram; without words, none.
    """
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    grams = np.zeros(len(hashes), np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    whole = np.repeat(np.minimum(counts, words), counts)
    for k in range(words):
        on = np.flatnonzero((k < whole) & (left >= whole))
        grams[on] = mix(grams[on] + hashes[on + k] + np.uint64(k + 1))
    first = np.flatnonzero(left >= whole)
    grams, of_text = grams[first], np.repeat(np.arange(len(counts)), counts)[first]
    order = np.lexsort((grams, of_text))
    grams, of_text = grams[order], of_text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of_text[1:] != of_text[:-1])
    return grams[new], np.searchsorted(of_text[new], np.arange(len(counts) + 1))


def set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5BD1E995)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def with_sets(docs: DataFrame, doc_id: str, text: str, words: int, low_only: bool, min_percent: int) -> DataFrame:
    """``(doc_id, set_id, n_shingles, grams)``: all n-grams, or only the lowest that are needed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, text):
                grams, bounds = ngram_sets(batch[1], words)
                sizes, ids = np.diff(bounds), set_ids(grams, bounds)
                taken = sizes
                if low_only:
                    needed = -(-sizes * min_percent // 100)
                    taken = np.minimum(sizes, sizes - needed + 1 + sizes * EVIDENCE_PERCENT // 100)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(taken)]).astype(np.int32), grams[spans(bounds[:-1], taken)].view(np.int64)
                )
                yield pa.RecordBatch.from_arrays(
                    [batch[0], pa.array(ids), pa.array(sizes.astype(np.int64)), lists], ["doc_id", "set_id", "n_shingles", "grams"]
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, set_id long, n_shingles long, grams array<long>")


def meeting_points(sets: DataFrame, min_percent: int) -> DataFrame:
    """``(set_id, n_shingles, gram)``: any two sets that reach the threshold share such a ``gram``."""
    lows = sets.select("set_id", "n_shingles", F.explode("grams").alias("gram"))
    shared = lows.groupBy("gram").agg(F.count("*").alias("n"), F.min("set_id").alias("a"), F.max("set_id").alias("b"))
    shared = stored(shared.where("a != b").select("gram", "n"), "shared-ngrams")
    found = lows.join(shared, "gram").groupBy("set_id", "n_shingles").agg(F.collect_set(F.struct("n", "gram")).alias("hits"))
    # What a partner at least shares of this set's low fingerprints, whatever the partner's size.
    least = F.expr(f"1 + (n_shingles * {min_percent} + 99) div 100 * {EVIDENCE_PERCENT} div 100")
    rarest = F.slice(F.sort_array("hits"), F.lit(1), (F.size("hits") - least + 1).cast("int"))
    return found.where(F.size("hits") >= least).select("set_id", "n_shingles", F.explode(rarest["gram"]).alias("gram"))


def blocks_of(points: DataFrame) -> DataFrame:
    """``(set_id, block)``. Sets that share n-grams mostly share a block; the rest of the join is
    right for any blocks, only slower if they scatter."""
    labels = points.groupBy("set_id", "n_shingles").agg(F.min("gram").alias("label"))
    for _ in range(2):
        seen = points.join(labels.select("set_id", "label"), "set_id").groupBy("gram").agg(F.min("label").alias("label"))
        labels = stored(points.join(seen, "gram").groupBy("set_id", "n_shingles").agg(F.min("label").alias("label")), "labels")
    cost = F.sum(F.col("n_shingles") + DOCUMENT_COST)
    sizes = labels.groupBy("label").agg(cost.alias("cost"))
    blocks = int((labels.agg(cost).first()[0] or 0) // BLOCK_NGRAMS + 1)
    parts = F.ceil(F.col("cost") / BLOCK_NGRAMS)
    own = F.xxhash64("label", F.pmod(F.xxhash64("set_id"), parts))
    block = F.when(parts > 1, own).otherwise(F.pmod(F.xxhash64("label"), F.lit(blocks)))
    return labels.join(sizes, "label").select("set_id", block.alias("block"))


def multiply(sets: pa.Table, min_percent: int) -> pa.Table:
    """Connected sets of one pair of blocks: ``(set_id, leader, n_links)``.

    Row by row of the product: the documents of all n-grams of a row, counted, are its overlaps.
    """
    sets = sets.combine_chunks()
    ids, block, copies = (sets[c].to_numpy() for c in ("set_id", "block", "copies"))
    lists = sets["grams"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(ids)), sizes)
    _, columns, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    useful = holders[columns] > 1
    rows, columns = rows[useful], columns[useful]
    row_starts = np.searchsorted(rows, np.arange(len(ids) + 1))
    by_column = rows[np.argsort(columns, kind="stable")]
    column_starts = np.cumsum(holders * (holders > 1)) - holders * (holders > 1)
    two_blocks = len(np.unique(block)) > 1
    leader, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

    def top(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i in range(len(ids)):
        mine = columns[row_starts[i] : row_starts[i + 1]]
        if 100 * len(mine) < min_percent * sizes[i]:
            continue
        overlap = np.bincount(by_column[spans(column_starts[mine], holders[mine])], minlength=len(ids))
        linked = 100 * overlap >= min_percent * (sizes[i] + sizes - overlap)
        linked[i] = False
        if two_blocks:
            linked &= block != block[i]
        linked = np.flatnonzero(linked)
        links[i] = copies[linked].sum()
        for j in np.unique(leader[linked]):
            a, b = top(i), top(j)
            leader[max(a, b)] = min(a, b)
    found = np.flatnonzero(links)
    tops = np.array([top(i) for i in found], np.int64)
    return pa.table({"set_id": ids[found], "leader": ids[tops], "n_links": links[found]})


def linked_sets(docs: DataFrame, sets: DataFrame, doc_id: str, text: str, words: int, min_percent: int) -> DataFrame:
    """``(set_id, leader, n_links)`` for sets with a partner; following leaders connects all links."""
    points = stored(meeting_points(sets, min_percent), "meeting-points")
    blocks = stored(blocks_of(points), "blocks")
    # A set is compared within its block, and with each block that shares a meeting point with it.
    placed = points.select("set_id", "gram").join(blocks, "set_id")
    reach = placed.groupBy("gram").agg(F.collect_set("block").alias("blocks")).where(F.size("blocks") > 1)
    met = placed.join(reach, "gram").groupBy("set_id", "block").agg(F.collect_set("blocks").alias("met"))
    others = F.explode(F.array_distinct(F.flatten("met"))).alias("other")
    crossing = met.select("set_id", "block", others).where("block != other")
    within = blocks.select("set_id", "block", F.col("block").alias("other"))
    pair = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    tasks = stored(within.unionByName(crossing).select("set_id", "block", pair.alias("pair")), "block-pairs")

    # The whole sets are computed anew, from one text for each set.
    members = sets.join(blocks.select("set_id"), "set_id").groupBy("set_id")
    members = stored(members.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "members")
    wanted = broadcast_if_bounded(members.select(F.col("doc_id").alias("_id")).distinct())
    texts = docs.join(wanted, docs[doc_id].eqNullSafe(wanted["_id"]), "left_semi")
    whole = with_sets(texts, doc_id, text, words, False, min_percent).dropDuplicates(["set_id"])
    placed = whole.join(members.select("set_id", "copies"), "set_id").join(tasks, "set_id")
    return (
        placed.select("pair", "block", "set_id", "copies", "grams")
        .groupBy("pair")
        .applyInArrow(lambda t: multiply(t, min_percent), "set_id long, leader long, n_links long")
    )


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = NGRAM_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    Documents are linked if the Jaccard index of their n-gram sets is at least ``min_percent``
    percent; ``n_links`` counts them. ``component_id`` is the smallest id that links lead to. Words
    are compared with A-Z lower-cased. Documents without words, and null texts, link with nothing.
    Repeated rows are linked like any equal texts.
    """
    sets = stored(with_sets(docs, doc_id, text, words, True, min_percent), "ngram-sets")
    some = sets.where("n_shingles > 0")
    links = stored(linked_sets(docs, some, doc_id, text, words, min_percent), "links")
    edges = links.select(F.col("set_id").alias("src"), F.col("leader").alias("dst"))
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = connected_components(vertices, edges).withColumnRenamed("id", "set_id")
    partners = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))

    copies = some.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    groups = copies.join(labels, "set_id", "left").join(partners, "set_id", "left")
    groups = stored(groups.withColumn("component", F.coalesce("component", "set_id")), "set-components")
    first = groups.where("n_links > 0").groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(first, "component", "left").select(
        "set_id", "copies", F.coalesce("component_id", "first").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    rows = some.select("doc_id", "set_id", "n_shingles")
    linked = join_groups(rows, stored(groups, "set-groups"), "set_id", "copies")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links").unionByName(alone)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with all columns.

    A document is known by its id and text, so another text under the same id is judged on its own.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = similar_documents(docs.select(key.alias("key"), "text"), "key")
    dropped = stored(found.where("doc_id != component_id").select(F.col("doc_id").alias("_key")), "dropped-near-copies")
    return without(docs, dropped, key, "_key", key == F.col("_key"))
