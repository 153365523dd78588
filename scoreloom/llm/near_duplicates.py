"""Near-duplicate document clustering with BagMinHash, LSH banding and exact verification of multiset overlap.

Two documents share an edge if the weighted Jaccard similarity of their word shingles meets the threshold,
and each cluster is a connected component of that graph. An LSH bucket is never expanded into all its pairs:

1. Documents with the same bag of shingles are represented by the one with the lowest id.
2. Each member of a bucket is compared with the bucket's most central member, which resolves a typical bucket
   of any size in linear time.
3. If a bucket still spans several clusters, the remaining edges are found exactly by prefix filtering on
   the rarest shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
   Documents that share only boilerplate have no rare shingle in common and are never paired.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    size,
    struct,
)

from scoreloom.llm.bag_minhash import Bags, compute_signatures
from scoreloom.llm.batches import MEGABYTE, to_list_array, split_batches_by_size, mix64
from scoreloom.llm.corpus import (
    semi_join_ids,
    anti_join_ids,
    deduplicate_by_id,
    select_texts,
)
from scoreloom.operators.components import component_roots
from scoreloom.operators.joins import join_salted, join_summary
from scoreloom.session import checkpoint

BATCH_BYTES = MEGABYTE
ROUNDING_TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 4,
) -> DataFrame:
    """Return each document's ``class_id`` (the lowest ``doc_id`` in its cluster) and ``kept`` (true for that id).

    Words are split on ASCII whitespace and compared in lowercase. A text with fewer than
    ``shingle_words`` words matches only texts with the same words, and all blank or null texts
    form one cluster. With the default bands, the false negative rate at the threshold is about one in 20 million.
    See the package docstring for duplicate and missing ids.
    """
    texts = select_texts(docs)
    hashed_docs = checkpoint(
        _compute_lsh_buckets(texts, shingle_words, bands, band_rows)
    )
    bag_counts = hashed_docs.groupBy("bag").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    )
    members = join_summary(
        hashed_docs,
        bag_counts.filter(col("copies") > 1).drop("copies"),
        ["bag"],
        "left",
    )
    members = members.withColumn("node", coalesce("node", "doc_id"))

    entries = _find_shared_buckets(members.filter(col("node") == col("doc_id")))
    bags = checkpoint(_encode_shingles(semi_join_ids(texts, entries), shingle_words))
    centre_edges = _verified(_pair_with_centres(entries), bags, threshold)
    leaders = (
        component_roots(centre_edges, [], "doc_id", "partner")
        .select("node", "root")
        .toDF("doc_id", "leader")
    )
    unresolved = checkpoint(
        join_summary(bags, _find_unresolved_docs(entries, leaders), ["doc_id"])
    )
    remaining_edges = _verified(
        _pair_by_rare_shingles(unresolved, threshold), unresolved, threshold
    )

    roots = component_roots(remaining_edges.union(leaders), [], "doc_id", "partner")
    clusters = join_summary(members.select("doc_id", "node"), roots, ["node"], "left")
    cluster_id = coalesce("root", "node")
    return clusters.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the lowest-id document of each cluster from ``cluster_near_duplicates``, preserving all columns."""
    return anti_join_ids(
        deduplicate_by_id(docs),
        cluster_near_duplicates(docs, **settings).filter(~col("kept")),
    )


def _compute_lsh_buckets(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    """Return a 128-bit fingerprint of each document's shingle ``bag`` and its LSH bucket in each band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            batches, BATCH_BYTES, row_bytes=2 * bands * band_rows
        ):
            bags = Bags.of(batch["text"], shingle_words)
            signatures = (
                compute_signatures(bags, bands * band_rows)
                .view(np.uint64)
                .reshape(-1, bands, band_rows)
            )
            buckets = mix64(np.arange(bands, dtype=np.uint64))
            for row in range(band_rows):
                buckets = mix64(buckets ^ signatures[:, :, row])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bag": [xxhash.xxh3_128_digest(bag) for bag in bags.each()],
                    "buckets": to_list_array(
                        buckets.view(np.int64).ravel(), np.full(len(batch), bands)
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches, "doc_id bigint, bag binary, buckets array<bigint>"
    )


def _encode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            bags = Bags.of(batch["text"], shingle_words)
            shingles = to_list_array(bags.numbered().view(np.int64), bags.sizes)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingles, "size": bags.sizes}
            )

    return texts.mapInArrow(
        encode_batches, "doc_id bigint, shingles array<bigint>, size bigint"
    )


def _find_shared_buckets(hashed_docs: DataFrame) -> DataFrame:
    """Return the entries of buckets with multiple members. ``pull`` is the total size of a document's shared buckets."""
    entries = hashed_docs.select("doc_id", explode("buckets").alias("bucket"))
    shared_entries = join_summary(
        entries, entries.groupBy("bucket").count().filter(col("count") > 1), ["bucket"]
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return checkpoint(
        shared_entries.select("doc_id", "bucket", centrality.alias("pull"))
    )


def _pair_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each document with its bucket centres (highest ``pull``). Among edited copies, this is the original."""
    centres = entries.groupBy("bucket").agg(
        F.max(struct("pull", "doc_id"))["doc_id"].alias("partner")
    )
    pairs = join_summary(entries, centres, ["bucket"]).select("doc_id", "partner")
    return pairs.filter(col("doc_id") != col("partner")).distinct()


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the (``doc_id``, ``partner``) pairs whose exact weighted Jaccard similarity meets the threshold."""
    partner_bags = bags.select(
        col("doc_id").alias("partner"), col("shingles").alias("theirs")
    )
    joined = join_salted(checkpoint(pairs), partner_bags, ["partner"]).join(
        bags.select("doc_id", "shingles"), "doc_id"
    )
    min_overlap = (size("shingles") + size("theirs")) * (
        threshold / (1 + threshold)
    ) - ROUNDING_TOLERANCE
    return joined.filter(
        size(array_intersect("shingles", "theirs")) >= min_overlap
    ).select("doc_id", "partner")


def _find_unresolved_docs(entries: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the documents in buckets that still span several clusters, each with its cluster root as ``leader``."""
    labelled = join_summary(entries, leaders, ["doc_id"], "left").withColumn(
        "leader", coalesce("leader", "doc_id")
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("leader") != F.max("leader")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_summary(labelled, mixed_buckets.select("bucket"), ["bucket"])
        .select("doc_id", "leader")
        .distinct()
    )


def _pair_by_rare_shingles(bags: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that include every edge between documents in different clusters.

    With shingles ordered rarest first, the overlap of two documents is bounded by the number each has remaining
    (``left``) from their first common shingle onward. The largest cluster for a shingle is not self-joined.
    """
    doc_shingles = bags.select(
        "doc_id", "leader", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = doc_shingles.groupBy("shingle").count().filter(col("count") > 1)
    n_remaining = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    )
    ranked = (
        join_salted(doc_shingles, shared_shingles, ["shingle"])
        .withColumn("left", n_remaining)
        .drop("count")
    )
    prefixes = checkpoint(
        ranked.filter(col("left") >= col("size") * threshold - ROUNDING_TOLERANCE)
    )

    cluster_counts = prefixes.groupBy("shingle", "leader").count()
    largest_clusters = cluster_counts.groupBy("shingle").agg(
        F.max(struct("count", "leader"))["leader"].alias("largest"),
        count("*").alias("groups"),
    )
    candidates = join_summary(
        prefixes, largest_clusters.filter(col("groups") > 1).drop("groups"), ["shingle"]
    )
    left_df = candidates.filter(col("leader") != col("largest")).alias("one")
    right_df = candidates.alias("other")
    min_overlap = (col("one.size") + col("other.size")) * (
        threshold / (1 + threshold)
    ) - ROUNDING_TOLERANCE
    id_cols = "one.doc_id", "other.doc_id"
    return (
        left_df.join(right_df, "shingle")
        .filter(
            (col("one.leader") != col("other.leader"))
            & (least("one.left", "other.left") >= min_overlap)
        )
        .select(least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("partner"))
        .distinct()
    )
