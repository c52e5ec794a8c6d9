"""Near-duplicate document clustering with DartMinHash signatures and LSH banding.

1. Compute a digest and a signature for each text. Exact duplicates are matched by digest.
2. Distinct texts whose signatures match on an entire band go into the same bucket.
3. Compare each bucket's members with its hub, the member whose buckets have the largest total
   size. This connects a near-duplicate cluster of any size with one comparison per member.
4. Members left in different classes may still be similar, although in large buckets they usually
   share only boilerplate. Lossless prefix filtering on the rarest shingles and a bitmap filter on
   all shared shingles reduce them to a few candidate pairs.

Every edge is verified on the full texts. Buckets are never capped or expanded into all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from studwork.llm.columns import map_texts, chunk_texts, normalize_text
from studwork.llm.components import find_connected_components
from studwork.llm.dart_minhash import compute_band_keys, compute_signatures
from studwork.llm.groups import salted_join, prepare_lookup, with_group_aggregates
from studwork.llm.shingles import ShingleConfig
from studwork.sources.scratch import materialize, materialize_result

# Tolerance relative to a set's weight, so rounding errors never filter out a matching pair.
ROUNDING_TOLERANCE = 1e-9
# Approximate per-row memory overhead of the darts, in equivalent text bytes, even for short texts.
SIGNATURE_ROW_BYTES = 2048
BITMAP_WORDS = 16
POSTINGS_PER_LANE = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    Two texts with similarity s share no bucket with probability (1 - s ** band_size) ** bands. With
    the defaults, this false negative rate is three in a million at the threshold and lower above it.
    """

    threshold: float = 0.8
    shingling: ShingleConfig = ShingleConfig()
    bands: int = 32
    band_size: int = 5

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one per signature band."""
        signatures = compute_signatures(
            self.shingling.sets(texts), self.bands * self.band_size
        )
        keys = compute_band_keys(signatures, self.bands).ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, self.bands), keys)


def with_duplicate_class(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest doc_id in each connected component of near duplicates.

    The threshold is inclusive. Null, empty and whitespace-only texts are duplicates of each other.
    Rows with a null doc_id are not compared and get a null class. Rows sharing a doc_id count as one
    document, using the text that sorts first. Empty input produces empty output. Texts are never
    truncated. An existing ``class_id`` is overwritten; all other columns are preserved.
    """
    unique_docs = _deduplicate_by_id(documents.select("doc_id", "text"))
    return _with_class_id(documents, _find_duplicates(unique_docs, similarity))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest doc_id per duplicate class (see ``with_duplicate_class``).

    Rows with a null doc_id are retained. The output has the same columns as ``documents``.
    """
    unique_docs = _deduplicate_by_id(documents)
    duplicates = prepare_lookup(
        _find_duplicates(unique_docs, similarity).select("node")
    )
    return unique_docs.join(
        duplicates, col("doc_id") == duplicates["node"], "left_anti"
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each doc_id, aggregating only duplicated IDs' rows."""
    id_counts = documents.groupBy("doc_id").agg(count("doc_id").alias("n_rows"))
    duplicate_ids = prepare_lookup(
        id_counts.filter("n_rows > 1").selectExpr("doc_id AS repeated_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    is_duplicate = col("doc_id") == duplicate_ids["repeated_id"]
    deduplicated = (
        documents.join(duplicate_ids, is_duplicate, "left_semi")
        .groupBy("doc_id")
        .agg(min_by(struct("*"), normalize_text("text")).alias("row"))
    )
    return documents.join(duplicate_ids, is_duplicate, "left_anti").union(
        deduplicated.select("row.*")
    )


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    class_lookup = prepare_lookup(components.toDF("doc_id", "class_id"))
    joined = df.drop("class_id").join(class_lookup, "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _find_duplicates(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each non-root document (``node``) to the smallest doc_id in its class (``parent``)."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long").alias("doc_id"), normalize_text("text").alias("text")
    )
    digest = unhex(sha2("text", 224)).alias("digest")
    buckets = map_texts(
        "text", similarity.buckets, "array<long>", row_bytes=SIGNATURE_ROW_BYTES
    )

    def compute_components() -> DataFrame:
        sketches = materialize(texts.select("doc_id", digest, buckets.alias("buckets")))
        min_id_agg = {"first": F.min("doc_id")}
        exact_dups = with_group_aggregates(
            sketches.drop("buckets"), "digest", min_id_agg, spread_by="doc_id"
        )
        exact_dups = prepare_lookup(
            exact_dups.filter("doc_id != first").select("doc_id", "first")
        )
        members = _bucket_members(sketches.join(exact_dups, "doc_id", "left_anti"))
        return find_connected_components(
            exact_dups.union(_find_near_duplicate_edges(members, texts, similarity))
        )

    return materialize_result(documents.sparkSession, compute_components)


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, hub) for each member of a bucket with at least two members."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        entries, "bucket", {"size": count("*")}, "doc_id", "size > 1"
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    members = materialize(collisions.withColumn("company", total_bucket_size))
    hub_agg = {"hub": F.max(struct("company", "doc_id"))["doc_id"]}
    return materialize(
        with_group_aggregates(members, "bucket", hub_agg, "doc_id").select(
            "bucket", "doc_id", "hub"
        )
    )


def _find_near_duplicate_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all near duplicates that share a bucket."""
    member_ids = prepare_lookup(members.select("doc_id").distinct())
    texts = materialize(texts.join(member_ids, "doc_id", "left_semi"))
    non_hubs = members.filter("doc_id != hub")
    components = find_connected_components(
        _verified(non_hubs.select("doc_id", "hub"), texts, similarity)
    )

    mixed_agg = {"mixed": F.min("class_id") != F.max("class_id")}
    unresolved = with_group_aggregates(
        _with_class_id(non_hubs, components), "bucket", mixed_agg, "doc_id", "mixed"
    )
    unresolved = prepare_lookup(unresolved.select("doc_id", "class_id").distinct())
    postings = _build_postings(texts.join(unresolved, "doc_id"), similarity.shingling)
    prefixes = _build_prefixes(postings, similarity)
    return components.union(
        _verified(_find_cross_class_candidates(prefixes, similarity), texts, similarity)
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ID pairs that meet the similarity threshold. The second ID (a hub) may be skewed."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_texts(batch["text"], batch["other_text"]):
                chunk = batch[row_slice]
                scores = similarity.shingling.similarities(
                    chunk["text"], chunk["other_text"]
                )
                yield chunk.select(["doc_id", "other"]).filter(
                    scores >= similarity.threshold
                )

    pairs = materialize(pairs.toDF("doc_id", "other").distinct())
    other_texts = texts.toDF("other", "other_text")
    text_pairs = salted_join(
        pairs.join(texts, "doc_id"), other_texts, pairs.select("other"), "doc_id"
    )
    return text_pairs.mapInArrow(verify_batches, "doc_id long, other long")


def _build_postings(texts: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Return one row per (text, shingle), with its ``weight`` and the text's total weight (``mass``)."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_texts(batch["text"]):
                sets = shingling.sets(batch["text"][row_slice])
                row_indices = sets.owners()
                ids = {
                    name: batch[name][row_slice].take(row_indices)
                    for name in ("doc_id", "class_id")
                }
                shingles = {
                    "shingle": sets.elements.view(np.int64),
                    "weight": sets.weights,
                }
                yield pa.record_batch(
                    {**ids, "mass": sets.masses()[row_indices], **shingles}
                )

    schema = "doc_id long, class_id long, mass double, shingle long, weight double"
    return materialize(texts.mapInArrow(emit_postings, schema))


def _build_prefixes(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's prefix: shingles that could be the rarest shared with a cross-class match.

    Only shingles that occur in multiple classes are considered. ``shared`` is their total weight in
    a text, and each toggles one bit of its ``bitmap``. ``rest`` is the cumulative weight of this
    shingle and all more frequent ones: an upper bound on overlap if it is the rarest shared shingle.
    """
    shingle_aggs = {
        "holders": count("*"),
        "lightest": F.min("mass"),
        "mixed": F.min("class_id") != F.max("class_id"),
    }
    shared_postings = with_group_aggregates(
        postings, "shingle", shingle_aggs, "doc_id", having="mixed"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    min_other_mass = greatest("lightest", similarity.threshold * col("mass"))
    in_prefix = col("rest") >= _min_required_overlap(
        col("mass"), min_other_mass, similarity
    )
    word_index = pmod(shiftright("shingle", 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = [
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(BITMAP_WORDS)
    ]
    return materialize(
        shared_postings.withColumn("rest", F.sum("weight").over(frequency_window))
        .groupBy("doc_id", "class_id", "mass")
        .agg(
            F.sum("weight").alias("shared"),
            array(bitmap).alias("bitmap"),
            collect_list(when(in_prefix, struct("shingle", "rest"))).alias("prefix"),
        )
        .select("doc_id", "class_id", "mass", "shared", "bitmap", inline("prefix"))
    )


def _find_cross_class_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-class pairs that share a prefix shingle and pass the overlap bounds.

    Each shingle's largest class is excluded from the probe side, so its members are never joined
    with each other. The index side is salted to limit the number of rows per join key.
    """
    class_counts = prefixes.groupBy("shingle", "class_id").count()
    shingle_stats = class_counts.groupBy("shingle").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("main_class"),
        ceil(F.sum("count") / POSTINGS_PER_LANE).alias("lanes"),
    )
    prefixes_with_stats = prefixes.join(prepare_lookup(shingle_stats), "shingle")
    probe_side = prefixes_with_stats.filter("class_id != main_class").selectExpr(
        "shingle", "explode(sequence(0, lanes - 1)) AS lane", "struct(*) AS own"
    )
    index_side = prefixes_with_stats.selectExpr(
        "shingle", "pmod(hash(doc_id), lanes) AS lane", "struct(*) AS other"
    )

    left, right = col("own"), col("other")
    # Each differing bit implies at least one shingle that occurs in only one of the two texts.
    hamming_distance = sum(
        bit_count(left.bitmap[i].bitwiseXOR(right.bitmap[i]))
        for i in range(BITMAP_WORDS)
    )
    max_overlap = least(
        left.rest, right.rest, (left.shared + right.shared - hamming_distance) / 2
    )
    return (
        probe_side.join(index_side, ["shingle", "lane"])
        .filter((right.class_id == right.main_class) | (right.class_id < left.class_id))
        .filter(max_overlap >= _min_required_overlap(left.mass, right.mass, similarity))
        .select(left.doc_id, right.doc_id)
    )


def _min_required_overlap(
    mass: Column, other_mass: Column, similarity: SimilarityConfig
) -> Column:
    """Return the minimum overlap two sets with these total weights need to reach the threshold."""
    return (similarity.threshold / (1 + similarity.threshold) - ROUNDING_TOLERANCE) * (
        mass + other_mass
    )
