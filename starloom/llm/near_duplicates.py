"""Group near-duplicate texts using LSH banding, verifying every match on the full shingle sets.

Exact duplicates are first collapsed into one node. Nodes with a matching band share a bucket.
Buckets are never capped or expanded into all possible pairs:

1. Each member is compared with the bucket's pivot, its minimum node. This resolves near-duplicate
   groups of any size with one comparison per member-pivot pair.
2. Buckets that still span multiple components are resolved exactly. Members with too many unique
   shingles cannot match and are pruned, which removes texts that only share boilerplate. The rest
   are paired only across components, and only if their shingle parity bitmaps, which give a lower
   bound on the set difference, allow a match.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.execution import (
    fingerprint,
    checkpoint_to_scratch,
    text_or_empty,
    unpack_row,
    pack_row,
    with_computed_columns,
)
from starloom.llm.grouping import resolve_roots, with_component_id, with_root
from starloom.llm.sketching import (
    PLANES,
    SimilarityConfig,
    shared_shingles,
    shingle_hashes,
    shingle_parities,
    sketch_texts,
)
from starloom.operators.joins import lookup, salted_join
from starloom.storage.scratch import ScratchDirectory

_SKETCH_DDL = "n_shingles long, bands array<long>, bits array<long>"


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Words are compared after ASCII lowercasing. A text shorter than the shingle size counts as one
    shingle. `component_id` is the minimum id in the connected component, and that document is
    marked as `kept`.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated.
    Duplicate rows get identical results. Rows with a null id can match, but are kept only if every
    id in their group is null. Empty input produces empty output, and other columns are ignored.
    """
    return _label_components(docs, similarity).drop("fingerprint", "root")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Rows with no words are always kept. If several rows tie for the minimum id, only one is kept.
    """
    kept_docs = _label_components(docs, similarity).filter("n_shingles > 0 AND kept")
    representatives = kept_docs.groupBy("root").agg(
        F.min("fingerprint").alias("fingerprint"), F.min("doc_id").alias("doc_id")
    )
    keyed = docs.select(_row_key(fingerprint(text_or_empty())), pack_row())
    has_words = text_or_empty("row.text").rlike(r"[^\x20\x09-\x0D]")
    deduplicated = keyed.filter(has_words).dropDuplicates(["key"])
    deduplicated = deduplicated.join(
        representatives.select(_row_key(F.col("fingerprint"))), "key", "left_semi"
    )
    return unpack_row(deduplicated.unionByName(keyed.filter(~has_words)))


def _row_key(text_fingerprint: Column, id_column: str = "doc_id") -> Column:
    """Build a join key from the fingerprint and id. The id avoids skew from exact duplicates."""
    return F.concat_ws(":", text_fingerprint, F.col(id_column).cast("string")).alias(
        "key"
    )


def _label_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark, text = docs.sparkSession, text_or_empty()
    texts = docs.select(
        "doc_id", text.alias("text"), fingerprint(text).alias("fingerprint")
    )
    with ScratchDirectory(spark) as scratch:
        compute_sketches = partial(sketch_texts, similarity)
        sketched_docs = with_computed_columns(
            texts, {"text": F.col("text")}, compute_sketches, _SKETCH_DDL
        ).drop("text")
        sketched_docs = checkpoint_to_scratch(sketched_docs, scratch)
        nodes = (
            sketched_docs.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("first_id"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "bands", "bits")
                ),
            )
        )
        nodes = checkpoint_to_scratch(
            nodes.withColumn("node", F.monotonically_increasing_id()), scratch
        )

        roots = _find_duplicate_roots(nodes, texts, similarity, scratch)
        labels = with_component_id(
            nodes.select("node", "fingerprint", "first_id"), roots, scratch
        )
        sketched_docs = sketched_docs.select("doc_id", "n_shingles", "fingerprint")
        labelled = salted_join(
            sketched_docs, labels, ["fingerprint"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "doc_id <=> coalesce(component_id, doc_id) AS kept",
            "fingerprint",
            "root",
        )
        return checkpoint_to_scratch(labelled, ScratchDirectory(spark))


def _find_duplicate_roots(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the component root of every non-root node in the near-duplicate graph."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    non_pivots = lookup(members, pivots.filter("size > 1").drop("size"), ["bucket"])
    non_pivots = checkpoint_to_scratch(
        non_pivots.filter(~F.equal_null("node", "pivot")), scratch
    )

    pivot_pairs = checkpoint_to_scratch(
        non_pivots.select("pivot", "node").distinct(), scratch
    )
    candidates = checkpoint_to_scratch(
        _join_candidate_texts(nodes, pivot_pairs, texts), scratch
    )
    roots = resolve_roots(
        checkpoint_to_scratch(
            _verify_candidate_pairs(pivot_pairs, candidates, similarity), scratch
        ),
        scratch,
    )

    unresolved = checkpoint_to_scratch(
        _filter_multi_component_buckets(with_root(non_pivots.drop("pivot"), roots)),
        scratch,
    )
    if unresolved.isEmpty():
        return roots
    eligible_members = lookup(
        unresolved,
        _filter_by_shared_shingles(unresolved, candidates, similarity),
        ["node"],
    )
    pairs = checkpoint_to_scratch(
        _pair_across_components(
            checkpoint_to_scratch(eligible_members, scratch), similarity
        ),
        scratch,
    )
    if pairs.isEmpty():
        return roots
    edges = checkpoint_to_scratch(
        _verify_candidate_pairs(pairs, candidates, similarity), scratch
    )
    return roots if edges.isEmpty() else resolve_roots(roots.union(edges), scratch)


def _join_candidate_texts(
    nodes: DataFrame, pairs: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join the nodes in `pairs` to their texts, so later steps read only candidate texts."""
    paired_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("node")
    ).distinct()
    candidate_nodes = nodes.join(paired_ids, "node", "left_semi").select(
        _row_key(F.col("fingerprint"), "first_id"), "node", "n_shingles", "bits"
    )
    keyed = texts.select(_row_key(F.col("fingerprint")), "text")
    return lookup(keyed, candidate_nodes, ["key"]).drop("key").dropDuplicates(["node"])


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs whose full shingle sets meet the Jaccard similarity threshold."""
    candidates_a, candidates_b = (
        _suffix_columns(candidates, suffix) for suffix in "ab"
    )
    joined = salted_join(
        pairs.toDF("node_a", "node_b"), candidates_a, ["node_a"], "left"
    )
    joined = lookup(joined, candidates_b, ["node_b"], "left")
    # Avoid sending text to Python for pairs that fail the sketch filter; their overlap becomes 0.
    passes_filter = _passes_sketch_filter(similarity)
    texts = {
        name: F.when(passes_filter, F.col(column)).otherwise("")
        for name, column in (("first", "text_a"), ("second", "text_b"))
    }
    compute_overlap = partial(shared_shingles, similarity.shingle_words)
    compared = with_computed_columns(joined, texts, compute_overlap, "shared long")
    return compared.filter(_meets_threshold("shared", similarity)).select(
        "node_a", "node_b"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the root of the `largest` component."""
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("parts"),
    )
    return lookup(members, buckets.filter("parts > 1").drop("parts"), ["bucket"])


def _filter_by_shared_shingles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other members, counted in `shareable`."""
    texts = candidates.join(members.select("node").distinct(), "node", "left_semi")
    compute_hashes = partial(shingle_hashes, similarity.shingle_words)
    hashed = with_computed_columns(
        texts, {"text": F.col("text")}, compute_hashes, "hashes array<long>"
    )
    shingles = hashed.select("node", F.explode_outer("hashes").alias("hash"))
    doc_frequencies = shingles.groupBy("hash").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        doc_frequencies.filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    compute_parities = partial(shingle_parities, similarity.shingle_words)
    with_parity = with_computed_columns(
        texts, {"text": F.col("text")}, compute_parities, "parity array<long>"
    )
    shared_counts = with_parity.join(unique_counts, "node", "left").selectExpr(
        "node",
        "n_shingles",
        "bits",
        "parity",
        "n_shingles - coalesce(own, 0) AS shareable",
    )
    return shared_counts.filter(f"100 * shareable >= {similarity.percent} * n_shingles")


def _pair_across_components(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair members outside a bucket's largest component with candidates in other components."""
    non_largest = members.filter("root <> largest")
    non_largest = _suffix_columns(non_largest, "a").withColumnRenamed(
        "bucket_a", "bucket"
    )
    all_members = _suffix_columns(members, "b").withColumnRenamed("bucket_b", "bucket")
    pairs = salted_join(all_members, non_largest, ["bucket"], skewed_table=True).filter(
        F.expr("root_b = largest_b OR root_a < root_b")
        & _meets_threshold("least(shareable_a, shareable_b)", similarity)
        & _passes_sketch_filter(similarity)
        & _passes_parity_filter(similarity)
    )
    return pairs.select("node_a", "node_b").distinct()


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _meets_threshold(overlap_sql: str, similarity: SimilarityConfig) -> Column:
    """Check whether a and b meet the Jaccard threshold, given their intersection size as SQL."""
    union_sql = f"n_shingles_a + n_shingles_b - {overlap_sql}"
    return F.expr(f"100 * {overlap_sql} >= {similarity.percent} * ({union_sql})")


def _passes_sketch_filter(similarity: SimilarityConfig) -> Column:
    """Check whether a and b could match, based on their shingle counts and sketches."""
    words_per_plane = similarity.bins // 64

    def build_mismatch_mask(word: int) -> str:
        indices = range(word, PLANES * words_per_plane, words_per_plane)
        return " | ".join(f"(bits_a[{index}] ^ bits_b[{index}])" for index in indices)

    differing_bins = " + ".join(
        f"bit_count({build_mismatch_mask(word)})" for word in range(words_per_plane)
    )
    passes_size_filter = _meets_threshold(
        "least(n_shingles_a, n_shingles_b)", similarity
    )
    return passes_size_filter & F.expr(
        f"{differing_bins} <= {similarity.most_differing_bins}"
    )


def _passes_parity_filter(similarity: SimilarityConfig) -> Column:
    """Check whether the Hamming distance between the parity bitmaps of a and b allows a match."""
    min_size = "least(size(parity_a), size(parity_b))"

    def fold_bitmap(bitmap: str) -> str:
        word_indices = f"sequence(at, size({bitmap}) - 1, {min_size})"
        xor_fold = f"at -> aggregate({word_indices}, 0L, (word, place) -> word ^ {bitmap}[place])"
        return f"IF(size({bitmap}) = {min_size}, {bitmap}, transform(sequence(0, {min_size} - 1), {xor_fold}))"

    bit_counts = f"zip_with({fold_bitmap('parity_a')}, {fold_bitmap('parity_b')}, (a, b) -> bit_count(a ^ b))"
    hamming_distance = F.expr(f"aggregate({bit_counts}, 0L, (total, n) -> total + n)")
    total_shingles = F.col("n_shingles_a") + F.col("n_shingles_b")
    return hamming_distance * (100 + similarity.percent) <= total_shingles * (
        100 - similarity.percent
    )
