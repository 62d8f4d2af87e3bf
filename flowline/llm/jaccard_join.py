"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune texts that have too many unique shingles to reach the similarity threshold.
2. Reduce the rest to their shared shingles, rarest first. Texts with the same shared shingles and
   set size, such as exact duplicates and filled-in templates, are equally similar to every other
   text and form one equivalence class.
3. Apply prefix filtering: similar classes must share a prefix shingle. Each such shingle is
   assigned to the group of its first class, so near duplicates are compared in a few groups
   rather than once per shingle.
4. Split large groups into blocks and join each block pair in a separate task using
   `set_skipping`. Tasks return counts and spanning edges, never all pairs.
5. Compute connected components over those edges to get the near-duplicate groups.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowline.functions.logic import evaluate_once
from flowline.functions.numbers import int_div
from flowline.llm.columns import digest, document_key, unique_column_name
from flowline.llm.prefilter import prefilter_by_keys
from flowline.llm.set_skipping import SkippingIndex
from flowline.llm.shingles import shingles
from flowline.operators.graphs import connected_components
from flowline.operators.joins import lookup
from flowline.workspace import materialize, releases_scratch

BLOCK_SETS = 512
_SHINGLES_PER_SET = 1024
# Step 1 samples shingles at this multiple of the largest unique fraction a linked text can have.
# Pruning is correct for any part of the hash range; a smaller one only passes more texts to step 2.
_PREFILTER_MARGIN = 2


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Two documents are linked when the Jaccard similarity of their sets of `shingles` is at least
    `threshold`. `n_links` counts the other rows linked to a row, and `component_id` is the minimum
    id in its connected component. Each task holds about twice `block_sets` sets.

    Texts are never truncated. A text that is null or has no words has no shingles and no links.
    Duplicate rows link to each other, and different texts with the same id are separate documents.
    Null ids sort last, so `component_id` is null only if every id in the component is null. Empty
    input produces an empty result, and other columns are ignored.
    """
    groups = _find_duplicate_groups(
        docs, shingle_words, threshold, id_col, text_col, block_sets
    )
    return groups.select(
        col("doc.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("keeper.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving the schema.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    groups = _find_duplicate_groups(
        docs, shingle_words, threshold, id_col, text_col, BLOCK_SETS
    )
    join_key = unique_column_name(docs, "doc")
    duplicate_keys = (
        groups.where(col("doc") != col("keeper"))
        .select("doc")
        .distinct()
        .toDF(join_key)
    )
    keyed_docs = docs.withColumn(
        join_key, document_key(id_col, text_col)
    ).dropDuplicates([join_key])
    return keyed_docs.join(duplicate_keys, join_key, "left_anti").drop(join_key)


@releases_scratch
def _find_duplicate_groups(
    docs: DataFrame,
    width: int,
    threshold: float,
    id_col: str,
    text_col: str,
    block_sets: int,
) -> DataFrame:
    """Return each row's `doc` key, `size`, `n_links` and canonical document key (`keeper`)."""
    if not (0 < threshold <= 1 and width >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )
    sampled_shingles = shingles(
        "text", width, min(1.0, _PREFILTER_MARGIN * max(0.05, 1 - threshold))
    )
    samples = materialize(
        texts.select("doc", evaluate_once(sampled_shingles).alias("set")).select(
            "doc", "set.size", "set.hashes", monotonically_increasing_id().alias("row")
        )
    )
    shingle_sets = _build_shingle_sets(
        texts, _find_candidate_texts(samples, similarity), width
    )
    members, classes = _build_equivalence_classes(shingle_sets, similarity)
    links = materialize(
        _assign_block_pairs(classes, similarity, block_sets)
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda block_pair: _join_block_pair(block_pair, similarity),
            "node long, root long, links long",
        )
    )
    by_text = shingle_sets.join(
        _resolve_duplicates(members, classes, links, similarity), "text_id", "left"
    ).select(
        "doc.digest",
        coalesce("n_links", col("copies") - 1).alias("n_links"),
        coalesce("keeper", "doc").alias("keeper"),
    )
    return samples.join(by_text, col("doc.digest") == col("digest"), "left").select(
        "doc",
        "size",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("keeper", "doc").alias("keeper"),
    )


def _min_overlap(size: Column, similarity: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach `similarity`."""
    return int_div(
        size * similarity.numerator + similarity.denominator - 1, similarity.denominator
    )


def _find_candidate_texts(samples: DataFrame, similarity: Fraction) -> DataFrame:
    """Prune texts with too many unique shingles; return the first `doc` and `copies` per text."""
    unique_counts = (
        samples.select("row", explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(count("*").alias("holders"), F.min("row").alias("row"))
        .where("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("own"))
    )
    size = col("size")
    max_overlap = size - coalesce("own", lit(0))
    return materialize(
        samples.join(unique_counts, "row", "left")
        .where((size > 0) & (max_overlap >= _min_overlap(size, similarity)))
        .groupBy("doc.digest")
        .agg(F.min("doc").alias("doc"), count("*").alias("copies"))
        .drop("digest")
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute the full shingle set of each candidate text and assign it a `text_id`."""
    candidate_texts = lookup(
        prefilter_by_keys(texts, candidates, "doc"), candidates, ["doc"], "inner"
    ).distinct()
    return materialize(
        candidate_texts.select(
            "doc", "copies", evaluate_once(shingles("text", width)).alias("set")
        ).select(
            "doc", "copies", "set.*", monotonically_increasing_id().alias("text_id")
        )
    )


def _build_equivalence_classes(
    shingle_sets: DataFrame, similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the remaining candidates with their `class_key`, and one row per equivalence class.

    Each class has a `node` id, the set `size` and shared shingles (`core`) of its texts, a document
    count (`documents`) and its minimum document key (`first`).
    """
    postings = shingle_sets.select("text_id", explode("hashes").alias("hash"))
    shared_shingles = materialize(postings.groupBy("hash").count().where("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "hash")))["hash"]
    by_text = (
        postings.join(shared_shingles, "hash").repartition("text_id").groupBy("text_id")
    )
    core, size = col("core"), col("size")
    members = materialize(
        by_text.agg(rarest_first.alias("core"))
        .join(shingle_sets.drop("hashes"), "text_id")
        .where(F.size(core) >= _min_overlap(size, similarity))
        .withColumn("class_key", digest(array_append(core, size).cast("string")))
    )
    class_stats = members.groupBy("class_key").agg(
        F.min("text_id").alias("node"),
        F.sum("copies").alias("documents"),
        F.min("doc").alias("first"),
    )
    signatures = members.select(col("text_id").alias("node"), size, core)
    return members, materialize(class_stats.join(signatures, "node"))


def _assign_block_pairs(
    classes: DataFrame, similarity: Fraction, block_sets: int
) -> DataFrame:
    """Replicate each class to every block pair (`group`, `low`, `high`) that needs it.

    A class belongs to one `block` in each of its groups; `earlier` lists its preceding groups.
    """
    length = F.size("core")
    prefix = F.slice(
        "core", 1, (length - _min_overlap(col("size"), similarity) + 1).cast("int")
    )
    postings = classes.select(
        "node", length.alias("length"), explode(prefix).alias("hash")
    )
    shingle_groups = postings.groupBy("hash").agg(
        F.min("node").alias("group"), count("*").alias("count")
    )
    assignments = materialize(
        lookup(postings, shingle_groups.where("count > 1"), ["hash"], "inner")
        .groupBy("node", "length")
        .agg(sort_array(collect_set("group")).alias("groups"))
        .select("*", posexplode("groups").alias("place", "group"))
        .select(
            "node",
            "length",
            "group",
            F.slice("groups", 1, col("place")).alias("earlier"),
        )
    )
    group_load = greatest(count("*"), F.sum("length") / _SHINGLES_PER_SET)
    block_counts = assignments.groupBy("group").agg(
        ceil(group_load / block_sets).alias("blocks")
    )
    return (
        lookup(assignments, block_counts, ["group"], "inner")
        .join(classes.select("node", "size", "documents", "core"), "node")
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("length", "blocks", "other")
    )


def _join_block_pair(block_pair: pa.Table, similarity: Fraction) -> pa.Table:
    """Return each linked `node` in a block pair with its `root` and link count (`links`).

    `root` is the minimum node reachable within the block pair. A pair of classes is counted only in
    the first group that contains both.
    """
    block_pair = block_pair.sort_by("node")
    nodes = block_pair["node"].to_numpy()
    doc_counts = block_pair["documents"].to_numpy()
    in_low, in_high = (
        pc.equal(block_pair["block"], block_pair[side]).to_numpy()
        for side in ("low", "high")
    )
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(block_pair["core"]).to_numpy())
    )
    tokens = pc.list_flatten(block_pair["core"]).to_numpy()
    index = SkippingIndex(tokens, offsets, block_pair["size"].to_numpy())
    earlier_groups = pc.list_flatten(block_pair["earlier"]).to_numpy()
    parent_indices = pc.list_parent_indices(
        block_pair["earlier"].combine_chunks()
    ).to_numpy()

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for query, matches in index.answers(in_low, similarity):
        if not matches.size:
            continue
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[roots[matches]] = merge_mask[roots[query]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()

        count_mask = in_high.copy()
        count_mask[
            parent_indices[
                np.isin(earlier_groups, earlier_groups[parent_indices == query])
            ]
        ] = False
        if in_high[query]:
            count_mask[:query] = False
        matches = matches[count_mask[matches]]
        link_counts[query] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[query]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _resolve_duplicates(
    members: DataFrame, classes: DataFrame, links: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return `n_links` and the canonical document key (`keeper`) for each `text_id` in `members`.

    `keeper` is null if the text is not linked to another text.
    """
    link_counts = materialize(
        links.groupBy("node").agg(F.sum("links").alias("outside"))
    )
    edges = (
        links.where("node != root")
        .select("node", "root")
        .distinct()
        .toDF("source", "target")
    )
    components = materialize(
        connected_components(link_counts.select("node"), materialize(edges))
        .select("node", "component")
        .join(link_counts, "node")
        .join(classes.select("node", "first"), "node")
    )
    canonical_docs = components.groupBy("component").agg(F.min("first").alias("keeper"))
    resolved_nodes = lookup(components, canonical_docs, ["component"]).select(
        "node", "outside", "keeper"
    )
    overlap = F.size("core").cast("long")
    meets_threshold = (
        overlap * similarity.denominator
        >= (2 * col("size") - overlap) * similarity.numerator
    )
    class_stats = classes.select(
        "class_key", "node", "documents", "first", meets_threshold.alias("alike")
    )
    intra_class_links = (
        when(col("alike"), col("documents")).otherwise(col("copies")) - 1
    )
    return (
        members.select("class_key", "text_id", "copies")
        .join(class_stats.join(resolved_nodes, "node", "left"), "class_key")
        .select(
            "text_id",
            (intra_class_links + coalesce("outside", lit(0))).alias("n_links"),
            coalesce("keeper", when(col("alike"), col("first"))).alias("keeper"),
        )
    )
