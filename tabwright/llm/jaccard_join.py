"""Exact Jaccard similarity self-join on word shingles, with results returned as connected components.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. A prefix filter assigns documents to blocks so that every similar pair shares at least one block.
   Shingles are ordered by ascending frequency, which keeps boilerplate from forming blocks.
3. Tasks of bounded size build an inverted index over their blocks and search it with DivideSkip.
   They emit at most one edge per document, never all pairs in a cluster.
4. A block too large for one task is re-blocked, then split into tiles if it is still too large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, expr

from tabwright.llm.batches import map_text_batches, sizes_to_offsets, slices
from tabwright.llm.divide_skip import count_similar_sets, merge_similar_labels
from tabwright.llm.frames import filter_by_doc_ids, stored
from tabwright.llm.shingles import ShingleSimilarity
from tabwright.operators.components import connected_components
from tabwright.operators.skew import GroupLookup
from tabwright.runtime import checkpoint, get_parallelism

# Target weight per task. A document's weight is its shingle count plus a fixed overhead.
TASK_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 100
# Extra sketch length beyond what the prefix filter requires: a fixed count plus a percentage of the set size.
SPARE_SHINGLES, SPARE_PERCENT = 16, 5
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, prefix long, sketch array<long>"
)


def find_similarity_components(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The join is exact, with no capping or sampling, and the threshold is inclusive. Null texts and texts
    without words have no shingles and match nothing. Rows with a null id also match nothing and get a
    null component. Rows that share an id must be exact duplicates; all are returned. Other columns are
    ignored. The texts are scanned two to four times, so materialize an expensive input first.

    ``count_links`` adds ``n_links``, the number of other similar rows, including duplicates. Pairs are counted
    within tasks and never materialized, but the search becomes quadratic in the size of a near-duplicate cluster.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = _build_sketches(texts, similarity, SPARE_PERCENT)
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = checkpoint(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        )
    )

    members = _assign_blocks(valid_sketches, distinct_sets, similarity)
    if count_links:
        distinct_sets = _with_link_counts(texts, distinct_sets, members, similarity)
    edges = [_search_small_blocks(texts, members, similarity)]
    if not (large_block_docs := members.filter("tiles > 1")).isEmpty():
        large_block_docs = checkpoint(large_block_docs.select("doc_id").distinct())
        texts = stored(filter_by_doc_ids(texts, large_block_docs), "crowded")
        members = _assign_blocks(
            _build_sketches(texts, similarity, 100), large_block_docs, similarity
        )
        edges.append(_search_small_blocks(texts, members, similarity))
        if not (large_block_docs := members.filter("tiles > 1")).isEmpty():
            edges += _search_large_blocks(texts, large_block_docs, similarity)

    component_expr = (
        "IF(doc_id IS NULL, NULL, coalesce(component_id, doc_id)) AS component_id"
    )
    count_exprs = (
        ["IF(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links"]
        if count_links
        else []
    )
    with_components = distinct_sets.join(
        _assign_component_ids(reduce(DataFrame.union, edges)), "doc_id", "left"
    )
    affected = with_components.filter(
        "n_links > 0" if count_links else "n > 1 OR component_id != doc_id"
    )
    component_lookup = affected.selectExpr(
        "fingerprint", "n", component_expr, *count_exprs
    )
    labelled = GroupLookup(component_lookup, ["fingerprint"], "n").attach(
        sketches.drop("sketch"), "left"
    )
    return labelled.selectExpr("doc_id", "n_shingles", component_expr, *count_exprs)


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Rows with no words or a null id match nothing and are kept. Rows that share an id are deduplicated.
    """
    representatives = checkpoint(
        find_similarity_components(docs, similarity)
        .filter("doc_id = component_id")
        .groupBy("doc_id")
        .count()
    )
    result_dfs = [
        filter_by_doc_ids(docs, representatives.filter("count = 1")),
        docs.filter("doc_id IS NULL"),
    ]
    if not (duplicate_ids := representatives.filter("count > 1")).isEmpty():
        result_dfs.append(
            filter_by_doc_ids(docs, duplicate_ids).dropDuplicates(["doc_id"])
        )
    return reduce(DataFrame.union, result_dfs)


def _build_sketches(
    texts: DataFrame, similarity: ShingleSimilarity, extra_percent: int
) -> DataFrame:
    """Compute each document's shingle count, set fingerprint and ``sketch`` of its smallest shingle hashes.

    A sketch holds the maximum number of shingles that a similar set can lack, plus some extra. The sketches
    of two similar documents therefore overlap by at least the smaller one's extra count. So under any global
    shingle ordering, their first common shingle is within the first ``prefix`` entries of each sketch.
    """

    def count_extra_shingles(sizes: np.ndarray) -> np.ndarray:
        return SPARE_SHINGLES + sizes * extra_percent // 100

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = similarity.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            min_overlap = similarity.least_overlap(sizes)
            lengths = np.minimum(
                sizes - min_overlap + count_extra_shingles(sizes), sizes
            )
            sketch_values = np.concatenate(
                [shingles[:length] for shingles, length in zip(shingle_sets, lengths)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "prefix": lengths
                    - np.minimum(count_extra_shingles(min_overlap), min_overlap)
                    + 1,
                    "sketch": pa.ListArray.from_arrays(
                        sizes_to_offsets(lengths), sketch_values.view(np.int64)
                    ),
                }
            )

    return stored(map_text_batches(texts, sketch_batches, SKETCH_SCHEMA), "sketches")


def _assign_blocks(
    sketches: DataFrame, doc_ids: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``block`` memberships for ``doc_ids``, with each document's ``weight`` and each block's ``tiles`` count.

    Each prefix shingle assigns its document to a block keyed by the smallest document id with that shingle,
    so the many shingles shared by near duplicates produce a single block. A shingle unique to one sketch
    takes up a prefix slot without producing a block, so most documents are in no block. Such a shingle does
    not bound the overlap, since a similar document may contain it just past the end of its own sketch.
    """
    postings = sketches.selectExpr("doc_id", "explode(sketch) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("doc_id").alias("leader")
    )
    # Collapse the shingles unique to a document into a single count row with a null shingle.
    grouped_stats = shingle_stats.groupBy(
        expr("IF(length > 1, shingle, NULL) AS shingle"), "leader"
    )
    shingle_stats = stored(grouped_stats.agg(F.sum("length").alias("length")), "lists")

    unique_counts = shingle_stats.filter("shingle IS NULL").selectExpr(
        "leader AS doc_id", "length AS n_unique"
    )
    sizes = filter_by_doc_ids(
        sketches.select("doc_id", "n_shingles", "prefix"), doc_ids
    ).distinct()
    prefix_slots = (
        sizes.join(unique_counts, "doc_id", "left")
        .fillna(0)
        .withColumn("places", expr("prefix - n_unique"))
    )
    prefix_slots = checkpoint(prefix_slots.filter("places > 0"))

    shared_shingles = GroupLookup(
        shingle_stats.filter("shingle IS NOT NULL"), ["shingle"], "length"
    )
    ranked = (
        shared_shingles.attach(
            filter_by_doc_ids(sketches, prefix_slots).selectExpr(
                "doc_id", "explode(sketch) AS shingle"
            )
        )
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_set(struct(length, shingle, leader))).leader AS leaders"
            )
        )
    )
    # Also key blocks by power-of-two size bucket, covering the document's size and that of any smaller match.
    size_buckets_expr = f"explode(sequence(length(bin(({similarity.percent} * n_shingles + 99) div 100)), length(bin(n_shingles))))"
    members = (
        ranked.join(prefix_slots, "doc_id")
        .withColumn(
            "leader", expr("explode(array_distinct(slice(leaders, 1, int(places))))")
        )
        .withColumn("scale", expr(size_buckets_expr))
        .selectExpr(
            "doc_id",
            "xxhash64(leader, scale) AS block",
            f"n_shingles + {DOCUMENT_WEIGHT} AS weight",
        )
    )
    members = checkpoint(members)
    tile_count = expr(
        f"least(ceil(sum(weight) / {TASK_WEIGHT}), count(*) div 2) AS tiles"
    )
    blocks = (
        members.groupBy("block").agg(tile_count, count("*").alias("n")).filter("n > 1")
    )
    return checkpoint(GroupLookup(blocks, ["block"], "n").attach(members).drop("n"))


def _assign_small_block_tasks(members: DataFrame) -> DataFrame:
    """Assign a ``task`` to each ``doc_id`` in a single-tile block. Multiple blocks share a task."""
    small_block_docs = members.filter("tiles = 1")
    n_tasks = max(
        math.ceil(
            4 * (small_block_docs.agg(F.sum("weight")).first()[0] or 0) / TASK_WEIGHT
        ),
        1,
    )
    return small_block_docs.selectExpr(f"pmod(block, {n_tasks}) AS task", "doc_id")


def _search_small_blocks(
    texts: DataFrame, members: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Search the blocks that fit in one task, batching multiple blocks into each inverted index."""
    return _find_similarity_edges(
        texts,
        _assign_small_block_tasks(members).selectExpr("*", "doc_id AS label"),
        similarity,
    )


def _search_large_blocks(
    texts: DataFrame, members: DataFrame, similarity: ShingleSimilarity
) -> list[DataFrame]:
    """Search within two random tilings of each block, then across tiles where components could still merge.

    The tilings overlap, so they connect a very large near-duplicate cluster at linear cost. Only the
    documents left outside their block's largest component need to be compared against every tile.
    """

    def build_tile_expr(salt: int, count_col: str = "tiles") -> str:
        return f"pmod(xxhash64(doc_id, {salt}), {count_col})"

    tilings_expr = f"explode(array(xxhash64(block, 0, {build_tile_expr(0)}), xxhash64(block, 1, {build_tile_expr(1)}))) AS task"
    intra_tile_edges = _find_similarity_edges(
        texts, members.selectExpr(tilings_expr, "doc_id", "doc_id AS label"), similarity
    )
    labelled = members.join(_assign_component_ids(intra_tile_edges), "doc_id", "left")
    labelled = checkpoint(
        labelled.withColumn("label", coalesce("component_id", "doc_id"))
    )
    component_weights = labelled.groupBy("block", "label").agg(
        F.sum("weight").alias("weight")
    )
    blocks = component_weights.groupBy("block").agg(
        expr("max_by(label, (weight, label)) AS main"),
        expr(f"ceil((sum(weight) - max(weight)) / {TASK_WEIGHT}) AS outer_tiles"),
        F.sum("weight").alias("total"),
    )
    unresolved = GroupLookup(
        blocks.filter("outer_tiles > 0"), ["block"], "total"
    ).attach(labelled)
    member_tasks_expr = f"transform(sequence(0L, outer_tiles - 1), other -> xxhash64(block, other, {build_tile_expr(0)}))"
    outer_tasks_expr = f"transform(sequence(0L, tiles - 1), other -> xxhash64(block, {build_tile_expr(1, 'outer_tiles')}, other))"
    tasks_expr = f"explode(concat({member_tasks_expr}, IF(label = main, array(), {outer_tasks_expr}))) AS task"
    return [
        intra_tile_edges,
        _find_similarity_edges(
            texts, unresolved.selectExpr(tasks_expr, "doc_id", "label"), similarity
        ),
    ]


def _find_similarity_edges(
    texts: DataFrame, tasks: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return edges ``(a, b)`` connecting similar documents per ``task``. ``label`` is an id in the same component."""

    def find_task_edges(group: pa.Table) -> pa.Table:
        group = group.take(np.unique(group["doc_id"].to_numpy(), return_index=True)[1])
        labels = group["label"].to_numpy()
        merged = merge_similar_labels(
            _build_shingle_sets(group, similarity), labels, similarity
        )
        return pa.table({"a": labels[labels != merged], "b": merged[labels != merged]})

    doc_tasks = tasks.groupBy("doc_id", "label").agg(collect_set("task").alias("tasks"))
    return checkpoint(
        _group_texts_by_task(texts, doc_tasks, "label").applyInArrow(
            find_task_edges, "a long, b long"
        )
    )


def _with_link_counts(
    texts: DataFrame,
    distinct_sets: DataFrame,
    members: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Add ``n_links`` to each distinct shingle set.

    Each pair of tiles in a large block forms a task. Document pairs sharing several tasks count only in the first.
    """

    def count_matches(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group, current_task = (
            group.take(np.unique(group["doc_id"].to_numpy(), return_index=True)[1]),
            key[0].as_py(),
        )
        earlier_tasks = [
            [task for task in tasks if task < current_task]
            for tasks in group["tasks"].to_pylist()
        ]
        match_counts = count_similar_sets(
            _build_shingle_sets(group, similarity),
            group["n"].to_numpy(),
            earlier_tasks,
            similarity,
        )
        return pa.table({"doc_id": group["doc_id"], "partners": match_counts}).filter(
            match_counts > 0
        )

    large_block_docs = members.filter("tiles > 1").withColumn(
        "tile", expr("pmod(xxhash64(doc_id), tiles)")
    )
    tile_pairs_expr = "transform(sequence(0L, tiles - 1), other -> xxhash64(block, least(tile, other), greatest(tile, other)))"
    tasks = _assign_small_block_tasks(members).union(
        large_block_docs.selectExpr(f"explode({tile_pairs_expr}) AS task", "doc_id")
    )
    doc_tasks = tasks.groupBy("doc_id").agg(collect_set("task").alias("tasks"))
    groups = _group_texts_by_task(
        texts,
        doc_tasks.join(distinct_sets.select("doc_id", "n"), "doc_id"),
        "n",
        "tasks",
    )
    partial_counts = checkpoint(
        groups.applyInArrow(count_matches, "doc_id long, partners long")
    )
    totals = partial_counts.groupBy("doc_id").agg(F.sum("partners").alias("partners"))
    return distinct_sets.join(totals, "doc_id", "left").withColumn(
        "n_links", expr("n - 1 + coalesce(partners, 0)")
    )


def _group_texts_by_task(
    texts: DataFrame, doc_tasks: DataFrame, *extra_cols: str
) -> GroupedData:
    """Replicate the text of each document in ``doc_tasks`` to all of its ``tasks`` and group by task."""
    doc_tasks = checkpoint(doc_tasks)
    joined = filter_by_doc_ids(texts, doc_tasks).join(doc_tasks, "doc_id")
    exploded = joined.selectExpr(
        "explode(tasks) AS task", "doc_id", *extra_cols, "text"
    )
    return exploded.repartition(get_parallelism(texts.sparkSession), "task").groupBy(
        "task"
    )


def _build_shingle_sets(
    group: pa.Table, similarity: ShingleSimilarity
) -> list[np.ndarray]:
    texts = group["text"].combine_chunks()
    return [
        shingles
        for row_slice in slices(texts)
        for shingles in similarity.shingle_sets(texts[row_slice])
    ]


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to ``component_id``, the smallest id in its connected component."""
    nodes = checkpoint(connected_components(edges))
    component_ids = nodes.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("size")
    )
    return (
        GroupLookup(component_ids, ["component"], "size")
        .attach(nodes)
        .selectExpr("node AS doc_id", "component_id")
    )
