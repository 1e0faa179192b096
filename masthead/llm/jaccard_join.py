"""Exact similarity self-join of documents on the Jaccard index of their word n-grams (shingles).

If ``A`` is the document-shingle incidence matrix, ``A @ A.T`` holds all pairwise overlaps. The product is
computed in tiles, skipping those where bounds derived from the set sizes rule out a link:

1. A set of size ``n`` must share ``ceil(threshold * n)`` shingles with any match. Most documents are
   pruned by counting their unshared shingles in a subset of the columns.
2. Identical sets are deduplicated into one row, and columns with a single entry are dropped.
3. Similar rows are grouped into blocks of bounded size. With columns ordered by ascending frequency,
   linked rows share one of their first ``n - ceil(threshold * n) + 1`` columns (prefix filtering), so a row
   is sent only to the tiles of blocks that have such a column. Common boilerplate generates no tiles.
4. Each task multiplies two blocks and discards the pairs below the threshold. It emits link counts and a
   spanning forest, never the individual pairs.

Counting the links within a group of near-duplicates requires a tile for every pair of its blocks. If only
the components are needed, each block is first multiplied with the group's first block, and rows found to
be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from masthead.llm.arrays import from_list_array, offsets_to_row_indices
from masthead.llm.components import connected_components
from masthead.llm.frames import (
    hash_bucket,
    stage_lookup_table,
    stage,
    select_texts,
    exclude_documents,
)
from masthead.llm.shingles import compute_fingerprints, compute_shingle_sets
from masthead.llm.sparse_product import count_row_overlaps
from masthead.llm.words import blocks

# Target number of matrix entries per block. Rows count as at least _MIN_ROW_ENTRIES to cap rows per block.
BLOCK_ENTRIES = 1 << 19
_MIN_ROW_ENTRIES = 512

_LINKS_SCHEMA = "node long, root long, links long"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_entries: int = BLOCK_ENTRIES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links`` per document.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words has no links. Two documents are linked if their
    Jaccard index is at least ``threshold``. ``component_id`` is the smallest id in the connected component,
    and ``n_links`` counts the directly linked documents. Rows sharing an id are treated as one document,
    using their largest shingle set.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    join = _JaccardJoin(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000), block_entries
    )
    set_stats = join.describe_sets(select_texts(docs))
    by_fingerprint = set_stats.filter("size > 0").groupBy("fingerprint", "size")
    class_aggs = (
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        F.sum("rows").alias("rows"),
    )
    classes = stage(by_fingerprint.agg(*class_aggs))

    rows = join.matrix_rows(
        select_texts(docs), join.hopeful_classes(select_texts(docs), classes)
    )
    if count_links:
        rows = rows.withColumn("known_root", lit(None).cast("long"))
    else:
        rows = rows.join(stage_lookup_table(join.known_roots(rows)), "node", "left")
    links = join.multiply(join.with_partners(join.in_blocks(rows)))
    edges = links.select("node", "root").union(
        rows.select("node", "known_root").dropna()
    )

    components = classes.join(connected_components(edges), "node", "left")
    components = components.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    report = set_stats.join(components.drop("size"), "fingerprint", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "node", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )
    return report if count_links else report.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, breaking ties by longest text."""
    components = jaccard_join(docs, shingle_words, threshold, count_links=False)
    canonical_docs = exclude_documents(
        docs, components.filter("doc_id != component_id")
    )

    # Shuffle only the rows with duplicate ids.
    duplicate_ids = stage_lookup_table(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    longest_row = max_by(struct("*"), struct(length("text"), "text")).alias("row")
    deduplicated = (
        canonical_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return exclude_documents(canonical_docs, duplicate_ids).unionByName(
        deduplicated.select("row.*")
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """The steps of one join. Each ``node`` is a class of identical sets, keyed by its smallest ``doc_id``."""

    width: int
    threshold: Fraction
    block_entries: int

    def describe_sets(self, docs: DataFrame) -> DataFrame:
        """Return the set ``size``, ``fingerprint`` and number of input ``rows`` for each ``doc_id``."""
        fingerprint_batches = partial(_fingerprint_documents, width=self.width)
        fingerprints = docs.mapInArrow(
            fingerprint_batches, "doc_id long, size long, fingerprint binary"
        )
        largest_set = F.max(struct("size", "fingerprint")).alias("set")
        by_id = fingerprints.groupBy("doc_id").agg(
            largest_set, count("*").alias("rows")
        )
        return stage(by_id.select("doc_id", "set.*", "rows"))

    def hopeful_classes(self, docs: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the candidate classes, pruning those with too many unshared shingles to have a link.

        Pruning on any subset of the columns is safe. Sampling twice the fraction that may be unshared
        prunes nearly every document with no match; the rest are filtered out later.
        """
        cutoff = int(min(1, 2 * (1 - self.threshold)) * (2**64 - 1))
        emit_entries = partial(
            _emit_entries_up_to_cutoff, width=self.width, cutoff=cutoff
        )
        by_shingle = docs.mapInArrow(emit_entries, "shingle long, node long").groupBy(
            "shingle"
        )
        unshared = by_shingle.agg(
            F.min("node").alias("node"), count("*").alias("sets")
        ).filter("sets = 1")
        class_counts = classes.join(unshared.groupBy("node").count(), "node", "left")
        can_meet_threshold = col("size") - zeroifnull("count") >= self._least_overlap()
        return class_counts.filter(can_meet_threshold | (col("rows") > 1)).drop(
            "count", "rows"
        )

    def matrix_rows(self, docs: DataFrame, classes: DataFrame) -> DataFrame:
        """Return shared ``columns`` (rarest first) and an ``anchor`` per class with enough shared shingles.

        The anchor is a blocking key: the minimum hash among the columns near the row's median frequency.
        Near-duplicates usually have the same anchor, and incidental boilerplate does not determine it.
        """
        classes = stage_lookup_table(classes)
        emit_entries = partial(_emit_class_entries, width=self.width)
        representatives = docs.withColumnRenamed("doc_id", "node").join(classes, "node")
        matrix = stage(
            representatives.mapInArrow(emit_entries, "shingle long, node long")
        )
        shared_shingles = stage(matrix.groupBy("shingle").count().filter("count > 1"))
        by_node = (
            matrix.join(shared_shingles.hint("merge"), "shingle")
            .repartition("node")
            .groupBy("node")
        )
        rows = by_node.agg(
            sort_array(collect_list(struct("count", "shingle"))).alias("entries")
        )

        median = col("entries")[(size("entries") / 2).cast("int")]["count"]
        near_median = F.filter(
            "entries", lambda entry: entry["count"].between(median / 2, median * 2)
        )
        columns = array_distinct("entries.shingle").alias("columns")
        rows = rows.select(
            "node", columns, array_min(near_median["shingle"]).alias("anchor")
        )
        rows_with_size = rows.join(classes.drop("fingerprint"), "node")
        return stage(rows_with_size.filter(size("columns") >= self._least_overlap()))

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign rows to blocks by known root, or else anchor, salting large groups into ``parts`` blocks."""
        group_key = xxhash64(isnull("known_root"), coalesce("known_root", "anchor"))
        rows = rows.withColumn("group", group_key)
        entry_count = F.sum(greatest(size("columns"), lit(_MIN_ROW_ENTRIES)))
        part_counts = rows.groupBy("group").agg(
            ceil(entry_count / self.block_entries).alias("parts")
        )
        block = xxhash64("group", hash_bucket("node", coalesce("parts", lit(1))))
        return rows.join(
            stage_lookup_table(part_counts.filter("parts > 1")), "group", "left"
        ).withColumn("block", block)

    def known_roots(self, rows: DataFrame) -> DataFrame:
        """Return a ``known_root`` for each row of a multi-block group that links to its first block."""
        large_groups = self.in_blocks(rows.withColumn("known_root", lit(None))).filter(
            "parts > 1"
        )
        first_block = xxhash64("group", lit(0))
        parts = sequence(lit(0), col("parts").cast("int") - 1)
        partners = when(
            col("block") == first_block,
            transform(parts, lambda part: xxhash64("group", part)),
        )
        links = self.multiply(
            large_groups.withColumn("partners", partners.otherwise(array(first_block)))
        )
        components = connected_components(links.select("node", "root"))
        return components.union(components.select("root", "root").distinct()).toDF(
            "node", "known_root"
        )

    def with_partners(self, rows: DataFrame) -> DataFrame:
        """Add ``partners``: the candidate blocks, including a row's own, where it may have a new link."""
        prefix = F.slice(
            "columns", 1, (size("columns") - self._least_overlap() + 1).cast("int")
        )
        root_key = concat_ws("", "known_root").alias("known")
        prefix_entries = rows.select(
            "node", "block", root_key, explode(prefix).alias("shingle")
        )
        postings = sort_array(collect_set(struct("block", "known"))).alias("present")
        prefix_index = (
            prefix_entries.groupBy("shingle")
            .agg(count("*").alias("rows"), postings)
            .filter("rows > 1")
        )

        probes = prefix_index.withColumn(
            "known", explode(array_distinct("present.known"))
        )
        candidates = F.filter(
            "present",
            lambda posting: (posting.known == "") | (posting.known != col("known")),
        )
        candidate_blocks = probes.select(
            "shingle", "known", candidates["block"].alias("blocks")
        ).filter("size(blocks) > 0")
        by_node = prefix_entries.join(
            stage(candidate_blocks).hint("merge"), ["shingle", "known"]
        ).groupBy("node")
        partners = array_distinct(flatten(collect_set("blocks"))).alias("partners")
        return rows.join(by_node.agg(partners), "node")

    def multiply(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to one tile per block in its ``partners``, then find the links in each tile."""
        block = col("block")
        partner = col("partner")
        threshold = self.threshold
        tile_rows = rows.withColumn("partner", explode("partners")).select(
            least(block, partner).alias("low"),
            greatest(block, partner).alias("high"),
            *("block", "node", "size", "copies", "columns"),
        )
        tiles = tile_rows.groupBy("low", "high")
        return stage(
            tiles.applyInArrow(lambda tile: _link_tile(tile, threshold), _LINKS_SCHEMA)
        )

    def _least_overlap(self) -> Column:
        """Return the minimum overlap for a link, ``ceil(threshold * size)``, in exact integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def _fingerprint_documents(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        shingles, offsets = compute_shingle_sets(block["text"], width)
        columns = [
            block["doc_id"],
            np.diff(offsets),
            compute_fingerprints(shingles, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "size", "fingerprint"])


def _emit_entries_up_to_cutoff(
    batches: Iterable[pa.RecordBatch], width: int, cutoff: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        shingles, offsets = compute_shingle_sets(block["text"], width)
        in_sample = shingles.view(np.uint64) <= cutoff
        nodes = block["doc_id"].take(offsets_to_row_indices(offsets)[in_sample])
        yield pa.record_batch({"shingle": shingles[in_sample], "node": nodes})


def _emit_class_entries(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        shingles, offsets = compute_shingle_sets(block["text"], width)
        matches_class = pc.equal(
            compute_fingerprints(shingles, offsets), block["fingerprint"]
        )
        row_indices = offsets_to_row_indices(offsets)
        entries = pa.record_batch(
            {"shingle": shingles, "node": block["node"].take(row_indices)}
        )
        yield entries.filter(matches_class.take(row_indices))


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked row's smallest reachable node and number of linked documents within the tile."""
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "size", "copies")
    )
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    overlaps = count_row_overlaps(*from_list_array(tile["columns"]), left, right)
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_linked = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    src, dst = np.concatenate([left[src], right[dst]]), np.concatenate(
        [right[dst], left[src]]
    )

    link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
