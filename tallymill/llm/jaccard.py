"""Exact n-gram Jaccard self-join, as a blocked sparse product of the incidence matrix with itself.

1. Count shingles across the corpus. Drop shingles that occur once, since they cannot contribute to
   an overlap, and drop documents with too few remaining shingles to reach the threshold.
2. Deduplicate identical shingle sets, so a group of duplicates costs the same as one document.
3. Sort rows to colocate similar ones, and partition them into *strips* of bounded size.
4. Build a *tile*, the product of two strips, only for rows that pass the size filter on a shingle
   present in both strips. This leaves nearly all tiles empty.
5. Compute exact overlaps within each tile and keep the pairs that meet the threshold (the *links*).

Row order affects performance only. Shingles are compared by their 64-bit hashes.

Counting links among n distinct near duplicates takes (n / 1024)^2 tiles. When only the groups are
needed, tiles along the diagonal run first, and only components still disconnected are compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    to_json,
)

from tallymill.llm.arrays import (
    ArrowColumn,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_ragged,
    concat_ranges,
    unpack_ragged,
    to_contiguous_array,
)
from tallymill.llm.components import connected_components, find_local_roots
from tallymill.llm.counting import CountLookup, assign_blocks, map_with_counts
from tallymill.llm.incidence import IncidenceMatrix, count_overlaps
from tallymill.llm.runtime import workspace
from tallymill.llm.tables import identity_columns
from tallymill.llm.words import Words
from tallymill.operators.joins import salted_join
from tallymill.operators.ordering import running_totals, top_k
from tallymill.sources.scratch import pin

# Minimum weight of a row, in shingles. This bounds both the row count and the entry count of a strip.
ROW_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityRule:
    """Link documents whose ``shingle_words``-grams have a Jaccard similarity of at least ``percent``.

    ``strip_rows`` limits the tile dimensions. It affects task memory but never the result.
    """

    shingle_words: int = 5
    percent: int = 75
    strip_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.strip_rows) < 1:
            raise ValueError(f"{self} needs a percent from 1 to 100 and positive sizes")

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to meet the threshold."""
        return -(-self.percent * sizes // 100)


def _build_shingle_sets(texts: ArrowColumn, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array."""
    words = Words(texts, lower=True)
    shingles, offsets = words.windows(size)
    is_short = (words.counts > 0) & (words.counts < size)
    starts = words.offsets[:-1][is_short]
    lengths = words.counts[is_short]
    short_hashes = np.zeros(len(starts), np.uint64)
    for position in range(size - 1):
        has_word = lengths > position
        short_hashes[has_word] = mix64(
            short_hashes[has_word] + words.hashes[starts[has_word] + position]
        )
    shingles = np.insert(shingles, offsets[:-1][is_short], short_hashes)
    offsets = offsets + lengths_to_offsets(is_short)

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def _build_matrix_rows(
    rule: SimilarityRule, block: pa.Table, count_of: CountLookup
) -> pa.Table:
    """Return each document's shared shingles, rarest first, with a null ``digest`` if it cannot match.

    Prefix filtering: two linked rows must share a shingle in their ``prefix``, because too few
    columns remain after it to reach the threshold. ``locality`` is the smallest shingle hash with
    about the same frequency as the last prefix shingle. This skips both document-specific edits
    and boilerplate, so near duplicates usually get the same value.
    """
    shingles, offsets = _build_shingle_sets(block["text"], rule.shingle_words)
    counts = count_of(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(counts > 1)[offsets])
    prefix_lengths = np.where(
        sizes > 0, np.maximum(n_shared - rule.least_overlap(sizes) + 1, 0), 0
    )
    starts = lengths_to_offsets(np.where(prefix_lengths > 0, n_shared, 0))

    columns = np.empty(starts[-1], np.uint64)
    digests = [None] * len(block)
    locality_keys = np.zeros(len(block), np.uint64)
    for row in np.flatnonzero(prefix_lengths):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        row_counts = counts[offsets[row] : offsets[row + 1]]
        order = np.argsort(row_counts, kind="stable")[-n_shared[row] :]
        boundary_count = row_counts[order[prefix_lengths[row] - 1]]
        columns[starts[row] : starts[row + 1]] = row_shingles[order]
        locality_keys[row] = row_shingles[
            (2 * row_counts > boundary_count) & (row_counts <= 2 * boundary_count)
        ][0]
        digests[row] = xxhash.xxh3_128_digest(row_shingles)
    prefixes = columns[concat_ranges(starts[:-1], prefix_lengths)].view(np.int64)
    return pa.table(
        {
            **{name: block[name] for name in ("row", "doc_id", "text_hash")},
            "size": sizes,
            "shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "locality": locality_keys.view(np.int64),
            "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            "columns": pack_ragged(columns, starts),
        }
    )


def _build_shingle_matrix(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    with workspace(documents.sparkSession) as persist_result:
        return persist_result(
            map_with_counts(
                pin(assign_blocks(documents)),
                lambda texts: _build_shingle_sets(texts, rule.shingle_words)[0],
                partial(_build_matrix_rows, rule),
                "row bigint, doc_id bigint, text_hash bigint, size bigint, shared bigint, "
                "digest binary, locality bigint, prefix array<bigint>, columns binary",
            )
        )


def _group_identical_sets(matrix: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each distinct set's ``first`` document, that document's ``row``, ``copies`` and ``strip``."""
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash", "row")
    classes = (
        matrix.filter(isnotnull("digest"))
        .groupBy("digest", "size", "locality")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("weight", greatest("size", lit(ROW_WEIGHT)))
    )
    strip = expr(f"weight_before div {ROW_WEIGHT * rule.strip_rows}")
    with_totals = running_totals(classes, ["locality", "size", "digest"], ["weight"])
    return pin(
        with_totals.select(
            "digest", "first", "first.row", "copies", strip.alias("strip")
        )
    )


def _build_prefix_index(rows: DataFrame, rule: SimilarityRule, *by: str) -> DataFrame:
    """Index each strip's prefix columns with the ``smallest`` size and maximum ``reach`` of their rows.

    Positional filtering: the overlap of two rows is at most the number of columns either has from
    their first shared column onward. ``reach`` is the resulting upper bound on a matching row's size.
    """
    max_match_size = expr(
        f"(shared - place) * {100 + rule.percent} div {rule.percent} - size"
    )
    return (
        rows.select(
            "strip",
            *by,
            "size",
            "shared",
            posexplode("prefix").alias("place", "column"),
        )
        .groupBy("column", "strip", *by)
        .agg(F.min("size").alias("smallest"), F.max(max_match_size).alias("reach"))
    )


def _find_candidate_strip_pairs(
    a: DataFrame, b: DataFrame, condition: str
) -> DataFrame:
    """Return (``strip``, ``other``) pairs that may contain a link, with their matching columns in ``meet``."""
    is_candidate = (
        "a.column = b.column and a.smallest <= b.reach and b.smallest <= a.reach"
    )
    return pin(
        a.alias("a")
        .join(b.alias("b"), expr(f"{is_candidate} and {condition}"))
        .selectExpr(
            "a.column", "stack(2, a.strip, b.strip, b.strip, a.strip) as (strip, other)"
        )
        .groupBy("strip", "other")
        .agg(collect_set("column").alias("meet"))
    )


def _assign_rows_to_tiles(
    rule: SimilarityRule, strip: pa.Table, strip_pairs: pa.Table
) -> pa.Table:
    """Assign all of a strip's rows to its diagonal tile, and only candidate rows to its other tiles."""
    columns, offsets = unpack_ragged(strip["columns"], np.int64)
    prefix_lengths = np.diff(offsets) - rule.least_overlap(strip["size"].to_numpy()) + 1
    prefixes = IncidenceMatrix(
        columns[concat_ranges(offsets[:-1], prefix_lengths)],
        lengths_to_offsets(prefix_lengths),
    )
    shared_columns = to_contiguous_array(strip_pairs["meet"])
    positions = np.searchsorted(prefixes.columns, shared_columns.flatten().to_numpy())
    pair_indices = np.repeat(
        offsets_to_parent_indices(
            lengths_to_offsets(shared_columns.value_lengths().to_numpy())
        ),
        prefixes.counts[positions],
    )
    pair_indices, rows = np.divmod(
        np.unique(pair_indices * len(strip) + prefixes.rows_in(positions)), len(strip)
    )
    off_diagonal_rows = strip.take(rows).append_column(
        "other", strip_pairs["other"].take(pair_indices)
    )
    return pa.concat_tables(
        [strip.append_column("other", strip["strip"]), off_diagonal_rows]
    )


def _find_tile_links(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row index, right row index and overlap of each link in a tile."""
    strips = tile["strip"].to_numpy()
    sizes = tile["size"].to_numpy()
    left = np.flatnonzero(strips == strips.min())
    right = np.flatnonzero(strips == strips.max())
    block = IncidenceMatrix(*unpack_ragged(tile["columns"].take(left), np.uint64))
    if strips.min() == strips.max():
        overlaps = np.triu(count_overlaps(block, block), 1)
    else:
        overlaps = count_overlaps(
            block,
            IncidenceMatrix(*unpack_ragged(tile["columns"].take(right), np.uint64)),
        )
    a, b = np.nonzero(
        (100 + percent) * overlaps >= percent * np.add.outer(sizes[left], sizes[right])
    )
    return left[a], right[b], overlaps[a, b]


def _build_candidate_tiles(
    rows: DataFrame, strip_pairs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the rows of each candidate tile, keyed by its ``low`` and ``high`` strip."""
    strips = rows.select("strip", "row", "doc_id", "copies", "size", "columns")
    return (
        strips.groupBy("strip")
        .cogroup(strip_pairs.groupBy("strip"))
        .applyInArrow(
            lambda strip, pairs: _assign_rows_to_tiles(rule, strip, pairs),
            f"{strips.schema.toDDL()}, other bigint",
        )
        .withColumns(
            {"low": least("strip", "other"), "high": greatest("strip", "other")}
        )
    )


def _build_all_tiles(rows: DataFrame, rule: SimilarityRule) -> DataFrame:
    prefix_index = _build_prefix_index(rows, rule)
    return _build_candidate_tiles(
        rows,
        _find_candidate_strip_pairs(prefix_index, prefix_index, "a.strip < b.strip"),
        rule,
    )


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return one row per linked set in a tile, with its smallest reachable node and its link count."""
    tile = tile.sort_by("row")
    left, right, _ = _find_tile_links(tile, percent)
    copies = tile["copies"].to_numpy()
    rows = tile["row"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    parents = rows[find_local_roots(len(tile), left, right)]
    return pa.table(
        {"node": rows, "parent": parents, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _list_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    left, right, overlaps = _find_tile_links(tile, percent)
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "doc_id": pc.take(tile["doc_id"], np.minimum(left, right)),
            "other_id": pc.take(tile["doc_id"], np.maximum(left, right)),
            "n_common": overlaps,
            "jaccard": overlaps / (sizes[left] + sizes[right] - overlaps),
        }
    )


def _forest(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    return pin(
        tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _build_spanning_forest(tile, rule.percent),
            "node bigint, parent bigint, links bigint",
        )
    )


def _extract_edges(forest: DataFrame) -> DataFrame:
    return forest.filter("parent < node").select("node", "parent")


def _find_roots_and_link_counts(rows: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute the component ``root`` and number of ``links`` for each linked ``node``, using all tiles."""
    forest = _forest(_build_all_tiles(rows, rule), rule)
    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(
        connected_components(_extract_edges(forest)), "node", "left"
    )


def _find_roots(rows: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Find component roots, skipping tiles that cannot merge components. Expects pinned ``rows``.

    Tiles on and next to the diagonal connect most of any large group. Any link still needed joins
    two components, at least one of which is not dominant (in the most strips) for their shared column.
    """
    prefix_index = _build_prefix_index(rows, rule)
    band_tiles = _build_candidate_tiles(
        rows,
        _find_candidate_strip_pairs(
            prefix_index, prefix_index, "a.strip + 1 = b.strip"
        ),
        rule,
    )
    roots = connected_components(_extract_edges(_forest(band_tiles, rule)))

    with_roots = rows.join(roots.toDF("row", "root"), "row", "left").withColumn(
        "root", coalesce("root", "row")
    )
    prefix_index = pin(_build_prefix_index(with_roots, rule, "root"))
    strip_counts = prefix_index.groupBy("column", "root").count()
    # Break ties deterministically, or a task retry could leave two components treated as dominant.
    dominant_roots = strip_counts.groupBy("column").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    non_dominant_index = pin(
        prefix_index.join(dominant_roots, ["column", "root"], "left_anti")
    )
    strip_pairs = _find_candidate_strip_pairs(
        non_dominant_index,
        prefix_index,
        "a.root != b.root and abs(a.strip - b.strip) > 1",
    )
    if strip_pairs.isEmpty():
        return roots
    off_band_forest = _forest(
        _build_candidate_tiles(rows, strip_pairs, rule).filter("low < high"), rule
    )
    return connected_components(_extract_edges(off_band_forest).union(roots))


def _join_strip_assignments(matrix: DataFrame, classes: DataFrame) -> DataFrame:
    return matrix.filter(isnotnull("digest")).join(
        classes.select("row", "copies", "strip"), "row"
    )


def find_similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return all similar pairs of distinct sets as ``doc_id``, ``other_id``, ``n_common`` and ``jaccard``.

    Each set is identified by its smallest ``doc_id``, the ``class_id`` in ``near_duplicate_groups``.
    See that function for edge cases, and prefer it unless you need the individual pairs.
    """
    with workspace(documents.sparkSession) as persist_result:
        matrix = _build_shingle_matrix(documents, rule)
        tiles = _build_all_tiles(
            _join_strip_assignments(matrix, _group_identical_sets(matrix, rule)), rule
        ).groupBy("low", "high")
        schema = "doc_id bigint, other_id bigint, n_common bigint, jaccard double"
        return persist_result(
            tiles.applyInArrow(
                lambda tile: _list_tile_pairs(tile, rule.percent), schema
            )
        )


def _cluster_classes(
    matrix: DataFrame, rule: SimilarityRule, count_links: bool
) -> DataFrame:
    """Return each distinct set with its ``n_links`` and ``leader``, the first document of its component."""
    classes = _group_identical_sets(matrix, rule)
    rows = _join_strip_assignments(matrix, classes)
    nodes = (
        _find_roots_and_link_counts(rows, rule)
        if count_links
        else _find_roots(pin(rows), rule).withColumn("links", lit(0))
    )
    with_roots = pin(
        classes.join(nodes.withColumnRenamed("node", "row"), "row", "left").selectExpr(
            "digest",
            "first",
            "coalesce(root, row) as root",
            "copies - 1 + coalesce(links, 0) as n_links",
        )
    )
    return salted_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )


def near_duplicate_groups(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    count_links: bool = True,
) -> DataFrame:
    """Assign each document to a near-duplicate group, returning one row per input row.

    A document's shingle set is the distinct ``rule.shingle_words``-word n-grams of its ``text``,
    split on ASCII whitespace with A-Z lowercased. A shorter text forms a single shingle. A null or
    blank text has an empty set and no links. Texts are never truncated.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the connected
    component), ``class_id`` (smallest id with an identical set), ``n_links`` (number of directly
    linked rows; only with ``count_links``), ``is_first`` (true for exactly one row per component,
    which has the smallest id) and ``text_hash``.

    Duplicate rows and rows sharing an id count as separate documents. Rows with null ids are linked
    as usual, but ``component_id`` is null only if all its ids are. Other input columns are ignored.
    """
    with workspace(documents.sparkSession) as persist_result:
        matrix = _build_shingle_matrix(documents, rule)
        classes = _cluster_classes(matrix, rule, count_links)
        members = matrix.select("row", "doc_id", "text_hash", "size", "digest")
        clustered = salted_join(
            members.filter(isnotnull("digest")), classes, ["digest"]
        )
        clustered = clustered.selectExpr(
            "doc_id",
            "size",
            "leader.doc_id",
            "first.doc_id",
            "n_links",
            "row = leader.row",
            "text_hash",
        )
        singletons = members.filter(isnull("digest"))
        singletons = singletons.selectExpr(
            "doc_id", "size", "doc_id", "doc_id", "0L", "true", "text_hash"
        )
        output_columns = (
            "doc_id",
            "n_shingles",
            "component_id",
            "class_id",
            "n_links",
            "is_first",
            "text_hash",
        )
        groups = clustered.toDF(*output_columns).union(singletons.toDF(*output_columns))
        return persist_result(groups if count_links else groups.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Null and blank texts are not grouped and are retained. Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(documents, rule, count_links=False)
    # Use a struct as the join key so that null ids compare equal.
    retained_keys = (
        groups.filter("is_first")
        .select(struct("doc_id", "text_hash").alias("identity"))
        .distinct()
    )
    join_key = struct(*identity_columns()).cast(
        retained_keys.schema["identity"].dataType
    )
    keyed = documents.select(join_key.alias("identity"), struct("*").alias("document"))
    # Deduplicate map-side before shuffling the texts. Matching key types let the join reuse that shuffle.
    deduplicated = top_k(
        keyed, 1, [to_json(col("document").dropFields("text"))], ["identity"]
    )
    return deduplicated.join(retained_keys, "identity").select("document.*")
