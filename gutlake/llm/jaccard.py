"""An exact Jaccard self-join on word shingles, using T-occurrence search.

1. Group documents with identical sets into equivalence classes, represented by their smallest id.
2. Drop shingles that occur once, as they can't overlap. Most documents have too many to match.
3. Partition the remaining documents into cells of bounded size, co-locating likely matches. Each
   cell is an inverted index, probed with DivideSkip by its own documents and those of other cells.
4. Route each document to the cells that pass the prefix filter: with shingles sorted by ascending
   frequency, two matching sets share a shingle in their prefixes (Xiao, Wang, Lin and Yu 2008).

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gutlake.llm.arrays import (
    extend,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique_per_row,
    row_sums,
    words,
)
from gutlake.llm.corpus import deduplicate_by_doc_id
from gutlake.llm.divide_skip import find_cell_links
from gutlake.llm.exchange import choose_bucket_count, find_duplicate_entries
from gutlake.llm.tasks import with_columns
from gutlake.operators.graph import connected_components
from gutlake.operators.joins import prepare_for_skew_join, with_group_totals
from gutlake.storage import Materializer, materialize, temporary_store

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = Fraction(3, 4)
POSTINGS_PER_CELL = 1 << 17
POSTINGS_PER_TILE = 1 << 14
VISITING_POSTINGS = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's set is its distinct ``width``-word shingles, with A-Z lowercased; a shorter text is
    one shingle. Sets with a Jaccard similarity of at least ``threshold`` are linked, and
    ``component_id`` is the smallest id in the connected component. Null or blank texts have an
    empty set and no links. Rows go through :func:`deduplicate_by_doc_id`; other columns are ignored.

    Pairs already known to be connected are skipped, so cost is linear in the size of a
    near-duplicate cluster. The first pass probes one cell per prefix shingle; the second probes
    every cell that could still merge two components.
    """
    with temporary_store(docs.sparkSession) as store:
        members, sets = _build_classes_and_sets(docs, width, threshold, store)
        components = _cluster_sets(sets, threshold)
    grouped = members.join(components.toDF("class_id", "component"), "class_id", "left")
    component = coalesce("component", "class_id").alias("component_id")
    return grouped.select("doc_id", "n_shingles", component)


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: Fraction = SIMILARITY_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return all links of :func:`find_near_duplicate_groups` as class members and class pairs.

    Members have ``doc_id, n_shingles, class_id``, and pairs have ``doc_id, other_id, overlap`` with
    the smaller id first. The pair count can be quadratic in the size of a near-duplicate cluster.
    """
    with temporary_store(docs.sparkSession) as store:
        members, sets = _build_classes_and_sets(docs, width, threshold, store)
        routes = _route_cross_component_probes(
            sets.withColumn("component", col("cell")), threshold
        )
        links = _search_cells(
            sets, routes, threshold, spanning=False, residents_ask=True
        )
        return members, materialize(links.distinct())


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    offsets, word_hashes = words(texts)
    word_counts = np.diff(offsets)
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    total = padded_lengths.sum()
    padded = np.zeros(total + width, dtype=np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    ngrams = padded[:total]
    for step in range(1, width):
        ngrams = extend(ngrams, padded[step : step + total])
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    return sorted_unique_per_row(
        lengths_to_offsets(shingle_counts),
        ngrams[concat_ranges(starts, shingle_counts)],
    )


def _build_classes_and_sets(
    docs: DataFrame, width: int, threshold: Fraction, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each document's equivalence class and the shingle sets of classes that could match."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def hash_sets(batch: pa.RecordBatch) -> dict:
        offsets, shingles = build_shingle_sets(batch["text"], width)
        low, high = (
            row_sums(offsets, hashes).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        )
        return {"size": np.diff(offsets), "low": low, "high": high}

    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    digests = with_columns(
        texts, hash_sets, "size long, low long, high long"
    ).selectExpr("doc_id", "size", "low", "if(size = 0, doc_id, high) AS high")
    class_id = F.min("doc_id").alias("class_id")
    classes = with_group_totals(materialize(digests), ["size", "low", "high"], class_id)
    members = materialize(classes.select("doc_id", "size", "class_id"))

    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    shared = find_duplicate_entries(
        texts, lambda column: build_shingle_sets(column, width), total_shingles
    )
    sets = shared.toDF("doc_id", "shingles").join(
        members.filter("doc_id = class_id"), "doc_id"
    )
    has_prefix = f"{_prefix_length(threshold)} > 0"
    sorted_sets = store(
        _sort_shingles_by_frequency(store(sets.filter(has_prefix))).filter(has_prefix)
    )
    return members.withColumnRenamed("size", "n_shingles"), store(
        _assign_cells(sorted_sets)
    )


def _cluster_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected ``component`` of each set that has a match."""
    probes, entries = _build_prefixes(sets, threshold)
    smallest_entries = entries.groupBy("shingle").agg(
        F.min(struct("size", "cell", "reach")).alias("to")
    )
    initial_routes = _route_probes(
        probes.join(prepare_for_skew_join(smallest_entries), "shingle")
    )
    links = materialize(
        _search_cells(
            sets, initial_routes, threshold, spanning=True, residents_ask=True
        )
    )
    components = _find_components(links)

    labelled = sets.join(components, "doc_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    remaining_routes = _route_cross_component_probes(labelled, threshold)
    if not remaining_routes.count():
        return components
    extra_links = _search_cells(
        sets, remaining_routes, threshold, spanning=True, residents_ask=False
    )
    return _find_components(links.unionByName(extra_links))


def _prefix_length(ratio: Fraction) -> str:
    """Return SQL for the shared-shingle prefix length that detects any ``ratio * size`` overlap."""
    min_overlap = (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    return f"int(greatest(size(shingles) - {min_overlap} + 1, 0))"


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort shingles by ascending document frequency within ``sets``, dropping singletons."""
    postings = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    return (
        postings.join(prepare_for_skew_join(doc_frequencies), "shingle")
        .groupBy("doc_id", "size")
        .agg(rarest_first.alias("shingles"), F.min("shingle").alias("anchor"))
    )


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Assign each set a ``cell`` by its minimum hash, salting large groups into tiles."""
    num_cells = choose_bucket_count(
        sets.sparkSession, _count_postings(sets), POSTINGS_PER_CELL
    )
    num_tiles = ceil(F.sum("size") / POSTINGS_PER_TILE).alias("tiles")
    cell = pmod(
        xxhash64("anchor", pmod(xxhash64("doc_id"), col("tiles"))), lit(num_cells)
    )
    with_tile_counts = with_group_totals(sets, ["anchor"], num_tiles)
    return with_tile_counts.select("doc_id", "size", cell.alias("cell"), "shingles")


def _count_postings(sets: DataFrame) -> int:
    return sets.agg(F.sum("size")).first()[0] or 0


def _build_prefixes(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each set's probe prefix, for finding sets no larger than itself, and its index prefix.

    ``reach`` is the maximum size of a matching set whose first common shingle is this one.
    """
    other_cols = [name for name in sets.columns if name != "shingles"]
    multiplier = threshold.numerator + threshold.denominator
    reach_expr = (
        f"(n - place) * {multiplier}L div {threshold.numerator} - size AS reach"
    )

    def explode_prefix(ratio: Fraction) -> DataFrame:
        prefix_expr = f"posexplode(slice(shingles, 1, {_prefix_length(ratio)})) AS (place, shingle)"
        exploded = sets.withColumn("n", size("shingles")).selectExpr(
            *other_cols, "n", prefix_expr
        )
        return exploded.selectExpr(*other_cols, "shingle", reach_expr)

    return explode_prefix(threshold), explode_prefix(2 * threshold / (1 + threshold))


def _route_probes(matches: DataFrame) -> DataFrame:
    """Return the other cells each set must search, given probes joined to index entries (``to``)."""
    candidates = matches.filter("to.size <= least(size, reach) AND size <= to.reach")
    routes = candidates.filter("to.cell != cell").select("doc_id", "size", "to.cell")
    return materialize(routes.distinct())


def _route_cross_component_probes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Route each set to all cells that could hold a match from another ``component``.

    Joining on components before cells avoids fanning out to the many cells of a set's own component.
    """
    probes, entries = _build_prefixes(sets, threshold)
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    cell_bounds = materialize(
        entries.groupBy("shingle", "component", "cell").agg(*bounds)
    )
    component_bounds = cell_bounds.groupBy(
        "shingle", col("component").alias("other")
    ).agg(F.min("size").alias("smallest"), F.max("reach").alias("widest"))
    cross_component = probes.join(
        prepare_for_skew_join(component_bounds), "shingle"
    ).filter("other != component AND smallest <= least(size, reach) AND size <= widest")
    targets = cell_bounds.selectExpr(
        "shingle", "component AS other", "struct(cell, size, reach) AS to"
    )
    return _route_probes(cross_component.join(targets, ["shingle", "other"]))


def _search_cells(
    sets: DataFrame,
    routes: DataFrame,
    threshold: Fraction,
    spanning: bool,
    residents_ask: bool,
) -> DataFrame:
    """Probe each cell with the sets routed to it, replicating hot cells and salting their probes."""
    probe_postings = _count_postings(routes)
    num_partitions = choose_bucket_count(
        sets.sparkSession, probe_postings, 8 * VISITING_POSTINGS
    )
    postings_per_replica = min(
        max(probe_postings / num_partitions, POSTINGS_PER_TILE / 4), VISITING_POSTINGS
    )
    replica_counts = routes.groupBy("cell").agg(
        ceil(F.sum("size") / postings_per_replica).alias("copies")
    )
    probe_sets = (
        routes.join(prepare_for_skew_join(replica_counts), "cell")
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .selectExpr(
            "*", "pmod(xxhash64(doc_id), copies) AS copy", "false resident", "true asks"
        )
    )
    indexed_sets = (
        sets.join(replica_counts, "cell", "left" if residents_ask else "inner")
        .selectExpr(
            "*", "explode(sequence(0L, nvl(copies, 1) - 1)) AS copy", "true resident"
        )
        .withColumn("asks", (col("copy") == 0) & residents_ask)
    )
    cells = indexed_sets.unionByName(probe_sets).repartition(
        num_partitions, "cell", "copy"
    )
    return cells.groupBy("cell", "copy").applyInArrow(
        lambda cell: find_cell_links(cell, threshold, spanning),
        "doc_id long, other_id long, overlap long",
    )


def _find_components(links: DataFrame) -> DataFrame:
    components = connected_components(links.select("doc_id", "other_id"))
    return materialize(components.toDF("doc_id", "component"))
