"""Near-duplicate document detection with bottom-k MinHash sketches.

A text's sketch is the k smallest hashes of its word shingles under a single hash function. An
inverted index on those hashes finds overlapping sketches. The k smallest values in the union of two
sketches are a random sample of the union of their shingle sets, which gives a similarity estimate.
Candidate pairs that the estimate cannot rule out are verified on their full sets.

Three optimizations avoid all-pairs comparison within large groups:

* Texts with identical shingle sets are deduplicated into one *node*.
* Prefix filtering indexes a node only under its rarest values, enough of them to overlap with every
  similar node. If those posting lists are still long, the rarest shingles of its full set are used
  instead, which separates texts that share only boilerplate.
* Each posting list is first compared with its most central node, the *hub*. After that, only nodes
  that are still in different connected components need to be compared.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tracklag.llm import shingles
from tracklag.llm.frames import (
    ROW_KEY,
    pack_keyed_rows,
    row_key,
    unpack_rows,
    sanitize_text,
)
from tracklag.operators.graph import connected_components
from tracklag.operators.joins import TILE_SIZE, salted_join
from tracklag.session import Materializer, materialize, temporary_steps

# Candidates must share this many posting lists, so that one coincidental phrase is not enough.
_SKETCH_OVERLAP = 4
_NUM_SALTS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets, with `shingle_words` words per
    shingle, is at least `min_percent`. There are no false positives. A pair exactly at the
    threshold is missed with probability below `miss_rate`, and more similar pairs far less often.
    `sketch_size` and `short_list`, the maximum posting list length for a sketch value, only affect
    performance.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9
    short_list: int = 64

    def __post_init__(self):
        if not (
            self.shingle_words > 0 and 0 < self.min_percent <= 100 and self.min_hits > 0
        ):
            raise ValueError(
                "needs words, a percentage, and a sketch large enough for miss_rate"
            )

    @property
    def min_hits(self) -> int:
        """Minimum number of shared values in a full union sketch, from the binomial tail."""
        k = self.sketch_size
        p = self.min_percent / 100
        tail = 0.0
        for hits in range(k):
            tail += math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
            if tail > self.miss_rate:
                return hits
        return k


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and the document with that id is
    kept. A text that is null or has no words matches nothing. Each row is matched on its own text
    regardless of id, and duplicate rows get the same result. A component's id is null only if all
    its ids are null. Input columns other than `doc_id` and `text` are ignored.
    """
    return _build_duplicate_groups(docs, similarity).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` keeps, deduplicated, with all columns."""
    dropped_keys = (
        _build_duplicate_groups(docs, similarity)
        .filter("NOT kept")
        .select(*ROW_KEY)
        .distinct()
    )
    return unpack_rows(
        pack_keyed_rows(docs)
        .dropDuplicates(ROW_KEY)
        .join(dropped_keys, ROW_KEY, "left_anti")
    )


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", *row_key(), sanitize_text().alias("text"))
    sketch = shingles.sketch(
        col("text"), similarity.shingle_words, similarity.sketch_size
    )
    with temporary_steps(docs.sparkSession) as save:
        doc_sketches = save(
            texts.withColumn("set", sketch).select("doc_id", *ROW_KEY, "set.*")
        )
        first_value_aggs = [
            first(name).alias(name) for name in (*ROW_KEY, "size", "sketch")
        ]
        nodes = save(
            doc_sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("least_id"),
                count("*").alias("copies"),
                *first_value_aggs,
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_components(nodes, texts.drop("doc_id"), similarity, save)

        duplicate_nodes = save(
            nodes.join(components, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select(
                "digest", "least_id", coalesce("component", "node").alias("component")
            )
        )
        canonical_ids = duplicate_nodes.groupBy("component").agg(
            F.min("least_id").alias("name")
        )
        labelled_nodes = salted_join(
            duplicate_nodes, canonical_ids, ["component"], ["digest"], salts=_NUM_SALTS
        )
        component_id = coalesce("name", "doc_id")
        return materialize(
            salted_join(
                doc_sketches, labelled_nodes, ["digest"], ROW_KEY, "left", _NUM_SALTS
            ).select(
                *ROW_KEY,
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, save: Materializer
):
    """Return the connected `component` of every `node` that has at least one match."""
    sketch_index = save(_build_sketch_index(nodes, similarity, save))
    indexed_nodes = nodes.join(sketch_index.select("node").distinct(), "node")
    indexed_nodes = save(
        indexed_nodes.join(texts.dropDuplicates(ROW_KEY), ROW_KEY).select(
            "node", "size", "sketch", "text"
        )
    )
    is_short_list = col("members") <= similarity.short_list
    hot_key_nodes = indexed_nodes.join(
        sketch_index.filter(~is_short_list).select("node").distinct(), "node"
    )
    shingle_index = _build_shingle_index(hot_key_nodes, similarity, save)
    postings = save(
        _with_hubs(save(sketch_index.filter(is_short_list).unionByName(shingle_index)))
    )

    hub_pairs = postings.filter("node != hub").selectExpr(
        "node AS src", "hub AS dst", "min_overlap"
    )
    hub_edges = _verified(
        _filter_by_min_overlap(hub_pairs), indexed_nodes, similarity, save
    )
    components = connected_components(hub_edges)

    cross_pairs = _filter_by_min_overlap(
        _find_cross_component_candidates(postings, components, save)
    )
    cross_edges = _verified(cross_pairs, indexed_nodes, similarity, save)
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(hub_edges.union(cross_edges))
    )


def _build_sketch_index(
    nodes: DataFrame, similarity: SimilarityConfig, save: Materializer
) -> DataFrame:
    """Index sketches so that any pair passing the estimate shares `min_overlap` posting lists."""
    min_shared = ceil(size("sketch") * similarity.min_hits / similarity.sketch_size)
    sets = nodes.select(
        "node", "size", col("sketch").alias("values"), min_shared.alias("needed")
    )
    return _build_prefix_index(sets, _SKETCH_OVERLAP, save).withColumn(
        "max_partner", expr(f"100 * size DIV {similarity.min_percent}")
    )


def _build_shingle_index(
    nodes: DataFrame, similarity: SimilarityConfig, save: Materializer
) -> DataFrame:
    """Index full shingle sets so that any matching pair shares at least one posting list.

    Two sets can share at most their rarest common shingle and the more frequent ones, `rest` in
    total. This positional filter bounds the size of a matching set (Xiao, Wang, Lin and Yu, 2008).
    """
    percent = similarity.min_percent
    all_hashes = shingles.sketch(
        col("text"), similarity.shingle_words, sketch_size=None
    )
    min_shared = ceil(col("size") * percent / 100).alias("needed")
    sets = save(
        nodes.select("node", "size", all_hashes["sketch"].alias("values"), min_shared)
    )
    return _build_prefix_index(sets, 1, save).withColumn(
        "max_partner", expr(f"{100 + percent}L * rest DIV {percent} - size")
    )


def _build_prefix_index(sets: DataFrame, overlap: int, save: Materializer) -> DataFrame:
    """Build a prefix-filtered inverted index on `values`.

    Each set's most frequent values are omitted, as are single-node posting lists. All sets use the
    same value ordering, so if two share `needed` values, both keep the rarest `overlap` of them.
    """
    postings = sets.select("node", explode("values").alias("value"))
    shared_values = save(
        postings.groupBy("value").agg(count("*").alias("members")).filter("members > 1")
    )
    node_window = Window.partitionBy("node")
    ranked = postings.join(shared_values, "value").withColumns(
        {
            "rest": row_number().over(node_window.orderBy(desc("members"), "value")),
            "company": F.sum("members").over(node_window),
        }
    )
    sizes = sets.select("node", "size", "needed", size("values").alias("n_values"))
    return (
        ranked.join(sizes, "node")
        .filter(col("rest") > col("needed") - overlap)
        .withColumn("min_overlap", least("needed", lit(overlap)))
        .withColumn("centrality", col("company") / col("n_values"))
        .drop("needed", "company", "n_values")
    )


def _with_hubs(postings: DataFrame) -> DataFrame:
    """Add each posting list's `hub` and tile count, and drop postings outside its size bounds."""
    list_stats = postings.groupBy("value").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub"),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest"),
        count("*").alias("n_entries"),
    )
    return (
        salted_join(
            postings,
            list_stats.filter("n_entries > 1"),
            ["value"],
            ["node"],
            salts=_NUM_SALTS,
        )
        .filter("max_partner >= smallest AND size <= largest")
        .withColumn("n_tiles", ceil(col("n_entries") / TILE_SIZE))
        .select("value", "node", "size", "max_partner", "min_overlap", "hub", "n_tiles")
    )


def _find_cross_component_candidates(
    postings: DataFrame, components: DataFrame, save: Materializer
) -> DataFrame:
    """Find size-compatible node pairs that share a posting list but are not yet connected.

    At least one node of each pair is outside the hub's component. Long posting lists are split into
    tiles, and only the nodes outside that component are replicated to every tile.
    """
    component = coalesce("component", "node")
    labelled = save(
        postings.join(components, "node", "left")
        .join(components.toDF("hub", "hub_component"), "hub", "left")
        .withColumn("is_outside", component != coalesce("hub_component", "hub"))
        .withColumn("component", component)
    )
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    replicated_postings = labelled.filter("is_outside").withColumn("tile", all_tiles)
    tiled_postings = labelled.withColumn("tile", pmod(xxhash64("node"), col("n_tiles")))
    return (
        replicated_postings.alias("a")
        .join(tiled_postings.alias("b"), ["value", "tile"])
        .filter("a.component != b.component AND (a.node < b.node OR NOT b.is_outside)")
        .filter("a.size <= b.max_partner AND b.size <= a.max_partner")
        .selectExpr("a.node AS src", "b.node AS dst", "a.min_overlap")
    )


def _filter_by_min_overlap(cooccurrences: DataFrame) -> DataFrame:
    """Return the distinct pairs that co-occur in at least `min_overlap` posting lists."""
    pair_key = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    has_min_overlap = count("*") >= F.min("min_overlap")
    return (
        cooccurrences.groupBy(*pair_key)
        .agg(has_min_overlap.alias("ok"))
        .filter("ok")
        .select("src", "dst")
    )


def _verified(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, save: Materializer
) -> DataFrame:
    """Filter pairs by the union-sketch estimate, then by exact Jaccard similarity."""

    def join_node_columns(edges: DataFrame, *columns: str) -> DataFrame:
        for join_key, side in ("src", "a"), ("dst", "b"):
            edges = edges.join(
                nodes.select("node", struct(*columns)).toDF(join_key, side), join_key
            )
        return edges

    union_sketch = F.slice(
        sort_array(array_union("a.sketch", "b.sketch")), 1, similarity.sketch_size
    )
    hits = size(array_intersect(array_intersect("a.sketch", "b.sketch"), union_sketch))
    passes_estimate = hits * similarity.sketch_size >= similarity.min_hits * size(
        union_sketch
    )
    candidates = save(
        join_node_columns(pairs, "sketch").filter(passes_estimate).select("src", "dst")
    )

    n_common = shingles.count_common_shingles(
        col("a.text"), col("b.text"), similarity.shingle_words
    )
    return save(
        join_node_columns(candidates, "size", "text")
        .withColumn("common", n_common)
        .filter(
            f"100 * common >= {similarity.min_percent} * (a.size + b.size - common)"
        )
        .select("src", "dst")
    )
