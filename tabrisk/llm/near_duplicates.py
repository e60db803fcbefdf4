"""Group near-duplicate documents using an inverted-index join on the coordinates of their MinHash signatures.

1. Documents with identical shingle sets collapse into one node, indexed under each of its (coordinate, value) pairs.
2. Prefix filtering: two signatures that collide in T of K coordinates share one of their K - T + 1 rarest values, so
   only this prefix stays indexed. Most nodes are pruned because fewer than T of their values occur more than once.
3. Nodes that share a posting list are compared in tiles of bounded size, where collisions are counted by merging the
   short lists and binary-searching the long ones. Pairs with enough collisions are verified on their full shingle
   sets. Pairs are never materialized as rows: a tile returns only a spanning forest.
4. A posting list is resolved once all its nodes are in one component. Sampled passes, whose cost is linear in group
   size, resolve most lists. A final exhaustive pass compares each node that is still unmerged with every node that it
   shares a list with.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from tabrisk.frames import count_rows, create_local_df, named
from tabrisk.functions.literals import literal
from tabrisk.llm.components import connected_components
from tabrisk.llm.minhash import SKETCH_SCHEMA, MinHashConfig, find_tile_edges, sketch
from tabrisk.llm.rows import document_key, build_lookup, replicate_documents
from tabrisk.llm.words import make_text_udf
from tabrisk.operators.lookup import prefilter_by_keys
from tabrisk.operators.ordering import top_per_group
from tabrisk.sources.storage import checkpoint_to_storage, materialize_as_parquet

# Each of a tile's two sides holds about this many documents or bytes of text, whichever is reached first.
SIDE_DOCUMENTS = 1024
SIDE_BYTES = 4 * 2**20
SCOUTS = 12
SCOUTING_PASSES = 3
# Another sampled pass is not worth its cost once the unmerged nodes fit in this many rows of tiles.
_CHEAP_ROWS = 4
# For small workloads, tile sides shrink to as little as this fraction of their full size so that every task gets tiles.
_NARROWEST_SIDE = 1 / 8


def _compute_shared_prefixes(nodes: DataFrame, min_matches: int) -> DataFrame:
    """For each node that could have a match, return the prefix values that it shares with at least one other node."""
    postings = nodes.selectExpr("node", "explode(signature) AS value")
    length_lookup = build_lookup(
        count_rows(postings, "value").filter("n > 1").selectExpr("*", "n AS length"),
        "value",
    )
    shared_by_node = length_lookup.attach(postings, "inner").groupBy("node")
    ranked = shared_by_node.agg(
        *named(rarest_first="sort_array(collect_list(struct(length, value))).value")
    )
    prefix = f"slice(rarest_first, 1, size(rarest_first) - {min_matches} + 1) AS prefix"
    return ranked.filter(f"size(rarest_first) >= {min_matches}").selectExpr(
        "node", prefix
    )


def _candidates(documents: DataFrame, nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return the nodes that could have a match, with the columns needed to compare them in a tile.

    ``load`` is the fraction of a tile side that the node occupies.
    """
    candidate_nodes = checkpoint_to_storage(
        nodes.select("node", "doc", "signature").join(
            _compute_shared_prefixes(nodes, min_matches), "node"
        )
    )
    texts = prefilter_by_keys(
        documents.select(document_key(), "text"), candidate_nodes, ["doc"]
    ).dropDuplicates(["doc"])
    load = f"greatest(1 / {SIDE_DOCUMENTS}, octet_length(text) / {SIDE_BYTES}) AS load"
    return materialize_as_parquet(
        texts.join(candidate_nodes, "doc").selectExpr(
            "node", "signature", "prefix", "text", load
        )
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _group_into_families(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes of unresolved posting lists. Lists with the same dominant component form one ``family``."""
    labeled_nodes = _with_component(
        candidates.select("node", "prefix", "load"), components
    )
    postings = labeled_nodes.selectExpr(
        "node", "component", "load", "explode(prefix) AS value"
    )
    counts_by_value = count_rows(postings, "value", "component").groupBy("value")
    list_stats = counts_by_value.agg(
        *named(
            family="max_by(component, struct(n, -component))",
            pull="max(n)",
            n="sum(n)",
            parts="count(*)",
        )
    )
    members = build_lookup(list_stats, "value").attach(postings).filter("parts > 1")
    return checkpoint_to_storage(
        members.groupBy("family", "node", "component", "load").agg(
            *named(pull="max(pull)")
        )
    )


def _with_family_sizes(members: DataFrame) -> DataFrame:
    """Add each family's ``size``, its ``total`` load, and the load outside its dominant component (``apart``)."""
    size_aggs = named(
        size="count(*)",
        total="sum(load)",
        apart="sum(if(is_apart, load, 0))",
        n="count(*)",
    )
    return build_lookup(members.groupBy("family").agg(*size_aggs), "family").attach(
        members
    )


def _plan_exhaustive_pass(families: DataFrame) -> DataFrame:
    """Plan a pass that compares every unmerged node with all members of all its families."""
    return _with_family_sizes(families).select(
        "*", *named(roams="is_apart", roaming="apart")
    )


def _plan_sampled_pass(families: DataFrame) -> DataFrame:
    """Plan a pass that compares a small sample of each family with all its members.

    Each node is assigned only to the family whose dominant component has the most nodes in one of its posting lists.
    """
    primary_families = top_per_group(families, ["node"], [desc("pull"), "family"], 1)
    probe_cols = named(
        roams=f"pmod(xxhash64(node, family), size) < {SCOUTS}",
        roaming=f"total * least({SCOUTS} / size, 1)",
    )
    return _with_family_sizes(primary_families).select("*", *probe_cols)


def _assign_tiles(members: DataFrame, side: float) -> DataFrame:
    """Partition each family into a grid of tiles in which every probe node shares a tile with every family member.

    ``roams`` flags the probe nodes. ``size`` is the family's node count, ``total`` its load, and ``roaming`` the load
    of its probe nodes.
    """
    # With fewer probe nodes, it is cheaper to replicate them across more, narrower columns.
    column_width = f"least({literal(side)}, greatest(roaming, {literal(side / 2)}))"
    n_rows = f"greatest(ceil(roaming / {literal(side)}), 1)"
    grid_shape = named(
        n_rows=f"least({n_rows}, size)",
        n_columns=f"least(ceil(total / {column_width}), size)",
    )
    column_tiles = "transform(sequence(0, n_rows - 1), row -> row * n_columns + pmod(xxhash64(node), n_columns))"
    row_tiles = "transform(sequence(0, n_columns - 1), column -> pmod(hash(node), n_rows) * n_columns + column)"
    tile = f"explode(if(roams, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile"
    return members.select("*", *grid_shape).selectExpr(
        "family", "node", "component", "roams", tile
    )


def _find_edges(
    members: DataFrame, load: float, candidates: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Run the similarity join within each tile. A family's tiles are assigned to tasks round-robin to avoid skew."""
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_matches = similarity.min_matches()

    def join_tile(tile: pa.Table) -> pa.Table:
        return find_tile_edges(tile, similarity, min_matches)

    side = min(max(load / n_tasks, _NARROWEST_SIDE), 1)
    tiles = _assign_tiles(members, side).join(
        candidates.select("node", "signature", "text"), "node"
    )
    partitioned = tiles.selectExpr(
        "*", f"int(pmod(hash(family) + tile, {n_tasks})) AS task"
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "family", "tile").applyInArrow(
        join_tile, "node BIGINT, other BIGINT"
    )


def _compute_components(candidates: DataFrame, similarity: MinHashConfig) -> DataFrame:
    components = create_local_df(
        candidates.sparkSession, [], "node BIGINT, component BIGINT"
    )
    for pass_index in range(SCOUTING_PASSES + 1):
        families = _group_into_families(candidates, components).withColumn(
            "is_apart", expr("component != family")
        )
        family_stats = families.groupBy("family").agg(
            *named(n="count_if(is_apart)", load="sum(load)")
        )
        max_unmerged, load = family_stats.selectExpr("max(n)", "sum(load)").collect()[0]
        if not max_unmerged:
            break
        exhaustive_threshold = _CHEAP_ROWS * SIDE_DOCUMENTS if pass_index else SCOUTS
        is_last_pass = (
            pass_index == SCOUTING_PASSES or max_unmerged <= exhaustive_threshold
        )
        members = (
            _plan_exhaustive_pass(families)
            if is_last_pass
            else _plan_sampled_pass(families)
        )
        components = connected_components(
            _find_edges(members, load, candidates, similarity).union(components)
        )
        if is_last_pass:
            break
    return components


def find_near_duplicate_groups(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row to a group, returning its key ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are compared after ASCII lowercasing. ``component_id`` is the lowest ``doc_id`` in the connected component,
    and that document is marked ``kept``. Null texts and texts without words have no shingles and never match. Rows with
    the same id and text are treated as one document and get the same result; null ids sort last. Other columns are
    ignored.
    """
    sketch_udf = make_text_udf(partial(sketch, similarity=similarity), SKETCH_SCHEMA)
    sketches = materialize_as_parquet(
        documents.select(document_key(), sketch_udf("text").alias("sketch")).select(
            "doc", "sketch.*"
        )
    )
    has_words = col("n_shingles") > 0
    by_fingerprint = sketches.filter(has_words).groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        *named(doc="min(doc)", signature="any_value(signature)", n_rows="count(*)")
    )
    nodes = materialize_as_parquet(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    components = _compute_components(
        _candidates(documents, nodes, similarity.min_matches()), similarity
    )
    labeled_nodes = checkpoint_to_storage(
        _with_component(nodes.drop("signature"), components)
    )
    canonical_lookup = build_lookup(
        labeled_nodes.groupBy("component")
        .agg(*named(first="min(doc)", n="count(*)"))
        .filter("n > 1"),
        "component",
    )
    duplicate_nodes = canonical_lookup.attach(labeled_nodes).filter(
        "n_rows > 1 OR first IS NOT NULL"
    )
    fingerprint_lookup = build_lookup(
        duplicate_nodes.select(
            "fingerprint", *named(first="ifnull(first, doc)", n="n_rows")
        ),
        "fingerprint",
    )

    fingerprints = sketches.drop("signature")
    rows = fingerprint_lookup.attach(fingerprints.filter(has_words)).unionByName(
        fingerprints.filter(~has_words), allowMissingColumns=True
    )
    result_cols = named(
        component_id="ifnull(first, doc).doc_id", kept="ifnull(first, doc) = doc"
    )
    return rows.select("doc", "doc.doc_id", "n_shingles", *result_cols)


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the lowest ``doc_id``, preserving all columns."""
    canonical_keys = (
        find_near_duplicate_groups(documents, similarity)
        .filter("kept")
        .select("doc")
        .distinct()
    )
    return replicate_documents(documents, canonical_keys.withColumn("copies", lit(1)))
