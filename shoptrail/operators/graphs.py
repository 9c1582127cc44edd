"""Graph algorithms over edge tables with `source` and `target` columns.

Each iteration is materialized, which truncates lineage and limits recomputation after an executor
failure to one step. Neighbours are never collected into arrays. Where edges stay partitioned by
node, the edges of high-degree nodes (hubs) are sharded to avoid skew.
"""

from contextlib import closing

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, get, lit

from shoptrail.operators.joins import lookup_join, union_all
from shoptrail.runtime import materialize, release_materialized

_MAX_SHORTCUT_LENGTH = 2**24
_EDGES_PER_SHARD = 100_000
_SHARD_KEYS = ["source", "shard"]
_EXPLODE_SHARDS_SQL = "explode(sequence(1, shards)) AS shard"
_MAX_EDGES_PER_TASK = 2_000_000
_MAX_IDLE_ROUNDS = 2
# Recompute community weights once the nodes that moved since the last recount exceed this
# fraction of the total edge weight.
_RECOUNT_SHARE = 0.1


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    endpoints_sql = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return edges.selectExpr(endpoints_sql, *other_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (its smallest node) and `size` for each node linked to another.

    Each iteration contracts every node into the lowest-hash member of its neighbourhood, and the
    next runs on the contracted graph. Reseeding the hash shrinks even a long chain by a constant
    factor per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020).
    """
    active_edges = _deduplicate_edges(edges)
    label_mappings = []
    while not active_edges.isEmpty():
        priority_sql = f"struct(xxhash64({len(label_mappings)}, candidate), candidate)"
        label_mapping = materialize(
            symmetrize_edges(active_edges)
            .selectExpr("source AS node", "explode(array(source, target)) AS candidate")
            .groupBy("node")
            .agg(expr(f"min({priority_sql}).candidate AS label"))
        )
        label_mappings.append(label_mapping)
        previous_edges = active_edges
        for endpoint in ("source", "target"):
            labels = label_mapping.withColumnRenamed("node", endpoint)
            active_edges = (
                lookup_join(active_edges, labels, endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        active_edges = _deduplicate_edges(active_edges)
        release_materialized(previous_edges)
    if not label_mappings:
        return active_edges.selectExpr(
            "source AS node", "source AS component", "0L AS size"
        )

    labels = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        later_labels = labels.selectExpr("node AS label", "label AS later_label")
        labels = lookup_join(label_mapping, later_labels, "label", "left").selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("source != target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(canonical_edges.distinct())


def shortest_path_lengths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable `node` and `hops`, its distance to the nearest `node` in `seeds`.

    Edges are undirected and have length 1 unless there is a `length` column. Distances are relaxed
    until none improves. A chain would need one iteration per edge, so shortcut edges of doubling
    length are added, and a chain of n edges converges in about log n iterations.
    """
    length_sql = "length" if "length" in edges.columns else "1 AS length"
    all_edges = shortcuts = symmetrize_edges(
        edges.selectExpr("source", "target", length_sql)
    )
    distances = materialized_distances = materialize(
        seeds.selectExpr("node", "0 AS hops").distinct()
    )
    while True:
        candidates = lookup_join(
            all_edges, distances.withColumnRenamed("node", "source"), "source"
        )
        relaxed = materialize(
            candidates.selectExpr(
                "target AS node", "hops + length AS hops", "int(NULL) AS before"
            )
            .union(distances.selectExpr("node", "hops", "hops"))
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("before").alias("before"))
        )
        release_materialized(materialized_distances)
        distances = relaxed.drop("before")
        materialized_distances = relaxed
        if relaxed.filter("NOT hops <=> before").isEmpty():
            return distances
        if not shortcuts.isEmpty():
            shortcuts = materialize(_build_shortcut_edges(shortcuts))
            all_edges = all_edges.union(shortcuts)


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Connect the two neighbours of each degree-2 node with an edge in both directions."""
    shortcuts = edges.groupBy(col("source").alias("middle")).agg(
        F.min("target").alias("source"),
        F.max("target").alias("target"),
        F.sum("length").cast("int").alias("length"),
        count("*").alias("degree"),
    )
    # Cap the length, or shortcuts on a cycle would keep doubling forever.
    is_valid_sql = (
        f"degree = 2 AND source != target AND length <= {_MAX_SHORTCUT_LENGTH}"
    )
    return symmetrize_edges(shortcuts.filter(is_valid_sql).drop("middle", "degree"))


def detect_communities(
    edges: DataFrame, tolerance: float = 1e-4, max_rounds: int = 200
) -> DataFrame:
    """Return `node` and `community` (its smallest node) for a weighted, undirected graph.

    Nodes start as singletons and repeatedly move to the neighbouring community with the highest
    modularity gain: their edge weight into it minus the weight expected in a random graph. That
    penalty stops hubs from absorbing the whole graph. Simultaneous moves can oscillate, so only a
    sample of nodes moves each round, and the sample shrinks after a round without improvement.
    The search stops when no node has a better community or modularity no longer improves by
    `tolerance`. Raises `RuntimeError` if it does not converge within `max_rounds`.

    Weights must be non-negative. Once few nodes move, a round shuffles only their edges.
    """
    symmetric_edges = symmetrize_edges(materialize(edges))
    initial_labels = materialize(
        symmetric_edges.groupBy(col("source").alias("node"))
        .agg(
            F.sum("weight").cast("double").alias("degree"),
            expr(f"int(ceil(count(*) / {_EDGES_PER_SHARD})) AS shards"),
        )
        .selectExpr("*", "node AS label", "node AS counted_as", "false AS moved")
    )
    (total_degree,) = initial_labels.agg(F.sum("degree")).first()
    if not total_degree:
        return initial_labels.selectExpr("node", "node AS community")

    best_labels = initial_labels
    labels = initial_labels
    best_modularity = -1.0
    idle_rounds = 0
    needs_recount = False
    with closing(_CommunityWeights(symmetric_edges, initial_labels)) as weights:
        for round_index in range(max_rounds):
            max_volume, moved_volume = _volumes(labels)
            if (
                needs_recount := needs_recount
                or moved_volume > _RECOUNT_SHARE * total_degree
            ):
                labels = weights.recount(labels)
            candidates = _candidate_communities(
                weights.under(labels), max_volume, total_degree
            )
            scored_labels = materialize(
                _score_communities(candidates, labels, total_degree)
            )
            modularity, any_moved, has_pending_moves = scored_labels.selectExpr(
                "sum(modularity)", "bool_or(moved)", "bool_or(choice != label)"
            ).first()
            idle_rounds = (
                0
                if modularity > best_modularity + tolerance
                else idle_rounds + any_moved
            )
            # If a recounted round is discarded, `counted_as` in `best_labels` no longer matches
            # the cached weights.
            if modularity >= best_modularity or not has_pending_moves:
                best_labels, scored_labels, best_modularity, needs_recount = (
                    scored_labels,
                    best_labels,
                    modularity,
                    False,
                )
            release_materialized(scored_labels)
            if not has_pending_moves or idle_rounds == _MAX_IDLE_ROUNDS:
                communities = best_labels.groupBy("label").agg(
                    F.min("node").alias("community")
                )
                return lookup_join(best_labels, communities, "label").select(
                    "node", "community"
                )
            should_move_sql = f"choice != label AND pmod(xxhash64({round_index}, node), 10) < {8 >> idle_rounds}"
            labels = best_labels.selectExpr(
                *"node degree shards counted_as".split(),
                f"if({should_move_sql}, choice, label) AS label",
                f"{should_move_sql} AS moved",
            )
    raise RuntimeError(f"the communities did not settle in {max_rounds} rounds")


class _CommunityWeights:
    """Incrementally maintained edge weights from each node to each community.

    The edges and the last full recount are cached, partitioned by node. The `counted_as` column
    of the labels holds each node's community at that recount. Only nodes that have since changed
    community produce deltas.
    """

    def __init__(self, edges: DataFrame, initial_labels: DataFrame):
        edge_count = edges.count()
        shuffle_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Use at least two partitions: a union preserves a shared hash partitioning, but not a
        # single partition.
        self._tasks = max(
            2,
            min(shuffle_partitions, 1 + edge_count // _EDGES_PER_SHARD),
            edge_count // _MAX_EDGES_PER_TASK,
        )
        hubs = materialize(initial_labels.filter("shards > 1").select("node", "shards"))
        self._has_hubs = not hubs.isEmpty()
        for endpoint in ("source", "target"):
            edges = edges.join(
                broadcast(hubs.toDF(endpoint, f"{endpoint}_shards")), endpoint, "left"
            )
        sharded_edges = edges.dropna(subset=["source", "target"]).selectExpr(
            "source",
            "pmod(hash(target), coalesce(source_shards, 1)) + 1 AS shard",
            "target",
            "coalesce(target_shards, 1) AS shards",
            "weight",
        )
        self._links = _cache_eagerly(
            self._placed(sharded_edges).sortWithinPartitions(*_SHARD_KEYS)
        )
        self._count = self._links.selectExpr(
            *_SHARD_KEYS, "target AS choice", "weight AS pull", "1L AS edges"
        )
        self._counted_labels = None

    def recount(self, labels: DataFrame) -> DataFrame:
        """Recompute all weights for `labels` and return the labels with `counted_as` updated."""
        self._drop_count()
        # Materialize a separate copy so lost cache partitions can be recomputed in any round.
        self._counted_labels = materialize(labels.select("node", "shards", "label"))
        contributions = self._offers(
            self._counted_labels, "array(struct(label, 1L))"
        ).drop("edges")
        self._count = _cache_eagerly(
            self._placed(contributions)
            .groupBy(*_SHARD_KEYS, "choice")
            .agg(F.sum("pull").alias("pull"), count("*").alias("edges"))
        )
        return labels.withColumn("counted_as", col("label"))

    def under(self, labels: DataFrame) -> DataFrame:
        """Return the edge weight (`pull`) from each `source` to its own and adjacent communities.

        `choice` identifies the community. The row flagged `own` also carries the node's other
        label columns. Every shard of a hub has a row with its `degree`, where `choice` is null if
        the hub's own community hashes to another shard.
        """
        signed_labels_sql = "array(struct(label, 1L), struct(counted_as AS label, -1L))"
        deltas = self._offers(labels.filter("label != counted_as"), signed_labels_sql)
        own_communities = labels.selectExpr("*", _EXPLODE_SHARDS_SQL).selectExpr(
            "node AS source",
            "if(shard = pmod(hash(label), shards) + 1, label, NULL) AS choice",
            *"shard degree shards counted_as moved".split(),
        )
        updates = self._placed(
            deltas.unionByName(own_communities, allowMissingColumns=True)
        )
        return (
            self._count.unionByName(updates, allowMissingColumns=True)
            .groupBy(*_SHARD_KEYS, "choice")
            .agg(
                expr("coalesce(sum(pull), 0) AS pull"),
                expr("sum(edges) AS edges"),
                expr("count(moved) > 0 AS own"),
                *(
                    F.max(name).alias(name)
                    for name in ("degree", "shards", "counted_as", "moved")
                ),
            )
            .filter("own OR edges > 0")
        )

    def close(self) -> None:
        """Release the cached edges and weights."""
        self._drop_count()
        self._links.unpersist()

    def _offers(self, labels: DataFrame, signed_labels_sql: str) -> DataFrame:
        """Return the signed weight contributions of the nodes in `labels` to their neighbours."""
        source_labels = labels.selectExpr(
            "node AS source", _EXPLODE_SHARDS_SQL, f"{signed_labels_sql} AS signed"
        )
        contributions = (
            self._links.join(source_labels.hint("shuffle_hash"), _SHARD_KEYS)
            .selectExpr(
                "target AS source",
                "shards",
                "weight",
                "inline(signed) AS (choice, edges)",
            )
            .selectExpr(
                "source",
                "pmod(hash(choice), shards) + 1 AS shard",
                *"shards choice edges".split(),
                "weight * edges AS pull",
            )
        )
        # Pre-aggregate to avoid skew, since all of a hub's neighbours may be in one community.
        hub_contributions = (
            contributions.filter("shards > 1")
            .groupBy(*_SHARD_KEYS, "choice")
            .agg(F.sum("edges").alias("edges"), F.sum("pull").alias("pull"))
        )
        non_hub_contributions = contributions.filter("shards = 1").drop("shards")
        return (
            non_hub_contributions.unionByName(hub_contributions)
            if self._has_hubs
            else non_hub_contributions
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, *_SHARD_KEYS)

    def _drop_count(self) -> None:
        if self._counted_labels is not None:
            self._count.unpersist()
            release_materialized(self._counted_labels)
            self._counted_labels = None


def _cache_eagerly(df: DataFrame) -> DataFrame:
    """Cache `df` eagerly. The planner only knows a cache's partitioning once it is populated."""
    df.persist().count()
    return df


def _volumes(labels: DataFrame) -> tuple[float, float]:
    """Return the total degree of the largest community and of nodes moved since the recount."""
    volumes = labels.groupBy("label").agg(
        F.sum("degree").alias("volume"),
        expr("sum(if(label != counted_as, degree, 0)) AS strayed"),
    )
    return volumes.agg(F.max("volume"), F.sum("strayed")).first()


def _candidate_communities(
    weights: DataFrame, max_volume: float, total_degree: float
) -> DataFrame:
    """Keep each node's current community and any that could maximize its modularity gain.

    A community is pruned if its unpenalized weight is below the node's highest weight minus the
    largest possible expected-weight penalty, that of a community with `max_volume`.
    """
    shard_window = Window.partitionBy(*_SHARD_KEYS)
    bounds = {
        "degree": F.max("degree").over(shard_window),
        "strongest": F.max("pull").over(shard_window),
    }
    is_candidate_sql = f"-pull <= degree * {max_volume}D / {total_degree}D - strongest"
    return weights.withColumns(bounds).filter(f"own OR {is_candidate_sql}")


def _score_communities(
    candidates: DataFrame, labels: DataFrame, total_degree: float
) -> DataFrame:
    """Add each node's `modularity` contribution and best community (`choice`).

    Ties go to the node's current community.
    """
    community_stats = labels.groupBy(col("label").alias("choice")).agg(
        F.sum("degree").alias("volume"), count("*").alias("members")
    )
    total_sql = f"{total_degree}D"
    own_filter_sql = "FILTER (WHERE own)"
    loss_sql = f"degree * (volume - if(own, degree, 0)) / {total_sql} - pull"
    # Between two singletons only the larger ID may move, or they would swap communities.
    must_stay_sql = "alone AND best.members = 1 AND best.choice > label"
    return (
        lookup_join(
            candidates.filter("source IS NOT NULL").hint("merge"),
            community_stats,
            "choice",
        )
        .groupBy(col("source").alias("node"))
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("degree", "shards", "counted_as", "moved")
            ),
            expr(f"max(choice) {own_filter_sql} AS label"),
            expr(f"min(struct({loss_sql}, NOT own, choice, members)) AS best"),
            expr(
                f"sum(pull - degree * volume / {total_sql}) {own_filter_sql} / {total_sql} AS modularity"
            ),
            expr(f"bool_or(members = 1) {own_filter_sql} AS alone"),
        )
        .selectExpr(
            *labels.columns,
            "modularity",
            f"if({must_stay_sql}, label, best.choice) AS choice",
        )
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `node` and `score` after a fixed number of power iterations from uniform scores.

    `edges` has one row per directed pair, with a `weight`. The score of dangling nodes (those
    without outgoing edges) is redistributed over all nodes.

    Each iteration propagates the scores one damped step and adds the same teleport term to every
    node. A final score is therefore a weighted sum of the mass reaching the node by walks of each
    length. This avoids a global aggregation between steps: the teleport terms are derived
    afterwards from the total mass per walk length.
    """
    transitions, initial_walks = _shard_edges(nodes, edges, damping)
    steps = [initial_walks]
    # Caching preserves the partitioning of the transitions, so each step shuffles only the nodes.
    transitions.persist()
    try:
        for _ in range(iterations):
            steps.append(materialize(_propagate_mass(steps[-1], transitions)))
    finally:
        transitions.unpersist()

    walks = union_all(
        step.selectExpr("*", f"{n} AS length") for n, step in enumerate(steps)
    )
    mass_by_length = dict(walks.groupBy("length").sum("mass").collect())
    teleport_terms = []
    for iteration in range(iterations + 1):
        retained_mass = sum(
            teleport_term * mass_by_length.get(iteration - i, 0.0)
            for i, teleport_term in enumerate(teleport_terms)
        )
        teleport_terms.append((1 - retained_mass) / mass_by_length.get(0, 1.0))
    teleport_term = get(lit(teleport_terms), expr(f"{iterations} - length"))
    return walks.groupBy("node").agg(F.sum(col("mass") * teleport_term).alias("score"))


def _shard_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return sharded edges with damped transition probabilities, and the zero-length walks."""
    edges = materialize(edges)
    outgoing_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        expr(f"int(ceil(count(*) / {_EDGES_PER_SHARD})) AS shards"),
    )
    nodes = materialize(
        nodes.select("node").join(outgoing_stats.hint("merge"), "node", "left")
    )
    sources = nodes.withColumnRenamed("node", "source")
    outgoing_edges = lookup_join(edges.hint("merge"), sources, "source").selectExpr(
        "source",
        "pmod(hash(target), shards) + 1 AS shard",
        "target AS node",
        f"double({damping}) * weight / out_weight AS share",
    )
    transitions = materialize(
        lookup_join(
            outgoing_edges.hint("merge"), nodes.select("node", "shards"), "node"
        )
    )
    initial_walks = nodes.selectExpr("node", "shards", "1D AS mass")
    # Adaptive execution does not coalesce cached partitions, so request fewer for a small graph.
    shuffle_partitions = int(
        transitions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = transitions.repartition(
        min(shuffle_partitions, 1 + transitions.count() // _EDGES_PER_SHARD),
        *_SHARD_KEYS,
    )
    return partitioned.sortWithinPartitions(*_SHARD_KEYS), initial_walks


def _propagate_mass(walks: DataFrame, transitions: DataFrame) -> DataFrame:
    source_mass = walks.selectExpr(
        "node AS source", "explode(sequence(1, shards)) AS shard", "mass"
    )
    # Use a sort-merge join: a broadcast would send every node's mass through the driver each step.
    contributions = transitions.join(source_mass.hint("merge"), _SHARD_KEYS)
    return contributions.groupBy("node", "shards").agg(
        expr("sum(mass * share) AS mass")
    )
