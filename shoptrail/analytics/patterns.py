"""Pattern mining: market baskets, sequential page patterns, similar users and click paths."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lead,
    sha2,
    unhex,
)

from shoptrail.analytics.products import get_product_clicks
from shoptrail.analytics.sessions import has_payment
from shoptrail.functions.parsing import join_with_commas
from shoptrail.functions.times import time_bucket
from shoptrail.operators.graphs import pagerank
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.overlaps import overlapping_pairs, with_group_counts
from shoptrail.operators.sequences import (
    SLICE_COLUMN,
    with_range_slices,
    with_lead_columns,
)
from shoptrail.operators.similarity import similar_members
from shoptrail.runtime import materialize

# PrefixSpan mines projected databases with more items than this across the cluster, not locally.
_ITEMS_PER_MINING_TASK = 2_000_000
_LONGEST_UNCUT_TRAIL = 10_000


def find_products_bought_together(
    actions: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with their lift.

    A basket is an order's distinct products. Identical baskets are deduplicated and weighted.
    """
    baskets = materialize(
        actions.filter("order_product_ids IS NOT NULL")
        .groupBy(expr("sort_array(array_distinct(order_product_ids)) AS products"))
        .agg(count("*").alias("orders"))
        .withColumn("digest", unhex(sha2(join_with_commas("products"), 256)))
    )
    # Duplicates must still count as up to `min_baskets` groups; copy 1 gets the remaining weight.
    memberships = baskets.selectExpr(
        "*", f"explode(sequence(1, least(orders, {min_baskets:d}))) AS copy"
    ).selectExpr(
        "explode(products) AS member",
        "struct(digest, copy) AS group_key",
        f"if(copy = 1, greatest(orders - {min_baskets - 1}, 1), 1) AS weight",
    )
    basket_counts = memberships.groupBy("member").agg(F.sum("weight").alias("groups"))
    frequent_products = basket_counts.filter(col("groups") >= min_baskets)
    pairs = overlapping_pairs(
        lookup_join(memberships, frequent_products, "member", "left_semi"), min_baskets
    )
    total_baskets = baskets.agg(F.sum("orders").cast("double")).scalar()
    return with_group_counts(pairs, frequent_products).select(
        col("member_a").alias("product_a"),
        col("member_b").alias("product_b"),
        col("weight").alias("pair_baskets"),
        col("groups_a").alias("baskets_a"),
        col("groups_b").alias("baskets_b"),
        (col("weight") * total_baskets / expr("double(groups_a) * groups_b")).alias(
            "lift"
        ),
    )


def find_similar_users(
    actions: DataFrame, min_similarity: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Return all user pairs whose clicked product sets meet the Jaccard similarity threshold."""
    user_clicks = (
        get_product_clicks(actions)
        .filter("user_id IS NOT NULL")
        .selectExpr("user_id AS member", "product_id AS group_key")
    )
    pairs = similar_members(user_clicks, min_similarity, min_products)
    return pairs.toDF("user_a", "user_b", "shared_products", "similarity")


def _mine_sequential_patterns(
    sequences: DataFrame, size: int, min_count: int, max_length: int
) -> DataFrame:
    """Return patterns (`sequence`, `freq`) found in at least `min_count` of `size` sequences."""
    if size < max(min_count, 1):
        return sequences.selectExpr("sequence", "0L AS freq").limit(0)
    # PrefixSpan rounds `minSupport * size` up, so subtracting 0.5 yields exactly `min_count`.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / size,
        maxPatternLength=max_length,
        maxLocalProjDBSize=_ITEMS_PER_MINING_TASK,
    )
    parallelism = sequences.sparkSession.sparkContext.defaultParallelism
    return prefix_span.findFrequentSequentialPatterns(
        sequences.repartition(max(parallelism, size // 100_000), "session_id")
    )


def mine_frequent_category_sets(
    actions: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 500),
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of up to `max_size` categories ordered within one session.

    A session's basket holds distinct categories. Baskets are mined as single-itemset sequences
    because PrefixSpan can stop at `max_size`; FP-growth would list every subset of a large basket.
    """
    baskets = materialize(
        actions.selectExpr("session_id", "explode(order_category_ids) AS category_id")
        .groupBy("session_id")
        .agg(array(collect_set("category_id")).alias("sequence"))
    )
    num_baskets = baskets.count()
    itemsets = _mine_sequential_patterns(
        baskets,
        num_baskets,
        max(min_baskets, math.ceil(min_support * num_baskets)),
        max_size,
    )
    return itemsets.select(
        join_with_commas(expr("sort_array(sequence[0])")).alias("category_ids"),
        expr("size(sequence[0]) AS set_size"),
        col("freq").alias("baskets"),
        (col("freq") / num_baskets).alias("support"),
    )


def mine_frequent_paths_to_payment(
    actions: DataFrame, min_support: Fraction = Fraction(1, 5), max_length: int = 5
) -> DataFrame:
    """Mine frequent page subsequences (gaps allowed) that precede a session's first payment.

    Pages viewed in the same second form one unordered itemset. Each hour is pruned before the
    hours are concatenated, which keeps the sequence short regardless of session length.
    """
    visits = materialize(
        actions.groupBy("session_id", "action_time", "page_id").agg(has_payment())
    )
    first_payments = (
        visits.filter("paid")
        .groupBy("session_id")
        .agg(F.min("action_time").alias("paid_at"))
    )
    pages_by_second = (
        lookup_join(visits.filter("page_id IS NOT NULL"), first_payments, "session_id")
        .filter("action_time < paid_at")
        .groupBy("session_id", "action_time")
        .agg(collect_list("page_id").alias("pages"))
    )
    hour_sequence_expr = "sort_array(collect_list(struct(action_time, pages))).pages"
    session_sequence_expr = (
        "flatten(sort_array(collect_list(struct(hour, steps))).steps)"
    )
    sequences = materialize(
        pages_by_second.groupBy("session_id", time_bucket("action_time").alias("hour"))
        .agg(_prune_sequence(hour_sequence_expr, max_length).alias("steps"))
        .groupBy("session_id")
        .agg(_prune_sequence(session_sequence_expr, max_length).alias("sequence"))
    )
    patterns = _mine_sequential_patterns(
        sequences,
        sequences.count(),
        math.ceil(min_support * first_payments.count()),
        max_length,
    )
    return patterns.filter(
        "size(sequence) >= 2 AND size(flatten(sequence)) = size(sequence)"
    ).select(
        array_join(flatten("sequence").cast("array<string>"), ">").alias(
            "pattern_pages"
        ),
        F.size("sequence").alias("pattern_length"),
        col("freq").alias("sessions"),
    )


def _prune_sequence(steps: str, max_length: int) -> Column:
    """Drop redundant steps from a sequence of page sets, preserving patterns up to `max_length`.

    Any pattern in a sequence can be matched greedily by always taking the earliest matching step,
    so a step is needed only if some greedy match uses it. `seen[n]` holds the pages seen since the
    last step used by a pattern of at most n pages; any other page extends that pattern.
    The output length is bounded by a function of the distinct page count and `max_length` alone.
    """
    return expr(f"""aggregate(
        {steps},
        struct(
            array_repeat(CAST(array() AS ARRAY<BIGINT>), {max_length:d}) AS seen,
            CAST(array() AS ARRAY<ARRAY<BIGINT>>) AS kept
        ),
        (state, step) -> CASE
            WHEN size(array_except(step, state.seen[{max_length - 1}])) = 0 THEN state
            ELSE struct(
                transform(state.seen, (pages, n) -> CASE
                    WHEN n > 0 AND size(array_except(step, state.seen[n - 1])) > 0 THEN array()
                    ELSE array_union(pages, step)
                END) AS seen,
                array_append(state.kept, step) AS kept
            )
        END,
        state -> state.kept
    )""")


def build_click_sequences(actions: DataFrame, lookahead: int = 1) -> DataFrame:
    """Deduplicate product clicks and add the session's next products, `next_1`..`next_<lookahead>`.

    Clicks are ordered by time and then by product. A typical session needs one shuffle. The
    catalog is unbounded, so even one second of a long session can hold many rows. Long sessions
    are therefore split by rank instead of by time.
    """
    order_by = ["action_time", "product_id"]
    lead_specs = {f"next_{n}": ("product_id", n) for n in range(1, lookahead + 1)}
    clicks = materialize(get_product_clicks(actions).select("session_id", *order_by))
    click_counts = clicks.groupBy("session_id").count()
    long_sessions = materialize(
        click_counts.filter(f"count > {_LONGEST_UNCUT_TRAIL}").select("session_id")
    )
    window = Window.partitionBy("session_id").orderBy(*order_by)
    sequences = (
        clicks.join(broadcast(long_sessions), "session_id", "left_anti")
        .repartition("session_id")
        .distinct()
        .withColumns(
            {name: lead(*spec).over(window) for name, spec in lead_specs.items()}
        )
    )
    if long_sessions.isEmpty():
        return sequences
    long_session_clicks = clicks.join(
        broadcast(long_sessions), "session_id", "left_semi"
    ).distinct()
    sliced_clicks = with_range_slices(long_session_clicks, ["session_id", *order_by])
    return sequences.unionByName(
        with_lead_columns(
            sliced_clicks, "session_id", order_by, col(SLICE_COLUMN), lead_specs
        )
    )


def compute_product_pagerank(actions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for clicked products, using consecutive product clicks as edges."""
    transitions = materialize(
        build_click_sequences(actions)
        .groupBy(col("product_id").alias("source"), col("next_1").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.selectExpr("source AS node").distinct()
    return pagerank(nodes, transitions.filter("source != target"), iterations).toDF(
        "product_id", "score"
    )
