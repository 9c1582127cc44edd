"""Sample a corpus to match target token shares for source, language and topic simultaneously.

Token counts are aggregated into one cell per (source, language, topic). Iterative proportional
fitting (raking) adjusts the cell weights to each margin in turn, and a cell's weight becomes the
sampling probability of its documents. Only DataFrame operations are used, and no text is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    isnull,
    least,
    lit,
    struct,
    try_element_at,
    when,
)

from shoptrail.llm.corpus import broadcast_if_small, doc_id, text_key
from shoptrail.llm.expressions import let, split_on_whitespace
from shoptrail.runtime import materialize

Target = Mapping[str | None, float] | float

_MARGIN_COLUMNS = ("topic", "lang", "source")
_CELL_KEY_EXPR = f"xxhash64(to_json(array({', '.join(_MARGIN_COLUMNS)}))) AS cell"
_WORDS_EXPR = split_on_whitespace("coalesce(text, '')")
_CELLS_PER_TASK = 1_000_000
_SWEEPS_PER_JOB = 4
# Clamp weights to within this factor of 1 so they stay bounded when targets conflict.
_WEIGHT_RANGE = 1e12


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling `token_share` of the corpus tokens by source, language and topic.

    Each target is either a mapping from values (including None) to relative weights, with unlisted
    values excluded, or an exponent applied to the current shares: 1 preserves them and 0 makes them
    uniform. A value with too few tokens is sampled in full, and the shortfall is redistributed
    proportionally among the others.
    """

    source: Target = 0.5
    lang: Target = 0.7
    topic: Target = 0.7
    token_share: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")
        for target in (self.source, self.lang, self.topic):
            if isinstance(target, Mapping) and min(target.values(), default=-1) < 0:
                raise ValueError("a target needs weights, and none may be negative")


def hashed_topic(n_topics: int = 8) -> Column:
    """Return a proxy topic label: the most frequent hash bucket among the text's long words.

    Texts dominated by the same terms get the same label. Ties go to the lowest bucket.
    """
    top_bucket = let(
        "array_position(mentions, array_max(mentions))",
        terms=f"filter({_WORDS_EXPR}, word -> octet_length(word) >= 8)",
        buckets=f"transform(terms, term -> pmod(hash(term), {n_topics:d}))",
        mentions=f"transform(sequence(0, {n_topics - 1:d}), k -> -size(array_remove(buckets, k)))",
    )
    return expr(f"concat('topic', {top_bucket})")


def sample_mixture(
    docs: DataFrame, mixture: Mixture = Mixture(), topic: Column | None = None
) -> DataFrame:
    """Return a calibrated `probability` and a `sampled` flag for every row of `docs`.

    The output also has `doc_id`, `text_key`, `source`, `lang`, `topic` (default: `hashed_topic`)
    and `n_tokens` (the word count plus one end token). Null text is treated as empty, and a null
    source, language or topic is its own category. Sampling hashes the seed, id and text, so it is
    deterministic and duplicate rows get the same result. Other columns are ignored.
    """
    return _flag_sampled_rows(
        materialize(docs.select(*_profile_columns(topic))), mixture
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture = Mixture(), topic: Column | None = None
) -> DataFrame:
    """Return the rows of `docs` selected by `sample_mixture`, with all their columns.

    `docs` is scanned twice to avoid joining the texts to a large table of sampled keys.
    """
    df = docs.select(*_profile_columns(topic), struct("*").alias("row"))
    return _flag_sampled_rows(df, mixture).filter("sampled").select("row.*")


def _profile_columns(topic: Column | None) -> list[Column]:
    return [
        doc_id(),
        text_key(),
        col("source").cast("string"),
        col("lang").cast("string"),
        (hashed_topic() if topic is None else topic).cast("string").alias("topic"),
        expr(f"size({_WORDS_EXPR}) + 1L AS n_tokens"),
    ]


def _flag_sampled_rows(df: DataFrame, mixture: Mixture) -> DataFrame:
    cells = materialize(
        df.groupBy(*_MARGIN_COLUMNS).agg(F.sum("n_tokens").alias("tokens"))
    )
    probs = broadcast_if_small(
        rake_cells(cells, mixture).selectExpr(_CELL_KEY_EXPR, "probability")
    )
    uniform = f"shiftrightunsigned(xxhash64({mixture.seed:d}, doc_id, text_key), 11) / power(2, 53)"
    return (
        df.selectExpr("*", _CELL_KEY_EXPR)
        .join(probs, "cell")
        .selectExpr(*df.columns, "probability", f"{uniform} < probability AS sampled")
    )


def rake_cells(
    cells: DataFrame, mixture: Mixture, tolerance: float = 1e-3, max_sweeps: int = 2_000
) -> DataFrame:
    """Add a `probability` fitted to `mixture` to `cells` (`source`, `lang`, `topic`, `tokens`).

    Stops once a sweep reallocates at most a fraction `tolerance` of the sampled tokens, and raises
    RuntimeError if it does not converge within `max_sweeps`. Sources are raked last, so their
    targets take precedence when the three margins conflict.
    """
    # A table that fits in a single partition is raked without a shuffle.
    n_partitions = cells.count() // _CELLS_PER_TASK + 1
    state = _with_token_targets(cells.coalesce(n_partitions), mixture)
    for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
        state = state.coalesce(n_partitions)
        for _ in range(_SWEEPS_PER_JOB):
            state = state.withColumn("previous", expr("least(weight, 1)"))
            for margin in _MARGIN_COLUMNS:
                state = state.withColumn("weight", _raked_weight(margin))
        state = materialize(state)
        token_delta, sampled_tokens = state.selectExpr(
            "sum(tokens * abs(least(weight, 1) - previous))", "sum(tokens * previous)"
        ).first()
        if not token_delta or token_delta <= tolerance * sampled_tokens:
            return state.selectExpr(*cells.columns, "least(weight, 1) AS probability")
    raise RuntimeError(f"the mixture's weights did not settle in {max_sweeps} sweeps")


def _with_token_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each cell's initial `weight` and the token targets for its source, language and topic.

    Uses water-filling: a value's token target (`*_goal`) is its relative weight (`*_wish`) times a
    scale factor, capped at its available tokens (`*_supply`). The scale factors increase until each
    margin's targets sum to the token budget.
    """
    weights = {
        m: _wish(m, getattr(mixture, m), col(f"{m}_supply")) for m in _MARGIN_COLUMNS
    }
    eligible = (
        least(*(_wish(m, getattr(mixture, m), lit(1)) for m in _MARGIN_COLUMNS)) > 0
    )
    cells = materialize(
        cells.withColumn("usable", when(eligible, col("tokens")).otherwise(0))
        .withColumns(
            {
                f"{m}_supply": F.sum("usable").over(Window.partitionBy(m))
                for m in _MARGIN_COLUMNS
            }
        )
        .withColumns({f"{m}_wish": weight for m, weight in weights.items()})
    )

    def update_scale(m: str, scale: float) -> str:
        is_capped = f"{m}_supply <= {m}_wish * {scale}D"
        remaining_budget = (
            f"sum(tokens) * {mixture.token_share}D - sum(if({is_capped}, usable, 0))"
        )
        # Each value's weight is prorated across its cells, so the sum counts it only once.
        uncapped_weight = f"sum(if({is_capped}, 0, {m}_wish * usable / {m}_supply))"
        return f"greatest(try_divide({remaining_budget}, {uncapped_weight}), {scale}D)"

    previous, scales = None, [0.0] * len(_MARGIN_COLUMNS)
    while scales != previous:
        previous, scales = scales, list(
            cells.selectExpr(*map(update_scale, _MARGIN_COLUMNS, scales)).first()
        )
    targets = (
        f"least({m}_supply, {m}_wish * {scale}D) AS {m}_goal"
        for m, scale in zip(_MARGIN_COLUMNS, scales)
    )
    return cells.selectExpr(
        "*", f"if(usable > 0, {mixture.token_share}D, 0D) AS weight", *targets
    )


def _wish(margin: str, target: Target, available_tokens: Column) -> Column:
    """Return the relative target weight of a cell's `margin` value, given its available tokens."""
    if not isinstance(target, Mapping):
        return F.pow(available_tokens, float(target))
    non_null = {
        str(value): float(weight)
        for value, weight in target.items()
        if value is not None
    }
    weights = create_map(*(lit(part) for entry in non_null.items() for part in entry))
    lookup = coalesce(
        try_element_at(weights.cast("map<string, double>"), margin), lit(0.0)
    )
    return when(isnull(margin), float(target.get(None, 0))).otherwise(lookup)


def _raked_weight(margin: str) -> Column:
    """Rescale a cell's weight so that its `margin` value meets its token target.

    Probabilities are capped at 1, so cells that are not fully sampled make up any shortfall.
    """
    capped = f"sum(if(weight >= 1, tokens, 0)) OVER (PARTITION BY {margin})"
    uncapped = f"sum(if(weight < 1, tokens * weight, 0)) OVER (PARTITION BY {margin})"
    target = f"{margin}_goal"
    factor = f"""if({uncapped} > 0 AND {target} > {capped} + {uncapped},
        ({target} - {capped}) / {uncapped}, try_divide({target}, {capped} + {uncapped}))"""
    scaled = (
        f"least(greatest(weight * {factor}, {1 / _WEIGHT_RANGE}D), {_WEIGHT_RANGE}D)"
    )
    return expr(f"if(weight > 0, {scaled}, 0D)")
