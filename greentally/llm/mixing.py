"""Mix sources to target weights with hierarchical token budgets, using built-in Spark functions.

Sources are the leaves of a domain, language and source hierarchy. The token budget is allocated
top-down in proportion to sibling weights. Any shortfall at a node is redistributed to its siblings
first, and to other branches only once all siblings are exhausted. Each leaf then samples its
documents epoch by epoch, in a new seeded order each epoch, until its budget is met.

Document text never goes through a Spark shuffle: the selection is computed from token counts and
reduces to one cutoff per leaf.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greentally.operators.joins import broadcast_if_small, join_null_safe
from greentally.storage import Scratch, materialize

LEVELS = ("domain", "lang", "source")
DOCS_PER_SLICE = 2048


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the composition and size of a data mix.

    `domains` maps each source to its domain; unmapped sources default to `other_domain`.
    `weights` maps a node's path, such as `("web",)`, `("web", "en")` or `("web", "en", "crawl")`,
    to its weight relative to its siblings. Weights default to 1, and a weight of 0 excludes a
    branch. `tokens` is the total token budget and defaults to the corpus size. No document appears
    more than `max_epochs` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if not all(0 <= weight < float("inf") for weight in self.weights.values()):
            raise ValueError("Weights must be finite and not negative.")
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= 3 for path in self.weights
        ):
            raise ValueError(
                "A weight's path is a tuple of a domain, a language and a source."
            )
        if self.max_epochs < 1 or (self.tokens or 0) < 0:
            raise ValueError(
                "A mix needs at least one epoch and a budget that is not negative."
            )


def count_words(text: Column | str = "text") -> Column:
    """Count whitespace-delimited words, returning 0 for null. This is the default token count."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    slice_docs: int = DOCS_PER_SLICE,
) -> DataFrame:
    """Return each row of `docs` with its `domain`, once per zero-based `epoch` that samples it.

    `tokens` is the document length and defaults to the word count. Each leaf takes the shortest
    prefix of its epochs that meets its budget, so it overshoots by less than one document. The
    result does not depend on how `docs` is partitioned.

    A null language or source is treated as a regular node. Documents without tokens are never
    selected. Duplicates on `doc_id` and `text` within a leaf all count toward the budget and are
    selected or dropped together. Empty input returns no rows. Other columns pass through, but
    existing `domain` and `epoch` columns are replaced.
    """
    length = count_words() if tokens is None else tokens
    has_tokens = F.col("text").rlike(r"\S") if tokens is None else tokens > 0
    leaf = _leaf_key(config)
    doc_hash = F.xxhash64("doc_id", "text").alias("identity")
    docs = docs.filter(has_tokens)
    with Scratch(docs.sparkSession) as scratch:
        lengths = scratch.table(
            docs.select(leaf, doc_hash, length.cast("long").alias("tokens"))
        )
        plan = _plan_epochs(lengths, config, slice_docs)

    in_last_epoch = F.when(_sampling_sort_key(config) <= F.col("cutoff"), 1).otherwise(
        0
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("domain", "epoch")
    ]
    return (
        docs.select(
            F.struct(*(F.col(f"`{name}`") for name in passthrough_cols)).alias("row"),
            leaf,
            doc_hash,
        )
        .join(plan, "leaf")
        .withColumn("epochs", (F.col("whole_epochs") + in_last_epoch).cast("int"))
        .filter(F.col("epochs") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .select("row.*", "leaf.domain", "epoch")
    )


def compute_leaf_budgets(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the `docs` and `tokens` counts and the `budget` per `domain`, `lang` and `source`.

    Budgets sum to the configured total or the available supply, whichever is smaller.
    """
    length = (count_words() if tokens is None else tokens).cast("long").alias("tokens")
    budgets = _allocate_budgets(
        docs.select(_leaf_key(config), length).filter(F.col("tokens") > 0), config
    )
    return budgets.select("leaf.*", "docs", "tokens", "budget")


def _leaf_key(config: MixConfig) -> Column:
    domain = F.lit(config.other_domain)
    if config.domains:
        domains = F.create_map(*map(F.lit, chain.from_iterable(config.domains.items())))
        domain = F.coalesce(F.try_element_at(domains, F.col("source")), domain)
    return F.struct(domain.alias("domain"), "lang", "source").alias("leaf")


def _node_weight(config: MixConfig, depth: int) -> Column:
    """Return the weight of the node identified by the first `depth` level columns."""
    entries = [
        (F.array(*map(F.lit, path)), F.lit(float(weight)))
        for path, weight in config.weights.items()
        if len(path) == depth
    ]
    if not entries:
        return F.lit(1.0)
    weights = F.create_map(*chain.from_iterable(entries))
    return F.coalesce(F.try_element_at(weights, F.array(*LEVELS[:depth])), F.lit(1.0))


def _sampling_sort_key(config: MixConfig) -> Column:
    """Return the seeded hash that orders documents in a leaf's final, partial epoch."""
    return F.xxhash64(F.lit(config.seed), "whole_epochs", "identity")


def _plan_epochs(lengths: DataFrame, config: MixConfig, slice_docs: int) -> DataFrame:
    """Return each leaf's `whole_epochs` and the `cutoff` of its partial epoch, if any."""
    budgets = broadcast_if_small(
        _allocate_budgets(lengths, config).select(
            "leaf",
            F.expr("budget div tokens").alias("whole_epochs"),
            (F.col("budget") % F.col("tokens")).alias("remainder"),
            F.ceil(F.least(F.col("docs") / slice_docs, F.sqrt("docs"))).alias("slices"),
        )
    )
    cutoffs = _compute_cutoffs(
        lengths.join(budgets, "leaf").withColumn("place", _sampling_sort_key(config))
    )
    return broadcast_if_small(
        budgets.select("leaf", "whole_epochs")
        .unionByName(cutoffs, allowMissingColumns=True)
        .groupBy("leaf")
        .agg(
            F.max("whole_epochs").alias("whole_epochs"), F.max("cutoff").alias("cutoff")
        )
    )


def _allocate_budgets(lengths: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the total token budget top-down, one level at a time."""
    is_included = F.least(*(_node_weight(config, depth) for depth in (1, 2, 3))) > 0
    leaves = materialize(
        lengths.groupBy("leaf")
        .agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens"))
        .select("leaf.*", "docs", "tokens")
        .withColumn(
            "supply",
            F.when(is_included, F.col("tokens") * config.max_epochs).otherwise(0),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("docs", "tokens", "supply")]
    corpus_tokens = leaves.agg(F.sum("tokens")).scalar()
    total = corpus_tokens if config.tokens is None else F.lit(config.tokens)
    nodes = _allocate_to_children(
        leaves.groupBy("domain").agg(*sums).withColumn("pool", total), config, 1
    )
    for depth in (2, 3):
        parent_keys = LEVELS[: depth - 1]
        parent_budgets = nodes.select(*parent_keys, F.col("budget").alias("pool"))
        children = join_null_safe(
            leaves.groupBy(*LEVELS[:depth]).agg(*sums), parent_budgets, parent_keys
        )
        nodes = _allocate_to_children(children, config, depth)
    return nodes.select(F.struct(*LEVELS).alias("leaf"), "docs", "tokens", "budget")


def _allocate_to_children(nodes: DataFrame, config: MixConfig, depth: int) -> DataFrame:
    """Split each parent's `pool` among its children by weight, capping each at its `supply`.

    Uses weighted water-filling, with children ordered by supply-to-weight ratio. Each child gives
    a candidate rate per unit of weight: the pool minus the supply of earlier children, divided by
    the remaining weight. The highest rate uses up the pool exactly. Tokens left after rounding down
    are assigned by the largest remainder method.
    """
    supply = F.col("supply")
    weight = F.col("weight")
    level_col = LEVELS[depth - 1]
    siblings = Window.partitionBy(*LEVELS[: depth - 1], "pool")
    by_ratio_asc = siblings.orderBy(F.try_divide(supply, weight), level_col)
    by_ratio_desc = siblings.orderBy(
        F.try_divide(supply, weight).desc(), F.desc(level_col)
    )
    remaining_budget = F.col("pool") - F.sum(supply).over(by_ratio_asc) + supply
    floored = F.floor("exact")
    by_fraction = siblings.orderBy(
        floored >= supply, floored - F.col("exact"), level_col
    )
    gets_extra_token = F.row_number().over(by_fraction) <= F.col("pool") - F.sum(
        floored
    ).over(siblings)
    return (
        nodes.withColumn("weight", _node_weight(config, depth))
        .withColumn(
            "offer", F.try_divide(remaining_budget, F.sum(weight).over(by_ratio_desc))
        )
        .withColumn("exact", F.least(supply, weight * F.max("offer").over(siblings)))
        .withColumn("budget", F.least(supply, floored + gets_extra_token.cast("long")))
    )


def _compute_cutoffs(lengths: DataFrame) -> DataFrame:
    """Find the sort key (`place`) at which each leaf's last epoch reaches `remainder` tokens.

    The sort key is range-partitioned into slices. Running totals are computed over the slice sums,
    then within the slice that contains the cutoff, so no task has to sort an entire leaf.
    """
    tokens = F.col("tokens")
    remainder = F.col("remainder")
    slice_id = F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("slices"))
    sliced = lengths.filter(remainder > 0).withColumn("slice", slice_id)

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        preceding_tokens = (
            F.sum(tokens).over(Window.partitionBy("leaf").orderBy(order_col)) - tokens
        )
        return (
            df.groupBy("leaf", "remainder", order_col)
            .agg(F.sum(tokens).alias("tokens"))
            .withColumn("remainder", remainder - preceding_tokens)
            .filter(remainder.between(1, tokens))
            .select("leaf", order_col, "remainder")
        )

    cutoff_slices = broadcast_if_small(find_cutoff(sliced, "slice"))
    candidates = sliced.drop("remainder").join(cutoff_slices, ["leaf", "slice"])
    return find_cutoff(candidates, "place").select(
        "leaf", F.col("place").alias("cutoff")
    )
