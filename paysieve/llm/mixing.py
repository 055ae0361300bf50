"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.draws import DEFAULT_SEED, random_bits
from paysieve.llm.side_tables import SideTable
from paysieve.llm.text import count_characters, sanitize_text, extract_words
from paysieve.operators.ranking import with_row_number
from paysieve.runtime.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 0.01
# Keys are binned into log-scale bands about 0.1% wide, so each band holds less than a thousandth of a source.
_BANDS_PER_LOG_UNIT = 1000
_FRACTION_BITS = 52


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its sampled ``copies``.

    The budget, ``budget_share`` of the total word count, is split among the sources by weight. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. ``weights`` is either
    a mapping from source to weight (0 if unlisted) or a sequence assigned cyclically to the sources in code point
    order, with the null source last.

    Each source is first repeated for as many full epochs as fit its target. To fill the remainder, its documents are
    ordered by an exponential draw divided by their ``quality`` and selected up to the cutoff nearest the target.
    Quality defaults to :func:`prose_share`; values that are null, NaN or below 0.01 are treated as 0.01.

    A draw depends only on ``seed``, ``doc_id`` and ``text``, so results are reproducible and rows with the same
    ``doc_id`` and ``text`` are selected or dropped together. A null text has size 0, a source without words gets no
    copies, and empty input gives empty output.
    """
    text = sanitize_text("text")
    size = F.size(extract_words(text)).cast("long")
    key = _exponential_key(prose_share(text) if quality is None else quality, seed)
    keyed_docs = docs.withColumns({"size": size, "sampling_key": key})
    draws = materialize(keyed_docs.select("source", "size", "sampling_key"))

    sources = _assign_weights(
        draws.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    budgets = SideTable(
        _allocate_budgets(materialize(sources), budget_share, max_epochs)
    )
    plan = SideTable(_find_cutoff_keys(draws, budgets)).attach(
        budgets.rows, source=F.col("source")
    )
    docs_with_plan = SideTable(plan.drop("remainder")).attach(
        keyed_docs, source=F.col("source")
    )
    in_last_epoch = F.when(F.col("sampling_key") <= F.col("last_key"), 1).otherwise(0)
    return docs_with_plan.withColumn("copies", F.col("epochs") + in_last_epoch)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of :func:`mix_sources` ``copies`` times, adding a 1-based ``epoch`` column."""
    return mixed.withColumn(
        "epoch", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )


def prose_share(text: Column) -> Column:
    """Return a cheap quality score: the fraction of characters that are neither digits nor ASCII punctuation."""
    return 1 - F.try_divide(count_characters(text, r"[0-9\p{Punct}]"), F.length(text))


def _exponential_key(quality: Column, seed: int) -> Column:
    bits = F.shiftrightunsigned(
        random_bits(seed, "mix", "doc_id", "text"), 64 - _FRACTION_BITS
    )
    uniform = (bits + 0.5) / float(2**_FRACTION_BITS)
    return -F.log(uniform) / F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError(f"weights must be given and not be negative, got {weights}")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in weights])
    numbered = with_row_number(sources, [F.asc_nulls_last("source")])
    return numbered.select(
        *sources.columns,
        weight_cycle[(F.col("position") - 1) % len(weights)].alias("weight"),
    )


def _allocate_budgets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a ``remainder``.

    Uses water-filling: the number of words per unit of weight is raised until no further source reaches its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        remaining_budget = F.sum(size) * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            break
        rate = next_rate
    target = F.least(cap.cast("double"), weight * rate)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select(
        "source",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _find_cutoff_keys(draws: DataFrame, budgets: SideTable) -> DataFrame:
    """Return each source's ``last_key``, the sampling key at which the cumulative size is nearest its remainder.

    The prefix sum runs first over bands of keys, then over the keys of the band that contains the cutoff. This avoids
    sorting a whole source in one task, however large the source is.
    """
    size = F.col("size")
    size_before = F.col("before")
    remainder = F.col("remainder")

    def exclusive_prefix_sum(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size

    banded = draws.withColumn(
        "band", F.floor(F.log("sampling_key") * _BANDS_PER_LOG_UNIT)
    )
    bands = banded.groupBy("source", "band").agg(
        F.sum(size).alias("size"), F.max("sampling_key").alias("top")
    )
    previous_key = F.lag("top").over(Window.partitionBy("source").orderBy("band"))
    cumulative = bands.withColumns(
        {"before": exclusive_prefix_sum("band"), "previous_key": previous_key}
    )
    contains_cutoff = (size_before < remainder) & (remainder <= size_before + size)
    cutoff_bands = budgets.attach(cumulative, source=F.col("source")).filter(
        contains_cutoff
    )
    cutoff_lookup = SideTable(
        cutoff_bands.select(
            "source", "band", "previous_key", (remainder - size_before).alias("left")
        )
    )
    within_budget = exclusive_prefix_sum("sampling_key") + size / 2 <= F.col("left")
    return (
        cutoff_lookup.attach(
            banded, "inner", source=F.col("source"), band=F.col("band")
        )
        .groupBy("source", "previous_key", "left", "sampling_key")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "last_key",
            F.when(within_budget, F.col("sampling_key")).otherwise(
                F.col("previous_key")
            ),
        )
        .groupBy("source")
        .agg(F.max("last_key").alias("last_key"))
    )
