"""Sample a corpus to match target token shares for source, language and topic simultaneously.

Documents with the same values in all target columns form a cell. Iterative proportional fitting
(raking; Deming and Stephan, 1940) rescales the cell weights to each column's targets in turn until
convergence. A cell's weight, capped at 1, is the sampling probability of each of its documents.
"""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat,
    count,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cratehouse.functions.draws import random_fraction
from cratehouse.llm.arrays import struct_array
from cratehouse.llm.runtime import (
    corpus_job,
    read_table,
    scratch_table,
    unique_column_name,
    apply_text_kernel,
)
from cratehouse.llm.texts import TextBlock, split_words
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.session import materialize

TOPICS = 8
CONTENT_WORD_BYTES = 6
# Cap the weights, which would otherwise diverge for a group too small to reach its target.
_HIGHEST_WEIGHT = 1e12


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and fitting parameters for mixture sampling.

    ``targets`` maps each column to the relative weights of its values. Omitted values get zero
    weight, and values absent from the corpus are ignored. Pass ``None`` instead of weights to use
    the observed token counts raised to the power ``smoothing``, which flattens the distribution.
    Null is treated as a regular value.

    The sample contains ``token_share`` of all tokens. Sampling is without replacement, so a group
    too small for its target is included in full. Fitting stops when no probability changes by more
    than ``tolerance`` in a sweep, or after ``max_sweeps``. If targets conflict, later columns take
    precedence. Up to ``max_local_cells`` cells are fitted on the driver; larger inputs use joins.
    """

    targets: Mapping[str, Mapping[Hashable, float] | None] = field(
        default_factory=lambda: dict.fromkeys(("topic", "lang", "source"))
    )
    token_share: float = 0.5
    smoothing: float = 0.5
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 200
    max_local_cells: int = 200_000

    def __post_init__(self):
        if not self.targets or not 0 < self.token_share <= 1:
            raise ValueError(
                "a mixture needs a target column and a token share above 0, up to 1"
            )
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in (weights or {}).values()
        ):
            raise ValueError("target weights cannot be negative")


def with_tokens_and_topic(docs: DataFrame, num_topics: int = TOPICS) -> DataFrame:
    """Add heuristic ``n_tokens`` and ``topic`` columns, for a corpus without better metadata.

    Tokens are counted as words. Longer words are hashed into ``num_topics`` buckets, and the topic
    is the document's most frequent bucket. Ties go to the lowest bucket, so empty text has topic 0.
    """

    def compute_tokens_and_topic(block: TextBlock) -> pa.Array:
        words = split_words(block)
        is_content = words.lengths >= CONTENT_WORD_BYTES
        buckets = (words.hashes()[is_content] % np.uint64(num_topics)).astype(np.int64)
        counts = np.bincount(
            words.rows[is_content] * num_topics + buckets,
            minlength=len(block) * num_topics,
        )
        topic = counts.reshape(-1, num_topics).argmax(axis=1).astype(np.int32)
        return struct_array(n_tokens=words.counts, topic=topic)

    stats = apply_text_kernel(compute_tokens_and_topic, "n_tokens bigint, topic int")
    return docs.withColumns({name: stats[name] for name in ("topic", "n_tokens")})


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    sampling_key: Column | None = None,
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``sampled`` flag.

    ``docs`` must contain the target columns and ``n_tokens``; null and negative counts are treated
    as 0. The random draw depends only on the seed and ``sampling_key`` (by default a hash of the id
    and text), so retries are deterministic and duplicate rows get the same result.
    """
    group_keys = {
        f"group_{i}": _null_safe_key(F.col(name))
        for i, name in enumerate(config.targets)
    }
    tokens = F.sum(greatest("n_tokens", lit(0))).cast("double").alias("tokens")
    cells = docs.groupBy(*(key.alias(name) for name, key in group_keys.items())).agg(
        tokens
    )

    cell_col = unique_column_name(docs, "cell")
    fitted = _calibrate(materialize(cells), list(group_keys), config).select(
        struct("*").alias(cell_col)
    )
    joined = docs.join(
        fitted, [key == F.col(cell_col)[name] for name, key in group_keys.items()]
    )
    probability = F.col(cell_col)["probability"]
    sampling_key = _document_hash() if sampling_key is None else sampling_key
    sampled = random_fraction(config.seed, lit("mixture"), sampling_key) < probability
    return joined.withColumns({"probability": probability, "sampled": sampled}).drop(
        cell_col
    )


def filter_to_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the sampled documents unchanged, using ``with_tokens_and_topic`` for the metadata."""
    doc_col = unique_column_name(docs, "doc")
    annotated = with_tokens_and_topic(docs.withColumn(doc_col, struct("*")))
    return sample_mixture(annotated, config).filter("sampled").select(f"{doc_col}.*")


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null string join key, so that nulls match each other."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _calibrate(
    cells: DataFrame, group_cols: list[str], config: MixtureConfig
) -> DataFrame:
    """Fit the sampling ``probability`` of each cell."""
    num_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    budget = config.token_share * (total_tokens or 0.0)
    with_targets = cells
    for col, weights in zip(group_cols, config.targets.values()):
        with_targets = with_targets.join(
            prepare_skew_join(_token_targets(cells, col, weights, config, budget)), col
        )
    if num_cells <= config.max_local_cells:
        return broadcast(_rake_in_memory(with_targets, group_cols, config))
    return _rake_by_joins(with_targets, group_cols, config)


def _token_targets(
    cells: DataFrame,
    group_col: str,
    weights: Mapping | None,
    config: MixtureConfig,
    budget: float,
) -> DataFrame:
    """Compute the target token count for each value of ``group_col``."""
    if weights is None:
        weight = F.pow("tokens", lit(config.smoothing))
    else:
        keys = array(*(_null_safe_key(lit(value)) for value in weights)).cast(
            "array<string>"
        )
        values = array(*map(lit, weights.values())).cast("array<double>")
        weight = try_element_at(map_from_arrays(keys, values), F.col(group_col))
    totals = cells.groupBy(group_col).agg(F.sum("tokens").alias("tokens"))
    weighted = totals.select(
        group_col, when(F.col("tokens") > 0, weight).alias("weight")
    ).fillna(0)
    scale = budget / (weighted.agg(F.sum("weight")).first()[0] or 1)
    return weighted.select(
        group_col, (F.col("weight") * scale).alias(f"{group_col}_goal")
    )


def _rake_in_memory(
    cells: DataFrame, group_cols: list[str], config: MixtureConfig
) -> DataFrame:
    table = cells.toArrow().sort_by([(col, "ascending") for col in group_cols])
    tokens = table["tokens"].to_numpy()
    memberships = [
        np.unique(table[col].to_numpy(), return_inverse=True)[1] for col in group_cols
    ]
    margins = list(
        zip(memberships, (table[f"{col}_goal"].to_numpy() for col in group_cols))
    )
    weights = np.full(len(tokens), float(config.token_share))
    for _ in range(config.max_sweeps):
        prev_probs = np.minimum(weights, 1)
        for group_ids, targets in margins:
            expected = np.bincount(group_ids, tokens * np.minimum(weights, 1))[
                group_ids
            ]
            factors = np.divide(
                targets, expected, out=np.ones(len(tokens)), where=expected > 0
            )
            weights = np.minimum(weights * factors, _HIGHEST_WEIGHT)
        if (
            np.abs(np.minimum(weights, 1) - prev_probs).max(initial=0)
            <= config.tolerance
        ):
            break
    fitted = table.select(group_cols).append_column(
        "probability", pa.array(np.minimum(weights, 1))
    )
    return cells.sparkSession.createDataFrame(fitted)


def _rake_by_joins(
    cells: DataFrame, group_cols: list[str], config: MixtureConfig
) -> DataFrame:
    probability = least("weight", lit(1.0))
    cells = materialize(cells.withColumn("weight", lit(float(config.token_share))))
    for _ in range(config.max_sweeps):
        cells = cells.withColumn("before", probability)
        for col in group_cols:
            expected = cells.groupBy(col).agg(
                F.sum(F.col("tokens") * probability).alias("drawn")
            )
            factor = coalesce(try_divide(f"{col}_goal", "drawn"), lit(1.0))
            weight = least(F.col("weight") * factor, lit(_HIGHEST_WEIGHT))
            scaled = cells.join(prepare_skew_join(expected), col).withColumn(
                "weight", weight
            )
            cells = materialize(scaled.drop("drawn"))
        if cells.filter(
            F.abs(probability - F.col("before")) > config.tolerance
        ).isEmpty():
            break
    return cells.select(*group_cols, probability.alias("probability"))


@corpus_job
def source_mixture(
    spark: SparkSession, source: str, token_share: float = 0.5
) -> DataFrame:
    """Compute per-document sampling probabilities that rebalance sources, languages and topics.

    ``sampled`` flags the selected documents.
    """
    annotated = with_tokens_and_topic(read_table(spark, source, "documents")).select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        _document_hash().alias("identity"),
    )
    config = MixtureConfig(token_share=token_share)
    result = sample_mixture(
        scratch_table(annotated, "mixture"), config, F.col("identity")
    )
    return result.drop("identity")
