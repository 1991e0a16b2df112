"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's sampling *rate* is the expected number of copies of each document needed for the source
to reach its target weight. Each document's copy count is drawn from a Poisson distribution with
that mean, by inverse transform sampling on a hash of the document. Sampling is stateless, so a
retried task produces the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.expressions import let, prefix_scan, text_or_empty
from funnelhouse.llm.runtime import store, unique_column_name
from funnelhouse.scratch import Scratch


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the `size`, mixture `weight` and sampling `rate` of each `source`.

    A document's size is its character count plus one, so null and empty texts also count. The
    mixture is `epochs` times the input size. `weights` need not sum to 1: they are normalized over
    the sources that have documents, and unlisted sources get weight 0. By default, a source's
    weight is proportional to size ** (1 / `temperature`). Null is treated as its own source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    if weights is None:
        raw_weight = F.pow("size", F.lit(1 / temperature))
    else:
        map_args = (
            F.lit(x) for s, w in weights.items() if s is not None for x in (s, float(w))
        )
        source_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string,double>"), F.col("source")
        )
        null_source_weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
        raw_weight = F.coalesce(source_weight, null_source_weight, F.lit(0.0))

    with Scratch(documents.sparkSession) as scratch:
        sizes = documents.groupBy("source").agg(
            F.sum(F.length(text_or_empty()) + 1).alias("size")
        )
        sizes = store(sizes.withColumn("weight", raw_weight), scratch)
        total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
        normalized = sizes.withColumn("weight", F.col("weight") / (total_weight or 1.0))
        rate = F.col("weight") * (epochs * (total_size or 0)) / F.col("size")
        return store(normalized.withColumn("rate", rate))


def _poisson_cdf_table(rate: Column) -> Column:
    """Build a lookup table of the Poisson `cdf` for counts starting at `least`.

    The truncated tails have less probability than the resolution of the uniform draw. The PMF is
    computed from the ratios of consecutive terms to avoid underflow at large rates.
    """
    half_width = 9 * F.sqrt(rate) + 12
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count, F.ceil(rate + half_width)),
        lambda count: F.when(count > min_count, F.log(rate) - F.log(count)).otherwise(
            0.0
        ),
    )
    cumulative_masses = prefix_scan(
        F.transform(prefix_scan(log_ratios), lambda log_mass: F.exp(log_mass))
    )
    cdf = let(
        cumulative_masses,
        lambda sums: F.transform(sums, lambda mass: mass / F.element_at(sums, -1)),
    )
    return F.struct(min_count.alias("least"), cdf.alias("cdf"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to the target source weights and shuffle them globally.

    Adds `copy`, the zero-based copy index, and `shuffle_key`, the sort key of the result. See
    `compute_sampling_rates` for the other arguments. For a given seed, the draw depends only on
    `doc_id` and `text`, which may be null, so duplicate rows get the same number of copies. Empty
    input returns no rows.
    """
    cdf_col = unique_column_name(documents, "poisson")
    source_col = unique_column_name(documents, "of_source")
    rates = compute_sampling_rates(documents, weights, temperature, epochs).where(
        "rate > 0"
    )
    cdf_tables = rates.select(
        F.col("source").alias(source_col),
        _poisson_cdf_table(F.col("rate")).alias(cdf_col),
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = F.shiftrightunsigned(doc_hash, 11) / float(1 << 53)
    cdf_index = let(
        uniform, lambda u: F.size(F.filter(f"{cdf_col}.cdf", lambda p: p <= u))
    )
    num_copies = F.col(f"{cdf_col}.least") + cdf_index
    copy_indices = let(num_copies, lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)))
    return (
        documents.join(cdf_tables, F.col("source").eqNullSafe(F.col(source_col)))
        .withColumn("copy", F.explode(copy_indices))
        .withColumn("shuffle_key", F.xxhash64(doc_hash, "copy"))
        .drop(cdf_col, source_col)
        .orderBy("shuffle_key")
    )
