"""Year-over-year distribution drift for each measure.

A change in a source's units, coverage or missing-value encoding can pass row-level validation.
It shifts the whole year's distribution, which can be detected here before it affects a model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.numbers import finite_or_null, percentage
from munipanel.operators.joins import LookupTable
from munipanel.operators.ranking import with_running_total
from munipanel.plans.features import MEASURES
from munipanel.sources.scratch import StagedResult

# Round to this precision so that floating-point summation order does not affect comparisons.
DECIMALS = 6

_KEY = ["coluna", "ano"]


def compute_yearly_drift(features: DataFrame) -> DataFrame:
    """Compare each measure's count, null rate and distribution with the prior year, if it has rows.

    ``distancia`` is the exact Kolmogorov-Smirnov statistic of the two years' finite values: the
    maximum difference between their empirical CDFs. It is null if either year has no finite values.
    """
    as_doubles = features.select(
        "ano", *(F.col(name).cast("double") for name in MEASURES)
    )
    rounded_value = F.round(finite_or_null(F.col("cell")), DECIMALS).alias("value")
    histogram = (
        as_doubles.melt("ano", None, "coluna", "cell")
        .groupBy(*_KEY, rounded_value)
        .agg(F.count("*").alias("cells"), F.count_if(F.isnull("cell")).alias("nulls"))
    )
    with StagedResult(histogram) as staged:
        yearly_stats = LookupTable(_join_previous_year(staged.rows), *_KEY)
        distances = _compute_ks_distances(
            staged.rows.filter(F.col("value").isNotNull()), yearly_stats
        )
    return yearly_stats.rows.join(distances, _KEY, "left").select(
        *_KEY,
        "qtd_valores",
        "qtd_valores_anterior",
        "distancia",
        "percentual_nulls",
        "percentual_nulls_anterior",
    )


def _join_previous_year(histogram: DataFrame) -> DataFrame:
    yearly_stats = histogram.groupBy(*_KEY).agg(
        F.sum(F.when(F.isnull("value"), 0).otherwise(F.col("cells"))).alias(
            "qtd_valores"
        ),
        percentage(F.sum("nulls"), F.sum("cells")).alias("percentual_nulls"),
    )
    previous_stats = yearly_stats.withColumn("ano", F.col("ano") + 1).toDF(
        *_KEY, "qtd_valores_anterior", "percentual_nulls_anterior"
    )
    return yearly_stats.join(previous_stats, _KEY)


def _compute_ks_distances(histogram: DataFrame, yearly_stats: LookupTable) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between consecutive years.

    Each value adds to its own year's CDF difference and subtracts from the next year's.
    Proportions are scaled to a common denominator, so the running total is an integer.
    """
    current_count, previous_count = (
        F.col(f"qtd_valores{suffix}").cast("decimal(18)")
        for suffix in ("", "_anterior")
    )
    exploded = histogram.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
    delta = F.col("cells") * F.when(F.col("later") == 0, previous_count).otherwise(
        -current_count
    )
    deltas = (
        yearly_stats.join(
            exploded.withColumn("ano", F.col("ano") + F.col("later")), "inner"
        )
        .groupBy(*_KEY, "value")
        .agg(
            F.sum(delta).alias("step"),
            F.max(current_count * previous_count).cast("double").alias("whole"),
        )
    )
    cdf_difference = F.try_divide(
        F.abs(F.col("before") + F.col("step")).cast("double"), F.col("whole")
    )
    running_totals = with_running_total(deltas, _KEY, ["value"], F.col("step"))
    return running_totals.groupBy(*_KEY).agg(F.max(cdf_difference).alias("distancia"))
