"""Population tables derived from the population-by-age-group feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.schemas import AGE_COLUMNS, POPULATION_SUMS, REGION_KEYS


def age_table(population: DataFrame) -> DataFrame:
    """Population by region and age group: the five age columns, rows untouched."""
    return population.select(*AGE_COLUMNS)


def region_population(population: DataFrame) -> DataFrame:
    """Population summed over age groups per exact (region_id, zone, name, lat, long).

    Rows with a null key are left out; a group whose values are all null sums to
    0.  The aggregate is partial/final, so a region holding most rows is reduced
    map-side before the shuffle.
    """
    keyed = population
    for k in REGION_KEYS:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*REGION_KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in POPULATION_SUMS]
    )
