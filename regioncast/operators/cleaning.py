"""Turn raw bulletin rows into the 22-column stats fact table.

Every step is a narrow projection, so the whole chain fuses into one
whole-stage-codegen span over the scan and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from regioncast.schemas import COORDINATE_COLUMNS, DROPPED_BULLETIN_COLUMNS, STATS_COLUMNS


class ColumnLayoutError(ValueError):
    """The raw columns are not the ones the positional mapping expects."""


def drop_columns(raw: DataFrame, names: list[str] = DROPPED_BULLETIN_COLUMNS) -> DataFrame:
    """Remove the named raw columns; unlike ``DataFrame.drop`` a missing name fails."""
    missing = [n for n in names if n not in raw.columns]
    if missing:
        raise ColumnLayoutError(f"columns to drop are absent: {missing}")
    return raw.drop(*names)


def rename_by_position(df: DataFrame, names: list[str] = STATS_COLUMNS) -> DataFrame:
    """Give the columns new names by position; a wrong column count fails."""
    if len(df.columns) != len(names):
        raise ColumnLayoutError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def _filled(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return F.coalesce(c, F.lit("0")).alias(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(dtype)).otherwise(c).alias(name)
    if isinstance(dtype, NumericType):
        return F.coalesce(c, F.lit(0).cast(dtype)).alias(name)
    return c


def fill_missing(df: DataFrame) -> DataFrame:
    """Every null or NaN becomes 0; null text becomes the text '0'. Types unchanged."""
    return df.select(*[_filled(df, n) for n in df.columns])


def _rounded(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        # rint rounds half to even in plain double arithmetic (no decimal
        # conversion per value); NaN and values beyond bigint give null.
        return F.when(~F.isnan(c), F.rint(c)).try_cast("bigint").alias(name)
    return c.cast("bigint").alias(name)


def round_counts(df: DataFrame, keep: list[str] = COORDINATE_COLUMNS) -> DataFrame:
    """Round every numeric column except the coordinates half to even, as bigint."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, NumericType) and field.name not in keep:
            out.append(_rounded(df, field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def clean_stats(raw: DataFrame) -> DataFrame:
    """Raw bulletins to stats rows: drop, rename by position, fill, round.

    Text is kept byte for byte; repeated rows and repeated region-days stay.
    """
    return round_counts(fill_missing(rename_by_position(drop_columns(raw))))
