"""Landed feeds: declared schemas, CSV with awkward text, layout errors."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from regioncast.operators import cleaning
from regioncast.sources import feeds
from tests.conftest import data_root


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bulletin_csv_reads_like_parquet(spark, tmp_path):
    parquet = str(data_root() / "odd" / "bulletin_history.parquet")
    frame = pq.read_table(parquet).to_pandas()
    # Notes with commas, quotes and newlines must survive the CSV round trip.
    frame.loc[0, "note"] = 'made-up note, with "quotes",\nand a second line'
    csv_path = str(tmp_path / "history.csv")
    frame.to_csv(csv_path, index=False)
    from_csv = feeds.read_bulletin_feed(spark, csv_path, fmt="csv")
    expected = spark.createDataFrame(frame.astype(object).where(pd.notna(frame), None), feeds.RAW_BULLETIN_SCHEMA)
    got_notes = {r.note for r in from_csv.select("note").collect()}
    assert 'made-up note, with "quotes",\nand a second line' in got_notes
    assert from_csv.count() == expected.count()
    _same(cleaning.clean_stats(from_csv).drop("date", "region_name"),
          cleaning.clean_stats(expected).drop("date", "region_name"))


def test_csv_with_wrong_header_fails(spark, tmp_path):
    frame = pq.read_table(str(data_root() / "sf0.001" / "bulletin_latest.parquet")).to_pandas()
    frame = frame.rename(columns={"note": "nota"})
    path = str(tmp_path / "latest.csv")
    frame.to_csv(path, index=False)
    with pytest.raises(Exception):
        feeds.read_bulletin_feed(spark, path, fmt="csv").collect()


def test_parquet_with_missing_column_fails(spark, tmp_path):
    table = pq.read_table(str(data_root() / "sf0.001" / "bulletin_latest.parquet")).drop(["stato"])
    path = str(tmp_path / "latest.parquet")
    pq.write_table(table, path)
    with pytest.raises(feeds.FeedSchemaError):
        feeds.read_bulletin_feed(spark, path)


def test_population_csv_is_named_by_position(spark, tmp_path):
    frame = pq.read_table(str(data_root() / "odd" / "area_population.parquet")).to_pandas()
    path = str(tmp_path / "population.csv")
    frame.to_csv(path, index=False)
    df = feeds.read_population_feed(spark, path, fmt="csv")
    assert df.columns[:3] == ["region_id", "cn1", "zone"]
    assert df.count() == len(frame)
    bad = str(tmp_path / "bad.csv")
    frame.iloc[:, :11].to_csv(bad, index=False)
    with pytest.raises(feeds.FeedSchemaError):
        feeds.read_population_feed(spark, bad, fmt="csv")


def test_cleaning_layout_errors(spark):
    raw = feeds.read_bulletin_feed(spark, str(data_root() / "sf0.001" / "bulletin_latest.parquet"))
    with pytest.raises(cleaning.ColumnLayoutError):
        cleaning.drop_columns(raw.drop("note_test"))
    with pytest.raises(cleaning.ColumnLayoutError):
        cleaning.rename_by_position(cleaning.drop_columns(raw).drop("lat"))


def test_rounding_and_fill_edge_values(spark):
    # Made-up values: ties, negatives, NaN and nulls.
    df = spark.createDataFrame(
        [(0.5, 1.5, 2.5, -2.5, None, float("nan"), 1.25)], "a double, b double, c double, d double, e double, f double, lat double"
    )
    r = cleaning.round_counts(df).first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f, r.lat) == (0, 2, 2, -2, None, None, 1.25)
    filled = cleaning.fill_missing(df.selectExpr("*", "cast(null as string) as s")).first()
    assert (filled.e, filled.s) == (0.0, "0") and filled.f == 0.0
