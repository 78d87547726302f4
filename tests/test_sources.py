"""File sources and sinks: exact round trips through CSV, gzip CSV and GeoJSON."""

from __future__ import annotations

import json
import tempfile

import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from staylens.sources import files, tables
from staylens.sources.schemas import CALENDAR


def test_csv_round_trip_keeps_every_row(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    cal = tables.calendar(spark, odd)
    files.table_sink(cal, f"{out}/calendar_csv", fmt="csv")
    back = files.csv_scan(spark, f"{out}/calendar_csv", CALENDAR, null_value=files.CSV_NULL)
    assert_same_rows(spark_rows(back), spark_rows(cal))


def test_gzip_csv_round_trip_and_spread(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    cal = tables.calendar(spark, odd)
    cal.coalesce(1).write.option("header", True).option("nullValue", files.CSV_NULL).option("compression", "gzip").csv(
        f"{out}/cal_gz"
    )
    back = files.csv_gzip_scan(spark, f"{out}/cal_gz", CALENDAR, partitions=4, null_value=files.CSV_NULL)
    assert back.rdd.getNumPartitions() == 4
    assert_same_rows(spark_rows(back), spark_rows(cal))


def test_review_csv_with_line_breaks_in_comments(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    rev = tables.reviews(spark, odd)
    files.table_sink(rev, f"{out}/reviews_csv", fmt="csv")
    back = files.reviews_scan(spark, f"{out}/reviews_csv", null_value=files.CSV_NULL)
    multi = rev.where(F.col("comments").contains("\n")).count()
    assert multi > 0
    assert_same_rows(spark_rows(back), spark_rows(rev))


def test_geojson_polygons_and_multipolygons(spark, sf001):
    areas = tables.neighbourhoods(spark, sf001).collect()
    features = []
    for r in areas:
        geometry = [[[list(v) for v in ring] for ring in poly] for poly in r.geometry]
        if len(geometry) == 1:
            geom = {"type": "Polygon", "coordinates": geometry[0]}
        else:
            geom = {"type": "MultiPolygon", "coordinates": geometry}
        props = {"neighbourhood": r.neighbourhood, "neighbourhood_group": r.neighbourhood_group}
        features.append({"type": "Feature", "properties": props, "geometry": geom})
    path = tempfile.mkdtemp(prefix="run-") + "/areas.geojson"
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    back = files.geojson_scan(spark, path)
    assert_same_rows(spark_rows(back), spark_rows(tables.neighbourhoods(spark, sf001)))


def test_partitioned_parquet_sink(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    cal = tables.calendar(spark, odd).withColumn("month", F.trunc("date", "month"))
    files.table_sink(cal, f"{out}/cal", partition_by=["month"])
    back = spark.read.parquet(f"{out}/cal")
    assert back.count() == cal.count()
    assert back.where(F.col("month") == F.lit("2023-04-01").cast("date")).count() == cal.where(
        F.col("month") == F.lit("2023-04-01").cast("date")
    ).count()


def odd_texts(spark):
    # Made-up texts that a careless file format would change.
    texts = ["", None, "\\N", "\\\\N", "\\", 'say "hi"', "a,b", "two\nlines\r\nthree", "  outer  ", "\t", "null", "é 🏠", "# no comment", '"', "x" * 100_000]
    lists = [[], None, [""], [None, "a"], ['"q", [1]', "\\N", "\n"]]
    rows = [(i, t, lists[i % len(lists)], [None, 0.1, -1e300, 5e-324][i % 4]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id long, text string, tags array<string>, price double")


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_csv_form_loses_nothing(spark, tmp_path, compression):
    df = odd_texts(spark)
    files.table_sink(df, f"{tmp_path}/t.csv", "csv", compression=compression)
    back = files.csv_gzip_scan(spark, f"{tmp_path}/t.csv", df.schema, 3, files.CSV_NULL, multiline=True)
    assert sorted(back.collect(), key=lambda r: r.id) == df.collect()


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text('extra,text,id\n1,"a, b",7\n2,,8\n3,"",9\n')
    schema = "id long, text string, tags array<string>"
    back = files.csv_scan(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], schema).schema, null_value=files.CSV_NULL)
    assert sorted(map(tuple, back.collect())) == [(7, "a, b", None), (8, None, None), (9, "", None)]


def test_radius_on_the_command_line(spark, tiny, tmp_path, capsys):
    from staylens.catalog import main

    counts = []
    for km in ("2", "60"):
        main(["radius_search", tiny, "--km", km, "--out", f"{tmp_path}/{km}"])
        counts.append(spark.read.parquet(f"{tmp_path}/{km}").agg(F.count("*"), F.max("distance_km")).first())
    assert counts[0][0] < counts[1][0] and counts[0][1] < 2 < counts[1][1] < 60
    with pytest.raises(SystemExit):
        main(["top_reviewers", tiny, "--km", "3"])
    assert "no radius" in capsys.readouterr().err
