"""Price models: planted coefficients, least squares against NumPy, round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.ml import metrics
from staylens.ml.neighbour_model import NearestNeighbourRegressor
from staylens.plans import price_models
from staylens.plans.price_models import price_feature_importance
from staylens.sources import tables


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=(n, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=n)
    y[:8] += 40.0  # gross outliers
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    return x, y, spark.createDataFrame(rows, "id long, a double, b double, c double, y double")


def test_feature_importances_are_named_and_sum_to_one(spark, tiny):
    rows = price_feature_importance(spark, tiny).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    names = {r.feature for r in rows}
    assert {"minimum_nights", "accommodates"} <= names
    assert any(n.startswith("room_type=") for n in names)


def test_neighbour_model_predicts_the_mean_of_the_nearest_points(spark, tmp_path):
    rng = np.random.default_rng(9)
    x, y = rng.integers(0, 6, size=(150, 3)).astype(float), rng.normal(100, 20, size=150)
    df = spark.createDataFrame([(i, Vectors.dense(v) if i % 2 else Vectors.sparse(3, [0, 1, 2], v), float(t)) for i, (v, t) in enumerate(zip(x, y))], StructType().add("id", "long").add("features", VectorUDT()).add("price", "double"))
    train, test = df.where("id < 100"), df.where("id >= 90").unionByName(df.where("id = 95")).unionByName(spark.createDataFrame([(999, None, 1.0)], df.schema))
    model = NearestNeighbourRegressor(labelCol="price", k=4).fit(train)
    PipelineModel([model]).write().save(str(tmp_path / "model"))
    before = sorted((r.id, r.prediction) for r in model.transform(test).where("id < 999").collect())
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert before == sorted((r.id, r.prediction) for r in reloaded.transform(test).where("id < 999").collect())
    assert reloaded.transform(test).where("id = 999").first().prediction is None
    points = {}
    for v, t in zip(x[:100], y[:100]):
        points.setdefault(tuple(v), []).append(t)
    for i, prediction in before:
        far = sorted((np.linalg.norm(np.array(p) - x[i]), np.mean(t)) for p, t in points.items())
        nearest, edge = [t for d, t in far if d < far[3][0] - 1e-9], [t for d, t in far if abs(d - far[3][0]) < 1e-9]
        low, high = (np.mean(nearest + sorted(edge, reverse=r)[: 4 - len(nearest)]) for r in (False, True))
        assert low - 1e-9 <= prediction <= high + 1e-9


def test_neighbour_predictions_are_joined_by_shuffle(spark):
    df = spark.range(300).select("id", array_to_vector(F.array((F.col("id") % 50).cast("double"), (F.col("id") % 7).cast("double"))).alias("features"), (F.col("id") % 90).cast("double").alias("price"))
    predicted = NearestNeighbourRegressor(labelCol="price").fit(df).transform(df)
    assert len(predicted.collect()) == 300
    plan = predicted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    broadcast = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert "SortMergeJoin" in plan and all("_leaf" in line for line in broadcast)  # one row per leaf may be sent to all


def test_error_measures_by_hand(spark):
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0), (0.0, -1.0), (None, 4.0), (7.0, None)], "y double, p double")
    got = pairs.agg(*metrics.error_measures("y", "p")).first()
    assert (got.n, got.mae, got.mse, got.rmse) == (4, 0.75, 1.25, pytest.approx(1.25**0.5))
    assert got.r2 == pytest.approx(1 - 5 / 5)
    assert got.rmsle == pytest.approx(((np.log(6 / 4) ** 2 + np.log(2) ** 2) / 4) ** 0.5)
    assert got.mape == pytest.approx(2 / 9)


@pytest.mark.parametrize("made", ["spread", "equal", "one split"])
def test_residual_distribution(spark, made):
    rng = np.random.default_rng(2)
    values = {"spread": np.append(rng.normal(size=500), np.arange(-50, 51) / 10), "equal": np.full(9, 0.3), "one split": np.arange(7.0)}[made]
    split = np.where(rng.random(len(values)) < 0.7, "train", "test") if made != "one split" else np.full(7, "train")
    df = spark.createDataFrame([(str(s), float(v)) for s, v in zip(split, values)], "split string, residual double")
    got = {(r.split, r.bin): r for r in price_models.residual_distribution(df).collect()}
    assert len(got) == 100
    for name in ("train", "test"):
        mine = values[split == name]
        bins = [got[name, i] for i in range(50)]
        assert [b.lower for b in bins[1:]] == [b.upper for b in bins[:-1]]
        assert (bins[0].lower, bins[-1].upper) == (values.min(), values.max())
        inside = [((mine >= b.lower) & ((mine < b.upper) | (b.bin == 49))).sum() for b in bins] if made != "equal" else [len(mine)] + [0] * 49
        assert [b.rows for b in bins] == inside
        assert [b.share for b in bins] == [n / len(mine) if len(mine) else None for n in inside]
