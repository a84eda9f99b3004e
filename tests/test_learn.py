"""Learned operators: held-out accuracy of the type classifier, and the forecast against
numpy's least-squares fit."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from feedlens.operators import learn as ln


def test_type_classifier_beats_chance_on_held_out_names(spark):
    # Made-up names whose type shows in their spelling, as suffixes often do.
    rows = []
    for i in range(120):
        stem = "".join("bcdfgklmnprstv"[(i * 7 + j * 3) % 14] + "aeiou"[(i + j) % 5] for j in range(3))
        rows.append((i, "Place", None, stem.capitalize() + "ville"))
        rows.append((1000 + i, "University", "Organization", stem.capitalize() + " Institute"))
        rows.append((2000 + i, "Person", None, stem.capitalize() + "son"))
    names = spark.createDataFrame(rows, "line_id long, entity_type string, parent_type string, entity_name string")
    train = names.filter(F.col("line_id") % 5 != 0)
    test = names.filter(F.col("line_id") % 5 == 0)
    model = ln.train_type_classifier(train)
    scored = ln.predict_types(model, test.withColumnRenamed("entity_name", "token"), "token")
    accuracy = scored.select(F.avg((F.col("predicted_type") == F.col("entity_type")).cast("double"))).first()[0]
    assert accuracy > 0.9
    assert scored.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_forecast_matches_least_squares(spark):
    start = date(2026, 3, 1)
    history = {"Ada": [3, 5, 0, 8, 9, 0, 12], "Oslo": [0, 0, 4]}
    rows = [
        ("Person" if name == "Ada" else "Place", name, start + timedelta(days=d), n)
        for name, series in history.items()
        for d, n in enumerate(series)
        if n
    ]
    daily = spark.createDataFrame(rows, "entity_type string, entity_name string, fetch_date date, mentions long")
    last = start + timedelta(days=6)
    got = {r.entity_name: r for r in ln.mention_forecast(daily, F.lit(start), F.lit(last)).collect()}
    for name, series in history.items():
        y = np.array(series + [0] * (7 - len(series)), dtype=float)
        slope, intercept = np.polyfit(np.arange(7), y, 1)
        assert abs(got[name].trend_per_day - slope) < 1e-9
        assert abs(got[name].forecast_mentions - max(0.0, intercept + slope * 7)) < 1e-9
        assert got[name].history_days == 7
        assert got[name].forecast_date == last + timedelta(days=1)
