"""The feature store: what it builds again, and that no row sees a later value."""

import datetime as dt
import tempfile

from orderflow.operators.features import LEVEL, Feature
from orderflow.plans.features import refresh_features
from orderflow.sources.logs import read_log

SCHEMA = "dataset_id string, series_id string, date date, value double"
LOG = "spec_hash string, dataset_id string, series_id string, inputs string, run string"


def series(spark, changed=()):
    """40 days of two series; the second has a gap of ten days.  ``changed`` gives other values to some (series, day)."""
    changed = dict(changed)
    rows = [("d", s, dt.date(2024, 1, 1) + dt.timedelta(days=i), changed.get((s, i), float((i * k) % 11))) for s, k in (("a", 3), ("b", 7)) for i in range(40)]
    return spark.createDataFrame([r for r in rows if r[1] == "a" or not 20 <= (r[2] - dt.date(2024, 1, 1)).days < 30], SCHEMA)


def rows_of(frame):
    return {(r.series_id, r.transform, r.date): (r.source_date, r.raw, r.value) for r in frame.collect()}


def test_only_changed_inputs_and_specs_are_built_again(spark):
    root = tempfile.mkdtemp(prefix="orderflow-features-")
    builds = lambda: sorted((r.series_id, r.spec_hash == LEVEL.spec_hash) for r in read_log(spark, root, "features", LOG).collect())
    first = rows_of(refresh_features(spark, root, series(spark), (LEVEL,)))
    assert rows_of(refresh_features(spark, root, series(spark).repartition(3), (LEVEL,))) == first and builds() == [("a", True), ("b", True)]
    later = rows_of(refresh_features(spark, root, series(spark, {("a", 35): 99.0}), (LEVEL,)))
    assert builds() == [("a", True), ("a", True), ("b", True)]
    differ = {key for key in first if first[key] != later[key]}
    assert differ and all(s == "a" and date > dt.date(2024, 2, 5) for s, _, date in differ)
    assert rows_of(refresh_features(spark, root, series(spark), (LEVEL,))) == first  # the earlier inputs are still known
    wider = Feature("level", limit=9.0)
    assert len(rows_of(refresh_features(spark, root, series(spark), (wider,)))) == len(first) and len(builds()) == 5


def test_features_by_hand(spark):
    found = rows_of(refresh_features(spark, tempfile.mkdtemp(prefix="orderflow-features-"), series(spark)))
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    assert len(found) == 2 * 2 * 40
    assert found["a", "level", day(0)] == (None, None, None) and found["a", "level", day(1)] == (day(0), 0.0, None)
    assert found["b", "level", day(26)][:2] == (day(19), 1.0)  # seven days old
    assert found["b", "level", day(27)] == (None, None, None)
    assert found["a", "change_5", day(6)][:2] == (day(5), 4.0)  # 15 % 11 less 0
    assert found["b", "change_5", day(31)][:2] == (day(30), 1.0 - 1.0)  # 210 % 11 less the value of day 19, seen on day 26
    raws = [float((i * 3) % 11) for i in range(30)]
    mean = sum(raws) / 30
    deviation = (sum((r - mean) ** 2 for r in raws) / 29) ** 0.5
    assert abs(found["a", "level", day(30)][2] - (raws[-1] - mean) / deviation) < 1e-12
