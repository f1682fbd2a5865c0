import math

from hypothesis import given, settings
from hypothesis import strategies as st

from wattweek.functions.zones import HR_BREAKS, POWER_BREAKS, zone_index, zone_labels


def py_zone(value, breaks):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    for i, b in enumerate(breaks):
        if value <= b:
            return i
    return len(breaks)


def test_labels():
    assert zone_labels(POWER_BREAKS)[0] == "(-inf, -1]"
    assert zone_labels(POWER_BREAKS)[2] == "(138, 188]"
    assert zone_labels(HR_BREAKS)[-1] == "(210, inf]"


def test_edges_nan_and_null(spark):
    values = [-1.0, 0.0, 138.0, 138.5, 1000.0, 1000.1, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(zone_index("v", POWER_BREAKS)).collect()]
    assert got == [py_zone(v, POWER_BREAKS) for v in values]
    assert got[:6] == [0, 1, 1, 2, 7, 8]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 1500)), max_size=40))
def test_matches_plain_python_binning(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(zone_index("v", POWER_BREAKS)).collect()]
    assert got == [py_zone(v, POWER_BREAKS) for v in values]
