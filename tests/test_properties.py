"""Property tests: column expressions against plain-Python statements of
the same rules, on generated inputs."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martflow.functions.dates import date_from_parts
from martflow.functions.labels import clean_category

MARKER = re.compile(r"^[a-z]. ", re.S)


def clean_in_python(label):
    if label is None:
        return None
    return MARKER.sub("", label.strip(" "), count=1).replace(" - ", " ")


def date_in_python(y, m, d):
    try:
        return datetime.date(y, m, d)
    except (TypeError, ValueError):
        return None


labels = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("aAbz. -) \t\nxé�")), max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(labels, min_size=1, max_size=40))
def test_clean_category_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "desc string")
    got = [r[0] for r in df.select(clean_category("desc")).collect()]
    assert got == [clean_in_python(v) for v in values]


parts = st.tuples(
    st.one_of(st.none(), st.integers(1, 9999)),
    st.one_of(st.none(), st.integers(-1, 14)),
    st.one_of(st.none(), st.integers(-1, 33)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(parts, min_size=1, max_size=40))
def test_date_from_parts_matches_python(spark, values):
    df = spark.createDataFrame(values, "year int, month int, day int")
    got = [r[0] for r in df.select(date_from_parts()).collect()]
    assert got == [date_in_python(*v) for v in values]
