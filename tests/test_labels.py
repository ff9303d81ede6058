"""Label conversion: integer values, validity and the strict mode."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from parcelgrid.functions.labels import class_code, class_valid, class_value, trim_space

# Built labels: padded codes, full-width digits, white space (including the
# ideographic and no-break spaces), a sign, and labels that are not integers.
LABELS = [
    ("031", 31), (" 0101 ", 101), ("　１０２ ", 102), ("+7", 7), ("-3", -3),
    ("3.0", None), ("", None), ("abc", None), ("12a", None), (None, None),
]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, s) for i, (s, _) in enumerate(LABELS)], "i int, dlbm string")


def test_values_and_validity(labels):
    rows = labels.select("i", class_value("dlbm").alias("v"), class_valid("dlbm").alias("ok")).orderBy("i").collect()
    assert [r.v for r in rows] == [v for _, v in LABELS]
    assert [bool(r.ok) for r in rows] == [v is not None for _, v in LABELS]


def test_null_mode_gives_null_for_bad_labels(labels):
    rows = labels.select("i", class_code("dlbm", on_error="null").alias("v")).orderBy("i").collect()
    assert [r.v for r in rows] == [v for _, v in LABELS]


def test_raise_mode_fails_on_a_bad_label(labels):
    good = labels.where(F.col("i") < 5).select(class_code("dlbm").alias("v")).collect()
    assert sorted(r.v for r in good) == sorted(v for _, v in LABELS[:5])
    with pytest.raises(PySparkException):
        labels.select(class_code("dlbm")).collect()
    with pytest.raises(ValueError):
        class_code("dlbm", on_error="skip")


def test_trim_space_strips_wide_spaces(spark):
    df = spark.createDataFrame([("　 97010100  ",)], "s string")
    assert df.select(trim_space("s")).first()[0] == "97010100"
