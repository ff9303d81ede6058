import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Documents as a table has them, with a column whose name an operator may use itself.
DOCUMENTS = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("n_chars", LongType()),
    StructField("length", LongType()),
])


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""

    def build(rows):
        full = [(*row, *(None,) * (4 - len(row)))[:4] for row in rows]
        return spark.createDataFrame([(*row, None if row[1] is None else len(row[1]), 7) for row in full], DOCUMENTS)

    return build
