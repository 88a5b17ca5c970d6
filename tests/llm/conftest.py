import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import made_up_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, number int, row string, score double"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts with null and clashing columns; the last row is there twice."""
    rows = [(i, text, None, None if i % 5 == 0 else f"s{i % 3}", None, 5, 1, "x", 0.5)
            for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "documents.parquet")).toPandas().set_index("doc_id").sort_index()
