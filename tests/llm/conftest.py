import os
from pathlib import Path

import pytest

#: Python workers import the package from here, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def docs(spark):
    """Makes a documents table of texts, with ids 0, 1, ... or those given, and columns whose names operators use inside."""
    def make(texts, ids=None):
        rows = [(i, t, "row", "hash", 1.5, None) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, fingerprint string, n double, place string")
    return make


def by_id(frame, *columns):
    """{doc_id: the row, or the one column asked for}."""
    return {r["doc_id"]: (r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) if columns else r) for r in frame.collect()}
