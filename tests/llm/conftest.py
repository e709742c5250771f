"""Edge-case document fixtures shared by the operator tests. All text is synthetic."""

import pytest
from pyspark.sql import DataFrame

from millrace.llm import rows
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture
def odd_docs(table) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with the operators' internal columns."""
    internal_cols = "id key row size words spans source_size target copies keep kept doc_key listed slot owner".split()
    extra_exprs = (f"'{name}' AS `{name}`" for name in [*internal_cols, "a.b"])
    return table(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS).selectExpr(
        "*", *extra_exprs, "map(1, 2) AS tags"
    )


@pytest.fixture
def no_docs(table) -> DataFrame:
    """Return an empty DataFrame with the document schema."""
    return table(DOCUMENT_SCHEMA)


@pytest.fixture
def nothing_broadcast(configure, monkeypatch) -> None:
    """Disable broadcast joins to simulate a corpus with too many keys to broadcast."""
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
