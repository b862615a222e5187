import pytest
from pyspark.sql import functions as F

from munipanel.operators import joins
from tests.llm.texts import DOCUMENT_SCHEMA

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    document kept n_words failure_bits score match fingerprint component_id node label goes rows
    salt group size tokens shard slot carried before total lane start length ids offset n sum word
    item_id distance features hash lot toxic payload digest original capture path turns a.b
""".split()


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds columns whose names may collide with an operator's own."""

    def add_conflicting_columns(df):
        names = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
        return df.select("*", *(F.lit("mine").alias(name) for name in names))

    return add_conflicting_columns


@pytest.fixture(scope="session")
def documents(frame, with_clashes):
    """Return a factory for multi-partition document DataFrames with conflicting column names."""
    return lambda rows, schema=DOCUMENT_SCHEMA: with_clashes(
        frame(rows, schema).repartition(3)
    )


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
