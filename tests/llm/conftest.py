import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that loads a sample table as a list of dictionaries."""
    return lambda name, scale="0.01": pq.read_table(
        f"{sample_dir(scale)}/{name}.parquet"
    ).to_pylist()


@pytest.fixture
def documents(frame):
    """Return a factory for ``doc_id, text`` DataFrames with extra columns that collide with operator-internal names."""
    colliding_cols = [
        "key",
        "row",
        "node",
        "words",
        "id",
        "doc",
        "kept",
        "n_words",
        "file",
        "size",
        "digest",
    ]
    ddl = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in colliding_cols)]
    )
    return lambda *rows: frame(ddl, *((*row, *colliding_cols) for row in rows))
