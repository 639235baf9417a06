import pytest

from tests.support import read_parquet_table


@pytest.fixture(scope="session")
def sample_documents(tiny_dir):
    """Return the ``(doc_id, text)`` pairs of the smallest sample corpus."""
    return [
        (row["doc_id"], row["text"])
        for row in read_parquet_table(tiny_dir, "documents").to_pylist()
    ]


@pytest.fixture
def planned_as_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
