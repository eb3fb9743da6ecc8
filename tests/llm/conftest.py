import pytest

from hamsift.runtime import session_setting


@pytest.fixture
def many_tasks(spark):
    """Split small test inputs across multiple shuffle partitions and Arrow batches per partition."""
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", "4"),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        yield
