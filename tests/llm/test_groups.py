"""Tests that ``materialize`` bounds Arrow batch sizes and restores the session config."""

import pyarrow as pa

from starloom.llm.groups import store
from tests.helpers import collect_rows

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_materialize_limits_arrow_batch_size_and_restores_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    texts = spark.range(0, 3000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000) AS text"
    )
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    n_rows, n_bytes = zip(
        *collect_rows(
            store(texts.mapInArrow(measure_batches, "n_rows long, n_bytes long"))
        )
    )
    assert sum(n_rows) == 3000 and max(n_bytes) < 8 * 1024 * 1024
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit
