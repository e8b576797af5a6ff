"""Tests for the shuffle behavior of the corpus operators and their recovery from shuffle data loss."""

import re
import threading
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from starloom.llm import groups, queries
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.sources import scratch
from tests.helpers import NO_COALESCE_CONF, assert_rows_equal, configured, collect_rows
from tests.llm.samples import documents, generate_text


@pytest.fixture
def crowded(spark):
    """Build a skewed corpus: one third identical documents, the rest near-duplicate pairs."""
    rows = [
        (n, f"{generate_text(300, n // 3)} {n}" if n % 3 else generate_text(300, -1000))
        for n in range(150)
    ]
    return groups.store(documents(spark, rows))


def capture_query_plans(operator, docs, capsys):
    """Return the query plans of an operator's result and of every DataFrame it stages or checkpoints."""
    with patch.object(groups, "stage", wraps=groups.stage) as stage_spy:
        with patch.object(
            scratch, "checkpoint", wraps=scratch.checkpoint
        ) as checkpoint_spy:
            operator(docs).explain()
    for call in stage_spy.call_args_list + checkpoint_spy.call_args_list:
        call.args[0].explain()
    return capsys.readouterr().out


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering the executor's shuffle outputs up to three times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(3):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    (thread := threading.Thread(target=drop_shuffle_outputs)).start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_lines, remove_repeated_passages],
)
def test_result_is_unaffected_by_partitioning_and_shuffle_loss(
    spark, crowded, operator
):
    expected = collect_rows(operator(crowded))
    with configured(spark, {"spark.sql.shuffle.partitions": "3", **NO_COALESCE_CONF}):
        with losing_shuffles(spark):
            assert_rows_equal(operator(crowded.repartition(5)), expected)
