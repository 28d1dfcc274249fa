"""Plan shape, partition independence and gate boundaries.

The fetched pages in the gate test are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F
from parley.plans import analytics, conversations, retrieval


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [conversations.validate_records,
                                 analytics.message_sessions, conversations.build_history,
                                 retrieval.knn_join, conversations.dedupe_deliveries])
def test_no_single_partition_exchange_on_data_rows(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "SinglePartition" not in plan
