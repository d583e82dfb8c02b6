"""Test cluster-specific conditions: mid-task failures and non-local shared storage."""

import pytest
from pyspark import TaskContext
from tests.support import assert_same_table
from tickfolio.jobs import feeds_sql, series_sql
from tickfolio.operators.drawdown import drawdown_series
from tickfolio.operators.risk import symbol_risk
from tickfolio.operators.ticks import store_sorted
from tickfolio.sources.tables import read_table


@pytest.fixture
def unreliable_ticks(spark_at_scale, awkward):
    """Return the edge-case ticks, read by tasks that fail on their first attempt after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[:100]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")
            yield batch[100:]

    ticks_df = read_table(spark_at_scale, awkward.folder, "ticks").select(
        "seq", "symbol", "ts", "price"
    )
    return ticks_df.mapInArrow(fail_first_attempt, ticks_df.schema)


def test_task_retries_do_not_change_results(unreliable_ticks, awkward, tmp_path):
    assert_same_table(
        drawdown_series(unreliable_ticks), awkward.query(series_sql.DRAWDOWN_SERIES)
    )
    assert_same_table(
        symbol_risk(unreliable_ticks), awkward.query(series_sql.SYMBOL_RISK)
    )
    assert_same_table(
        store_sorted(unreliable_ticks, str(tmp_path)),
        awkward.query(feeds_sql.SORT_TICKS),
    )
