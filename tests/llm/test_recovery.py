"""Jobs that store data on executors or number rows by partition layout must recover from executor loss."""

import pytest

from ledgerwatch.llm import queries, staging
from ledgerwatch.sources.storage import stage
from tests.llm.corpus import to_multiset
from tests.support import simulate_executor_storage_loss


@pytest.mark.parametrize(
    "job", [queries.main_text, queries.shard_assignment, queries.packed_pieces]
)
def test_result_is_unchanged_by_executor_loss_after_each_step(
    spark, small_dir, monkeypatch, job
):
    def stage_with_executor_loss(df, name):
        staged_df = stage(df, name)
        simulate_executor_storage_loss(spark)
        return staged_df

    expected = to_multiset(job(spark, small_dir))
    monkeypatch.setattr(staging, "stage", stage_with_executor_loss)
    result_df = job(spark, small_dir)
    assert to_multiset(result_df) == expected
    simulate_executor_storage_loss(spark)
    assert to_multiset(result_df) == expected
