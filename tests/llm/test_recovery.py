"""Check that queries recompute identical rows after executors lose their shuffle output."""

import pyarrow as pa
import pytest

from circulation.llm import queries
from tests.llm.corpus import mutate_words, generate_text, write_corpus


@pytest.fixture
def corpus(tmp_path):
    """Write synthetic documents and pages with exact and near duplicates so no join is empty."""
    originals = [generate_text(seed, 100 * seed) for seed in range(1, 9)]
    texts = [*originals * 3, *[mutate_words(text, 1, 1) for text in originals], None]
    pages = pa.table(
        {"page_id": range(len(texts)), "url": [""] * len(texts), "html": texts}
    )
    return write_corpus(tmp_path, texts, pages=pages)


def lose_shuffle_output(sc):
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def count_last_job_stages(sc):
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    return sum(stage.numCompletedTasks > 0 for stage in stage_infos)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        queries.run_exact_duplicates,
        queries.run_similar_documents,
        queries.run_archive_pages,
        queries.run_packed_pieces,
    ],
)
def test_recomputes_same_rows_after_shuffle_output_loss(spark, corpus, settings, query):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = query(spark, corpus)
    initial_rows = sorted(result_df.collect())
    lose_shuffle_output(spark.sparkContext)
    assert initial_rows and sorted(result_df.collect()) == initial_rows
    assert count_last_job_stages(spark.sparkContext) > 1
