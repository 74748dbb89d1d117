"""Physical-plan properties the queries rely on at scale."""

import os

import pytest

from lendflow.operators.evaluation import labelled
from lendflow.operators.versions import version_sums
from lendflow.plans import archive, models, topic
from lendflow.plans.common import archive as archive_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_hot_key_report_aggregates_before_its_single_shuffle(spark, d):
    p = _plan(topic.hot_key_report(spark, d))
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_count" in p and "TakeOrderedAndProject" in p


def test_latest_row_per_key_is_pre_aggregated(spark, d):
    for df in (topic.compacted_topic_view(spark, d), topic.dedup_messages(spark, d)):
        p = _plan(df)
        assert p.count("Exchange hashpartitioning") == 1
        assert "partial_max" in p or "partial_min" in p


def test_daily_top_k_is_cut_before_the_shuffle(spark, d):
    p = _plan(models.top_risk_applications(spark, d))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_needed_columns(spark, d):
    p = _plan(archive.default_rate_by_segment(spark, d))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "person_home_ownership" in scan and "loan_intent" in scan and "label" in scan
    assert "person_income" not in scan and "application_id" not in scan
    p = _plan(topic.offset_range_read(spark, d, {0: (0, "latest")}))
    assert "EqualTo(partition,0)" in p  # the partition predicate reaches the Parquet scan


def test_all_versions_are_scored_in_one_scan(spark, d):
    versions = models._versions(spark, d, None)
    assert len(versions) > 1
    p = _plan(version_sums(labelled(archive_rows(spark, d)), versions))
    assert p.count("FileScan parquet") == 1 and p.count("Exchange") == 1


def test_heavy_keys_read_the_topic_once(spark, d):
    assert _plan(topic.approx_heavy_keys(spark, d)).count("FileScan parquet") == 1
