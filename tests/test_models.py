"""Evaluate each model on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from circulation.models.forecast import DEFAULT_START, run_forecast_daily_loans
from circulation.models.item_types import classify_item_type, run_classify_item_type
from circulation.models.lapses import run_predict_member_lapse
from circulation.models.late_returns import LateReturnModel, run_predict_late_returns
from circulation.models.recommendations import run_recommend_items
from circulation.models.segments import run_segment_members
from circulation.models.unusual_accounts import run_flag_unusual_accounts
from circulation.policy import TRAINING_CUTOFF
from circulation.sources.folders import Folder
from tests.one_by_one import normalize_text
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    collect_as_dicts,
    query_duckdb,
    create_df,
    item,
    collect_as_map,
    member,
    read_rows,
    read_tables,
    values,
    write_tables,
)


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def write_snapshot_at_cutoff(root, output_dir, later_loans):
    """Write the tables with statuses, loss dates and return/leave dates from the cutoff on masked."""

    def mask_future_date(row, column):
        return row | {
            column: row[column] if (row[column] or date.max) < TRAINING_CUTOFF else None
        }

    tables = read_tables(root)
    loans = [
        row
        for row in tables["loans"]
        if later_loans or row["loan_date"] < TRAINING_CUTOFF
    ]
    masked_fields = {"current_status": "", "date_lost_or_removed": None}
    return write_tables(
        output_dir,
        loans=[mask_future_date(row, "loan_return_date") for row in loans],
        members=[mask_future_date(row, "date_left") for row in tables["members"]],
        catalogue=[row | masked_fields for row in tables["catalogue"]],
    )


def test_late_return_model_is_predictive_without_leakage(spark, sample, tmp_path, out):
    report_df = run_predict_late_returns(spark, sample, out)
    labels_sql = """
        SELECT loan_id, coalesce(loan_return_date > loan_due_date, true) AS was_late
        FROM loans WHERE loan_date >= '2022-10-01' AND loan_due_date < '2023-04-19'
    """
    assert_same_rows(
        collect_as_dicts(report_df.drop("late_probability")),
        query_duckdb(sample, labels_sql),
    )
    scored_pdf = pd.DataFrame(collect_as_dicts(report_df))
    assert area_under_curve(scored_pdf.was_late, scored_pdf.late_probability) >= 0.65
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.was_late.mean(), abs=0.05
    )

    cutoff_report_df = run_predict_late_returns(
        spark, write_snapshot_at_cutoff(sample, tmp_path, later_loans=True)
    )
    full_scores, cutoff_scores = (
        collect_as_map(df, "loan_id", "late_probability")
        for df in (report_df, cutoff_report_df)
    )
    assert cutoff_scores == pytest.approx(full_scores)

    cold_start_df = create_df(spark, "loans", [(1, -1, -1, "2024-01-01", "2024-01-15")])
    model = LateReturnModel.load(Folder(spark, out) / "late_return_model")
    predictions_df = model.score(
        cold_start_df,
        create_df(spark, "members", []),
        create_df(spark, "catalogue", []),
    )
    assert 0 < predictions_df.first().late_probability < 1


def test_lapse_model_is_predictive_without_leakage(spark, sample, tmp_path):
    report_df = run_predict_member_lapse(spark, sample)
    labels_sql = """
        SELECT member_id, NOT bool_or(loan_date - DATE '2022-10-01' BETWEEN 0 AND 179) AS lapsed
        FROM loans SEMI JOIN members USING (member_id)
        GROUP BY member_id HAVING bool_or(DATE '2022-10-01' - loan_date BETWEEN 1 AND 365)
    """
    assert_same_rows(
        collect_as_dicts(report_df.drop("lapse_probability")),
        query_duckdb(sample, labels_sql),
    )
    scored_pdf = pd.DataFrame(collect_as_dicts(report_df))
    assert area_under_curve(scored_pdf.lapsed, scored_pdf.lapse_probability) >= 0.65

    cutoff_report_df = run_predict_member_lapse(
        spark, write_snapshot_at_cutoff(sample, tmp_path, later_loans=False)
    )
    full_scores, cutoff_scores = (
        collect_as_map(df, "member_id", "lapse_probability")
        for df in (report_df, cutoff_report_df)
    )
    assert cutoff_scores == pytest.approx(full_scores)


def check_recommendations(spark, root):
    """Assert all recommendations are eligible; return model and popularity-baseline hit counts."""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for loan in read_rows(root, "loans"):
        split = train_items if loan["loan_date"] < TRAINING_CUTOFF else holdout_items
        split[loan["member_id"]].add(loan["item_id"])
    in_stock = {
        row["item_id"]
        for row in read_rows(root, "catalogue")
        if row["date_added"] < TRAINING_CUTOFF
        and normalize_text(row["current_status"]) != "lost/removed"
    }
    borrower_counts = Counter(
        item_id for item_ids in train_items.values() for item_id in item_ids
    )
    popularity_ranking = sorted(
        in_stock, key=lambda item_id: (-borrower_counts[item_id], item_id)
    )
    recommendations = defaultdict(dict)
    for member_id, rank, item_id in run_recommend_items(spark, root).collect():
        recommendations[member_id][rank] = item_id
    hits = baseline_hits = 0
    for member_id in train_items.keys() & {
        row["member_id"] for row in read_rows(root, "members")
    }:
        items_by_rank, eligible = (
            recommendations.pop(member_id, {}),
            in_stock - train_items[member_id],
        )
        assert sorted(items_by_rank) == list(range(1, min(len(eligible), 10) + 1))
        assert len(set(items_by_rank.values()) & eligible) == len(items_by_rank)
        hits += not holdout_items[member_id].isdisjoint(items_by_rank.values())
        baseline_items = islice(
            (item_id for item_id in popularity_ranking if item_id in eligible), 10
        )
        baseline_hits += not holdout_items[member_id].isdisjoint(baseline_items)
    assert not recommendations
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample):
    hits, baseline_hits = check_recommendations(spark, sample)
    assert hits >= 2 * baseline_hits


def test_recommendations_for_members_with_few_eligible_items(spark, odd):
    check_recommendations(spark, odd)


def test_forecast_beats_trailing_mean_without_leakage(spark, sample, tmp_path):
    tables = read_tables(sample)
    item_types = {
        row["item_id"]: normalize_text(row["item_type"]) for row in tables["catalogue"]
    }
    loan_counts = Counter(
        (row["loan_date"], item_types.get(row["item_id"])) for row in tables["loans"]
    )
    report = sorted(run_forecast_daily_loans(spark, sample).collect())
    assert len(report) == 112
    model_error = baseline_error = 0
    for day, item_type, actual, forecast in report:
        assert actual == loan_counts[day, item_type] and forecast >= 0
        trailing_counts = [
            loan_counts[DEFAULT_START - timedelta(lag), item_type]
            for lag in range(1, 29)
        ]
        model_error += abs(actual - forecast)
        baseline_error += abs(actual - np.mean(trailing_counts))
    assert model_error < baseline_error

    train_loans = [row for row in tables["loans"] if row["loan_date"] < DEFAULT_START]
    cutoff_root = write_tables(
        tmp_path, loans=train_loans, catalogue=tables["catalogue"]
    )
    cutoff_report = sorted(run_forecast_daily_loans(spark, cutoff_root).collect())
    assert [row.forecast_loans for row in cutoff_report] == [
        row.forecast_loans for row in report
    ]


def test_segments_have_low_within_cluster_variance(spark, sample):
    report_df = run_segment_members(spark, sample)
    features_sql = """
        SELECT member_id, count(*) AS loan_count,
               greatest(DATE '2023-04-19' - max(loan_date), 0) AS idle_days,
               count(*) FILTER (loan_return_date > loan_due_date) / count(*) AS late_share
        FROM loans SEMI JOIN members USING (member_id) GROUP BY member_id
    """
    assert_same_rows(
        collect_as_dicts(report_df.drop("segment")), query_duckdb(sample, features_sql)
    )
    pdf = pd.DataFrame(collect_as_dicts(report_df))
    features = np.column_stack(
        [np.log1p(pdf.loan_count), np.log1p(pdf.idle_days), pdf.late_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[pdf.index, pdf.segment].sum() <= 0.45 * (features**2).sum()


def test_identical_borrowers_share_a_segment(spark, tmp_path):
    loans = [(key, key, 1, "2023-01-01") for key in (1, 2)]
    root = write_tables(tmp_path, members=[member(1), member(2)], loans=loans)
    assert values(run_segment_members(spark, root), "segment") == [0, 0]


def test_item_type_classifier_is_accurate_and_reloadable(spark, sample, out):
    report = run_classify_item_type(spark, sample, out).collect()
    assert (
        np.mean([predicted == label for _, label, predicted in report if label]) >= 0.8
    )
    assert {row.predicted_type for row in report} == {
        "book",
        "journal",
        "dvd",
        "other media",
    }
    assert any(row.known_type is None for row in report)

    titles = ["Annals of Optics, vol. 3", "ANNALS OF OPTICS, VOL. 3", ""]
    model = PipelineModel.load(f"{out}/item_type_model/model")
    predictions_df = classify_item_type(
        model, create_df_from_columns(spark, item_title=titles)
    )
    assert collect_as_map(predictions_df, *predictions_df.columns) == dict(
        zip(titles, ["journal", "journal", "book"])
    )


def test_flags_injected_anomalies_but_not_steady_heavy_borrowers(
    spark, sample, tmp_path
):
    loan_spike_member, steady_member, lost_items_member, refunds_member = (
        injected_member_ids
    ) = range(900_001, 900_005)
    keys = range(900_000, 900_040)
    tables = read_tables(sample)
    tables["members"] += [member(member_id) for member_id in injected_member_ids]
    tables["loans"] += [(key, loan_spike_member, 1, "2023-04-01") for key in keys]
    tables["loans"] += [
        (-n, steady_member, 1, date(2023, 4, 19) - timedelta(n)) for n in range(1000)
    ]
    tables["loans"] += [
        (2 * key, lost_items_member, key, "2022-12-01") for key in keys[:5]
    ]
    lost_fields = {
        "current_status": "Lost/Removed",
        "date_lost_or_removed": "2023-03-01",
    }
    tables["catalogue"] += [item(key, **lost_fields) for key in keys[:5]]
    tables["overdue_fines"].append((900_000, refunds_member, "1", "0", "1"))
    tables["repayments"] += [
        (key, 900_000, "2023-04-01", "-9", "Cash") for key in keys[:6]
    ]
    report_df = run_flag_unusual_accounts(spark, write_tables(tmp_path, **tables))
    flagged = values(report_df, "member_id", "signal")
    assert flagged[-3:] == [
        (loan_spike_member, "loans"),
        (lost_items_member, "lost_items"),
        (refunds_member, "refunds"),
    ]
    (top_borrower, _), *_ = Counter(
        row["member_id"] for row in read_rows(sample, "loans")
    ).most_common()
    assert (top_borrower, "loans") not in flagged
    assert len(flagged) < 0.02 * len(tables["members"])


def test_models_return_predictions_with_insufficient_training_data(spark, tmp_path):
    loans = [(1, 1, 1, "2022-09-30"), (2, 1, 1, "2023-01-01", "2023-01-15")]
    catalogue = [item(1, date_added="2022-01-01")]
    root = write_tables(tmp_path, members=[member(1)], catalogue=catalogue, loans=loans)
    assert values(run_predict_late_returns(spark, root), "late_probability") == [0.5]
    assert values(run_predict_member_lapse(spark, root), "lapse_probability") == [0.5]
    assert values(run_classify_item_type(spark, root), "predicted_type") == ["book"]
