"""Evaluate the models against simple baselines on held-out postings."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from math import inf, isfinite, log, nan
from statistics import mean

import numpy as np
from pyspark.sql.functions import expr

from hiremart.models import queries
from hiremart.models.salary import estimate_salaries
from hiremart.models.suggestions import suggest_skills
from hiremart.models.titles import predict_titles
from hiremart.sources.datasets import read_tables
from hiremart.tables import PAIRS, POSTINGS
from tests.builders import create_df
from tests.comparison import assert_rows, fetch_sql_rows
from tests.example import build_example_star

EARLY_POSTINGS_FILTER = "job_posted_date < '2024-07-01'"


def test_salary_estimates_beat_title_median_baseline(spark, larger_dir):
    statement = f"""
    WITH training AS (FROM fact_job_postings WHERE {EARLY_POSTINGS_FILTER} AND salary_year_avg > 0)
    SELECT job_id, coalesce(
        (SELECT median(salary_year_avg) FROM training WHERE job_title_short = p.job_title_short),
        (SELECT median(salary_year_avg) FROM training))
    FROM fact_job_postings p ANTI JOIN training USING (job_id)
    """
    baseline = dict(fetch_sql_rows(statement, larger_dir))
    rows = queries.salary_estimate(spark, larger_dir).collect()
    assert sorted(row.job_id for row in rows) == sorted(baseline)
    labeled_rows = [row for row in rows if (row.salary_year_avg or 0) > 0]
    model_error = mean(
        abs(log(row.estimated_salary / row.salary_year_avg)) for row in labeled_rows
    )
    assert model_error <= 0.8 * mean(
        abs(log(baseline[row.job_id] / row.salary_year_avg)) for row in labeled_rows
    )


def test_edge_case_postings_get_valid_estimates_without_label_leakage(
    spark, awkward_dir
):
    postings, pairs = read_tables(spark, awkward_dir, POSTINGS, PAIRS)
    masked_postings = postings.withColumn(
        "salary_year_avg", expr(f"if({EARLY_POSTINGS_FILTER}, salary_year_avg, 1)")
    )
    estimates, masked_estimates = (
        estimate_salaries(df, pairs, queries.TRAIN_BEFORE)
        .drop("salary_year_avg")
        .collect()
        for df in (postings, masked_postings)
    )
    assert all(isfinite(estimate) and estimate > 0 for _, estimate in estimates)
    assert_rows(estimates, masked_estimates)


def test_title_classifier_beats_majority_class_baseline(spark, larger_dir):
    statement = f"SELECT mode(job_title_short) FROM fact_job_postings WHERE {EARLY_POSTINGS_FILTER}"
    [(majority_title,)] = fetch_sql_rows(statement, larger_dir)
    rows = (
        queries.title_classifier(spark, larger_dir)
        .dropna(subset="job_title_short")
        .collect()
    )
    accuracy = mean(row.predicted_title == row.job_title_short for row in rows)
    assert accuracy >= 0.35 + mean(
        row.job_title_short == majority_title for row in rows
    )


def test_edge_case_postings_get_known_titles_without_label_leakage(spark, awkward_dir):
    postings, pairs = read_tables(spark, awkward_dir, POSTINGS, PAIRS)
    masked_postings = postings.withColumn(
        "job_title_short", expr(f"if({EARLY_POSTINGS_FILTER}, job_title_short, '?')")
    )
    predictions, masked_predictions = (
        predict_titles(df, pairs, queries.TRAIN_BEFORE)
        .drop("job_title_short")
        .collect()
        for df in (postings, masked_postings)
    )
    labels = [
        row[0]
        for row in postings.filter(EARLY_POSTINGS_FILTER)
        .select("job_title_short")
        .dropna()
        .collect()
    ]
    assert len(predictions) == postings.count() - len(labels)
    assert {title for _, title in predictions} <= set(labels)
    assert_rows(predictions, masked_predictions)


def test_predictions_are_null_without_training_data(spark):
    postings = create_df(spark, POSTINGS, [{"job_id": 1}])
    pairs = create_df(spark, PAIRS, [])
    for model in (estimate_salaries, predict_titles):
        assert_rows(model(postings, pairs, queries.TRAIN_BEFORE), [(1, None, None)])


def test_segments_explain_at_least_ten_percent_of_variance(spark, data_dir):
    statement = "SELECT job_id, list(skill_id) FROM bridge_job_skills GROUP BY ALL ORDER BY job_id"
    skills_by_job = dict(fetch_sql_rows(statement, data_dir))
    rows = queries.posting_segments(spark, data_dir).orderBy("job_id").collect()
    assert [row[:2] for row in rows] == [
        (job_id, len(ids)) for job_id, ids in skills_by_job.items()
    ]
    assert len(
        {(frozenset(skills_by_job[row.job_id]), row.segment) for row in rows}
    ) == len(set(map(frozenset, skills_by_job.values())))
    all_ids = sorted(set().union(*skills_by_job.values()))
    vectors = np.array(
        [np.isin(all_ids, ids) for ids in skills_by_job.values()], dtype=float
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= set(range(12))

    def compute_inertia(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(
        compute_inertia(vectors[segments == n]) for n in set(segments)
    ) <= 0.9 * compute_inertia(vectors)


def test_skill_suggestions_beat_popularity_baseline(spark, larger_dir):
    statement = (
        "SELECT skill_id FROM bridge_job_skills GROUP BY 1 ORDER BY count(*) DESC, 1"
    )
    top_skills = [skill for (skill,) in fetch_sql_rows(statement, larger_dir)[:10]]
    actual_pairs = set(
        fetch_sql_rows("SELECT job_id, skill_id FROM new_job_skills", larger_dir)
    )
    rows = queries.skill_suggestions(spark, larger_dir).collect()
    suggestions = defaultdict(dict)
    for job_id, rank, skill_id, hit in rows:
        assert hit == ((job_id, skill_id) in actual_pairs)
        suggestions[job_id][skill_id] = rank
    assert all(
        sorted(ranks.values()) == list(range(1, 11)) for ranks in suggestions.values()
    )
    baseline_hits = sum(
        (job_id, skill) in actual_pairs
        for job_id in suggestions
        for skill in top_skills
    )
    assert sum(row.hit for row in rows) >= 1.05 * baseline_hits


def test_unknown_titles_fall_back_to_most_frequent_skills(spark):
    star = build_example_star(spark)
    targets = create_df(
        spark, POSTINGS, [{"job_id": 20}, {"job_id": 21, "job_title_short": "Chef"}]
    )
    assert_rows(
        suggest_skills(targets, star.postings, star.pairs),
        [(job_id, rank, 9 + rank) for job_id in (20, 21) for rank in (1, 2, 3)],
    )


def number_to_word(number: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05d}")


def test_title_classifier_handles_high_cardinality_labels(spark):
    rows = [
        {
            "job_id": n,
            "job_title_short": f"Title {n % 300}",
            "job_title_long": number_to_word(n % 300),
        }
        | {"job_posted_date": datetime(2023 if n < 900 else 2025, 1, 1)}
        for n in range(1200)
    ]
    postings = create_df(spark, POSTINGS, rows)
    pairs = create_df(spark, PAIRS, [])
    predictions = predict_titles(postings, pairs, queries.TRAIN_BEFORE)
    assert predictions.filter("predicted_title = job_title_short").count() == 300


def test_salary_model_learns_rare_tokens_and_ignores_non_finite_salaries(spark):
    samples = [
        (f"{number_to_word(n % 1500)} {number_to_word(n // 2 % 1500)}", 50_000.0)
        for n in range(6000)
    ]
    samples += [("rare", 400_000.0)] * 4 + [
        (number_to_word(1), inf),
        (number_to_word(1), nan),
    ]
    samples += [("rare", None), (number_to_word(1), None)]
    rows = [
        {"job_id": n, "job_title_long": title, "salary_year_avg": salary}
        | {"job_posted_date": datetime(2023, 1, 1)}
        for n, (title, salary) in enumerate(samples)
    ]
    postings = create_df(spark, POSTINGS, rows)
    pairs = create_df(spark, PAIRS, [])
    estimates = estimate_salaries(postings, pairs, queries.TRAIN_BEFORE)
    rare_estimate, common_estimate = (
        row.estimated_salary for row in estimates.orderBy("job_id").collect()
    )
    assert rare_estimate > 150_000 and 49_000 < common_estimate < 51_000
