"""Cross-validation over many folds, screens that keep no feature, and repeated merges."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import validation
from cohortlab.operators.logistic import ModelSpec
from cohortlab.operators.validation import cross_validate
from cohortlab.plans import cohort_jobs, validation_jobs
from cohortlab.session import run_path


@pytest.fixture(scope="module")
def rows(spark):
    made_up = [(i, f"s{i % 7}", (i * 5 % 11 > 4) + 0, float(i * 5 % 11) + (i % 3), float(i % 4))
               for i in range(70)]
    return spark.createDataFrame(made_up, "row_id long, subject_id string, label int, x double, `y.z` double")


def test_blocks_of_folds_do_not_change_predictions(rows, monkeypatch):
    def run():
        cv = cross_validate(rows, ["x", "y.z"], "subject_id", keep=())
        return cv.models, {r["row_id"]: r["probability"] for r in cv.predictions.collect()}
    models, whole = run()
    monkeypatch.setattr(validation, "FOLD_BLOCK", 3)
    block_models, blocks = run()
    assert sorted(models) == sorted(block_models) == [f"s{i}" for i in range(7)]
    assert len(whole) == 70 and blocks == pytest.approx(whole, abs=1e-6)


def test_folds_whose_training_side_lacks_a_label_are_skipped(spark):
    one_positive = spark.createDataFrame([(i, f"s{i % 3}", int(i % 3 == 0), float(i)) for i in range(9)],
                                         "row_id long, subject_id string, label int, x double")
    cv = cross_validate(one_positive, ["x"], "subject_id", keep=(), skip_one_class=True, keep_models=False)
    assert {r["subject_id"] for r in cv.predictions.collect()} == {"s1", "s2"} and not cv.models


@pytest.mark.parametrize("job, n_rows", [
    (validation_jobs.theme_report, 0), (validation_jobs.evaluate_holdout, 2),
    (validation_jobs.evaluate_kfold, 5), (validation_jobs.compare_augmentation, 6),
    (validation_jobs.evaluate_leave_one_out, 1)])
def test_a_screen_may_keep_no_feature(spark, small_dir, job, n_rows):
    assert len(job(spark, small_dir, threshold=0.99).collect()) == n_rows


def test_a_second_merge_keeps_the_subject_table(spark, small_dir, mid_dir):
    table = run_path(spark, "lasting-subjects")
    first = {r["subject_id"] for r in cohort_jobs.upsert_subjects(spark, small_dir, table).collect()}
    again = cohort_jobs.upsert_subjects(spark, small_dir, table)
    assert {r["subject_id"] for r in again.collect()} == first and again.count() == len(first)
    more = {r["subject_id"] for r in spark.read.parquet(f"{mid_dir}/subjects.parquet").collect()}
    merged = cohort_jobs.upsert_subjects(spark, mid_dir, table)
    assert {r["subject_id"] for r in merged.collect()} == first | more and merged.count() == len(first | more)


def test_many_small_folds_are_predicted_as_by_scans(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Made-up subjects of 1 to 9 rows, and one with a tenth of the table; "flat" never varies.
    subject = np.append(np.repeat(np.arange(1200), rng.integers(1, 10, 1200)), np.full(600, 1200))
    x = rng.normal(size=(len(subject), 3)) * [1, 40, 0] + [0, 700, 0.1] + rng.normal(size=(1201, 1))[subject] * [1, 0, 0]
    label = (rng.random(len(x)) < 1 / (1 + np.exp(-x[:, 0]))).astype(int)
    table = pd.DataFrame(x, columns=["a.b", "c", "flat"]).assign(
        row_id=np.arange(len(x)), subject_id=[f"s{i}" for i in subject], label=label)
    frame = spark.createDataFrame(table).repartition(5)

    def run():
        found = cross_validate(frame, ["a.b", "c", "flat"], "subject_id", keep=(), skip_one_class=True, keep_models=False)
        return {r["row_id"]: r["probability"] for r in found.predictions.collect()}

    scanned = []
    monkeypatch.setattr(validation, "ModelSpec", lambda k, copies: scanned.append(k) or ModelSpec(k, copies))
    found, by_expansion = run(), len(scanned)
    monkeypatch.setattr(validation, "MANY_FOLDS", 10_000)
    assert found == pytest.approx(run(), abs=1e-6) and len(found) == len(x)
    # The pooled model and few folds, the large one among them, take scans.
    assert 2 <= by_expansion < 100
