"""Models that choose their features inside each fold, and leave-one-out, on numbers made up here."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import leave_one_out as loo
from cohortlab.operators.logistic import ModelSpec, fit_l1_batch
from cohortlab.operators.model_sets import Inputs, SharedRows, TrainingSet, train_correlations
from cohortlab.plans import factor_jobs, fold_jobs, summary_jobs

NAMES = ["a.b", "c d", "e", "flat"]


def table(seed=0, n=400):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) * [1, 50, 1, 0] + [0, 900, 3, 0.1]
    label = (rng.random(n) < 1 / (1 + np.exp(-x[:, 0]))).astype(int)
    x[rng.random((n, 4)) < 0.05] = np.nan
    x[rng.random((n, 4)) < 0.01] = np.inf
    return pd.DataFrame(x, columns=NAMES).assign(
        row_id=np.arange(n), subject_id=[f"s{i % 9}" for i in range(n)], label=label, fold=np.arange(n) % 5 + 1)


def test_training_correlations_leave_the_fold_out(spark):
    rows = table()
    found = train_correlations(spark.createDataFrame(rows), NAMES, "fold")
    for fold in range(1, 6):
        rest = rows[rows.fold != fold]
        for name in NAMES[:3]:
            ok = np.isfinite(rest[name])
            assert found[fold][name] == pytest.approx(np.corrcoef(rest[name][ok], rest.label[ok])[0, 1], abs=1e-12)
        assert found[fold]["flat"] is None


def results(spark, rows):
    sets = [TrainingSet(("a.b", "c d"), "fold", 1), TrainingSet(("c d", "e", "flat"), "fold", 2), TrainingSet(("e",), "fold", None)]
    shared = SharedRows(spark.createDataFrame(rows), NAMES, ["fold"])
    moments = shared.moments(sets)
    views = [Inputs.standardized(m) for m in moments]
    thetas = shared.fit(sets, views)
    return sets, moments, thetas, shared.score(sets[:2], views[:2], thetas[:2])


def test_models_with_own_features_match_separate_fits(spark):
    rows = table()
    sets, moments, thetas, scored = results(spark, rows)
    for s, m, theta in zip(sets, moments, thetas):
        names = list(s.features)
        own = rows[np.isfinite(rows[names]).all(axis=1) & (rows.fold != (s.fold or 0))]
        assert m.rows == len(own) and m.positives == own.label.sum()
        alone = fit_l1_batch(spark.createDataFrame(own), names, [ModelSpec()])[0]
        assert m.means == pytest.approx(alone.means, rel=1e-12)
        assert theta[:len(names) + 1] == pytest.approx([alone.intercept, *alone.coefficients], abs=1e-7)
        wanted = own[names].corr().to_numpy()
        assert m.correlation == pytest.approx(np.where(np.isfinite(wanted), wanted, np.eye(len(names))), abs=1e-9)
    tested = rows[np.isfinite(rows[["a.b", "c d"]]).all(axis=1) & (rows.fold == 1)]
    assert {r.row_id for r in scored.where("model = 0").collect()} == set(tested.row_id)


def test_a_folds_own_rows_never_change_its_model(spark):
    before, changed = table(), table()
    own = changed.fold == 1
    changed.loc[own, NAMES[:3]] = changed.loc[own, NAMES[:3]] * -1e9 + 7
    changed.loc[own, "label"] = 1
    assert results(spark, before)[2][0] == pytest.approx(results(spark, changed)[2][0], abs=1e-11)
    assert train_correlations(spark.createDataFrame(before), NAMES, "fold")[1] == \
        train_correlations(spark.createDataFrame(changed), NAMES, "fold")[1]


def test_every_row_is_predicted_by_a_model_of_the_others(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 2))
    rows = pd.DataFrame(x, columns=["a.b", "c"]).assign(
        subject_id=[f"s{i:02}" for i in range(30)], label=(x[:, 0] + rng.normal(size=30) > 0).astype(int))
    frame = spark.createDataFrame(rows)
    found = {r.subject_id: r.probability for r in loo.leave_one_out(frame, ["a.b", "c"]).collect()}
    assert len(found) == 30
    for i in (0, 7, 29):
        left_out = f"s{i:02}"
        model = fit_l1_batch(frame.where(F.col("subject_id") != left_out), ["a.b", "c"], [ModelSpec()], scale=False)[0]
        eta = model.intercept + x[i] @ model.coefficients
        assert found[left_out] == pytest.approx(1 / (1 + np.exp(-eta)), abs=1e-7)
    monkeypatch.setattr(loo, "SHARED_BYTES", 0)
    by_scans = {r.subject_id: r.probability for r in loo.leave_one_out(frame, ["a.b", "c"]).collect()}
    assert by_scans == pytest.approx(found, abs=1e-6)


def test_only_row_folds_share_subjects(spark, mid_dir):
    rows = fold_jobs.compare_splitters(spark, mid_dir).collect()
    totals = {}
    for r in rows:
        totals[r.splitter] = totals.get(r.splitter, 0) + r.test_rows
        assert (r.shared_subjects > 0) == (r.splitter == "rows")
    assert len(rows) == 15 and len(set(totals.values())) == 1
    for splitter in totals:
        own = sorted((r for r in rows if r.splitter == splitter), key=lambda r: r.fold)
        for flag, value in (("best_by_accuracy", "accuracy"), ("best_by_auc", "auc")):
            known = [r for r in own if r[value] is not None]
            assert [r.fold for r in own if r[flag]] == [max(known, key=lambda r: r[value]).fold]


@pytest.mark.parametrize("job, n_rows", [
    (fold_jobs.compare_screen_scope, 10), (fold_jobs.compare_splitters, 15), (fold_jobs.evaluate_factors_train_only, 5),
    (summary_jobs.evaluate_summaries_holdout, 1), (factor_jobs.evaluate_factors, 7),
    (factor_jobs.external_factor_validation, 7)])
def test_screens_that_keep_nothing_give_no_metrics(spark, small_dir, job, n_rows):
    rows = job(spark, small_dir, threshold=0.99).collect()
    assert len(rows) == n_rows
    for r in rows:
        assert r.asDict().get("auc") is None and r.asDict().get("value") is None


def test_summaries_without_a_kept_feature_stay_listed(spark, small_dir):
    rows = summary_jobs.evaluate_summaries_leave_one_out(spark, small_dir, threshold=0.999).collect()
    assert rows and all(r.probability is None and r.auc is None and r.label in (0, 1) for r in rows)
