"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from cohortlab.plans import cohort_jobs, factor_jobs, saved_model_jobs, screen_jobs, split_jobs, subject_jobs

TABLES = ["subjects", "observations", "external_observations", "key_map", "model_weights",
          "factor_loadings"]

CASES = [
    (cohort_jobs.attach_labels, cohort_jobs.ATTACH_LABELS_SQL),
    (cohort_jobs.distinct_subjects, cohort_jobs.DISTINCT_SUBJECTS_SQL),
    (cohort_jobs.subject_labels, cohort_jobs.SUBJECT_LABELS_SQL),
    (cohort_jobs.match_slide_ids, cohort_jobs.MATCH_SLIDE_IDS_SQL),
    (cohort_jobs.filter_subjects, cohort_jobs.FILTER_SUBJECTS_SQL),
    (cohort_jobs.key_as_text, cohort_jobs.KEY_AS_TEXT_SQL),
    (cohort_jobs.coerce_area_text, cohort_jobs.COERCE_AREA_TEXT_SQL),
    (cohort_jobs.missing_profile, cohort_jobs.MISSING_PROFILE_SQL),
    (cohort_jobs.top_missing, cohort_jobs.TOP_MISSING_SQL),
    (cohort_jobs.degenerate_features, cohort_jobs.DEGENERATE_FEATURES_SQL),
    (screen_jobs.screen_correlation, screen_jobs.SCREEN_CORRELATION_SQL),
    (screen_jobs.rank_features, screen_jobs.RANK_FEATURES_SQL),
    (screen_jobs.tag_feature_themes, screen_jobs.TAG_FEATURE_THEMES_SQL),
    (saved_model_jobs.confusion_matrix, saved_model_jobs.CONFUSION_MATRIX_SQL),
    (saved_model_jobs.classification_metrics, saved_model_jobs.CLASSIFICATION_METRICS_SQL),
    (saved_model_jobs.roc_auc, saved_model_jobs.ROC_AUC_SQL),
    (saved_model_jobs.score_observations, saved_model_jobs.SCORE_OBSERVATIONS_SQL),
    (saved_model_jobs.feature_importance, saved_model_jobs.FEATURE_IMPORTANCE_SQL),
    (saved_model_jobs.best_fold, saved_model_jobs.BEST_FOLD_SQL),
    (saved_model_jobs.compare_external_scaling, saved_model_jobs.COMPARE_EXTERNAL_SCALING_SQL),
    (subject_jobs.predict_subjects, subject_jobs.PREDICT_SUBJECTS_SQL),
    (subject_jobs.cohort_flow, subject_jobs.COHORT_FLOW_SQL),
    (subject_jobs.cohort_shift, subject_jobs.COHORT_SHIFT_SQL),
    (split_jobs.kfold_subjects, split_jobs.KFOLD_SUBJECTS_SQL),
    (split_jobs.fold_profile, split_jobs.FOLD_PROFILE_SQL),
    (split_jobs.leave_one_row_out, split_jobs.LEAVE_ONE_ROW_OUT_SQL),
    (split_jobs.leave_one_subject_out, split_jobs.LEAVE_ONE_SUBJECT_OUT_SQL),
    (factor_jobs.salient_variables, factor_jobs.SALIENT_LOADINGS_SQL),
    (factor_jobs.cross_loading_features, factor_jobs.CROSS_LOADING_FEATURES_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    def connect(folder):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con
    return connect


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, duck, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = job(spark, folder)
    expected = duck(folder).execute(sql)
    names = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    have = _rows(got.select(*names).collect())
    assert len(have) == len(want)
    assert have == want
