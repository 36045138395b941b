"""Operators and jobs against values worked out apart from the library.  All inputs are made up."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import cohort, factors, metrics, prepare, profile, sampling, screening
from cohortlab.operators.logistic import LogisticModel, model_from_weights, weights_table
from cohortlab.operators.permutation import permutation_levels
from cohortlab.plans import (cohort_jobs, comparison_jobs, factor_jobs, ingest_jobs, saved_model_jobs, screen_jobs,
                             subject_jobs)
from cohortlab.sources import clinical_xml


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame(
        [(1, "s1", 2.0, 5, "x", None), (2, "s1", math.nan, 6, None, None), (3, "s2", 4.0, 7, "y", None)],
        "row_id long, subject_id string, `a.b` double, count int, note string, empty double")


def test_projections(regions):
    assert prepare.numeric_features(regions).columns == ["row_id", "subject_id", "a.b", "count", "empty"]
    chosen = prepare.select_features(regions, ["a.b"], keep=["subject_id"])
    assert chosen.columns == ["subject_id", "a.b"] and chosen.first()["a.b"] == 2.0


def test_table_profile_counts_nan_as_a_value(regions):
    found = {r["column"]: tuple(r)[1:] for r in profile.table_profile(regions).collect()}
    assert found["a.b"] == ("double", 3, 3, 6) and found["note"] == ("string", 2, 3, 6) and found["empty"] == ("double", 0, 3, 6)


def test_summaries_join_with_suffixes_and_tables_stack_by_name(spark, regions):
    other = spark.createDataFrame([("s1", 9.0, 1), ("s3", 8.0, 2)], "subject_id string, `a.b` double, new int")
    joined = cohort.join_summaries(prepare.select_features(regions, ["a.b"], ["subject_id"]), other, "subject_id")
    assert joined.columns == ["subject_id", "a.b_x", "a.b_y", "new"]
    assert sorted(tuple(r)[2:] for r in joined.collect()) == [(9.0, 1), (9.0, 1)]
    stacked = cohort.stack_tables([regions, other])
    assert stacked.count() == 5 and stacked.where("new IS NULL").count() == 3 and stacked.where("row_id IS NULL").count() == 2


def test_correlations_match_pandas(spark):
    rng = np.random.default_rng(1)
    values = pd.DataFrame(rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)), columns=["a.b", "c", "d"])
    values.iloc[rng.integers(0, 200, 20), 1] = np.nan
    want = values.corr()
    for r in screening.pairwise_correlations(spark.createDataFrame(values), list(values)).collect():
        assert r["r"] == pytest.approx(want.loc[r["feature_a"], r["feature_b"]], abs=1e-10)
        assert r["n"] == (values[r["feature_a"]].notna() & values[r["feature_b"]].notna()).sum()


def test_subject_holdout_and_row_folds(spark):
    rows = spark.createDataFrame([(i, f"s{i % 13}") for i in range(101)], "row_id long, subject_id string")
    sides = {(r["subject_id"], r["side"]) for r in sampling.holdout_subjects(rows).collect()}
    assert len(sides) == 13 and sum(side == "test" for _, side in sides) == 3
    folds = sampling.kfold_rows(rows, k=5)
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect()) == [20, 20, 20, 20, 21]
    again = sampling.kfold_rows(rows.repartition(7), k=5)
    assert sorted(map(tuple, folds.select("row_id", "fold").collect())) == sorted(map(tuple, again.select("row_id", "fold").collect()))


def test_noise_is_gaussian_independent_and_repeatable(spark):
    rows = spark.range(4000).select(F.col("id").alias("row_id"), F.lit(3.0).alias("a.b"), F.lit(None).cast("double").alias("c"),
                                    F.lit(5.0).alias("d"))
    made = sampling.augment_gaussian(rows, ["a.b", "c", "d"], copies=1, std=0.5)
    noisy = made.where("copy = 1").orderBy("row_id").toPandas()
    assert (made.where("copy = 0").toPandas()["d"] == 5.0).all() and noisy["c"].isna().all()
    noise = np.column_stack([noisy["a.b"] - 3.0, noisy["d"] - 5.0]) / 0.5
    assert np.abs(noise.mean(axis=0)).max() < 0.06 and np.abs(noise.std(axis=0) - 1).max() < 0.05
    assert abs(np.corrcoef(noise.T)[0, 1]) < 0.06
    # A normal draw lies within one deviation in 68.27 % of cases, and within two in 95.45 %.
    assert (np.abs(noise) < 1).mean() == pytest.approx(0.6827, abs=0.02)
    assert (np.abs(noise) < 2).mean() == pytest.approx(0.9545, abs=0.01)
    again = sampling.augment_gaussian(rows.repartition(5), ["a.b", "c", "d"], copies=1, std=0.5).where("copy = 1")
    assert (again.orderBy("row_id").toPandas()["d"] == noisy["d"]).all()


def test_bags_spread_a_hot_subject_before_they_meet(spark):
    rows = spark.range(3000).select(F.col("id").alias("row_id"), F.when(F.col("id") < 2900, "hot").otherwise("cold").alias(
        "subject_id"), F.lit(1).alias("label"), F.col("id").cast("double").alias("x"))
    bags = sampling.bag_average(rows, ["x"], bags=8)
    found = {(r["subject_id"], r["bag"]): (r["rows"], r["x"]) for r in bags.collect()}
    assert sorted(n for (s, _), (n, _) in found.items() if s == "hot") == [362] * 4 + [363] * 4
    assert sum(n * x for n, x in found.values()) == pytest.approx(2999 * 3000 / 2)


def test_adequacy_of_three_equally_related_features():
    # All correlations 0.5: the determinant is 0.5, and partial correlations are 1/3.
    R = np.full((3, 3), 0.5) + 0.5 * np.eye(3)
    found = factors.adequacy(R, 100)
    assert found["log_det"] == pytest.approx(math.log(0.5)) and found["df"] == 3 and not found["singular"]
    assert found["chi2"] == pytest.approx((99 - 11 / 6) * math.log(2))
    assert found["kmo_overall"] == pytest.approx(0.25 / (0.25 + 1 / 9))
    assert found["kmo_feature"] == pytest.approx([0.25 / (0.25 + 1 / 9)] * 3)


def test_factor_scores_are_regression_scores(spark):
    R = np.array([[1.0, 0.6], [0.6, 1.0]])
    loadings = np.array([[0.8], [0.7]])
    model = factors.given_loadings(["a.b", "c"], loadings, R, np.array([10.0, 1.0]), np.array([2.0, 0.5]))
    rows = spark.createDataFrame([(1, "s", 14.0, 0.5)], "row_id long, subject_id string, `a.b` double, c double")
    # z = (2, -1); inv(R) L = (0.8 - 0.42, 0.7 - 0.48) / 0.64.
    assert factors.factor_scores(rows, model).first()["factor_1"] == pytest.approx((2 * 0.38 - 0.22) / 0.64)
    # Posterior means: L' psi^-1 z / (1 + L' psi^-1 L) with psi = (0.36, 0.51).
    a, b = 0.8 / 0.36, 0.7 / 0.51
    posterior = factors.factor_scores(rows, model, weights=factors.posterior_weights(model)).first()["factor_1"]
    assert posterior == pytest.approx((2 * a - b) / (1 + 0.8 * a + 0.7 * b))


def test_external_cohort_is_scored_with_internal_statistics(spark, small_dir):
    found = {r["row_id"]: r for r in factor_jobs.project_external_cohort(spark, small_dir).collect()}
    external = pd.read_parquet(f"{small_dir}/external_observations.parquet").drop_duplicates("row_id").set_index("row_id")
    loadings = pd.read_parquet(f"{small_dir}/factor_loadings.parquet").set_index("feature")
    names = [f for f in loadings.index if f in external.columns]
    internal = pd.read_parquet(f"{small_dir}/observations.parquet").drop_duplicates("row_id")[names]
    internal = internal[np.isfinite(internal).all(axis=1)]
    weights = np.linalg.pinv(np.corrcoef(internal.T)) @ loadings.loc[names].to_numpy()
    complete = external[np.isfinite(external[names]).all(axis=1)]
    z = (complete[names] - internal.mean()) / internal.std(ddof=0)
    assert len(found) == len(complete) > 0
    for row_id, want in zip(complete.index, z.to_numpy() @ weights):
        assert [found[row_id][f"factor_{k}"] for k in range(1, 5)] == pytest.approx(want, abs=1e-6)


def test_weights_table_restores_the_model(spark):
    model = LogisticModel(("a.b", "c"), 0.5, (1.5, 0.0), (2.0, 3.0), (4.0, 1.0))
    table = weights_table(spark, model)
    assert [tuple(r) for r in table.collect()] == [("Intercept", 0.5, None, None), ("a.b", 1.5, 2.0, 4.0), ("c", 0.0, 3.0, 1.0)]
    assert model_from_weights(table) == model


def test_clinical_records_take_the_first_field_at_any_depth(spark):
    body = ('<e:export xmlns:e="urn:e" xmlns:c="urn:c"><c:patient><c:patient_id> s1 </c:patient_id><c:drugs><c:drug>'
            '<c:drug_name>one</c:drug_name></c:drug><c:drug><c:drug_name>two</c:drug_name></c:drug></c:drugs>'
            '<c:gender/></c:patient><c:patient><c:patient_id>s2</c:patient_id></c:patient></e:export>')
    files = spark.createDataFrame([("a.xml", body), ("b.xml", "<export><patient>")], "file_path string, body string")
    found = {(r["file_path"], r["record"]): r for r in clinical_xml.parse_records(files).collect()}
    good = sorted((k for k in found if not found[k]["rejected"]), key=str)
    assert [found[k]["patient_id"] for k in good] == [" s1 ", "s2"]
    assert (found[good[0]]["drug_name"], found[good[0]]["gender"], found[good[1]]["gender"]) == ("one", "", None)
    assert [k[0] for k in found if found[k]["rejected"]] == ["b.xml"]


@pytest.fixture(scope="module")
def study(mid_dir):
    """Labelled distinct regions and their feature names, by pandas."""
    rows = pd.read_parquet(f"{mid_dir}/observations.parquet").drop_duplicates("row_id")
    sheet = pd.read_parquet(f"{mid_dir}/subjects.parquet").dropna(subset=["label"])
    labels = sheet.sort_values(["enrolled_at", "label"], ascending=[True, False]).drop_duplicates("subject_id")
    rows = rows.merge(labels[["subject_id", "label"]], on="subject_id")
    names = list(rows.select_dtypes("float64").columns.drop("label", errors="ignore"))
    rows[names] = rows[names].where(np.isfinite(rows[names]))
    return rows, names


def test_screens_agree_with_pandas(spark, mid_dir, study):
    rows, names = study
    r = rows[names].corrwith(rows["label"].astype(float))
    kept = {f for f in names if abs(r[f]) > 0.2}
    report = screen_jobs.feature_correlation_report(spark, mid_dir).collect()
    assert {x["feature_a"] for x in report} == kept
    want = rows[sorted(kept)].corr()
    assert all(x["r"] == pytest.approx(want.loc[x["feature_a"], x["feature_b"]], abs=1e-8) for x in report)
    significant = {x["feature"]: x["p_value"] for x in screen_jobs.screen_significance(spark, mid_dir).collect()}
    assert all(p < 0.05 for p in significant.values())
    # With hundreds of rows the Wald test is close to the correlation's own.
    n = rows[names].notna().sum()
    clear = {f for f in names if abs(r[f]) * math.sqrt(n[f]) > 2.5}
    assert clear <= set(significant) <= {f for f in names if abs(r[f]) * math.sqrt(n[f]) > 1.5}
    both = {x["feature"]: x["r"] for x in screen_jobs.screen_two_stage(spark, mid_dir).collect()}
    assert both == pytest.approx({f: r[f] for f in kept & set(significant)}, abs=1e-9)


def test_subject_means_and_coverage(spark, mid_dir, study):
    rows, names = study
    want = rows[names].fillna(0.0).groupby(rows["subject_id"]).mean()
    found = cohort_jobs.subject_mean(spark, mid_dir).toPandas().set_index("subject_id")
    assert sorted(found.index) == sorted(want.index)
    assert np.allclose(found.loc[want.index, names], want, rtol=1e-9)
    missing = {r["feature"]: r for r in cohort_jobs.screen_missing(spark, mid_dir).collect()}
    every = pd.read_parquet(f"{mid_dir}/observations.parquet").drop_duplicates("row_id")[names]
    rate = 1 - np.isfinite(every).mean()
    assert set(missing) == {f for f in names if rate[f] < 0.2}
    weights = pd.read_parquet(f"{mid_dir}/model_weights.parquet")["feature"]
    coverage = cohort_jobs.feature_coverage(spark, mid_dir).collect()
    assert {r["feature"] for r in coverage} == set(weights) - {"Intercept"}


def test_external_metrics_follow_the_chosen_scaling(spark, mid_dir):
    both = {r["scaling"]: r for r in saved_model_jobs.compare_external_scaling(spark, mid_dir).collect()}
    for scaling in ("training", "external"):
        found = {r["metric"]: r["value"] for r in saved_model_jobs.validate_external(spark, mid_dir, rescale=scaling).collect()}
        assert found == pytest.approx({m: both[scaling][m] for m in found}, abs=1e-12)
    with pytest.raises(ValueError, match="rescale"):
        saved_model_jobs.validate_external(spark, mid_dir, rescale="none")


def test_subtypes_use_the_latest_record(spark, mid_dir, study):
    records = ingest_jobs.extract_clinical_records(spark, mid_dir).toPandas()
    files = pd.read_parquet(f"{mid_dir}/clinical_records.parquet")[["file_path", "modified_at"]]
    records = records.merge(files, on="file_path").sort_values(["modified_at", "file_path", "record"])
    records["key"] = records["patient_id"].str.strip().str.lower()
    latest = records.dropna(subset=["key"]).drop_duplicates("key", keep="last").set_index("key")
    subjects = study[0].drop_duplicates("subject_id")[["subject_id", "label"]]

    def subtype(subject):
        if subject.strip().lower() not in latest.index:
            return "unknown"
        er, pr, her2 = (str(latest.loc[subject.strip().lower(), f"{s}_status"]).strip().lower() for s in ("er", "pr", "her2"))
        return "triple_negative" if er == pr == her2 == "negative" else "her2_positive" if her2 == "positive" else "other"

    want = subjects["label"].astype(float).groupby(subjects["subject_id"].map(subtype)).agg(["count", "mean"])
    found = subject_jobs.subtype_performance(spark, mid_dir).collect()
    assert {r["subtype"]: (r["subjects"], r["response_rate"]) for r in found} == {
        k: (v["count"], pytest.approx(v["mean"])) for k, v in want.iterrows()}


def test_contributions_add_up_to_the_average_log_odds(spark, mid_dir):
    found = subject_jobs.explain_subjects(spark, mid_dir).toPandas()
    scored = saved_model_jobs.score_observations(spark, mid_dir).toPandas().dropna(subset=["probability"])
    odds = np.log(scored["probability"] / (1 - scored["probability"])).groupby(scored["subject_id"]).mean()
    weights = pd.read_parquet(f"{mid_dir}/model_weights.parquet").set_index("feature")["coefficient"]
    total = found.groupby("subject_id")["contribution"].sum() + weights["Intercept"]
    assert total.sort_index().to_dict() == pytest.approx(odds.to_dict(), abs=1e-6)
    for _, own in found.groupby("subject_id"):
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, len(own) + 1)) and own["contribution"].abs().is_monotonic_decreasing


def test_marker_groups_count_each_subject_once(spark, mid_dir):
    rows = subject_jobs.relate_factors_to_markers(spark, mid_dir).collect()
    scores = factor_jobs.factor_scores(spark, mid_dir).toPandas().groupby("subject_id").mean(numeric_only=True)
    records = subject_jobs.latest_records(spark, mid_dir).toPandas().set_index("_key")
    assert len(rows) == 12
    for r in rows:
        status = pd.Series({s: str(records[r["marker"]].get(s.strip().lower())).strip().lower() for s in scores.index})
        a, b = (scores.loc[status.index[status == kind], r["factor"]] for kind in ("positive", "negative"))
        assert (r["positives"], r["negatives"]) == (len(a), len(b))
        assert r["difference"] == pytest.approx(a.mean() - b.mean(), abs=1e-9)
        assert r["t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(a.var() / len(a) + b.var() / len(b)), rel=1e-6)


def test_welch_test_of_known_groups():
    # Groups 1, 2, 3 and 2, 4, 6: t = -2 / sqrt(1/3 + 4/3) with 2.94 degrees of freedom.
    t, p = metrics.welch_t_test((3, 2.0, 1.0), (3, 4.0, 4.0))
    assert t == pytest.approx(-1.5491933) and p == pytest.approx(0.2209, abs=2e-3)
    assert metrics.welch_t_test((1, 2.0, None), (3, 4.0, 4.0)) == (None, None)
    assert metrics.welch_t_test((3, 2.0, 0.0), (3, 4.0, 0.0)) == (None, None)


def test_stages_as_entered(spark):
    texts = ["IIA", " iib", "stage IIIA", "IV", "i", "II A", "V", "", None, "stage", "IIX"]
    found = spark.createDataFrame([(t,) for t in texts], "stage string").select(comparison_jobs.stage_number(F.col("stage")))
    assert [r[0] for r in found.collect()] == [2, 2, 3, 4, 1, 2, None, None, None, None, None]


def test_factor_comparison_is_a_paired_test_of_its_folds(spark, mid_dir):
    rows = comparison_jobs.compare_factor_model(spark, mid_dir).collect()
    folds, total = [r for r in rows if r["fold"] is not None], next(r for r in rows if r["fold"] is None)
    d = np.array([r["auc_factors"] - r["auc_features"] for r in folds if r["difference"] is not None])
    assert total["test_rows"] == sum(r["test_rows"] for r in folds) and total["difference"] == pytest.approx(d.mean())
    assert total["t"] == pytest.approx(d.mean() / (d.std(ddof=1) / math.sqrt(len(d))))


def test_sites_are_predicted_from_the_others(spark, mid_dir, study):
    rows, _ = study
    sheet = pd.read_parquet(f"{mid_dir}/subjects.parquet").sort_values(["enrolled_at", "site"]).drop_duplicates("subject_id")
    rows = rows.merge(sheet[["subject_id", "site"]], on="subject_id")
    names = list(pd.read_parquet(f"{mid_dir}/factor_loadings.parquet")["feature"])
    found = {r["site"]: r for r in comparison_jobs.validate_across_sites(spark, mid_dir).collect()}
    assert set(found) == set(rows["site"])
    for site, r in found.items():
        others = rows[rows["site"] != site]
        kept = [f for f in names if abs(others[f].corr(others["label"].astype(float))) > 0.2]
        own = rows[rows["site"] == site].dropna(subset=kept)
        assert (r["features"], r["test_rows"], r["subjects"]) == (len(kept), len(own), own["subject_id"].nunique())


def test_chance_levels_match_shuffled_labels(spark):
    rng = np.random.default_rng(8)
    label = np.repeat([0, 1], [25, 35])
    x = np.column_stack([label + rng.normal(size=60), rng.normal(size=60), np.full(60, 0.1), label + 3 * rng.normal(size=60)])
    x[::9, 1] = np.nan
    names = ["strong", "none", "flat", "a.b"]
    table = pd.DataFrame(x, columns=names).assign(subject_id=[f"s{i}" for i in range(60)], label=label)
    found = {r["feature"]: r for r in permutation_levels(spark.createDataFrame(table), names).collect()}
    again = permutation_levels(spark.createDataFrame(table).repartition(5), names).collect()
    assert {r["feature"]: r["p_family"] for r in again} == {f: r["p_family"] for f, r in found.items()}
    assert found["flat"]["r"] is None and found["flat"]["p_family"] is None and found["none"]["n"] == 53
    others = [n for n in names if n != "flat"]
    shuffled = []
    for _ in range(2000):
        y = pd.Series(rng.permutation(label).astype(float))
        shuffled.append([abs(table[n].corr(y)) for n in others])
    shuffled = np.array(shuffled)
    for i, name in enumerate(others):
        r = found[name]
        assert r["r"] == pytest.approx(table[name].corr(table["label"].astype(float)))
        assert r["p_value"] == pytest.approx((shuffled[:, i] >= abs(r["r"])).mean(), abs=0.05)
        assert r["p_family"] == pytest.approx((shuffled.max(axis=1) >= abs(r["r"])).mean(), abs=0.05)
        assert r["p_value"] <= r["p_family"]
