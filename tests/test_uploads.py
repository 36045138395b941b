"""CSV uploads: quoted commas, short lines and files without rows.  All bodies are made up."""

import os
from datetime import datetime

import pytest

from cohortlab.functions.columns import long_form
from cohortlab.operators.logistic import univariate_logit, univariate_logit_long
from cohortlab.plans import inputs, upload_jobs
from cohortlab.sources import uploads

DAY = datetime(2024, 1, 1)


def _listing(spark, *files):
    return spark.createDataFrame([(name, DAY, len(body), body) for name, body in files],
                                 uploads.LISTING_SCHEMA)


def test_cells_keep_their_text_and_bind_to_the_header(spark):
    files = _listing(spark, ("s1_HE.csv", 'roi,"x,y","say ""z"""\r\n1,"2,5", 3 \n\n2,,x\n3,7'),
                     ("empty_HE.csv", ""), ("header_HE.csv", "roi,x\n"))
    got = sorted((r["line"], r["column"], r["text"], r["number"])
                 for r in uploads.csv_values(files).collect())
    assert got == sorted([
        (1, "roi", "1", 1.0), (1, "x,y", '"2,5"', None), (1, 'say "z"', " 3 ", 3.0),
        (2, "roi", "2", 2.0), (2, "x,y", "", None), (2, 'say "z"', "x", None),
        (3, "roi", "3", 3.0), (3, "x,y", "7", 7.0), (3, 'say "z"', None, None)], key=lambda r: r[:2])


def test_subject_rows_take_the_region_of_their_line(spark):
    files = _listing(spark, ("s1_HE.csv", "a,roi,b\n0.5,4,NA\n#DIV/0!, 5 ,1e2\n"), ("s1_IHC.csv", "roi,a\n1,1\n"),
                     ("s2_HE.csv", "a,b\n1,2\n"))
    got = sorted(map(tuple, uploads.subject_rows(files).collect()), key=str)
    assert got == sorted([
        ("s1", "s1_HE.csv", 4, "a", 0.5), ("s1", "s1_HE.csv", 4, "b", None),
        ("s1", "s1_HE.csv", 5, "a", None), ("s1", "s1_HE.csv", 5, "b", 100.0),
        ("s2", "s2_HE.csv", None, "a", 1.0), ("s2", "s2_HE.csv", None, "b", 2.0)], key=str)


def test_folder_screen_follows_the_headers_of_the_latest_files(spark, tmp_path):
    # Made-up uploads: s1 was uploaded twice, s4 has no label, s5 no data line, the last is another stain.
    def upload(folder, name, body, day):
        path = tmp_path / folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(body)
        os.utime(path, (86_400 * day, 86_400 * day))

    upload("a", "s1_HE.csv", "roi,x\n1,99\n", 1)
    upload("b", "s1_HE.csv", 'roi,"x",y\n1,0,5\n2, 1 ,5\n3,0,NA\n4,0,5\n', 2)
    upload("a", "s2_HE.csv", "y,roi,x\n5,1,1\n5,2,1\n5,3,0\n5,4,1\n", 3)
    upload("a", "s4_HE.csv", "roi,x,w\n1,7,7\n", 3)
    upload("a", "s5_HE.csv", "roi,z\n", 3)
    upload("a", "s2_IHC.csv", "roi,v\n1,1\n", 3)
    subjects = spark.createDataFrame([("s1", 0, DAY), ("s2", 1, DAY), ("s2", 0, DAY), ("s4", None, DAY), ("s5", 1, DAY)],
                                     "subject_id string, label int, enrolled_at timestamp")
    found = {r.feature: r for r in upload_jobs.screen_upload_folder(spark, str(tmp_path), subjects).collect()}
    assert {f: (r.n, r.status, r.significant) for f, r in found.items()} == {
        "x": (8, "ok", False), "y": (7, "degenerate", False), "z": (0, "degenerate", False), "w": (0, "degenerate", False)}
    # Odds 3 to 1 where x is 1 and 1 to 3 where it is 0.
    assert found["x"].odds_ratio == pytest.approx(9.0, rel=1e-6)
    assert found["x"].p_value == pytest.approx(0.178457, abs=1e-6)


def test_long_and_wide_fits_agree(spark, mid_dir):
    rows = inputs.labelled(spark, mid_dir)
    names = inputs.features_of(rows)[:6] + ["scanner_gain"]
    wide = {r.feature: r for r in univariate_logit(rows, names).collect()}
    long = {r.feature: r for r in univariate_logit_long(long_form(rows, ["label"], names)).collect()}
    assert wide.keys() == long.keys()
    for name, r in wide.items():
        assert long[name].status == r.status
        if r.status == "ok":
            assert (long[name].n, long[name].z, long[name].coefficient) == pytest.approx((r.n, r.z, r.coefficient), rel=1e-6)
