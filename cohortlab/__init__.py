"""cohortlab: feature screening, factor analysis and subject-aware model
validation for wide cohort tables, expressed as Spark DataFrame jobs.

A cohort is a table of observations (many rows per subject, each with numeric
features) plus a subject sheet carrying a binary label.  The library cleans and
labels such tables, screens features by correlation, univariate significance and
L1 selection, reduces them with exploratory factor analysis, and validates
sparse logistic models with subject-disjoint folds, noise augmentation, ROC
analysis, bootstrap intervals and scoring of external cohorts.

Every operator is a plain function from DataFrames to DataFrames.  Work that
grows with the number of rows runs on the cluster; only summaries bounded by the
number of features or folds (p x p moment matrices, model coefficients) reach
the driver.
"""

__all__ = ["session"]
