"""cohortlens: outcome analytics on labelled tables with Spark.

Profile data quality, summarise distributions and cohorts, test which
columns relate to an outcome, prepare features, train and evaluate
classifiers, and score whole tables into risk tiers, all as Spark
DataFrame and MLlib jobs.  Predicting which learners leave a course of
study is the worked configuration (see :mod:`cohortlens.presets`).
"""

__version__ = "0.1.0"
