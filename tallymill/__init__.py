"""Product analytics on Spark: cohorts, experiments, text, churn and monthly reporting."""

__version__ = "0.1.0"
