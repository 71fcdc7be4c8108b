"""Unoptimised pure-Python reference implementations used to verify job output."""

from tests.plain import model_jobs, scoring_jobs, series_jobs, sheet_jobs
from tests.plain.expectations import EXPECTED

__all__ = ["EXPECTED", "model_jobs", "scoring_jobs", "series_jobs", "sheet_jobs"]
