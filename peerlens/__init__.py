"""Benchmark countries against their peers on annual indicators, with PySpark."""

from peerlens.star import Star
from peerlens.study import SeriesSpec, Study

__all__ = ["SeriesSpec", "Star", "Study"]
