"""Streaming jobs that process all available files in the data directory and then stop.

Rerun a job with the same ``out_dir`` to process only new files. To run one continuously, call
``start(stream, every=...)`` on its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.sources.inputs import read_star, read_table, stream_table
from peerlens.sources.warehouse import Warehouse
from peerlens.streaming.downloads import DownloadedFactSink
from peerlens.streaming.monitoring import RevisionActivitySink, RevisionAlertsSink
from peerlens.streaming.revised_fact import FocusGapSink, RevisedFactSink
from peerlens.study import DEFAULT_STUDY, Study


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the latest downloads into a fact table of the headline indicators."""
    sink = DownloadedFactSink(
        Warehouse(spark, out_dir), read_table(spark, data_dir, "dim_country")
    )
    return sink.catch_up(stream_table(spark, data_dir, "tsv_files"))


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the revision feed into a stored copy of the fact table."""
    fact_df = read_table(spark, data_dir, "fact_indicator_value")
    sink = RevisedFactSink(Warehouse(spark, out_dir), fact_df)
    return sink.catch_up(stream_table(spark, data_dir, "value_revisions"))


def stream_focus_gap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update the focus country's gap to the member mean from the revision feed."""
    sink = FocusGapSink(Warehouse(spark, out_dir), read_star(spark, data_dir, study))
    return sink.catch_up(stream_table(spark, data_dir, "value_revisions"))


def stream_revision_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily revision counts for detecting volume spikes, outages and late data."""
    sink = RevisionActivitySink(Warehouse(spark, out_dir))
    return sink.catch_up(stream_table(spark, data_dir, "value_revisions"))


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record alerts for revisions that change a value by more than 10%."""
    fact_df = read_table(spark, data_dir, "fact_indicator_value")
    sink = RevisionAlertsSink(Warehouse(spark, out_dir), fact_df)
    return sink.catch_up(stream_table(spark, data_dir, "value_revisions"))
