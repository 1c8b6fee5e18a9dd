"""Resumable end-to-end pipeline from downloaded files to the report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators import loading, measures, views, wide
from peerlens.operators.quality import with_primary_key
from peerlens.primitives.grouping import union_all
from peerlens.schemas import FLAT_MART, STAGED_LINES
from peerlens.session import run_concurrently
from peerlens.sources import seeds
from peerlens.sources.inputs import fingerprint_tables, read_table
from peerlens.sources.tsv import read_lines_with_header
from peerlens.sources.warehouse import Table, Warehouse
from peerlens.star import Star
from peerlens.study import DEFAULT_STUDY, HEADLINE_SERIES, STAGED_DATASETS, Study


@dataclass(frozen=True)
class RefreshPipeline:
    """Idempotent refresh stages. Each overwrites its table, so reruns cannot duplicate rows.

    With a ``run_id``, a stage is skipped if its table was last written under the same id. With
    ``by_header``, lines include their header years and are mapped by year instead of position.
    """

    warehouse: Warehouse
    run_id: str = ""
    study: Study = DEFAULT_STUDY
    by_header: bool = False

    def stage(self, lines: DataFrame) -> DataFrame:
        """Write the downloaded lines to one staging table per dataset, and return their union."""

        def stage_dataset(dataset: str) -> DataFrame:
            table = self.warehouse.table(f"stg_{dataset}", STAGED_LINES)
            return self._store(table, lambda: lines.where(F.col("dataset") == dataset))

        jobs = [partial(stage_dataset, dataset) for dataset in STAGED_DATASETS]
        return union_all(run_concurrently(self.warehouse.spark, *jobs))

    def build_star(
        self, lines: DataFrame, countries: DataFrame, indicators: DataFrame
    ) -> Star:
        """Write staging, both dimensions and then the fact table; fail on a primary key violation."""
        staging, countries, indicators = run_concurrently(
            self.warehouse.spark,
            partial(
                self.stage, wide.stage_by_header(lines) if self.by_header else lines
            ),
            partial(self._store_dimension, "dim_country", countries, "country_code"),
            partial(
                self._store_dimension, "dim_indicator", indicators, "indicator_code"
            ),
        )
        if self.by_header:
            load_fact = partial(loading.load_by_header, lines, indicators, countries)
        else:
            load_fact = partial(
                loading.load_series, staging, HEADLINE_SERIES, countries
            )
        return Star(
            self._store(self.warehouse.fact, load_fact),
            countries,
            indicators,
            self.study,
        )

    def run(
        self, lines: DataFrame, countries: DataFrame, indicators: DataFrame
    ) -> DataFrame:
        """Build the star schema, publish the views and flat mart, and return headline metrics."""
        star = self.build_star(lines, countries, indicators)
        mart = self.warehouse.table("flat_mart", FLAT_MART)
        run_concurrently(
            self.warehouse.spark,
            partial(views.register, star),
            partial(self._store, mart, partial(loading.flat_mart, star)),
        )
        return measures.compute_yearly_comparison(star)

    def _store_dimension(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        return self._store(
            self.warehouse.table(name), partial(with_primary_key, rows, key)
        )

    def _store(self, table: Table, make_rows: Callable[[], DataFrame]) -> DataFrame:
        if not (self.run_id and table.last_label() == self.run_id):
            table.write(make_rows(), label=self.run_id)
        return table.read()


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        wide.stage(read_table(spark, data_dir, "tsv_files")),
        read_table(spark, data_dir, "dim_country"),
        read_table(spark, data_dir, "dim_indicator"),
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the staging, dimension and fact tables from downloads, and return the fact table."""
    return (
        RefreshPipeline(Warehouse(spark, out_dir))
        .build_star(*_read_inputs(spark, data_dir))
        .fact
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run or resume the full pipeline, from the downloads to the focus country's gap report.

    The run id is a fingerprint of the input files, so no stage is skipped if the input changes.
    """
    inputs = _read_inputs(spark, data_dir)
    return RefreshPipeline(
        Warehouse(spark, out_dir), fingerprint_tables(spark, *inputs), study
    ).run(*inputs)


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run a full refresh from raw TSV files, using the built-in European Union dimensions.

    The data directory only needs ``emissions/*.tsv`` and ``renewables/*.tsv``. Years are read
    from each file's header. Where files overlap, the most recently modified takes precedence.
    """
    lines = union_all(
        read_lines_with_header(spark, data_dir, dataset) for dataset in STAGED_DATASETS
    )
    pipeline = RefreshPipeline(
        Warehouse(spark, out_dir),
        fingerprint_tables(spark, lines),
        study,
        by_header=True,
    )
    return pipeline.run(
        lines, seeds.eu_countries(spark), seeds.headline_indicators(spark)
    )
