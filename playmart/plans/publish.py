"""Publish six reports: the three business queries, each run against both data models."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.reports.business import REPORTS, Report
from playmart.schemas import normalized, warehouse
from playmart.session import run_concurrently
from playmart.sources.files import SharedPath, write_parquet
from playmart.sources.tables import TableFolder


def publish_reports(
    spark: SparkSession, tables_dir: str, warehouse_dir: str, reports_dir: str
) -> dict[str, DataFrame]:
    """Write each report as plain Parquet to a directory named after it and return them by name.

    A report is written to a staging directory and replaces the previous version only once it is
    complete. Previous versions are archived under ``_editions``.
    """
    tables = {
        **TableFolder(spark, tables_dir).read_all(normalized.ALL),
        **TableFolder(spark, warehouse_dir).read_all(warehouse.ALL),
    }
    reports_root = SharedPath(spark, reports_dir)
    timestamp = f"{datetime.now():%Y%m%d%H%M%S%f}"

    def publish_report(report: Report) -> tuple[str, DataFrame]:
        output_dir = reports_root / report.name
        versions_dir = reports_root / "_editions" / report.name
        staging_dir = versions_dir / f"draft-{timestamp}"
        write_parquet(report.answer(tables), staging_dir)
        if output_dir.exists():
            output_dir.rename(versions_dir / f"until-{timestamp}")
        staging_dir.rename(output_dir)
        return report.name, spark.read.schema(report.spec.ddl).parquet(str(output_dir))

    return dict(
        run_concurrently(spark, (partial(publish_report, report) for report in REPORTS))
    )
