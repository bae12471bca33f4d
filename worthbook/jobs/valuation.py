"""Valuation job that reads client, asset and quote files and writes the client report."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from worthbook.model import Book, Rates, Terms
from worthbook.operators.report import client_report
from worthbook.sources import csv_files, json_files
from worthbook.sources.config import read_rates
from worthbook.sources.csv_files import ASSET_FILES, INVESTOR_FILES, REPORT_FILES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputFiles:
    """Paths to the three inputs, each a file or a directory.

    Source files have one record per line. Set ``multiline_names`` for client files exported or
    generated by this library if names may contain line breaks.
    """

    clients: str
    assets: str
    stocks: str
    multiline_names: bool = False

    @classmethod
    def within(cls, folder: str, multiline_names: bool = False) -> InputFiles:
        """Return the default layout: ``clients``, ``assets`` and ``stocks`` under ``folder``."""
        return cls(
            f"{folder}/clients", f"{folder}/assets", f"{folder}/stocks", multiline_names
        )

    def read_clients(self, spark: SparkSession) -> DataFrame:
        read_fn = (
            csv_files.read_written_csv if self.multiline_names else csv_files.read_csv
        )
        return read_fn(spark, self.clients, INVESTOR_FILES)

    def read(self, spark: SparkSession) -> Book:
        return Book(
            self.read_clients(spark),
            csv_files.read_csv(spark, self.assets, ASSET_FILES),
            json_files.read_quotes(spark, self.stocks),
        )


def run_valuation(
    spark: SparkSession,
    inputs: InputFiles,
    output_path: str,
    as_of: date | None = None,
    config_path: str | None = None,
) -> None:
    """Value the book on ``as_of`` (default: today) using the JSON rates file at ``config_path``.

    The report overwrites any complete or partial output from a previous run in ``output_path``.
    Spark's ``_SUCCESS`` marker indicates that the write completed.
    """
    terms = Terms(
        as_of or date.today(),
        read_rates(spark, config_path) if config_path else Rates(),
    )
    log.info("valuation as of %s started with %s", terms.as_of, terms.rates)
    csv_files.write_csv(
        client_report(inputs.read(spark), terms), output_path, REPORT_FILES
    )
    log.info(
        "valuation as of %s finished; the report is in %s", terms.as_of, output_path
    )
