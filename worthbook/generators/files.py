"""Write synthetic input files for the valuation job. Each writer returns its row count."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from worthbook.generators import datasets
from worthbook.model import ASSET_CLASSES
from worthbook.sources.csv_files import ASSET_FILES, INVESTOR_FILES, write_csv
from worthbook.sources.json_files import write_quotes

log = logging.getLogger(__name__)


def write_client_files(
    names: DataFrame, surnames: DataFrame, count: int, seed: int, output_dir: str
) -> int:
    """Write ``count`` clients as CSV. Leaves ``output_dir`` untouched if there are too few names."""
    write_csv(
        datasets.generate_clients(names, surnames, count, seed),
        output_dir,
        INVESTOR_FILES,
    )
    return _log_row_count(count, "clients", output_dir)


def write_quote_files(
    spark: SparkSession,
    days: int,
    as_of: date,
    seed: int,
    output_dir: str,
    news: Sequence[str] = datasets.NEWS,
) -> int:
    """Write quotes for the ``days`` ending on ``as_of`` as JSON arrays, newest first."""
    write_quotes(datasets.generate_quotes(spark, days, as_of, seed, news), output_dir)
    return _log_row_count(days, "quotes", output_dir)


def write_asset_files(
    investors: DataFrame,
    stocks: DataFrame,
    count: int,
    as_of: date,
    seed: int,
    output_dir: str,
    classes: Sequence[str] = ASSET_CLASSES,
) -> int:
    """Write ``count`` assets as CSV. Leaves ``output_dir`` untouched if either input is empty."""
    assets = datasets.generate_assets(investors, stocks, count, as_of, seed, classes)
    write_csv(assets, output_dir, ASSET_FILES)
    return _log_row_count(count, "assets", output_dir)


def _log_row_count(count: int, dataset_name: str, output_dir: str) -> int:
    log.info("wrote %d %s to %s", count, dataset_name, output_dir)
    return count
