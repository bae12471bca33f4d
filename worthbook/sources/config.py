"""JSON configuration for daily rates, and metadata recording a stored table's valuation terms."""

from __future__ import annotations

import json
from dataclasses import asdict, fields
from decimal import Decimal

from pyspark.sql import SparkSession

from worthbook.model import Rates, Terms
from worthbook.sources.storage import read_or_create_marker, read_text, write_text


def read_rates(spark: SparkSession, path: str) -> Rates:
    """Read rates from a JSON object. Missing or null rates use their defaults.

    Unknown keys raise an error so that a misspelled rate is not silently ignored.
    """
    config = json.loads(read_text(spark, path), parse_float=Decimal)
    if not isinstance(config, dict):
        raise ValueError(f"{path} must hold a JSON object of rates")
    unknown_keys = config.keys() - {field.name for field in fields(Rates)}
    if unknown_keys:
        raise ValueError(
            f"{path} names unknown rates: {', '.join(sorted(unknown_keys))}"
        )
    return Rates(**{name: rate for name, rate in config.items() if rate is not None})


def write_rates(spark: SparkSession, rates: Rates, path: str) -> None:
    """Write rates in the JSON format that ``read_rates`` expects."""
    write_text(spark, path, json.dumps(asdict(rates), default=float, indent=2) + "\n")


def pin_terms(spark: SparkSession, folder: str, terms: Terms) -> None:
    """Record the valuation terms of the table in ``folder``, and raise if later terms differ.

    Incremental per-client updates could otherwise mix values from different valuation dates.
    """
    requested = json.dumps(
        {"as_of": terms.as_of.isoformat(), **asdict(terms.rates)}, default=float
    )
    pinned = read_or_create_marker(spark, f"{folder}/terms.json", requested)
    if pinned != requested:
        raise ValueError(
            f"{folder} is valued on {pinned} and cannot be updated on {requested}"
        )
