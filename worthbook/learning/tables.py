"""Save and load DataFrame-backed models."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from worthbook.sources.tables import materialize_table


@dataclass(frozen=True)
class TableModel:
    """A model whose fields are all DataFrames, each stored as Parquet under its field name."""

    def save(self, folder: str) -> Self:
        """Write the model, and return the saved copy."""
        field_names = [field.name for field in fields(self)]
        return type(self)(
            *[
                materialize_table(getattr(self, name), f"{folder}/{name}")
                for name in field_names
            ]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            *[spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls)]
        )
