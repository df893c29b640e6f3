"""Tables named by configuration, so that a job runs on any store."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.reshape import quote_name


@dataclass(frozen=True)
class Source:
    """Anything ``spark.read`` can load: a format with its options, and a path
    unless the options say where the data lies."""
    format: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load(self.path)


class MissingColumns(ValueError):
    """The stored table lacks columns of the rows to write."""


@dataclass(frozen=True)
class CatalogTable:
    """A table of the session's catalog, stored under ``path`` if it is given
    and has to be created."""
    name: str
    path: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def replace_rows(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of the table's rows and keep its definition.

        The first write defines the table.  Later, columns that the rows lack
        are NULL, and a column that the table lacks is an error: it needs a
        decision by the table's owner."""
        spark = rows.sparkSession
        if not spark.catalog.tableExists(self.name):
            rows.limit(0).write.format("parquet").saveAsTable(self.name, path=self.path)
        columns = spark.table(self.name).schema
        extra = sorted(set(rows.columns) - set(columns.names))
        if extra:
            raise MissingColumns(f"{self.name} lacks the columns {', '.join(extra)}")
        rows.select(*[(F.col(quote_name(c.name)) if c.name in rows.columns else F.lit(None)).cast(c.dataType).alias(c.name)
                      for c in columns]).write.insertInto(self.name, overwrite=True)
