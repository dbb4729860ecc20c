"""Raw input tables, read as Parquet with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retailstar import model


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by name with its fixed schema (no inference)."""
    return spark.read.schema(model.RAW_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw tables of one data folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def dim_product(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def dim_store(self) -> DataFrame:
        return self.table("dim_store")

    @property
    def dim_promotion(self) -> DataFrame:
        return self.table("dim_promotion")

    @property
    def fact_sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def fact_web_traffic(self) -> DataFrame:
        return self.table("fact_web_traffic")

    @property
    def customer_changes(self) -> DataFrame:
        return self.table("customer_changes")

    @property
    def product_changes(self) -> DataFrame:
        return self.table("product_changes")
