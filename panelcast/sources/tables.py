"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its schema, never inferred, so that codes and
periods stay text and a type change in a delivered file fails loudly at the
scan instead of silently casting later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sales_feed": _schema(
        ("source_file", S), ("received_at", TS), ("year", S), ("month", S), ("quarter", S),
        ("province", S), ("city", S), ("county", S), ("hospital_name", S), ("packcode", S),
        ("prd_desc", S), ("price", D), ("volume", D), ("value", D)),
    "coded_feed": _schema(
        ("sale_month", S), ("facility_code", S), ("pfc", S), ("unit", D), ("value", D)),
    "city_feed": _schema(
        ("sale_date", S), ("period", S), ("name", S), ("pfc", S), ("unit", D), ("value", D)),
    "outlet_universe": _schema(
        ("facility_code", S), ("province", S), ("city", S), ("district", S),
        ("facility_name", S), ("alt_name", S), ("population", D), ("drug_revenue", D)),
    "prior_delivery": _schema(
        ("market", S), ("quarter", S), ("province", S), ("city", S), ("product", S),
        ("pack_id", S), ("units", D), ("sales", D)),
    "pack_master": _schema(
        ("pack_id", S), ("corp_id", S), ("corp_desc", S), ("mnf_type", S), ("mnf_type_desc", S),
        ("mnf_desc", S), ("atc4_code", S), ("nfc123_code", S), ("prd_desc", S), ("pck_desc", S),
        ("molecule_desc", S)),
    "pack_legacy": _schema(
        ("pack_id", S), ("nfc123_code", S), ("corp_id", S), ("corp_desc", S), ("atc4_code", S),
        ("prd_desc", S), ("pck_desc", S)),
    "pack_molecules": _schema(("pack_id", S), ("molecule_id", L), ("molecule_desc", S)),
    "market_packs": _schema(("pack_id", S), ("market", S)),
    "pack_dosage": _schema(("pack_id", S), ("pack_size", D), ("dose", D)),
    "city_strata": _schema(("city", S), ("district", S), ("segment", I), ("tier", I)),
    "audit_quarters": _schema(
        ("pack_id", S), ("atc4_code", S), ("molecule_desc", S), ("prd_desc", S), ("pck_desc", S),
        ("corp_desc", S),
        *[(f"{m}_{y}q{q}", D)
          for y in (2018, 2019, 2020) for q in (1, 2, 3, 4) if (y, q) <= (2020, 3)
          for m in ("units", "value")]),
}

# Tables whose size does not grow with the sales volume: product and market
# masters, dosage, city strata. Only these are broadcast by hint; everything
# else is left to the optimiser's measured-size rule.
FIXED_TABLES = frozenset({"pack_master", "pack_legacy", "pack_molecules", "market_packs",
                          "pack_dosage", "city_strata", "audit_quarters"})


class Tables:
    """Lazily read input tables from one folder, ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
