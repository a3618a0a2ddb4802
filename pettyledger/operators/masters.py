"""Master lists (accounts, categories) and the register maintenance operations.

Each operation returns new DataFrames and leaves its inputs alone. Guards (a blank or taken
new name, removing the last account) are evaluated inside the plan as a one-row flag joined to
every row, so a refused change yields the unchanged tables without a separate driver round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Categories offered when no category master is stored.
DEFAULT_CATEGORIES = ["Office Supplies", "Local Travel", "Refreshments", "Internet Bill", "Repairs"]


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def derived_accounts(ledger: DataFrame) -> DataFrame:
    """Account master derived from the ledger when none is stored."""
    return distinct_values(ledger, "account")


def derived_categories(ledger: DataFrame) -> DataFrame:
    """Category master derived from the ledger plus the default categories."""
    spark = ledger.sparkSession
    defaults = spark.createDataFrame([(c,) for c in DEFAULT_CATEGORIES], "category string")
    return distinct_values(ledger, "category").unionByName(defaults).distinct()


def _names_frame(spark: SparkSession, names: Iterable[str | None], column: str) -> DataFrame:
    schema = T.StructType([T.StructField("_ord", T.IntegerType()), T.StructField(column, T.StringType())])
    return spark.createDataFrame(list(enumerate(names)), schema)


def register(master: DataFrame, names: Iterable[str | None], column: str) -> DataFrame:
    """Add trimmed, non-empty names not yet present (exact, case-sensitive comparison)."""
    from pettyledger.functions.text import clean_text
    spark = master.sparkSession
    incoming = (_names_frame(spark, names, column)
                .select(clean_text(column).alias(column))
                .where(F.col(column).isNotNull() & (F.col(column) != ""))
                .distinct())
    fresh = incoming.join(master.select(column), column, "left_anti")
    return master.select(column).unionByName(fresh)


def register_accounts(accounts: DataFrame, names: Iterable[str | None]) -> DataFrame:
    return register(accounts, names, "account")


def register_categories(categories: DataFrame, names: Iterable[str | None]) -> DataFrame:
    return register(categories, names, "category")


def rename_account(ledger: DataFrame, accounts: DataFrame, old: str, new: str) -> tuple[DataFrame, DataFrame]:
    """Rename ``old`` to the trimmed ``new`` in the master and every exactly matching entry.

    Refused (both tables returned unchanged) when the trimmed name is empty or already taken.
    """
    target = (new or "").strip()
    taken = accounts.agg(F.coalesce(F.max((F.col("account") == F.lit(target)).cast("int")), F.lit(0))
                         .alias("_taken"))
    allowed = F.lit(target != "") & (F.col("_taken") == 0)

    def renamed(df: DataFrame) -> DataFrame:
        out = df.crossJoin(F.broadcast(taken))
        out = out.withColumn("account", F.when(allowed & (F.col("account") == F.lit(old)), F.lit(target))
                             .otherwise(F.col("account")))
        return out.drop("_taken")
    return renamed(ledger), renamed(accounts)


def purge_account(ledger: DataFrame, accounts: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Delete ``name`` from the master and its exactly matching entries.

    Refused when it is the master's only account; null accounts and other spellings survive.
    """
    count = accounts.agg(F.count(F.lit(1)).alias("_n"))
    allowed = F.col("_n") > 1

    def purged(df: DataFrame) -> DataFrame:
        out = df.crossJoin(F.broadcast(count))
        out = out.where(~(allowed & F.col("account").eqNullSafe(F.lit(name))))
        return out.drop("_n")
    return purged(ledger), purged(accounts)
