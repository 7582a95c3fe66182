"""Flag or remove references to given accounts in any table with user ID columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.operators.skew import add_membership_flags

_FLAG_COLUMNS = {"user_id": "by_account", "receiver_id": "to_account"}


def account_columns(df: DataFrame) -> list[str]:
    """Return the names of the account ID columns in ``df``."""
    return [name for name in _FLAG_COLUMNS if name in df.columns]


def flag_accounts(df: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Add ``by_account`` and ``to_account`` flags for ``account_ids``, which must be distinct."""
    flagged = add_membership_flags(
        df, account_ids, {name: _FLAG_COLUMNS[name] for name in account_columns(df)}
    )
    if "receiver_id" in df.columns:
        return flagged
    return flagged.withColumn("to_account", F.lit(False))


def exclude_accounts(df: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Drop rows whose user_id is in ``account_ids`` and set any matching receiver_id to null."""
    filtered = flag_accounts(df, account_ids).filter("NOT by_account")
    if "receiver_id" in df.columns:
        filtered = filtered.withColumn(
            "receiver_id", F.expr("if(to_account, NULL, receiver_id)")
        )
    return filtered.select(df.columns)
