"""The list of reports, and the inputs that they share."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillstream.operators.facts import fact_transactions, fact_user_events
from tillstream.schemas import TRANSACTION_TOPIC, USER_TOPIC
from tillstream.sources.tables import read_table

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {}


def report(build: Report) -> Report:
    """List a report by its name. Its money, exact up to here, leaves as ``double`` for charts."""

    @wraps(build)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        result = build(spark, data_dir)
        money = [
            field.name
            for field in result.schema
            if isinstance(field.dataType, DecimalType)
        ]
        return result.withColumns({name: F.col(name).cast("double") for name in money})

    REPORTS[build.__name__] = run
    return run


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered transaction."""
    return read_table(spark, data_dir, TRANSACTION_TOPIC)


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered user event."""
    return read_table(spark, data_dir, USER_TOPIC)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the transaction fact."""
    return fact_transactions(transactions(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the activity fact."""
    return fact_user_events(user_events(spark, data_dir))
