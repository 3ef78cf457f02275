"""Migrate legacy gold tables that store monetary amounts as floating-point numbers."""

from pyspark.sql import SparkSession

from tillstream.schemas import FACTS
from tillstream.sources import folders
from tillstream.sources.gold import read_gold, write_gold


def migrate_gold(spark: SparkSession, source: str, gold: str) -> list[str]:
    """Copy facts from ``<source>/<table>/<batch>_transformed/`` into gold; return the batch ids.

    Amounts are rounded to cents and the dimensions are rebuilt. The source is not modified, and
    migrating a batch again overwrites it in gold.
    """
    existing_tables = [
        fact for fact in FACTS if folders.exists(spark, f"{source}/{fact}")
    ]
    facts = {fact: read_gold(spark, source, fact) for fact in existing_tables}
    if not facts:
        raise FileNotFoundError(f"{source} holds no fact table")
    if folders.qualify_path(spark, source) == folders.qualify_path(spark, gold):
        raise ValueError("Adopting a folder into itself would double its rows")
    return sorted(set().union(*write_gold(facts, gold).values()))
