"""All-time dashboard panels, updated incrementally without rescanning history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.dashboard import Panel, panel_entries, panel_order, tally
from tillstream.operators.facts import fact_transactions, fact_user_events
from tillstream.operators.ranking import top_k_per_group
from tillstream.schemas import TRANSACTION_TOPIC, USER_TOPIC
from tillstream.session import materialize, measure
from tillstream.sources.bucketed_table import BucketedTable
from tillstream.streaming.job import TableJob

_FACT_BUILDER_BY_TOPIC = {
    TRANSACTION_TOPIC: fact_transactions,
    USER_TOPIC: fact_user_events,
}


class LivePanels(TableJob):
    """Maintains ``(panel, position, label, value)`` for panels over one topic's fact table.

    The state store holds one sum per group, and a micro-batch emits only the sums it updated.
    These are ranked together with stored candidates: each panel's top K plus ``reserve`` extra
    rows. The candidates end in a cutoff row (``is_rim``) that no unlisted group outranks. The full
    state is read only when so many candidates drop below the cutoff that a panel cannot be filled.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str,
        panels: Sequence[Panel],
        reserve: int = 1000,
    ) -> None:
        super().__init__(spark, folder)
        self.topics = (topic,)
        self.panels = panels
        self.reserve = reserve

    def open_table(self, path: str) -> BucketedTable:
        schema = """panel string, position int, label string, value decimal(38, 2),
            size int, ascending boolean, is_rim boolean"""
        return BucketedTable(self.spark, path, schema)

    def prepare(self, records: DataFrame) -> DataFrame:
        return tally(_FACT_BUILDER_BY_TOPIC[self.topics[0]](records), self.panels)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        if epoch == 0:
            self.table.replace(self._shortlist(self._entries(batch_df)), epoch)
            return
        updates_df = materialize(batch_df)
        entries = self._entries(updates_df)
        stored_df = self.table.read(before=epoch).drop("position")
        is_updated = F.expr(
            "old.panel = new.panel AND old.label <=> new.label AND NOT old.is_rim"
        )
        unchanged_df = stored_df.alias("old").join(
            entries.alias("new"), is_updated, "left_anti"
        )
        candidates, metrics = measure(
            self._shortlist(entries.unionByName(unchanged_df)),
            short=F.bool_or(F.expr("is_rim AND position <= size")),
        )
        if metrics["short"]:
            candidates = self._shortlist(
                self._entries(self._all_sums(updates_df, epoch))
            )
        self.table.replace(candidates, epoch)

    def read(self) -> DataFrame:
        top_k_df = self.table.read().filter("position <= size")
        return top_k_df.select("panel", "position", "label", "value")

    def _entries(self, sums: DataFrame) -> DataFrame:
        return panel_entries(sums, self.panels).withColumn("is_rim", F.lit(False))

    def _shortlist(self, entries: DataFrame) -> DataFrame:
        max_rank = max(panel.size for panel in self.panels) + self.reserve + 1
        position = F.col("position")
        is_cutoff = F.col("is_rim") | (position == max_rank)
        cutoff = F.min(F.when(is_cutoff, position).otherwise(max_rank)).over(
            Window.partitionBy("panel")
        )
        return (
            top_k_per_group(
                entries, ["panel"], [*panel_order(), F.col("is_rim")], max_rank
            )
            .withColumn("end", cutoff)
            .filter(position <= F.col("end"))
            .withColumn("is_rim", position == F.col("end"))
        )

    def _all_sums(self, updates_df: DataFrame, epoch: int) -> DataFrame:
        """Return all sums from the previous micro-batch's state, with ``updates_df`` applied."""
        state_df = self.spark.read.format("statestore").load(
            self.progress, batchId=epoch - 1
        )
        previous_df = state_df.selectExpr(
            "key.tally", "key.label", "value.sum AS value", "0 AS age"
        )
        versions = previous_df.unionByName(updates_df.withColumn("age", F.lit(-1)))
        return versions.groupBy("tally", "label").agg(
            F.min_by("value", "age").alias("value")
        )
