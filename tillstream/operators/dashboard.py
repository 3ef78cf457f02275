"""Aggregations for the dashboard's seven KPI tiles and three charts.

All panels for a fact table come from one scan and one aggregation, :func:`tally`, followed by
:func:`rank`. The aggregation also runs on a stream, which keeps the live panels up to date.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.captions import format_kpi
from tillstream.functions.lookups import look_up
from tillstream.functions.money import net_revenue
from tillstream.operators.ranking import top_k_per_group
from tillstream.schemas import AMOUNT_SUM


@dataclass(frozen=True)
class Panel:
    """A panel showing the top or bottom ``size`` groups of a fact table by a summed measure."""

    name: str
    title: str
    measure: Literal["rows", "total", "revenue"]
    group: str | None
    caption: str | None = None
    size: int = 1
    ascending: bool = False

    @property
    def tally(self) -> str:
        """The key of the aggregate that this panel ranks. Panels may share an aggregate."""
        return f"{self.measure}/{self.group or 'all'}"


# Dashboard panel definitions, in display order.
SALES_TILES = (
    Panel("total_sales", "Total Sales", "total", None, "sales"),
    Panel("top_spender", "Top Spender", "total", "user_id", "spent"),
    Panel(
        "most_bought_product", "Most Bought Product", "rows", "product_name", "bought"
    ),
    Panel("top_country", "Top Buying Country", "rows", "country", "purchases"),
)
SALES_CHARTS = (
    Panel(
        "top_products", "Top 10 Products by Revenue", "revenue", "product_name", size=10
    ),
    Panel(
        "bottom_products",
        "10 Lowest Revenue Products",
        "revenue",
        "product_name",
        size=10,
        ascending=True,
    ),
)
ACTIVITY_TILES = (
    Panel("most_used_browser", "Most Used Browser", "rows", "browser", "used"),
    Panel("most_active_user", "Most Active User", "rows", "user_id", "events"),
    Panel("top_event_type", "Top Event", "rows", "event_type", "events"),
)
ACTIVITY_CHARTS = (
    Panel("top_event_types", "Top 10 Event Types", "rows", "event_type", size=10),
)

SALES_PANELS = SALES_TILES + SALES_CHARTS
ACTIVITY_PANELS = ACTIVITY_TILES + ACTIVITY_CHARTS


def tally(fact: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Sum each panel's measure by its grouping column and return ``(tally, label, value)``."""
    measures = {panel.measure for panel in panels}
    if "revenue" in measures:
        fact = fact.withColumn("revenue", net_revenue())
    value_type = "bigint" if measures == {"rows"} else AMOUNT_SUM.simpleString()
    stack_exprs = dict.fromkeys(
        f"'{panel.tally}', string({panel.group or 'NULL'}), CAST({panel.measure} AS {value_type})"
        for panel in panels
    )
    return (
        fact.withColumn("rows", F.lit(1))
        .selectExpr(
            f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (tally, label, value)"
        )
        .groupBy("tally", "label")
        .agg(F.sum("value").alias("value"))
    )


def panel_entries(aggregates: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Explode each aggregate to a ``(panel, size, ascending, label, value)`` row per panel using it."""
    panels_by_aggregate = defaultdict(list)
    for panel in panels:
        panels_by_aggregate[panel.tally].append(vars(panel))
    schema = "array<struct<name string, size int, ascending boolean>>"
    entries = aggregates.select(
        F.inline(look_up(F.col("tally"), panels_by_aggregate, schema)), "label", "value"
    )
    return entries.withColumnRenamed("name", "panel")


def panel_order() -> list[Column]:
    """Return the sort order for a panel's entries, breaking ties by ascending label."""
    return [F.expr("if(ascending, value, -value)"), F.col("label")]


def rank(aggregates: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Return each panel's first ``size`` ranked entries as ``(panel, position, label, value)``."""
    max_size = max(panel.size for panel in panels)
    ranked = top_k_per_group(
        panel_entries(aggregates, panels), ["panel"], panel_order(), max_size
    )
    return ranked.filter("position <= size").select(
        "panel", "position", "label", "value"
    )


def dashboard_panels(line_items: DataFrame, events: DataFrame) -> DataFrame:
    """Compute all tiles and charts. If a fact table is empty, only its panels are omitted."""
    return _rank_fact_panels(line_items, events, SALES_PANELS, ACTIVITY_PANELS)


def dashboard_tiles(line_items: DataFrame, events: DataFrame) -> DataFrame:
    """Return the seven tiles as ``(metric, label, value)``."""
    return as_tiles(_rank_fact_panels(line_items, events, SALES_TILES, ACTIVITY_TILES))


def as_tiles(ranked: DataFrame) -> DataFrame:
    """Project ranked single-row panels to ``(metric, label, value)``."""
    return ranked.selectExpr("panel AS metric", "label", "value")


def kpi_summary(line_items: DataFrame, events: DataFrame) -> DataFrame:
    """Return the tiles for display: ``metric`` is the title and ``caption`` the formatted value."""
    tiles = {tile.name: vars(tile) for tile in SALES_TILES + ACTIVITY_TILES}
    tile = look_up(F.col("metric"), tiles, "struct<title string, caption string>")
    return dashboard_tiles(line_items, events).withColumns(
        {
            "metric": tile["title"],
            "caption": format_kpi(F.col("value"), tile["caption"]),
        }
    )


def _rank_fact_panels(
    line_items: DataFrame,
    events: DataFrame,
    sales_panels: Sequence[Panel],
    activity_panels: Sequence[Panel],
) -> DataFrame:
    return rank(
        tally(line_items, sales_panels).unionByName(tally(events, activity_panels)),
        [*sales_panels, *activity_panels],
    )
