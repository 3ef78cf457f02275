"""Rankings and exact percentiles that avoid sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import total, with_running_aggregates
from tillstream.session import measure, materialize

# Maximum number of rows to rank in a single task.
ROWS_FOR_ONE_TASK = 100_000


def top_k(
    rows: DataFrame, by: str, key: str, k: int, ascending: bool = False
) -> DataFrame:
    """Return the ``k`` rows with the highest or lowest ``by``, each with its ``position``.

    Ties are broken by ascending ``key``. Each task keeps its local top ``k``, and only the final
    ``k`` rows are ranked.
    """
    order = [F.asc(by) if ascending else F.desc(by), F.asc(key)]
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position``.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def with_position(rows: DataFrame, by: str, key: str) -> DataFrame:
    """Add a 1-based ``position``, ordered by descending ``by`` and then ascending ``key``.

    Inputs too large for one task are range-partitioned and ranked in parallel. Range boundaries
    are sampled, so the partitions are checkpointed before counting to keep them stable.
    """
    rows, metrics = measure(rows, rows=F.count("*"))
    if metrics["rows"] <= ROWS_FOR_ONE_TASK:
        return top_k(rows, by, key, metrics["rows"]).select(*rows.columns, "position")
    order = [F.desc(by), F.asc(key)]
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    preceding_count = total(F.lit(1))
    ranked = with_running_aggregates(
        materialize(partitioned), [], F.col("_range"), order, _ahead=preceding_count
    )
    return ranked.select(
        *rows.columns, (F.col("_ahead") + 1).cast("int").alias("position")
    )


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    bin_width: int,
    **counts: Column,
) -> DataFrame:
    """Compute named nearest-rank percentiles of an integer column, plus ``counts``, per group.

    A histogram locates the bin containing each target rank, and a second pass counts the values in
    only those bins. No task sorts more than ``bin_width`` values, regardless of group size.
    ``counts`` must be additive aggregates; they are computed in the same pass as the histogram.
    """
    binned = rows.withColumn("bin", F.floor(F.col(column) / bin_width))
    counts = {"in_bin": F.count(column), **counts}
    histogram = materialize(
        binned.groupBy(*group_cols, "bin").agg(
            *[count.alias(name) for name, count in counts.items()]
        )
    )
    totals = histogram.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    bucket = F.floor(F.col("bin") / bin_width)
    preceding_count = total(F.col("in_bin"))
    target_bins, metrics = measure(
        with_running_aggregates(
            histogram.filter("in_bin > 0"),
            group_cols,
            bucket,
            ["bin"],
            below=preceding_count,
        )
        .join(totals.selectExpr(*group_cols, "in_bin AS size"), list(group_cols))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank_in_bin", F.expr("(size * percent + 99) DIV 100 - below"))
        .filter("rank_in_bin BETWEEN 1 AND in_bin")
        .select(*group_cols, "bin", "percent", "rank_in_bin"),
        rows=F.count("*"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "percent").orderBy(column)
    )
    percentile_exprs = [
        F.min(F.when(F.col("percent") == percent, F.col(column))).alias(name)
        for name, percent in percentiles.items()
    ]
    percentile_values = (
        lookup_join(
            binned, target_bins, [*group_cols, "bin"], lookup_rows=metrics["rows"]
        )
        .groupBy(*group_cols, "percent", "rank_in_bin", column)
        .count()
        .withColumn("reached", cumulative_count)
        .filter("reached >= rank_in_bin")
        .groupBy(*group_cols)
        .agg(*percentile_exprs)
    )
    return totals.drop("in_bin").join(percentile_values, list(group_cols), "left")
