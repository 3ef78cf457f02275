"""Tests that physical plans use the optimizations needed for large tables."""

import re

import pytest

from tillstream.plans import REPORTS, activity, quality, sales
from tillstream.sources import parquet

READ_ONLY_MODULES = {module.__name__ for module in (activity, quality, sales)}
READ_ONLY_REPORTS = [
    name for name, report in REPORTS.items() if report.__module__ in READ_ONLY_MODULES
]


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plan(spark, samples, explain):
    return lambda name: explain(REPORTS[name](spark, samples / "sf0.001"))


def nodes(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_plan_has_no_python_udfs_or_keyless_joins(plan, name):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(nodes(plan(name)))
    )


def test_ranking_uses_column_pruning_filter_pushdown_and_top_k(plan):
    plan_text = plan("top_products_by_revenue")
    assert "IsNotNull(billing_address.country)" in plan_text
    assert "billing_address:struct<country:string>" in plan_text
    assert "shipping_address" not in plan_text
    assert "TakeOrderedAndProject" in nodes(plan_text)
    assert nodes(plan_text).count("Exchange") == 1


def test_kpi_summary_scans_each_fact_table_once(plan):
    assert nodes(plan("kpi_summary")).count("Scan") == 2


@pytest.mark.parametrize("name", ["session_summary", "product_name_history"])
def test_timelines_without_hot_keys_are_shuffled_once(plan, name):
    assert nodes(plan(name)).count("Exchange") == 1


def test_top_k_per_group_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_products_per_country"))


@pytest.mark.parametrize("files", [1, 16])
def test_repartitions_only_tables_with_too_few_row_groups(
    spark, tmp_path, explain, files
):
    path = f"{tmp_path}/table"
    spark.range(50_000, numPartitions=files).selectExpr(
        "md5(string(id)) id"
    ).write.parquet(path)
    is_repartitioned = "Exchange" in nodes(
        explain(parquet.repartition_small_table(spark.read.parquet(path), path))
    )
    assert is_repartitioned == (
        files == 1 and spark.sparkContext.defaultParallelism > 2
    )
