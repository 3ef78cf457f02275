"""Tests for schema profiling and inference. The edge-case payloads are synthetic."""

from decimal import Decimal

from tests.support import make_raw_df, write_landing_file, sorted_rows
from tillstream.operators.schema_profile import infer_columns, schema_profile
from tillstream.sources.landing import read_batch_inferred

PAYLOADS = [
    '{"n": 1, "x": 2, "big": 1, "mixed": {"a": 1}, "list": [{"ok": true}, null], "none": null}',
    '{"n": -3, "x": 1e0, "big": 9223372036854775808, "mixed": "7", "list": [], "N\\u00e9": ""}',
]


def envelopes(spark, *payloads):
    rows = [{"batch_id": "b", "topic": "t", "data": payload} for payload in payloads]
    return make_raw_df(spark, "landing_envelopes", rows)


def test_spark_job_count_does_not_scale_with_nesting_depth(spark):
    def count_jobs(depth):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        profile_rows = sorted_rows(
            schema_profile(envelopes(spark, '{"a":[' * depth + "0" + "]}" * depth))
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert profile_rows[-1][1:3] == (".".join(["a[]"] * depth), "number")
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}")
        )

    assert count_jobs(60) <= count_jobs(1) + 1


def test_infers_column_types_and_statistics(spark):
    columns_df = infer_columns(envelopes(spark, *PAYLOADS, "[1]", None))
    assert [row[1:] for row in sorted_rows(columns_df)] == [
        ("Né", "string", 1, None, None),
        ("big", "decimal", 2, 1, 2**63),
        ("list", "array", 2, None, None),
        ("list[]", "struct", 1, None, None),
        ("list[].ok", "boolean", 1, None, None),
        ("mixed", "string", 2, None, None),
        ("n", "bigint", 2, -3, 1),
        ("none", "string", 0, None, None),
        ("x", "double", 2, 1, 2),
    ]


def test_reads_batch_with_inferred_schema(spark, tmp_path):
    for index, payload in enumerate([*PAYLOADS, "7", '{"cut": ']):
        write_landing_file(
            tmp_path, f"c{index}/b.json", f'[\n{{"Topic": "t", "Data": {payload}}}\n]'
        )
    records_df = read_batch_inferred(spark, str(tmp_path), "b").select("record.*")
    assert sorted(records_df.select("n", "x", "big", "mixed", "list.ok").collect()) == [
        (-3, 1.0, Decimal(2**63), "7", []),
        (1, 2.0, Decimal(1), '{"a":1}', [True, None]),
    ]
