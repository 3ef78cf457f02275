"""Profile and infer the schema of JSON payloads, including nested fields.

Payloads are first normalized to shapes: JSON with placeholders for string and numeric values.
Shapes have low cardinality, and only distinct ones are parsed, in one pass regardless of depth.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillstream.functions.aggregates import sum_if
from tillstream.functions.lookups import look_up
from tillstream.functions.payloads import STRING_BODY_PATTERN, is_json, is_object
from tillstream.session import materialize

_FIELD_NAME_PATTERN = rf'"{STRING_BODY_PATTERN}"\s*+:'
_NUMBER_PATTERN = r"[-\d][-+.\deE]*+"

# Each match is anchored to the end of the previous one, so it cannot start inside a string.
_NEXT_VALUE_PATTERN = rf'\G((?:{_FIELD_NAME_PATTERN}|[^-"\d]++)*+)(?:"{STRING_BODY_PATTERN}(")|{_NUMBER_PATTERN})'
_NEXT_NUMBER_PATTERN = rf'\G(?:"{STRING_BODY_PATTERN}"|[^-"\d]++)*+({_NUMBER_PATTERN})'

# A shape token: a scalar or opening bracket with an optional field name, or a closing bracket.
_TOKEN_PATTERN = (
    rf'(?:{_FIELD_NAME_PATTERN}\s*+)?(?:[\[{{0]|" 0"|true|false|null)|[\]}}]'
)

# Maps the last character of a token to its JSON type.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "e": "boolean",
    "l": "null",
}

_FIELD_PATH_EXPR = "substr(array_join(steps, ''), 2)"
_MAX_INTEGER_DIGITS = 38


def schema_profile(envelopes: DataFrame) -> DataFrame:
    """Return the envelope count and first and last batch per topic, field path and JSON type.

    Field paths have the form ``products[].quantity``.
    """
    data = F.col("data")
    shapes = materialize(
        envelopes.filter(is_object(data) & is_json(data))
        .groupBy("topic", _normalize_json_values(data).alias("text"))
        .agg(
            F.count("*").alias("envelopes"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .withColumn("shape", F.md5("text"))
    )
    return (
        _explode_json_values(shapes)
        .selectExpr("shape", f"{_FIELD_PATH_EXPR} AS field_path", "json_type")
        .distinct()
        .join(shapes, "shape")
        .groupBy("topic", "field_path", "json_type")
        .agg(
            F.sum("envelopes").alias("envelopes"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )


def infer_columns(envelopes: DataFrame) -> DataFrame:
    """Infer a common ``data_type`` and compute column statistics per batch and field path.

    Only JSON object payloads are considered. Text, mixed-type and all-null fields are inferred as
    ``string``, and any fields nested under them are dropped. ``filled`` is the non-null count;
    ``smallest`` and ``greatest`` are the minimum and maximum of a numeric column.
    """
    return _infer_column_types(envelopes).drop("steps")


def parse_with_inferred_schema(envelopes: DataFrame) -> DataFrame:
    """Parse each JSON object payload into a typed ``record`` struct, alongside its ``topic``.

    Types are inferred as in :func:`infer_columns`, treating all envelopes as one batch.
    Integers that exceed the maximum decimal precision are kept as strings.
    """
    overflows = F.greatest(-F.col("smallest"), "greatest") >= 10.0**_MAX_INTEGER_DIGITS
    integer_type = F.when(overflows, "string").otherwise(
        f"decimal({_MAX_INTEGER_DIGITS})"
    )
    data_type = F.when(F.col("data_type") == "decimal", integer_type).otherwise(
        F.col("data_type")
    )
    columns = _infer_column_types(envelopes.withColumn("batch_id", F.lit(""))).select(
        "steps", data_type
    )
    schema = _to_spark_type(
        {(): "struct"} | {tuple(path): dtype for path, dtype in columns.collect()}
    )
    record = F.from_json("data", schema).alias("record")
    return envelopes.filter(is_object(F.col("data"))).select("topic", record)


def _to_spark_type(types_by_path: Mapping[tuple[str, ...], str]) -> DataType:
    """Recursively build a Spark type from a mapping of relative field paths to type names."""
    children: dict[str, dict] = {}
    for path, dtype in sorted(types_by_path.items()):
        if path:
            children.setdefault(path[0], {})[path[1:]] = dtype
    if types_by_path.get(()) == "struct":
        return StructType(
            [StructField(key[1:], _to_spark_type(children[key])) for key in children]
        )
    if types_by_path.get(()) == "array":
        return ArrayType(_to_spark_type(children.get("[]", {})))
    return DataType.fromDDL(types_by_path.get((), "string"))


def _infer_column_types(envelopes: DataFrame) -> DataFrame:
    data = F.col("data")
    number = F.col("number")
    json_type = F.col("json_type")
    numbers = F.regexp_extract_all(data, F.lit(_NEXT_NUMBER_PATTERN), 1)
    is_first = F.coalesce("numbers_before", F.lit(0)) == 0
    # One row per numeric position in each shape, or a single row if the shape has no numbers.
    # Only the first row keeps the shape text.
    numeric_stats = materialize(
        envelopes.filter(is_object(data))
        .select("batch_id", data, _normalize_json_values(data).alias("text"))
        .withColumn("shape", F.md5("text"))
        .select("*", F.posexplode_outer(numbers).alias("numbers_before", "number"))
        .withColumn("text", F.when(is_first, F.col("text")))
        .groupBy("batch_id", "shape", "numbers_before", "text")
        .agg(
            F.count("*").alias("payloads"),
            F.min(number.cast("double")).alias("smallest"),
            F.max(number.cast("double")).alias("greatest"),
            F.bool_or(number.rlike("[.eE]")).alias("has_fraction"),
            F.bool_or(number.try_cast("bigint").isNull()).alias("is_wide"),
        )
    )
    shapes = numeric_stats.filter(is_first).select(
        "batch_id", "shape", "text", "payloads"
    )

    value_type = F.nullif(json_type, F.lit("null"))
    common_type = F.when(
        F.min(value_type) == F.max(value_type), F.min(value_type)
    ).otherwise("string")
    number_type = F.when(F.bool_or("has_fraction"), "double").when(
        F.bool_or("is_wide"), "decimal"
    )
    data_type = F.when(common_type == "number", number_type.otherwise("bigint"))
    columns = materialize(
        _explode_json_values(shapes)
        .join(shapes, "shape")
        .join(
            numeric_stats.drop("text", "payloads"),
            ["batch_id", "shape", "numbers_before"],
            "left",
        )
        .groupBy("batch_id", F.expr(_FIELD_PATH_EXPR).alias("field_path"))
        .agg(
            data_type.when(common_type == "object", "struct")
            .otherwise(common_type)
            .alias("data_type"),
            sum_if(value_type.isNotNull(), "payloads").alias("filled"),
            F.when(common_type == "number", F.min("smallest")).alias("smallest"),
            F.when(common_type == "number", F.max("greatest")).alias("greatest"),
            F.min("steps").alias("steps"),
        )
    )
    string_descendants = (
        columns.selectExpr(
            "batch_id", "field_path", "steps", "posexplode(steps) AS (depth, step)"
        )
        .selectExpr("batch_id", "field_path", "slice(steps, 1, depth) AS steps")
        .join(
            columns.filter("data_type = 'string'"), ["batch_id", "steps"], "left_semi"
        )
    )
    return columns.join(string_descendants, ["batch_id", "field_path"], "left_anti")


def _normalize_json_values(json_text: Column) -> Column:
    """Replace every number in valid JSON with ``0`` and every string value with ``" 0"``."""
    return F.regexp_replace(json_text, _NEXT_VALUE_PATTERN, "$1$2 0$2")


def _explode_json_values(shapes: DataFrame) -> DataFrame:
    """Explode each ``shape`` into one row per value, with its ``json_type`` and path (``steps``).

    A path segment is ``.name`` or ``[]``. ``numbers_before`` is a number's zero-based index among
    the shape's numbers. Depth is a running count of open brackets, and the segment at each level
    is forward-filled from the most recent value at that level.
    """
    token = F.col("token")
    json_type = F.col("json_type")
    token_window = Window.partitionBy("shape").orderBy("place")
    depth_delta = (
        F.when(json_type.isin("object", "array"), 1)
        .when(json_type.isNull(), -1)
        .otherwise(0)
    )
    is_number = json_type == "number"
    quoted_name = F.regexp_extract(token, rf'\A("{STRING_BODY_PATTERN}")\s*:', 1)
    field_name = F.get(
        F.from_json(F.format_string("[%s]", quoted_name), "array<string>"), 0
    )
    leaf_segment = F.when(F.col("level") == F.col("depth"), F.col("step"))
    segment = F.last(leaf_segment, True).over(
        Window.partitionBy("shape", "level").orderBy("place")
    )
    tokens = F.posexplode(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)).alias(
        "place", "token"
    )
    return (
        shapes.repartition("shape")
        .dropDuplicates(["shape"])
        .select("shape", tokens)
        .withColumn(
            "json_type", look_up(F.right(token, F.lit(1)), _JSON_TYPES, "string")
        )
        .withColumns(
            {
                "depth": F.sum(depth_delta).over(token_window) - depth_delta,
                "numbers_before": F.when(
                    is_number, F.count_if(is_number).over(token_window) - 1
                ),
                "step": F.coalesce(F.concat(F.lit("."), field_name), F.lit("[]")),
            }
        )
        .filter(json_type.isNotNull() & (F.col("depth") > 0))
        .withColumn("level", F.explode(F.sequence(F.lit(1), "depth")))
        .withColumn("step", segment)
        .groupBy("shape", "place", "json_type", "numbers_before")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "step")))["step"].alias(
                "steps"
            )
        )
    )
