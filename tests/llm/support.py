"""Helpers for building small test corpora. All text is synthetic; malformed text is intentional."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = list[tuple[int | None, str | None]]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key words hash count start variant statistics shard a.b".split()
)


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi né ru sa tö vi the and"
) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, duplicate rows and IDs, unusual Unicode and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (5, random_text(1, 60)),
        (5, random_text(1, 60)),
        (6, random_text(2, 40)),
        (6, f"{random_text(3, 30)} {random_text(1, 60)}"),
        (None, f"{random_text(2, 40)}\n{random_text(4, 30)}"),
        (None, random_text(5, 30)),
        (
            -7,
            "It's  ÉCOLE é İ ΣΑΣ 東京　x y \x1c\x00 12.5%  <|endoftext|>z 🙂\n\n end ",
        ),
        (2**62, "a" * 3000 + " " + "ab " * 500),
        (8, "same line\nsame line\n \n \nsame line\r\n" + random_text(6, 40_000)),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame, coalesce it to two partitions and add :data:`CONFLICTING_COLUMNS`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(arrow_table).coalesce(2)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sorted_rows(rows: Iterable[tuple] | DataFrame) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
