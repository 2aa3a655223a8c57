"""Written intermediate tables, marks of their rows, and a prefilter of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.session import run_dir

#: Most rows that `in_cells` ever broadcasts.
CELL_ROWS = 1 << 19


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write a table under the cluster's shared folder and read it back, so that later steps don't recompute it.

    `options` are those of Spark's Parquet writer.
    """
    path = run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, row: str, job: str) -> DataFrame:
    """`docs` with a number of its own for each row in the new column `row`, stored, so that the numbers stay."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), job, compression="zstd")


def with_marks(df: DataFrame, row: str, marks: DataFrame, mark: str, job: str) -> DataFrame:
    """`df`, from `numbered`, with the new column `mark`: that of the row in `marks` (row, mark), or 0 if it has none.

    Marks are whole numbers from 0 to 3. Those of 32 neighbouring rows are packed into one number, which makes
    a table so small that Spark can send it to all tasks, and the texts in `df` stay where they are. Should even
    that table be above Spark's limit for broadcasts, the result is the same, but `df` is shuffled.
    """
    group = F.shiftright(row, 5)
    place = (F.col(row).bitwiseAND(F.lit(31)) * 2).cast("int")
    packed, marks_of = unused_name(df, "packed"), unused_name(df, "marks_of")
    groups = stored(marks.groupBy(group.alias(marks_of)).agg(
        F.bit_or(F.call_function("shiftleft", F.col(mark).cast("long"), place)).alias(packed)), job)
    own = F.call_function("shiftrightunsigned", F.col(packed), place).bitwiseAND(F.lit(3))
    return df.join(groups, group == F.col(marks_of), "left").withColumn(
        mark, F.coalesce(own, F.lit(0)).cast("int")).drop(packed, marks_of)


def in_cells(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows of `df` whose long `column` isn't among `keys`, without moving `df`.

    Keys are hashed into 64 cells for each of `CELL_ROWS` rows, one bit a cell, so at most that many rows are
    broadcast whatever the number of keys. Rows that share a cell with a key stay: an exact join has to follow.
    """
    # ids can be numbers in a row or have equal low bits, so cells are taken from a hash
    cells = lambda name: F.xxhash64(F.col(name))
    group = lambda name: cells(name).bitwiseAND(F.lit(CELL_ROWS - 1)).cast("int")
    bit = lambda name: F.shiftrightunsigned(cells(name), 58).cast("int")
    hit = keys.groupBy(group(key).alias("_cells")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(key))).alias("_hit"))
    return df.join(F.broadcast(hit), (group(column) == F.col("_cells")) & (F.getbit("_hit", bit(column)) == 1), "left_semi")


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores put before it until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    name = f"_{name}"
    while name.lower() in taken:
        name = f"_{name}"
    return name
