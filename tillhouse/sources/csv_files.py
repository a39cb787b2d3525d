"""Read and write spreadsheet-compatible CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.sql import literal, named
from tillhouse.functions.text import or_empty
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import create_scratch_dir

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_csv(ranked_df: DataFrame, path: str) -> None:
    """Write a top-k result to a single new UTF-8 file with a byte order mark (BOM) and a header.

    Rows are ordered by ``position``, which is excluded from the output. Nulls and empty strings both
    become empty fields. Lines are formatted manually because Spark's CSV writer does not emit a BOM
    and leaves a lone carriage return unquoted.
    """
    spark = ranked_df.sparkSession
    columns = [column for column in ranked_df.columns if column != "position"]
    header_expr = f"concat({literal(BYTE_ORDER_MARK)}, {_csv_line_expr([literal(column) for column in columns])})"
    lines_df = spark.range(1).select(*named(position="0", line=header_expr))
    lines_df = lines_df.union(
        ranked_df.select(
            "position",
            *named(line=_csv_line_expr([f"`{column}`" for column in columns])),
        )
    )
    scratch_dir = create_scratch_dir(spark)
    lines_df.repartition(1).sortWithinPartitions("position").select("line").write.mode(
        "append"
    ).text(scratch_dir.uri)
    (part_file,) = scratch_dir.names()
    (scratch_dir / part_file).copy_to(Location(spark, path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by :func:`write_csv`, preserving row order. Empty fields are read as null."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
        mode="FAILFAST",
    )


def _csv_line_expr(values: list[str]) -> str:
    return f"concat_ws(',', {', '.join(map(_csv_field_expr, values))})"


def _csv_field_expr(value: str) -> str:
    text = or_empty(f"CAST({value} AS string)")
    return rf"""IF({text} RLIKE r'[",\r\n]|^\s|\s$', concat('"', replace({text}, '"', '""'), '"'), {text})"""
