"""File sources and sinks: JSON lines and headered CSV, always with declared types."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the metadata files: fields holding commas, quotes or line
# breaks are quoted and inner quotes doubled; spaces around values are kept.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON lines into a new folder ``path``, one object per row (one file on request).

    An existing folder is refused, never deleted: callers write each run
    into a fresh folder, which then holds exactly this run's rows.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("error").option("ignoreNullFields", "true").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared (possibly nested) schema; no inference pass."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_json_arrays(df: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write files of one JSON array each, with about ``records_per_file`` records, under the new folder ``path``."""
    files = -(-df.count() // records_per_file) or 1
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    dealt = df.select(record.alias("record"), F.pmod(F.monotonically_increasing_id(), F.lit(files)).alias("file"))
    arrays = dealt.groupBy("file").agg(F.concat(F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]")).alias("value"))
    arrays.write.mode("error").partitionBy("file").text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array of records; a file that is no valid JSON ends the job.

    A single array cannot be split, so the file is parsed by one task and the
    records are spread over the cluster right after.
    """
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    df = reader.option("recursiveFileLookup", "true").json(path)
    return df.repartition(spark.sparkContext.defaultParallelism)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV into a new folder; nulls become empty cells and '' is written quoted.

    An existing folder is refused, never deleted.
    """
    df.write.mode("error").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    blank_text: bool = True,
    multiline: bool = True,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a headered CSV, matching columns by header name in any letter case and applying ``schema``.

    Every cell is read as text first, so the header decides which column is
    which whatever the file's order; the declared types are applied after.
    A declared column that the header lacks is an error, unless it is in ``optional`` and reads as null. With ``blank_text`` an
    empty text cell reads as '' rather than null. ``multiline`` allows quoted
    line breaks (files are then read whole).
    """
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    present = {name.strip().lower(): name for name in raw.columns}
    missing = [name for name in schema.fieldNames() if name.lower() not in present and name not in optional]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present else F.lit(None).cast(T.StringType())
        if isinstance(f.dataType, T.StringType):
            cols.append((F.coalesce(c, F.lit("")) if blank_text else c).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV without header; columns bind by position to ``schema``."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``code,rate`` currency file, keeping each line's place.

    ``line_pos`` orders lines as they stand in the files (file name, then the
    byte offset of the split, then the row's place within the split), so a
    code listed twice can keep its later line without any single-task pass.
    """
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("rate", T.DoubleType())])
    raw = spark.read.schema(schema).option("header", "false").csv(path)
    return raw.select(
        "code",
        "rate",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_pos"),
    )
