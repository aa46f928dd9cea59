"""Landed poll records: Parquet or JSON-lines files written by the poller."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from fxspark.schemas import POLLS_SCHEMA
from fxspark.sources.store import read_folder

CORRUPT = "_corrupt_record"

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("record", T.StringType())]
)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Landed JSON lines, as a table or a stream: ``line`` as landed, ``source_file``, and the fields of the record.

    Every line is parsed whole, so whether it fits the schema does not depend on the columns that a query reads.  Blank
    lines are no records.
    """
    schema = T.StructType([*POLLS_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    }
    lines = reader.format("text").load(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))
    record = F.from_json("line", schema, options)
    return lines.where(F.trim("line") != "").select("line", "source_file", F.inline_outer(F.array(record)))


def _fits() -> Column:
    return F.col(CORRUPT).isNull() & F.col("poll_id").isNotNull()


def fitting(lines: DataFrame) -> DataFrame:
    """The polls of the lines (see ``read_lines``) that fit the schema."""
    return lines.where(_fits()).select(*POLLS_SCHEMA.fieldNames())


def misfits(lines: DataFrame) -> DataFrame:
    """The lines that are no polls, character for character, with their files."""
    return lines.where(~_fits()).select("source_file", F.col("line").alias("record"))


#: How Spark names files whose types differ, and files that are no Parquet.
_FILE_ERRORS = ("CANNOT_MERGE_SCHEMAS", "CANNOT_READ_FILE_FOOTER")


def _common_types(spark: SparkSession, *paths: str) -> T.StructType | None:
    """The types that all files share, from their footers; None when they differ or a file is no Parquet."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema
    except (PySparkException, Py4JJavaError) as error:
        if not any(name in str(error) for name in _FILE_ERRORS):
            raise
        return None


def _type_groups(spark: SparkSession, files: list[str]) -> list[tuple[list[str], T.StructType | None]]:
    """Parquet files in groups whose columns agree in type, with these types; None for a file that cannot be read.

    Spark reads the footers of a whole group at once.  Only a group that does not agree is halved, so a few odd files among very
    many cost a few more looks.
    """
    schema = _common_types(spark, *files)
    if schema is not None or len(files) == 1:
        return [(files, schema)]
    middle = len(files) // 2
    return _type_groups(spark, files[:middle]) + _type_groups(spark, files[middle:])


def _is_typed(schema: T.StructType) -> bool:
    """Whether the columns of polls that ``schema`` has are of the expected types."""
    found = {f.name: f.dataType for f in schema.fields}
    return all(found.get(f.name, f.dataType) == f.dataType for f in POLLS_SCHEMA.fields)


def _converted(found: T.StructType, field: T.StructField) -> tuple[Column, Column]:
    """A column of an oddly typed file as the expected type, and whether its value is lost by that."""
    if field.name not in found.names:
        return F.lit(None).cast(field.dataType), F.lit(False)
    value, kind = F.col(field.name), found[field.name].dataType
    if kind == field.dataType:
        return value, F.lit(False)
    if isinstance(kind, (T.StructType, T.ArrayType, T.MapType)):
        value = F.to_json(value)
    target = value.try_cast(field.dataType)
    lost = value.isNotNull() & target.isNull()
    if isinstance(kind, T.NumericType) and isinstance(field.dataType, T.NumericType):
        lost = lost | F.coalesce(target.try_cast(kind) != value, F.lit(False))
    return target, lost


def _read_parquet(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Polls of Parquet files, each read with its own types, and the records that do not fit."""
    quarantine = spark.createDataFrame([], QUARANTINE_SCHEMA)
    whole = _common_types(spark, path)
    if whole is not None and _is_typed(whole):
        return spark.read.schema(POLLS_SCHEMA).parquet(path), quarantine
    files = [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()]
    polls = spark.createDataFrame([], POLLS_SCHEMA)
    for group, schema in _type_groups(spark, sorted(files)):
        if schema is None:
            quarantine = quarantine.unionByName(spark.createDataFrame([(group[0], None)], QUARANTINE_SCHEMA))
        elif _is_typed(schema):
            polls = polls.unionByName(spark.read.schema(POLLS_SCHEMA).parquet(*group))
        else:
            columns = {f.name: _converted(schema, f) for f in POLLS_SCHEMA.fields}
            misfit = columns["poll_id"][0].isNull()
            for _, lost in columns.values():
                misfit = misfit | lost
            record = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"})
            rows = spark.read.schema(schema).parquet(*group)
            polls = polls.unionByName(rows.where(~misfit).select(*[value.alias(name) for name, (value, _) in columns.items()]))
            quarantine = quarantine.unionByName(rows.where(misfit).select(F.col("_metadata.file_path").alias("source_file"), record.alias("record")))
    return polls, quarantine


def read_polls(spark: SparkSession, path: str, fmt: str = "parquet", keep_in: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read landed polls with the fixed schema; return ``(polls, quarantine)``.

    ``fmt`` is ``'parquet'`` or ``'json'`` (JSON lines).  Values are kept as landed: text byte for byte, timestamps without
    a zone.  A record that does not fit the schema (a non-integer ``poll_id``, a malformed line, a missing ``poll_id``) is not
    returned; it goes to the quarantine output with the file it came from.  A Parquet file with other types costs only the
    records whose values cannot be converted, and one that is no Parquet at all is listed with a NULL record.

    ``keep_in`` names a folder to which the quarantine is appended as a table; the second result is then all that it holds.
    Landed files never change, so those with kept records are not kept again.
    """
    if fmt == "parquet":
        polls, quarantine = _read_parquet(spark, path)
    elif fmt == "json":
        lines = read_lines(spark.read, path)
        polls, quarantine = fitting(lines), misfits(lines)
    else:
        raise ValueError(f"unsupported landing format: {fmt}")
    if keep_in:
        kept = read_folder(spark, QUARANTINE_SCHEMA, keep_in).select("source_file").distinct()
        quarantine.join(kept, "source_file", "left_anti").write.mode("append").parquet(keep_in)
        quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(keep_in)
    return polls, quarantine


def write_polls_jsonl(polls: DataFrame, path: str) -> None:
    """Land polls as JSON lines, the form a poller appends to a landing folder."""
    polls.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").option(
        "ignoreNullFields", "false"
    ).json(path)
