"""The price tables from CSV files with a header line, as typed rows.

Columns are matched by the names in each file's header, so files may list them
in different orders. A record that doesn't fit its header or its column's types
keeps its place in the result with the reason in ``problem``.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INPUTS = ("product_id long, management_group_id long, first_category_id long, second_category_id long, "
           "third_category_id long, n_stores double, precpt double, avg_temperature double, avg_humidity double, "
           "avg_wind_level double, holiday_flag int, activity_flag int, dow int, day_of_month int, week_of_year int, month int")
_PRICES = "price_p05 double, price_p95 double"
SCHEMAS = {
    "price_history": f"row_id long, dt string, {_INPUTS}, {_PRICES}, loaded_at timestamp",
    "price_requests": f"row_id long, dt string, {_INPUTS}, loaded_at timestamp",
    "submission_template": f"row_id long, {_PRICES}",
}
# A line that ends within a quoted field; a quote inside such a field is doubled.
OPEN_FIELD = r'\A(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,"]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+\z'
# Types of columns without a schema, the first that fits is taken.
TYPES = ["bigint", "double", "date", "timestamp"]
TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"


def header_files(spark: SparkSession, folder: str) -> dict[tuple[str, str], list[str]]:
    """The files of a folder by their header line and the way their records lie in lines.

    A file is ``plain`` if each record is one line, ``quoted`` if quoted fields hold
    line breaks, and ``loose`` if besides these it has quotes that aren't doubled, so
    that counting quotes doesn't tell where its records start. The driver gets one
    line per file.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("place")).where("trim(value) <> ''")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    odd, quoted = quotes % 2 == 1, quotes > 0
    opens, stays_open = F.col("value").rlike(OPEN_FIELD), F.concat(F.lit('"'), "value").rlike(OPEN_FIELD)
    files = lines.groupBy("file").agg(
        F.min_by("value", F.struct("block", "place")).alias("header"),
        F.when(~F.bool_or(quoted & opens), "plain")
         .when(F.bool_and(~quoted | ((opens == odd) & (stays_open != odd))), "quoted").otherwise("loose").alias("lines"))
    return {(r[0], r[1]): r[2] for r in files.groupBy("header", "lines").agg(F.sort_array(F.collect_list("file"))).collect()}


def joined_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """``value``: each record after the header of files whose quoted fields hold line breaks.

    A line starts a record if the number of quotes before it is even. Each block of
    a file counts its own; sums over the blocks before it, of which there is one row
    each, tell where it stands. So a large file is read by many tasks.
    """
    block = ["file", "block"]
    lines = spark.read.text(files, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", r"\r\z", "").alias("value"))
    in_block = Window.partitionBy(*block).orderBy("place")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = lines.withColumn("quotes", quotes).withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*block).agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("inside") == 0).alias("even"),
                                        F.count_if(F.col("inside") == 1).alias("odd"))
              .withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("starts", F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("odd")))
              .select(*block, "open", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records")))
    starts = F.sum((F.col("inside") == F.col("open")).cast("long")).over(in_block)
    records = (lines.join(blocks, block).withColumn("record", F.col("records") + starts)
               .groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "place", "value"))).alias("lines"))
               .select("file", "record", F.array_join("lines.value", "\n").alias("value")).where("trim(value) <> ''"))
    headers = records.groupBy("file").agg(F.min("record").alias("record"))
    return records.join(headers, ["file", "record"], "left_anti").select("value")


def read_records(spark: SparkSession, folder: str) -> list[tuple[list[str], DataFrame]]:
    """Column names and records of the CSV files in ``folder``, one pair for each kind of file.

    Fields are text in columns ``_0``, ``_1`` and so on; ``_broken`` is not null if
    a record has too few or too many. Only ``loose`` files are read by one task each.
    """
    parts = []
    for (header, kind), files in sorted(header_files(spark, folder).items()):
        names = [n.strip() for n in next(csv.reader([header.removeprefix("\ufeff")]))]
        raw = ", ".join([*(f"_{i} string" for i in range(len(names))), "_broken string"])
        options = {"escape": '"', "columnNameOfCorruptRecord": "_broken", "multiLine": str(kind != "plain").lower()}
        if kind == "quoted":
            records = joined_lines(spark, files).select(F.from_csv("value", raw, options).alias("r")).select("r.*")
        else:
            records = spark.read.schema(raw).options(header=True, **options).csv(files)
        parts.append((names, records))
    return parts


def typed(value: Column, kind: T.DataType) -> Column:
    """A field as a value of its column's type, null if it holds none; times are in UTC."""
    if isinstance(kind, T.StringType):
        return value
    if isinstance(kind, T.TimestampType):
        return F.coalesce(F.concat(value, F.lit("Z")).try_cast(kind), value.try_cast(kind))
    return value.try_cast(kind)


def read_csv(spark: SparkSession, folder: str, schema: str, parts: list[tuple[list[str], DataFrame]] | None = None) -> DataFrame:
    """All records of the CSV files in ``folder`` in the columns of ``schema``, and ``problem``.

    Empty fields are null. ``problem`` is null for a sound record, else says that
    it has too few or too many fields or names the first column whose type can't
    hold its value. Columns that a header lacks are null, those not in
    ``schema`` are left out. Quoted fields may hold line breaks. ``parts`` is what
    ``read_records`` found in the folder, if it was asked before.
    """
    fields = T.StructType.fromDDL(schema)

    def part(names: list[str], records: DataFrame) -> DataFrame:
        found = {f.name: F.col(f"_{names.index(f.name)}") for f in fields if f.name in names}
        values = {f.name: typed(found[f.name], f.dataType) if f.name in found else F.lit(None).cast(f.dataType) for f in fields}
        problem = F.when(F.col("_broken").isNotNull(), F.lit("wrong number of fields"))
        for name, value in found.items():
            problem = problem.when(value.isNotNull() & values[name].isNull(), F.lit(f"invalid {name}"))
        return records.select(*(v.alias(n) for n, v in values.items()), problem.alias("problem"))

    typed_parts = [part(*p) for p in (read_records(spark, folder) if parts is None else parts)]
    return reduce(DataFrame.unionByName, typed_parts) if typed_parts else spark.createDataFrame([], schema + ", problem string")


def fitting_types(value: Column) -> Column:
    """The types that a field fits, as the sum of their bits in the order of ``TYPES``."""
    day = F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd").isNotNull()
    return (F.when(value.rlike(r"\A[+-]?[0-9]+\z"), F.when(value.try_cast("bigint").isNotNull(), 0b0011).otherwise(0b0010))
            .when(value.rlike(r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?Infinity)\z"), 0b0010)
            .when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & day, 0b1100)
            .when(value.rlike(TIME) & day & value.try_cast("timestamp").isNotNull(), 0b1000).otherwise(0))


def infer_types(spark: SparkSession, folder: str,
                parts: list[tuple[list[str], DataFrame]] | None = None) -> list[tuple[str, str, int]]:
    """Name, type and number of missing fields of each column of the CSV files in ``folder``.

    The type is the first of ``TYPES`` that fits every field of the column, else
    ``string``; empty fields and ``NaN`` are missing and fit all, and a column with no
    others is ``double``. All records count but those with too few or too many fields.
    They are read once, and each task sends one row per column. Columns are in the
    order of the first header; those that only other headers have follow. ``parts`` is
    as in ``read_csv``.
    """
    parts = read_records(spark, folder) if parts is None else parts
    names = list(dict.fromkeys(n for header, _ in parts for n in header))
    if not names:
        return []
    fields = reduce(DataFrame.union, (
        records.where("_broken is null").select(F.explode(F.array(*(
            F.struct(F.lit(names.index(n)).alias("at"), F.col(f"_{header.index(n)}").alias("value"))
            for n in dict.fromkeys(header)))).alias("f")).select("f.*") for header, records in parts))
    missing = F.col("value").isNull() | F.col("value").isin("", "NaN")
    found = {r["at"]: r for r in fields.groupBy("at").agg(
        F.bit_and(F.when(~missing, fitting_types(F.col("value")))).alias("fit"), F.count_if(missing).alias("missing")).collect()}

    def kind(fit: int | None) -> str:
        return "double" if fit is None else next((t for i, t in enumerate(TYPES) if fit >> i & 1), "string")
    return [(n, kind(found[i]["fit"]), found[i]["missing"]) if i in found else (n, "double", 0) for i, n in enumerate(names)]
