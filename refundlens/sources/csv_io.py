"""CSV hand-off files: cleaned orders and the suspects report.

Files carry a header, day-first dates, True/False booleans and empty fields
for missing values. Text is quoted with doubled quotes and may hold commas,
quotes and line breaks; leading and trailing blanks are kept. A missing
value and an empty text are both written as an empty field and both read
back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from refundlens.session import written

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "dd-MM-yyyy",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": "",
}

CLEAN_ORDER_DDL = (
    "ID string, Order_Date date, Customer_ID string, City string, Delivery_person_Age bigint, "
    "multiple_deliveries bigint, Restaurant_ID string, Order_Value double, Time_taken_min bigint, "
    "Customer_Rating double, Refund_Requested boolean, Refund_Reason string, Refund_Amount double, "
    "Complaint_Text string, Ingested_At timestamp"
)
SUSPECTS_DDL = (
    "Customer_ID string, Total_Orders bigint, Total_Refunds bigint, Total_Refund_Amount decimal(18,2), "
    "Refund_Rate double, Reason_Repetition_Rate double, Avg_Reason_Length double, Days_Span bigint, "
    "Refunds_Per_Day double, Fraud_Risk_Score double"
)


def _booleans_as_words(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
            if isinstance(f.dataType, BooleanType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrites a CSV folder; with single_file the rows go to one part file."""
    out = _booleans_as_words(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Reads a CSV folder written by write_csv with the given column types."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(ddl)
    as_text = ", ".join(
        f"`{f.name}` string" if isinstance(f.dataType, (BooleanType, DateType)) else f"`{f.name}` {f.dataType.simpleString()}"
        for f in schema.fields
    )
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, BooleanType):
            c = F.when(F.lower(c) == "true", F.lit(True)).when(F.lower(c) == "false", F.lit(False))
        elif isinstance(f.dataType, DateType):
            c = F.to_date(c, "dd-MM-yyyy")
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_orders_csv(df: DataFrame, path: str) -> None:
    write_csv(df, path)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, CLEAN_ORDER_DDL)


def write_suspects_csv(df: DataFrame, path: str) -> None:
    """Writes the report in its given row order (a sorted frame keeps its order across part files)."""
    write_csv(df, path)


def read_suspects_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SUSPECTS_DDL)


def _file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(of_file, header): the column names in the first line of every file."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("of_file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("place", F.monotonically_increasing_id()).groupBy("of_file").agg(F.min_by("value", "place").alias("line"))
    names = F.split(F.regexp_replace("line", r"^\x{FEFF}|\r$", ""), ",")
    return written(first.select("of_file", F.transform(names, lambda n: F.regexp_replace(n, '^"|"$', "")).alias("header")))


def read_raw_orders_csv(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Reads raw order CSV exports: a header in each file, any column order, missing-value words.

    Spark applies one column order to all files, so the fields are read by
    position and named by their own file's header; where each column stands is
    looked up once per file. Every field is read as
    text, missing-value words and empty fields become null, and known columns
    are cast by name: numbers through double (so 36.0 gives 36 for whole-number
    columns), booleans from True/False, the day-first date kept as text.
    Unknown columns pass through as text; a known column that a file lacks is
    null in its rows. Line breaks may stand inside quotes, so a file is read
    by one task.
    """
    from refundlens.config import RAW_MISSING_WORDS
    from refundlens.sources.tables import FOOD_ORDER_COLUMNS

    columns = FOOD_ORDER_COLUMNS if columns is None else columns
    headers = _file_headers(spark, path)
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    found = {r.name for r in headers.select(F.explode("header").alias("name")).distinct().collect()}  # column names
    extra = sorted(found - {n for n, _ in columns})
    names = [*[n for n, _ in columns], *extra]
    places = F.array(*[F.array_position("header", F.lit(n)).cast("int") - 1 for n in names])  # -1: not in this file
    placed = written(headers.select("of_file", "header", places.alias("places")))
    fields = [f"_field{i}" for i in range(width)]
    raw = (
        spark.read.options(**CSV_OPTIONS | {"header": "false"})
        .option("multiLine", "true")
        .schema(", ".join(f"{f} string" for f in fields))
        .csv(path)
        .select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("file"))
        .join(placed, F.col("file") == F.col("of_file"))
    )
    clean = lambda f: F.regexp_replace(f, r"^\x{FEFF}", "")
    same_names = F.transform(F.slice("fields", 1, F.size("header")), clean) == F.col("header")
    is_header = F.when(clean(F.get("fields", F.lit(0))) == F.get("header", F.lit(0)), same_names)  # most rows differ in the first field
    found_values = F.transform("places", lambda place: F.get("fields", place))
    values = F.transform(found_values, lambda value: F.when(~value.isin(list(RAW_MISSING_WORDS)), value))

    def typed(name, typ):
        c = F.get("values", F.lit(names.index(name)))
        if typ in ("bigint", "int"):
            d = c.try_cast("double")
            return F.when(d == F.floor(d), d.cast(typ))
        if typ == "boolean":
            return F.when(F.lower(c) == "true", F.lit(True)).when(F.lower(c) == "false", F.lit(False))
        return c if typ == "string" else c.try_cast(typ)

    rows = raw.where(~F.coalesce(is_header, F.lit(False))).select(values.alias("values"))
    return rows.select(*[typed(n, t).alias(n) for n, t in columns], *[typed(n, "string").alias(n) for n in extra])
