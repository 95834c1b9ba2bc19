"""Parsing of raw order export CSV files stored one text line per row.

Every line is parsed on its own, so the work spreads over all tasks however
large a single file is; no file is ever gathered into one task. A record
never spans lines in these exports, so the only file-level facts are the
header (skipped wherever it repeats) and a byte-order mark at the start.

Parsing stays inside Spark expressions: a strict regular expression checks
the CSV quoting and counts the fields outside quotes, and from_csv splits the
well-formed lines into fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.config import EXPORT_HEADER, MISSING_TOKENS
from refundlens.functions.expressions import parse_dayfirst

EXPORT_FIELDS = tuple(EXPORT_HEADER.split(","))
ACCEPTED_COLUMNS = (
    ("ID", "string"),
    ("Order_Date", "date"),
    ("City", "string"),
    ("Delivery_person_Age", "bigint"),
    ("multiple_deliveries", "bigint"),
    ("Restaurant_ID", "string"),
    ("Restaurant_Name", "string"),
    ("Order_Value", "double"),
    ("Time_taken_min", "bigint"),
)

# One CSV field: a double-quoted run with doubled quotes inside, or unquoted text without quotes or commas.
# Possessive quantifiers keep the match of a very long field from recursing.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f'(?:{_QUOTED}|[^",]*+)'
_LINE = f"^{_FIELD}(?:,{_FIELD})*+$"


# A decimal number, blanks around it allowed; unlike a cast, this rejects suffixes such as 30d.
_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def _number(c):
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def _missing(c):
    return F.when(~c.isin(list(MISSING_TOKENS)), c)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its parse: kind (skipped, accepted, rejected), reason and fields."""
    text = F.regexp_replace(F.col("line"), "^\\x{FEFF}", "")
    blank = F.trim(text) == ""
    header = text == F.lit(EXPORT_HEADER)
    well_formed = text.rlike(_LINE)
    unquoted = F.regexp_replace(text, _QUOTED, "")
    n_fields = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    schema = ", ".join(f"`f{i}` string" for i in range(len(EXPORT_FIELDS)))
    parsed = F.from_csv(text, schema, {"quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE"})
    base = lines.select(
        "file_name", "line_no", "line", text.alias("_text"), blank.alias("_blank"), header.alias("_header"),
        well_formed.alias("_well_formed"), n_fields.alias("_n_fields"), parsed.alias("_p"),
    )
    f = [_missing(F.col(f"_p.f{i}")) for i in range(len(EXPORT_FIELDS))]
    raw = dict(zip(EXPORT_FIELDS, f))
    date = parse_dayfirst(raw["Order_Date"])
    age_d = _number(raw["Delivery_person_Age"])
    md_d = _number(raw["multiple_deliveries"])
    value_d = _number(raw["Order_Value"])
    time_d = _number(raw["Time_taken_min"])

    def not_whole(d, r):
        return r.isNotNull() & (d.isNull() | (d != F.floor(d)))

    reason = (
        F.when(~F.col("_well_formed"), "malformed_quoting")
        .when(F.col("_n_fields") != len(EXPORT_FIELDS), "field_count")
        .when(F.coalesce(F.trim(raw["ID"]), F.lit("")) == "", "id")
        .when(date.isNull(), "date")
        .when(raw["Order_Value"].isNotNull() & value_d.isNull(), "order_value")
        .when(not_whole(age_d, raw["Delivery_person_Age"]), "age")
        .when(not_whole(md_d, raw["multiple_deliveries"]), "multiple_deliveries")
        .when(not_whole(time_d, raw["Time_taken_min"]), "time_taken")
    )
    kind = F.when(F.col("_blank") | F.col("_header"), "skipped").when(reason.isNull(), "accepted").otherwise("rejected")
    return base.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        F.when(kind == "rejected", reason).alias("reason"),
        F.trim(raw["ID"]).alias("ID"),
        date.alias("Order_Date"),
        raw["City"].alias("City"),
        age_d.cast("long").alias("Delivery_person_Age"),
        md_d.cast("long").alias("multiple_deliveries"),
        raw["Restaurant_ID"].alias("Restaurant_ID"),
        raw["Restaurant_Name"].alias("Restaurant_Name"),
        value_d.alias("Order_Value"),
        time_d.cast("long").alias("Time_taken_min"),
    )


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted records with the file and line that they come from."""
    return classified.where(F.col("kind") == "accepted").select(*[n for n, _ in ACCEPTED_COLUMNS], "file_name", "line_no")


def latest_records(records: DataFrame) -> DataFrame:
    """One order per ID: of differing records the last by file name, then line number."""
    columns = [n for n, _ in ACCEPTED_COLUMNS]
    last = F.max_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("last")
    return records.groupBy(F.col("ID").alias("_id")).agg(last).select("last.*")


def accepted_orders(classified: DataFrame) -> DataFrame:
    """One row per accepted order ID, from its last record."""
    return latest_records(accepted_records(classified))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, raw text and the first failed check."""
    return classified.where(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


def line_report(classified: DataFrame) -> DataFrame:
    """Accepted, rejected and skipped line counts per file."""
    return classified.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "accepted").alias("accepted"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
        F.count_if(F.col("kind") == "skipped").alias("skipped"),
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed, validated order rows from raw export lines."""
    return accepted_orders(classify_lines(lines))
