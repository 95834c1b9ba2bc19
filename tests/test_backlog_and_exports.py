"""Open requests per day and very long quoted fields, on rows made up for the tests."""

from datetime import date, datetime

from refundlens.operators.requests import open_request_backlog
from refundlens.session import shared_dir
from refundlens.sources.exports import EXPORT_FIELDS, classify_lines
from refundlens.sources.tables import REFUND_EVENT_COLUMNS, ddl


def test_undecided_requests_stay_open(spark):
    def event(i, request, status, day, hour=10):
        at = datetime(2025, 1, day, hour)
        return (i, request, f"o{request}", "CUST1", status, at, at, None, 1.0, "app", None)

    events = [
        event(1, 1, "submitted", 1),  # never decided
        event(2, 2, "submitted", 1),
        event(3, 2, "approved", 1, 12),  # decided the same day
        event(4, 3, "submitted", 2),
        event(5, 3, "rejected", 3, 0),  # decided exactly at midnight: open at the end of day 2
        event(6, 4, "submitted", 3),
    ]
    found = open_request_backlog(spark.createDataFrame(events, ddl(REFUND_EVENT_COLUMNS))).collect()
    assert {r.day: r.open_requests for r in found} == {date(2025, 1, 1): 1, date(2025, 1, 2): 2, date(2025, 1, 3): 2}


def test_very_long_quoted_field_is_parsed(spark):
    fields = dict.fromkeys(EXPORT_FIELDS, "1") | {"ID": "0x1", "Order_Date": "02-01-2025", "Restaurant_Name": '"' + 'a""b,' * 40_000 + '"'}
    line = ",".join(fields.values())
    kinds = classify_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string"))
    assert [r.kind for r in kinds.collect()] == ["accepted"]


def test_job_folders_outlive_an_application():
    """Two applications with one setting, each with a checkpoint folder of its own, share their job folders."""

    class Application:
        def __init__(self, own):
            self.sparkContext, self.own = self, own

        def getConf(self):
            return {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}

        def getCheckpointDir(self):
            return f"hdfs://shared/checkpoints/{self.own}"

    folders = {shared_dir(Application(own), "models", "abuse") for own in ("first", "second")}
    assert folders == {"hdfs://shared/checkpoints/refundlens/models/abuse"}
