"""Report files and the remaining table changes."""

import datetime as dt
import os
import tempfile

from cardrecon.plans import accounting
from cardrecon.sources.export import export_report


def test_journal_file_has_the_19_headers_in_order(spark):
    entries = accounting.journal_entries(
        spark.createDataFrame([("ZA", 5, 1234567, "11", "41")],
                              "doc_class string, merchant_id long, merchant_total long, merchant_account string, "
                              "offset_account string"), dt.date(2025, 11, 14))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "journal")
    export_report(entries.coalesce(1), path, columns=accounting.JOURNAL_COLUMNS)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    lines = open(os.path.join(path, part), encoding="utf-8").read().splitlines()
    assert lines[0].split(",") == accounting.JOURNAL_COLUMNS
    row = dict(zip(accounting.JOURNAL_COLUMNS, lines[1].split(",")))
    assert row["wrbtr"] == row["wrbtr_01"] == "1.234.567"
    assert (row["newbs"], row["newbs_01"], row["monat"], row["bldat"]) == ("40", "50", "11", "14.11.2025")
    assert row["sgtxt"].endswith("112025")
