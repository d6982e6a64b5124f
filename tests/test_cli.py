"""The command-line runner."""

import os

from touchline.__main__ import main, report_names
from touchline.plans import reports


def test_lists_reports(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "hashtag_share" in listed and listed == report_names()


def test_runs_a_report_into_parquet(spark, data_root, scratch):
    out = f"{scratch}/kpis"
    assert main(["run", "kpis", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_loads_capture_files_for_later_reports(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{tables}/tweet_lines.parquet").where("file_name LIKE '%.json' AND file_name NOT LIKE '.%'")
    lines.select("line").coalesce(2).write.text(f"{scratch}/written")
    os.mkdir(f"{scratch}/capture")
    for i, name in enumerate(n for n in os.listdir(f"{scratch}/written") if n.endswith(".txt")):
        os.link(f"{scratch}/written/{name}", f"{scratch}/capture/stream_{i}.json")
    assert main(["load", f"{scratch}/capture", "--tables", f"{scratch}/tables"]) == 0
    assert main(["run", "hashtag_share", "--tables", f"{scratch}/tables", "--out", f"{scratch}/share"]) == 0
    found = spark.read.parquet(f"{scratch}/share").collect()
    assert found and sorted(found) == sorted(reports.hashtag_share(spark, tables).collect())
