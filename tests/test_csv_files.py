"""The command that reports on a folder of CSV files, from its arguments to its output files."""

import os

import pytest
from pyspark.errors import AnalysisException

from sharewise.jobs.csv_files import main
from sharewise.sources.csv import read_report_csv
from tests.fixtures import SAMPLE_CSV, SAMPLE_REPORT


@pytest.fixture
def delivered_folder(scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(folder, "later"))
    made_up = {
        "sample.csv": SAMPLE_CSV,
        "later/two.csv": '1, "FA-1, x", 3\n2, FA-2, 1\n\n',
        "wide.csv": ", ".join(["1", *["v"] * 27, "5"]),
        "wider.csv": ", ".join(["1", *["v"] * 30, "5"]),
    }
    for name, text in made_up.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
    return folder


def _files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_reports_are_written_once_per_file(spark, delivered_folder, scratch_dir, capsys):
    output = os.path.join(scratch_dir, "out")
    main([delivered_folder, output])
    shown = capsys.readouterr().out
    refused = [line for line in shown.splitlines() if line.startswith("refused")]
    assert len(refused) == 2 and "/wide.csv: 27 features" in refused[0] and "/wider.csv: 30 features" in refused[1]
    assert "FA-14" in shown

    reports = [path for path in _files(output) if path.endswith(".csv")]
    assert len(reports) == 2
    by_file = {}
    for path in reports:
        with open(path) as file:
            assert file.readline() == "Feature_Name,Feature_Value,Total,Percentage\n"
        rows = read_report_csv(spark, path).collect()
        by_file["sample" if "sample.csv" in path else "two"] = sorted((r[0], r[1], r[2], round(r[3] * 1000)) for r in rows)
    assert by_file == {"sample": SAMPLE_REPORT, "two": [("Feature_A", "FA-1, x", 3, 750), ("Feature_A", "FA-2", 1, 250)]}

    before = _files(output)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main([delivered_folder, output])
    assert _files(output) == before
