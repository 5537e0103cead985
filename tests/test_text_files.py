"""Numbered text lines: line numbers stay right when files are read in many splits."""

import os

from sharewise.sources.text_files import delivered_text, latest_text_lines

# Odd lines on purpose: blank lines, trailing blanks, other scripts and emoji,
# a quoted comma, and a line far longer than a split.
FILES = {
    ("inbound/a.csv", 100): ["1, FA-1, 3", "", "2, FA-2 , 4 ", "3, été 東京 \U0001f600, 5", ""],
    ("inbound/a.csv", 200): ["1, FA-1, 30", "2, x" * 60, "", "4, \"FD-2, bulk\", 1"],
    ("inbound/b.csv", 150): [f"{i}, FB-{i % 7}, {i}" for i in range(1, 41)],
}


def _land(root):
    for (name, at), lines in FILES.items():
        folder = os.path.join(root, f"source_file={name.replace('/', '%2F')}", f"landed_at_us={at}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))


def test_line_numbers_across_splits(spark, scratch_dir):
    _land(scratch_dir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = sorted(tuple(r) for r in delivered_text(spark, scratch_dir).collect())
        latest = sorted(tuple(r) for r in latest_text_lines(spark, scratch_dir).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(
        (name, at, i + 1, line) for (name, at), lines in FILES.items() for i, line in enumerate(lines)
    )
    assert got == want
    assert latest == sorted(
        (name, no, line) for name, at, no, line in want if (name, at) != ("inbound/a.csv", 100)
    )
