"""The sample input of the report and the report it must produce."""

SAMPLE_SCHEMA = "Id string, Feature_A string, Feature_B string, Feature_C string, N int"

SAMPLE_ROWS = [
    ("0", "FA-14", "FB-13", "FC-11", 10),
    ("1", "FA-1", "FB-1", "FC-1", 0),
    ("2", "FA-13", "FB-12", "FC-10", 9),
    ("3", "FA-2", "FB-2", "FC-2", 1),
    ("4", "FA-12", "FB-11", "FC-9", 8),
    ("5", "FA-3", "FB-3", "FC-3", 2),
    ("6", "FA-11", "FB-10", "FC-8", 7),
    ("7", "FA-4", "FB-4", "FC-4", 3),
    ("8", "FA-10", "FB-9", "FC-7", 6),
    ("9", "FA-5", "FB-5", "FC-5", 4),
    ("10", "FA-14", "FB-13", "FC-11", 10),
    ("11", "FA-1", "FB-1", "FC-1", 0),
    ("12", "FA-13", "FB-12", "FC-10", 9),
    ("13", "FA-2", "FB-2", "FC-2", 1),
    ("14", "FA-12", "FB-11", "FC-9", 8),
]

# The sample as delivered: fields joined by ", ", CRLF line ends, no header.
SAMPLE_CSV = "\r\n".join(", ".join(str(v) for v in row) for row in SAMPLE_ROWS)

# (value, total, thousandths) per feature of the expected report.
_A = [("FA-1", 0, 0), ("FA-2", 2, 26), ("FA-3", 2, 26), ("FA-4", 3, 39), ("FA-5", 4, 51),
      ("FA-10", 6, 77), ("FA-11", 7, 90), ("FA-12", 16, 205), ("FA-13", 18, 230), ("FA-14", 20, 256)]
_B = [("FB-1", 2, 133), ("FB-2", 2, 133), ("FB-3", 1, 67), ("FB-4", 1, 67), ("FB-5", 1, 67),
      ("FB-9", 1, 67), ("FB-10", 1, 67), ("FB-11", 2, 133), ("FB-12", 2, 133), ("FB-13", 2, 133)]
_C = [("FC-1", 0, 0), ("FC-2", 2, 26), ("FC-3", 2, 26), ("FC-4", 3, 39), ("FC-5", 4, 51),
      ("FC-7", 6, 77), ("FC-8", 7, 90), ("FC-9", 16, 205), ("FC-10", 18, 230), ("FC-11", 20, 256)]

SAMPLE_REPORT = sorted(
    [("Feature_A", v, t, u) for v, t, u in _A]
    + [("Feature_B", v, t, u) for v, t, u in _B]
    + [("Feature_C", v, t, u) for v, t, u in _C]
)
