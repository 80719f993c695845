"""Hand-built inputs shared by the golden tests.

Times are given in seconds after 2024-01-01T00:00:00Z and turned into epoch
milliseconds.  The cities, distances and arrivals are made up for the tests.
"""

from __future__ import annotations

BASE_MS = 1704067200000


def ms(seconds: float) -> int:
    return BASE_MS + round(seconds * 1000)


# seq, city, time (s), arrival (s), distance: each row probes one boundary of
# the window, lateness and firing rules with the default one-minute policy.
ENTRY_ROWS = [
    (1, "Nelk", 1, 1, 10),
    (2, "Nelk", 6, 6, 7),
    (3, "Varnholt", 8, 8, 50),
    (4, "Nelk", 13, 13, 3),
    (5, "Nelk", 20, 20, 1),
    (6, "Nelk", 55, 55, 4),
    (7, "Nelk", 60, 60, 100),
    (8, "Nelk", 59.999, 60, 1),
    (9, "Nelk", 25, 100, 60),
    (10, "Poznel", 30, 130, 55),
    (11, "Kestra", 135, 135, 3),
    (12, "Nelk", 39, 239.999, 7),
    (13, "Nelk", 40, 240, 100),
    (14, "Varnholt", 250, 250, 4),
    (15, "Varnholt", 250, 250, 4),
]

ENTRY_CLASSES = {
    1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time", 5: "on_time", 6: "on_time", 7: "on_time",
    8: "late", 9: "late", 10: "late", 11: "on_time", 12: "late", 13: "dropped", 14: "on_time", 15: "on_time",
}

# city, window label (s), pane_index, timing, fired_at (s), distance
EXPECTED_REVISIONS = [
    ("Nelk", 59.999, 0, "EARLY", 13, 17),
    ("Nelk", 59.999, 1, "EARLY", 25, 21),
    ("Nelk", 59.999, 2, "ON_TIME", 60, 25),
    ("Nelk", 59.999, 3, "LATE", 114, 86),
    ("Nelk", 59.999, 4, "LATE", 240, 93),
    ("Varnholt", 59.999, 0, "EARLY", 20, 50),
    ("Varnholt", 59.999, 1, "ON_TIME", 60, 50),
    ("Poznel", 59.999, 0, "LATE", 184, 55),
    ("Nelk", 119.999, 0, "EARLY", 72, 100),
    ("Nelk", 119.999, 1, "ON_TIME", 120, 100),
    ("Kestra", 179.999, 0, "EARLY", 147, 3),
    ("Kestra", 179.999, 1, "ON_TIME", 180, 3),
    ("Varnholt", 299.999, 0, "EARLY", 262, 8),
    ("Varnholt", 299.999, 1, "ON_TIME", 300, 8),
]

REPORT_CITIES = ("Nelk", "Varnholt", "Poznel")

# The report of the revisions above, as the gateway renders it.
EXPECTED_REPORT_PAGE = [
    "Czas                                      Nelk        Varnholt          Poznel",
    "2024-01-01T00:00:59.999Z                    93              50              55",
    "2024-01-01T00:01:59.999Z                   100               0               0",
    "2024-01-01T00:02:59.999Z                     0               0               0",
    "2024-01-01T00:04:59.999Z                     0               8               0",
]


def entries_df(spark, rows=ENTRY_ROWS):
    data = [(seq, city, ms(t), distance, ms(a)) for seq, city, t, a, distance in rows]
    return spark.createDataFrame(data, "seq bigint, city string, time bigint, distance int, arrival bigint")
