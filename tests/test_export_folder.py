"""A watched folder of exported CSV files. All files are made up for the tests, the corrupt ones too."""

import os
from collections import Counter

from stratus import schema as S
from stratus.plans import exports
from stratus.streaming.exports import ExportTables, start_export_folder

ROW = {"datetime": "2020-01-01 00:00:00", "city": "Lowen", "country": "X", "latitude": "1.5", "longitude": "2", "temperature": "280.1",
       "humidity": "70", "pressure": "1010", "wind_direction": "10", "wind_speed": "3", "weather_condition": "rain"}


def deliver(folder, name: str, rows: list[dict], encoding: str = "utf-8", columns=tuple(S.OBSERVATION_COLUMNS), age: int = 0) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    separator = "," if encoding == "utf-8" else "\t"
    lines = [separator.join(columns), *(separator.join((ROW | r)[c] for c in columns) for r in rows)]
    path.write_bytes(("\n".join(lines) + "\n").encode(encoding))
    os.utime(path, (1.6e9 - age, 1.6e9 - age))


def results(spark, tables):
    return (Counter((r.path, r.line_no, r.city, r.temperature) for r in tables.observations(spark).collect()),
            Counter((r.path, r.line_no, tuple(r.missing)) for r in tables.quarantined(spark).collect()),
            [r.path for r in tables.rejected(spark).collect()])


def test_every_record_arrives_once(spark, tmp_path):
    folder, tables = tmp_path / "in coming", ExportTables(str(tmp_path / "tables"))

    def run():
        start_export_folder(spark, str(folder), tables, str(tmp_path / "progress")).awaitTermination()

    deliver(folder, "run-1/a.csv", [{}, {"temperature": "n/a", "city": ""}])
    deliver(folder, "run-1/notes.txt", [{}])
    run()
    # A file that is weeks older than the first ones, one in UTF-16, one without a column, an empty and an unreadable one.
    deliver(folder, "run-0/old.csv", [{"city": "Old"}, {}], age=90 * 86_400)
    deliver(folder, "run-2/wide.csv", [{"city": "Wide"}], "utf-16", tuple(S.OBSERVATION_COLUMNS[::-1]))
    deliver(folder, "run-2/short.csv", [{}], columns=tuple(c for c in S.OBSERVATION_COLUMNS if c != "wind_speed"))
    (folder / "run-2/none.csv").write_bytes(b"")
    (folder / "run-2/bad.csv").write_bytes(b"\xff\xff\x00\x81")
    run()
    want = (Counter([("run-1/a.csv", 1, "Lowen", 280.1), ("run-0/old.csv", 1, "Old", 280.1), ("run-0/old.csv", 2, "Lowen", 280.1),
                     ("run-2/wide.csv", 1, "Wide", 280.1)]),
            Counter([("run-1/a.csv", 2, ("city", "temperature")), ("run-2/short.csv", 1, ("wind_speed",))]), ["run-2/bad.csv"])
    assert results(spark, tables) == want
    run()  # nothing new
    assert results(spark, tables) == want

    whole = exports.consolidate_folder(spark, str(folder), str(tmp_path / "whole"))
    assert Counter((r.path, r.line_no) for r in whole.table.collect()) == Counter(k[:2] for part in want[:2] for k in part)
    assert [r.path for r in whole.rejected.collect()] == want[2]
