"""Loads from raw files: line breaks inside CSV fields, malformed JSON lines, the command line."""

import json

import pytest

from tests import rows
from tunestar import schemas
from tunestar.plans import serving


def test_csv_fields_keep_line_breaks_quotes_and_blanks(spark, tmp_path):
    # Made-up field values.
    names = schemas.EVENT_CSV_COLUMNS
    values = ['Band, "The"', " outer ", "", "two\nlines", 'a ""b""\r\nc']
    (tmp_path / "day").mkdir()
    for name, songs in {"day/one.csv": values, "two.csv": values[::-1]}.items():
        lines = [",".join(names)]
        for i, song in enumerate(songs):
            row = dict.fromkeys(names, "") | {"artist": song or "x", "song": song, "sessionId": "5", "itemInSession": str(i), "userId": "1"}
            lines.append(",".join('"' + row[n].replace('"', '""') + '"' for n in names))
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    counts = serving.load_from_files(spark, str(tmp_path), "raw_lines", str(tmp_path / "out"))
    assert counts == {"event_extract": 10, "by_session": 5, "by_user_session": 5, "by_song": 5}
    found = serving.read_extract_csv(spark, str(tmp_path / "out/event_extract")).collect()
    assert sorted(r.song for r in found) == sorted(values * 2)
    # The file that sorts last was delivered last, so its rows stay.
    assert {r.iteminsession: r.song for r in spark.table("raw_lines.by_session").collect()} == dict(enumerate(values[::-1]))


@pytest.fixture()
def deliveries(tmp_path):
    event = {k: v for k, v in rows.LOG_DEFAULTS.items() if k in schemas.EVENT_COLUMNS} | {"song": "Tune", "artist": "Band", "length": 218.93179}
    song = {k: v for k, v in rows.SONG_DEFAULTS.items() if k in schemas.SONG_COLUMNS}
    for name, row in {"songs/A/B/one.json": song, "log/2018/11/day.json": event}.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(json.dumps(row) + "\n")
    (tmp_path / "log/notes.txt").write_text("no log file")
    return tmp_path
