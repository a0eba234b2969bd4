"""Compare a Spark result with a DuckDB statement over the same input tables."""

import datetime
import math

import duckdb

INPUTS = ("play_log", "song_catalog", "event_csv", "known_users")


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    return tuple((x[0] == "null", repr(x)) for x in row)


def assert_same(df, root: str, sql: str, ordered: bool = False, ignore: tuple[str, ...] = ()):
    """Same column names and the same rows (as a multiset unless ``ordered``)."""
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(_norm(r[i]) for i in keep) for r in df.collect()]
    want = [tuple(_norm(r[i]) for i in keep) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
