"""CSV upload parsing and the corrections merge against plain-Python versions of the rules."""

import os
import re

import pandas as pd
import pytest

from compare import assert_same_rows
from pluvio.sources import corrections as corr
from pluvio.sources import csv_upload
from pluvio.sources.observations import CSV_LINES_SCHEMA, clean_observations, read_table, readings

COLUMNS = ["humidite", "precipitations", "vitesse_vent", "region", "saison", "temperature_moyenne"]
WS = " \t\n\r\f\v"
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_outside_quotes(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def cell(field):
    t = field.strip(WS)
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    t = t.strip(WS)
    return None if t.lower() in ("", "na", "nan", "-") else t


def brute_force_csv(lines: pd.DataFrame):
    good, status = [], {}
    for name, grp in lines.groupby("file_name"):
        grp = grp.sort_values("line_no")
        head = grp[grp.line_no == 1]
        raw_header = head.text.iloc[0] if len(head) else None
        names = [n.strip(WS).lower() for n in raw_header.lstrip("﻿").split(",")] if raw_header is not None else []
        ok = len(names) == 6 and sorted(names) == sorted(COLUMNS)
        for line_no, text in zip(grp.line_no, grp.text):
            if not ok:
                status[(name, line_no)] = "bad"
                continue
            if line_no == 1:
                status[(name, line_no)] = "header"
                continue
            if text.strip(WS) == "" or text == raw_header:
                status[(name, line_no)] = "skipped"
                continue
            fields = split_outside_quotes(text)
            if len(fields) != 6:
                status[(name, line_no)] = "bad"
                continue
            values = {n: cell(f) for n, f in zip(names, fields)}
            ints_ok = all(values[c] is None or INT.fullmatch(values[c]) for c in COLUMNS[:3])
            dec_ok = values["temperature_moyenne"] is None or DEC.fullmatch(values["temperature_moyenne"])
            if not (ints_ok and dec_ok):
                status[(name, line_no)] = "bad"
                continue
            status[(name, line_no)] = "good"
            good.append((name, int(line_no),
                         *[None if values[c] is None else int(values[c]) for c in COLUMNS[:3]],
                         values["region"], values["saison"],
                         None if values["temperature_moyenne"] is None else float(values["temperature_moyenne"])))
    cols = ["file_name", "line_no", *COLUMNS]
    return pd.DataFrame(good, columns=cols), status


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_loader_matches_rules(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, base, "csv_lines")
    parsed = csv_upload.parse_lines(lines)
    expected_good, expected_status = brute_force_csv(lines.toPandas())
    got_good = csv_upload.good_rows(parsed).toPandas()
    assert_same_rows(got_good, expected_good, keys=["file_name", "line_no"])
    got_status = {(r["file_name"], r["line_no"]): r["status"] for r in parsed.select(
        "file_name", "line_no", "status").collect()}
    assert got_status == expected_status
    summary = csv_upload.file_summary(parsed).collect()
    for r in summary:
        if r["header_ok"]:
            assert r["lines"] == 1 + r["good"] + r["skipped"] + r["bad"]
        else:
            assert r["lines"] == r["bad"]


def test_csv_loader_odd_lines(spark):
    # Made-up upload for the test: permuted header with a byte-order mark, quoted
    # decimal comma, null tokens, a repeated header, a blank line and a short line.
    header = "﻿Region, saison,humidite,precipitations,vitesse_vent,temperature_moyenne"
    texts = [header, 'Nord,saison_sèche,55,0,12,"21.5"', 'Sud,saison_des_pluies,NA,nan,-,"12,5"',
             header, "   ", "Est,saison_sèche,40,2", "Ouest,saison_sèche, 61 ,3,7, -4.25 "]
    rows = [(i, "f.csv", i + 1, t, None) for i, t in enumerate(texts)]
    bad_file = [(100, "g.csv", 1, "humidite;precipitations;vitesse_vent;region;saison;temperature_moyenne", None),
                (101, "g.csv", 2, "1;2;3;Nord;saison_sèche;4.0", None)]
    lines = spark.createDataFrame(rows + bad_file, CSV_LINES_SCHEMA)
    parsed = {(r["file_name"], r["line_no"]): r for r in csv_upload.parse_lines(lines).collect()}
    assert parsed[("f.csv", 2)]["status"] == "good" and parsed[("f.csv", 2)]["temperature_moyenne"] == 21.5
    assert parsed[("f.csv", 3)]["status"] == "bad"
    assert parsed[("f.csv", 4)]["status"] == "skipped" and parsed[("f.csv", 5)]["status"] == "skipped"
    assert parsed[("f.csv", 6)]["status"] == "bad"
    last = parsed[("f.csv", 7)]
    assert last["status"] == "good" and last["humidite"] == 61 and last["temperature_moyenne"] == -4.25
    assert parsed[("g.csv", 1)]["status"] == "bad" and parsed[("g.csv", 2)]["reason"] == "bad header"


def brute_force_merge(readings_pdf: pd.DataFrame, corrections_pdf: pd.DataFrame) -> pd.DataFrame:
    regions = {"centre": "Centre", "est": "Est", "nord": "Nord", "ouest": "Ouest", "sud": "Sud"}
    seasons = {"saison_des_pluies": "saison_des_pluies", "saison_sèche": "saison_sèche",
               "saison_seche": "saison_sèche"}
    import unicodedata

    def canon(v, table):
        return table.get(unicodedata.normalize("NFC", v.strip(WS).lower()))

    def parse(col, v):
        if v is None:
            return True, None
        v = v.strip(WS)
        if col in ("humidite", "precipitations", "vitesse_vent"):
            if not INT.fullmatch(v):
                return False, None
            x = int(v)
            lo, hi = {"humidite": (0, 100)}.get(col, (0, None))
            return (x >= lo and (hi is None or x <= hi)), x
        if col == "temperature_moyenne":
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
                return False, None
            x = float(v)
            return -90 <= x <= 60, x
        x = canon(v, regions if col == "region" else seasons)
        return x is not None, x

    known = set(readings_pdf.obs_id)
    deleted, updates = set(), {}
    for c in corrections_pdf.itertuples(index=False):
        if c.obs_id not in known:
            continue
        action = c.action.strip(WS).lower()
        if action == "delete":
            deleted.add(c.obs_id)
            continue
        if action != "update" or c.column_name is None:
            continue
        col = c.column_name.strip(WS).lower()
        if col not in COLUMNS:
            continue
        new = None if c.new_value is None or (isinstance(c.new_value, float) and pd.isna(c.new_value)) else c.new_value
        ok, value = parse(col, new)
        if not ok:
            continue
        key = (c.obs_id, col)
        stamp = (c.corrected_at, c.correction_id)
        if key not in updates or stamp > updates[key][0]:
            updates[key] = (stamp, value)
    out = []
    for r in readings_pdf.to_dict("records"):
        if r["obs_id"] in deleted:
            continue
        corrected = False
        for col in COLUMNS:
            if (r["obs_id"], col) in updates:
                r[col] = updates[(r["obs_id"], col)][1]
                corrected = True
        r["corrected"] = corrected
        out.append(r)
    return pd.DataFrame(out, columns=[*readings_pdf.columns, "corrected"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_matches_rules(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    r = readings(spark, base)
    c = read_table(spark, base, "corrections")
    current, ignored = corr.merge(r, corr.normalise(c))
    expected = brute_force_merge(r.toPandas(), c.toPandas())
    got = current.toPandas()
    assert_same_rows(got, expected[got.columns], keys=["obs_id"])
    assert ignored.where("reason is null").count() == 0


def test_merge_rerun_changes_nothing(spark, sf0001):
    r = readings(spark, sf0001)
    c = corr.normalise(read_table(spark, sf0001, "corrections"))
    a = corr.merge(r, c)[0]
    b = corr.merge(r, c)[0]
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_merge_latest_and_ties(spark):
    # Made-up readings and corrections for the test.
    from pluvio.sources.observations import OBSERVATIONS_SCHEMA, CORRECTIONS_SCHEMA
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    obs = spark.createDataFrame([
        (1, 7, t0, t0, 50, 0, 10, "Nord", "saison_sèche", 20.0, None),
        (2, 7, t0, t0, 60, 1, 11, "Sud", "saison_sèche", 21.0, None),
        (3, 7, t0, t0, 70, 2, 12, "Est", "saison_sèche", 22.0, None)], OBSERVATIONS_SCHEMA)
    later = t0 + dt.timedelta(days=1)
    cs = spark.createDataFrame([
        (10, 1, later, "update", "Humidite ", "80", None),
        (11, 1, later, "UPDATE", "humidite", "81", None),          # same time, larger id wins
        (12, 1, t0, "update", "humidite", "99", None),             # older
        (13, 1, later, "update", "region", " sud ", None),
        (14, 2, later, "delete", None, None, None),
        (15, 3, later, "update", "temperature_moyenne", "12,5", None),   # unparsable, ignored
        (16, 3, later, "update", "pression", "1000", None),             # unknown column
        (17, 3, later, "update", "vitesse_vent", None, None),           # sets null
        (18, 9, later, "update", "humidite", "10", None)], CORRECTIONS_SCHEMA)  # unknown reading
    current, ignored = corr.merge(clean_observations(obs), corr.normalise(cs))
    rows = {r["obs_id"]: r for r in current.collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["humidite"] == 81 and rows[1]["region"] == "Sud" and rows[1]["corrected"]
    assert rows[3]["vitesse_vent"] is None and rows[3]["temperature_moyenne"] == 22.0 and rows[3]["corrected"]
    reasons = {r["correction_id"]: r["reason"] for r in ignored.collect()}
    assert reasons == {15: "unparsable value", 16: "unknown column", 18: "unknown reading"}
    conflicts = corr.conflicts(cs).collect()
    assert len(conflicts) == 1 and conflicts[0]["kept_id"] == 11 and conflicts[0]["distinct_values"] == 2
