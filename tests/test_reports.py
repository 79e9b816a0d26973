"""Report jobs: the filtered JSON export and a dashboard session."""

import json
import math

from pluvio.plans import reports
from pluvio.schema import READING_COLUMNS
from pluvio.sources.observations import readings


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_filtered_json_matches_pandas(spark, sf001):
    got = reports.filtered_readings_json(spark, sf001).collect()
    pdf = readings(spark, sf001).toPandas()
    match = pdf[(pdf.region == "Nord") & (pdf.saison == "saison_sèche")].sort_values("obs_id")
    assert {r["n_match"] for r in got} == {len(match)}
    first = match.head(100)
    assert [r["obs_id"] for r in sorted(got, key=lambda r: r["obs_id"])] == list(first.obs_id)
    by_id = {r["obs_id"]: json.loads(r["json"]) for r in got}
    for rec in first.to_dict("records"):
        doc = by_id[rec["obs_id"]]
        assert list(doc) == READING_COLUMNS
        for c in READING_COLUMNS:
            v = rec[c]
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            assert same(doc[c], v), (c, doc[c], v)


def test_filtered_json_without_filters(spark, sf0001):
    got = reports.filtered_readings_json(spark, sf0001, region=None, saison=None, limit=5).collect()
    n = readings(spark, sf0001).count()
    assert len(got) == 5 and all(r["n_match"] == n for r in got)


def test_dashboard_session_panels(spark, sf0001):
    rows = reports.dashboard_run(spark, sf0001, region="Sud", chart="histogram", variable="humidite").collect()
    panels = {r["panel"] for r in rows}
    assert panels == {"validate", "profile", "filter", "chart", "explain"}
    selected = next(r for r in rows if r["panel"] == "filter")["value"]
    r = readings(spark, sf0001)
    assert selected == r.where("region = 'Sud'").count()
    assert next(r for r in rows if r["panel"] == "chart")["value"] == 30
    assert next(r for r in rows if r["panel"] == "explain")["detail"]
    for chart in reports.CHARTS:
        assert reports.dashboard_run(spark, sf0001, chart=chart).where("panel = 'chart'").count() == 1
