"""Payload jobs against a plain-Python walk of the same bodies."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

import brute
from oracle import assert_same_bag
from propcast.plans import ingest
from propcast.sources import payloads as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.fixture(scope="module")
def payloads(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "snapshot_payloads.parquet")).toPandas()


def test_ingest_matches_python_walk(spark, data_dir, payloads):
    assert_same_bag(ingest.ingest_snapshots(spark, data_dir), brute.ingest_rows(payloads))


def test_staged_json_round_trip(spark, data_dir, payloads):
    assert_same_bag(ingest.parsed_json_write(spark, data_dir), brute.ingest_rows(payloads))


def test_scan_counts(spark, data_dir, payloads):
    got = ingest.raw_snapshot_scan(spark, data_dir)
    exp = brute.scan(payloads)
    exp["event_count"] = exp["event_count"].astype("Int64")
    exp["offer_count"] = exp["offer_count"].astype("Int64")
    assert_same_bag(got, exp)
    assert not exp.parsed.all(), "the data should hold corrupt bodies"


def test_events(spark, data_dir, payloads):
    assert_same_bag(ingest.events_table(spark, data_dir), brute.events(payloads))


def test_outcomes(spark, data_dir, payloads):
    assert_same_bag(ingest.outcomes_flatten(spark, data_dir), brute.outcomes(payloads))


def test_leaf_paths(spark, data_dir, payloads):
    assert_same_bag(ingest.json_flatten_paths(spark, data_dir), brute.leaf_paths(payloads, {"tags"}))


def test_archive_round_trip(spark, data_dir, payloads):
    got = ingest.raw_snapshot_write(spark, data_dir).toPandas()
    exp = sorted((f, brute.stamp_of(n), b) for f, n, b in zip(payloads.feed, payloads.file_name, payloads.body))
    assert sorted(zip(got.feed, got.stamp, got.body)) == exp


def test_fields_of_another_type_lose_nothing(spark):
    people = [{"id": 7, "name": "A", "type": "Player"}, {"id": "8", "name": "B", "type": "Player"}]
    outcome = {"label": "Over", "oddsAmerican": -110, "oddsDecimal": "1.9", "line": "4.5", "participants": people}
    offer = {"label": "x", "providerOfferId": 1, "eventId": 2, "tags": ["a"], "outcomes": [outcome]}
    group = {
        "events": [{"eventId": 2, "eventStatus": {"minute": 3.0, "second": "9", "isClockRunning": "no"}}],
        "offerCategories": [{"offerSubcategoryDescriptors": [{"offerSubcategory": {"offers": [[offer]]}}]}],
    }
    bodies = [json.dumps({"eventGroup": group}), json.dumps({"eventGroup": "text"}), '{"eventGroup": {"ev', "", "<html>"]
    rows = [(f"f_2024090112000{i}.json", "f", b) for i, b in enumerate(bodies)]
    parsed = P.parse(spark.createDataFrame(rows, "file_name string, feed string, body string"))
    assert [r.parsed for r in parsed.orderBy("file_name").collect()] == [True, False, False, False, False]
    flat = P.offers_flatten(parsed.where("parsed")).collect()
    assert [(r.participant_id, r.outcome_line, r.outcome_oddsDecimal, r.outcome_oddsAmerican) for r in flat] == [
        ("7", 4.5, 1.9, "-110"),
        ("8", 4.5, 1.9, "-110"),
    ]
    wide = P.offers_wide(parsed.where("parsed")).first()
    assert wide["outcomes[0]_participants[1]_name"] == "B" and wide["tags"] == '["a"]'


@pytest.mark.parametrize(
    "body, usable",
    [
        ('{"eventGroup": {}}', True),
        (' \n{"eventGroup": {"events": []}, "other": [1]}\n', True),
        ('{"eventGroup": {}} xyz', False),
        ('{"eventGroup": {}}, {"eventGroup": {}}', False),
        ('{"eventGroup": {}}{"eventGroup": {}}', False),
        ('[{"eventGroup": {}}]', False),
        ('{"eventGroup": []}', False),
        ("null", False),
        (None, False),
    ],
)
def test_only_whole_objects_are_usable(spark, body, usable):
    row = P.parse(spark.createDataFrame([("a", body)], "file_name string, body string")).first()
    assert row.parsed is usable


def test_offers_meet_events_of_their_own_file(spark):
    # Two files with equal event ids; in the first one an id occurs twice and one offer has no event.
    event = lambda key, name, team: {"eventId": key, "name": name, "startDate": "d", "team1": {"name": team}, "team2": None}
    offer = lambda key, label: {"eventId": key, "outcomes": [{"label": label, "oddsAmerican": "\u2212110", "line": 2.5}, {"label": "Under 7"}]}
    body = lambda events, offers: json.dumps(
        {"eventGroup": {"events": events, "offerCategories": [{"offerCategoryId": 1, "offerSubcategoryDescriptors": [{"name": "m", "offerSubcategory": {"offers": [offers, []]}}]}]}}
    )
    first = body([event(1, "A", "x"), event(1, "B", "y"), event(None, "C", "z")], [offer(1, "Over 7.5"), offer(9, "Over 1"), offer(None, "Over")])
    second = body([event("1", "D", "w"), None], [offer("1", "Over x")])
    rows = [("w_20240901120000.json", "w", first), ("v_20240901120000.json", "v", second)]
    rows += [("season-s_20240901120000.json", "season-s", second), ("season-s_20240902120000.json", "season-s", first), ("season-s_20240903120000.json", "season-s", "cut")]
    parsed = P.parsed_only(spark.createDataFrame(rows, "file_name string, feed string, body string"))
    got = [(r.file_name[0], r.offer_ordinal, r.outcome_index, r.event_id, r.event_name, r.team1_name, r.team2_name) for r in P.outcome_event_left_join(parsed).collect()]
    assert sorted(got, key=str) == [
        ("v", 0, 0, "1", "D", "w", None),
        ("v", 0, 1, "1", "D", "w", None),
        ("w", 0, 0, "1", "A", "x", None),
        ("w", 0, 1, "1", "A", "x", None),
        ("w", 1, 0, "9", None, None, None),
        ("w", 1, 1, "9", None, None, None),
        ("w", 2, 0, None, None, None, None),
        ("w", 2, 1, None, None, None, None),
    ]
    assert [tuple(r) for r in P.season_offer_prices(parsed).collect()] == [("season-s", "season-s_20240902120000.json", 0, "A", "m", 7.5, -110, None)]
    split = {(r.file_name[9:17], r.offer_ordinal, r.outcome_index): (r.side, r.line) for r in P.label_split(parsed).collect()}
    assert split[("20240902", 0, 0)] == ("Over", 7.5) and split[("20240902", 2, 0)] == ("Over", None) and split[("20240901", 0, 0)] == ("Over", None)


def test_md5_and_change(spark, data_dir, payloads):
    md5 = ingest.payload_md5(spark, data_dir).toPandas()
    digests = {n: brute.md5_hex(b) for n, b in zip(payloads.file_name, payloads.body)}
    assert dict(zip(md5.file_name, md5.digest)) == digests
    counts = {}
    for d in digests.values():
        counts[d] = counts.get(d, 0) + 1
    assert dict(zip(md5.file_name, md5.same_as)) == {n: counts[d] - 1 for n, d in digests.items()}
    manifest = spark.read.parquet(os.path.join(data_dir, "object_manifest.parquet")).toPandas()
    stored = dict(zip(manifest.path, manifest.etag))
    got = ingest.content_change_detect(spark, data_dir).toPandas()
    for n, is_new, changed in zip(got.file_name, got.is_new, got.is_changed):
        path = f"raw/{n.split('_')[0]}/{n}"
        assert is_new == (path not in stored)
        assert changed == (path in stored and stored[path].strip('"') != digests[n])


def occurrences(node, key):
    children = node.values() if isinstance(node, dict) else node if isinstance(node, list) else []
    return (isinstance(node, dict) and key in node) + sum(occurrences(c, key) for c in children)


def test_find_key(spark, data_dir, payloads):
    got = ingest.json_find_key(spark, data_dir).toPandas()
    parsed = {n for n, b in zip(payloads.file_name, payloads.body) if brute.load(b) is not None}
    assert set(got.file_name) == parsed
    for n, v, c in zip(got.file_name, got.value, got.match_count):
        doc = brute.load(payloads.body[payloads.file_name == n].iloc[0])
        events = doc["eventGroup"].get("events") or []
        if events and events[0] and events[0].get("eventId") is not None:
            assert v == brute.as_text(events[0]["eventId"])
        assert c == occurrences(doc, "eventId")


@pytest.mark.parametrize("job", [ingest.json_find_key, ingest.json_flatten_paths])
def test_long_payloads_reach_python_in_small_batches(spark, tmp_out, job):
    @pandas_udf("long")
    def batch_size(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    body = F.concat(F.lit('{"eventId": "'), F.repeat(F.lit("x"), 100_000), F.lit('"}'))
    rows = spark.range(0, 300, 1, 1).select(F.concat("id", F.lit(".json")).alias("file_name"), F.lit("a").alias("feed"), F.current_timestamp().alias("landed_at"), body.alias("body"))
    rows.write.parquet(f"{tmp_out}/snapshot_payloads.parquet")
    job(spark, tmp_out)
    stored = spark.read.parquet(f"{tmp_out}/snapshot_payloads.parquet")
    assert stored.select(batch_size("body").alias("n")).agg(F.max("n")).first()[0] < 2 * ingest.BATCH_BYTES
