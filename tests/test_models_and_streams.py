from pyspark.sql import functions as F
from courtline.operators import records as rec
from courtline.operators.ordering import number_in_order
from courtline.plans.build import Build
from courtline.schemas import INGEST_ORDER, RECORD_FIELDS, RECORD_KEY
from courtline.streaming import events as ev
from courtline.streaming import jobs as sj
from courtline.streaming import live

from helpers import log_df


def _records(spark, sf001):
    return rec.record_columns(Build(spark, sf001).records)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_then_decode_round_trip(spark, sf001):
    normalized = Build(spark, sf001).normalized
    ordered = number_in_order(normalized, [F.col(c) for c in INGEST_ORDER], "seq")
    assert ordered.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first() == (1, normalized.count(),
                                                                                       normalized.count())
    msgs = ev.publish_events(ordered, F.col("seq"), "test-run")
    log = msgs.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                      (F.col("seq") - 1).alias("offset"), F.current_timestamp().cast("timestamp_ntz").alias("timestamp"))
    classified = ev.classify_messages(log)
    assert classified.filter(F.col("reason").isNotNull()).count() == 0
    decoded = ev.decoded_records(classified).select(*RECORD_FIELDS)
    assert _same(decoded, normalized.select(*RECORD_FIELDS))


def test_invalid_events(spark):
    # Made-up messages for the test: a wrong version, an extra key, a missing key, bad JSON, a tombstone.
    base = {f: 0 for f in RECORD_FIELDS}
    base["game_date"] = None
    import json

    def msg(version="1.0.0", payload=None):
        return json.dumps({"event_id": "e", "event_type": "player_game_record", "schema_version": version,
                           "payload": payload if payload is not None else base})
    extra = {**base, "surprise": 1}
    missing = {k: v for k, v in base.items() if k != "points"}
    bad_date = {**base, "game_date": "2024-02-30T00:00:00Z"}
    values = [msg(), msg("2.0.0"), msg(payload=extra), msg(payload=missing), '{"event_id": ', None,
              msg(payload=bad_date), json.dumps({"event_type": "player_game_record", "schema_version": "1.0.0",
                                                 "payload": "not an object"})]
    got = [r["reason"] for r in ev.classify_messages(log_df(spark, values)).orderBy("offset").collect()]
    assert got == [None, "schema_version", "unknown_key", "missing_key", "malformed_json", "malformed_json",
                   "bad_date", "payload_not_object"]


def test_stream_equals_batch(spark, sf001, scratch):
    source = sj.LogSource(path=sf001, name="player_game_events")
    streamed = sj.live_table(spark, source, "live_team_totals", root=f"{scratch}/live")
    batch = live.live_team_totals(live.flatten_events(spark.read.parquet(f"{sf001}/player_game_events.parquet")))
    assert _same(streamed.select(*batch.columns), batch)


def test_stream_restart_changes_nothing(spark, sf001, scratch):
    source = sj.LogSource(path=sf001, name="player_game_events")
    first, _ = sj.stream_into_warehouse(spark, source, "graph", root=f"{scratch}/w")
    first = first.cache()
    again, _ = sj.stream_into_warehouse(spark, source, "graph", root=f"{scratch}/w")
    assert _same(first, again)
    keys = first.select(*RECORD_KEY).distinct().count()
    assert keys == first.count()


def test_jobs_read_stored_records_and_not_the_landed_lines_again(spark, sf001):
    build = Build(spark, sf001)
    for model in (build.teams, build.players, build.games):
        assert "from_json" not in model._jdf.queryExecution().optimizedPlan().toString()


def test_decoding_holds_no_messages_in_memory(spark, sf001, monkeypatch):
    def held(self, *_):
        raise AssertionError("messages are cached")

    monkeypatch.setattr(type(spark.range(0)), "persist", held)
    valid, rejects = sj.decode_stream(spark, sj.LogSource(sf001, "player_game_events"))
    log = spark.read.parquet(f"{sf001}/player_game_events.parquet")
    assert valid.count() + rejects.count() == log.count() and rejects.filter("reason is null").isEmpty()
