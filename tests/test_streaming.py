"""Streaming ingest and running counts over a landing folder, with restarts."""

import os


from tests.fixtures import EDGE_LINES
from touchline.sources.store import read_store
from touchline.streaming import ingest


def _land(folder, name, lines, stamp):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(os.path.join(folder, name), (stamp, stamp))


def test_ingest_restarts_without_duplicates_or_loss(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(landing, "tweets_1.json", EDGE_LINES[:4], 1_000_000)
    _land(landing, ".tweets_9.json", EDGE_LINES[:4], 1_000_001)
    ingest.ingest_to_store(spark, landing, f"{scratch}/store", f"{scratch}/ck", 1)
    assert read_store(spark, f"{scratch}/store").count() == 4
    _land(landing, "tweets_2.json", EDGE_LINES, 1_000_100)
    ingest.ingest_to_store(spark, landing, f"{scratch}/store", f"{scratch}/ck", 1)
    ingest.ingest_to_store(spark, landing, f"{scratch}/store", f"{scratch}/ck", 1)
    assert read_store(spark, f"{scratch}/store").count() == 8


def test_running_counts_survive_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(landing, "tweets_1.json", EDGE_LINES, 1_000_000)
    ingest.running_hashtag_counts(spark, landing, f"{scratch}/tags", f"{scratch}/ck1", 1)
    ingest.running_daily_volume(spark, landing, f"{scratch}/days", f"{scratch}/ck2", 1)
    _land(landing, "tweets_2.json", EDGE_LINES[:2], 1_000_100)
    ingest.running_hashtag_counts(spark, landing, f"{scratch}/tags", f"{scratch}/ck1", 1)
    ingest.running_daily_volume(spark, landing, f"{scratch}/days", f"{scratch}/ck2", 1)
    ingest.running_hashtag_counts(spark, landing, f"{scratch}/tags", f"{scratch}/ck1", 1)
    tags = {r.hashtag: r.occurrences for r in ingest.read_published_counts(spark, f"{scratch}/tags", "hashtag").collect()}
    assert tags == {"Final": 6, "final": 1}
    days = {r.date_only: r.tweets for r in ingest.read_published_counts(spark, f"{scratch}/days", "date_only").collect()}
    assert days == {"2018-06-14": 2, "2018-06-15": 3}


def test_ingest_stopped_mid_stream_resumes_exactly(spark, scratch):
    import time

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i in range(4):
        _land(landing, f"tweets_{i}.json", EDGE_LINES, 1_000_000 + i)
    query = ingest.start_ingest(
        spark, landing, f"{scratch}/store", f"{scratch}/ck", files_per_trigger=1, every="1 second"
    )
    deadline = time.time() + 120
    while time.time() < deadline and not any(
        p["numInputRows"] > 0 for p in query.recentProgress
    ):
        time.sleep(0.2)
    query.stop()
    partial = read_store(spark, f"{scratch}/store").count()
    assert 0 < partial <= 16
    ingest.ingest_to_store(spark, landing, f"{scratch}/store", f"{scratch}/ck", 1)
    assert read_store(spark, f"{scratch}/store").count() == 16


def _state_partitions(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()])


def test_daily_volume_keeps_no_more_state_partitions_than_cores(spark, scratch):
    """Each batch commits every partition of the state, so idle ones would slow all batches down."""
    cores, usual = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    assert int(usual) > cores
    os.makedirs(f"{scratch}/landing")
    _land(f"{scratch}/landing", "tweets_1.json", EDGE_LINES, 1_000_000)
    ingest.running_daily_volume(spark, f"{scratch}/landing", f"{scratch}/days", f"{scratch}/ck", 1)
    assert _state_partitions(f"{scratch}/ck") == cores
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_hashtag_counts_keep_no_more_state_partitions_than_cores(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    _land(f"{scratch}/landing", "tweets_1.json", EDGE_LINES, 1_000_000)
    ingest.running_hashtag_counts(spark, f"{scratch}/landing", f"{scratch}/tags", f"{scratch}/ck", 1)
    assert _state_partitions(f"{scratch}/ck") == spark.sparkContext.defaultParallelism


def test_local_checkpoints_are_written_with_plain_renames(spark, scratch):
    """Spark's usual writer starts a process for every checkpoint file on a local file system."""
    os.makedirs(f"{scratch}/landing")
    _land(f"{scratch}/landing", "tweets_1.json", EDGE_LINES[:4], 1_000_000)
    query = ingest.start_ingest(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck", 1)
    query.awaitTermination()
    of_stream = query._jsq.streamingQuery().sparkSessionForStream().conf()
    assert of_stream.get(ingest.CHECKPOINT_FILES, "") == ingest.PLAIN_FILES
    assert spark.conf.get(ingest.CHECKPOINT_FILES, None) is None
    assert read_store(spark, f"{scratch}/store").count() == 4
