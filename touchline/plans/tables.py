"""Loading the project tables from a folder of Parquet tables.

The folder holds ``tweet_lines`` (one row per capture line), ``match_results``,
``goal_events`` and ``countries`` (every column a string, as read from CSV). It may hold
``tweets``, a store of curated tweets, which tweet reports then read instead of the lines.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.curate import curate_tweets
from touchline.operators.selection import select_tweets
from touchline.sources.capture import read_capture_table
from touchline.sources.store import read_store, store_exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_capture_table(spark, table_path(tables_dir, "tweet_lines"))


def tweet_store_path(tables_dir: str) -> str:
    """Where a folder of tables keeps its tweet store, if it has one."""
    return table_path(tables_dir, "tweets")


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated tweets: the folder's tweet store if it has one, else its parsed capture lines."""
    store = tweet_store_path(tables_dir)
    if store_exists(spark, store):
        return read_store(spark, store)
    return curate_tweets(capture_lines(spark, tables_dir))


# Reference SQL (DuckDB) for the curated tweets: CTEs ``curated_t`` (all curated
# tweets, with ``date_only``) and ``sel`` (the default selection), over a view named
# ``tweet_lines``. Report statements append their final SELECT to it.
CURATED_TWEETS_SQL = r"""
WITH eligible AS (
    SELECT * FROM tweet_lines
    WHERE file_name LIKE '%.json' AND NOT starts_with(file_name, '.')
),
parsed AS (
    SELECT file_name, line_no, arrived_at, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line::JSON END AS j
    FROM eligible
),
curated AS (
    SELECT
        j->>'$.id_str' AS tweet_id,
        j->>'$.created_at' AS created_at,
        j->>'$.user.screen_name' AS user_handle,
        TRY_CAST(j->>'$.user.followers_count' AS BIGINT) AS followers,
        j->>'$.user.location' AS user_location,
        j->>'$.text' AS text,
        j->>'$.lang' AS lang,
        j->>'$.source' AS source,
        CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
             THEN list_transform(
                 CAST(json_extract(j, '$.entities.hashtags') AS JSON[]), lambda x: x->>'$.text')
        END AS hashtags,
        TRY_CAST(j->>'$.retweet_count' AS BIGINT) AS retweet_count,
        TRY_CAST(j->>'$.favorite_count' AS BIGINT) AS favorite_count,
        j->>'$.retweeted_status.id_str' AS is_retweet_id,
        j->>'$.timestamp_ms' AS timestamp_ms,
        try_strptime(j->>'$.created_at', '%a %b %d %H:%M:%S %z %Y') AS ts,
        file_name, line_no, arrived_at, line
    FROM parsed
    WHERE j->>'$.text' IS NOT NULL AND j->>'$.lang' IN ('en', 'fr', 'pt')
),
curated_t AS (
    SELECT *, strftime(timezone('UTC', ts), '%Y-%m-%d') AS date_only FROM curated
),
sel AS (
    SELECT * FROM curated_t WHERE lang IS NOT NULL
)
"""


def selection(spark: SparkSession, tables_dir: str, extra_columns=()) -> DataFrame:
    """The default selection: every language, retweets included."""
    return select_tweets(curated(spark, tables_dir), extra_columns=extra_columns)


def match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "match_results"))


def goal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "goal_events"))


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "countries"))
