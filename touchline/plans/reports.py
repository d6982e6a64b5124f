"""Every report as a job over a folder of project tables: ``job(spark, tables_dir)``.

Jobs that write tables put them under the cluster's shared folder
(``spark.checkpoint.dir``), in a new ``touchline/<job>/run-<id>`` folder per run.
"""

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import accounts, approx, audience, forecast, languages, match_history, matches as mt, mentions, mood, places
from touchline.operators import quality, release, retweet_network, revisions, sentiment
from touchline.operators.curate import curate_tweets, deletion_notices, deletion_times, retweeted_authors
from touchline.operators import tweet_metrics as tm
from touchline.operators.matches import (
    GOAL_CLOCK_SQL,
    GOAL_MINUTE_SQL,
    NESTED_GOALS_SQL,
)
from touchline.operators.selection import select_tweets
from touchline.plans import dashboard, deletions, etl, match_job, serving
from touchline.plans.tables import (
    CURATED_TWEETS_SQL,
    capture_lines,
    countries,
    curated,
    goal_events,
    match_results,
    selection,
)
from touchline.session import shared_dir
from touchline.sources.staging import stage
from touchline.sources.store import read_store


def _work_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder.

    Each run writes its own tables, so a DataFrame returned by an earlier run keeps
    reading the files it was planned on.
    """
    return f"{shared_dir(spark)}/touchline/{job}/run-{uuid.uuid4().hex}"


# --- reference SQL ---------------------------------------------------------------
# Statements in DuckDB's dialect, over views named after the tables, that state what
# the jobs below return. Each ``<JOB>_SQL`` constant sits beside its job; the tests run
# both and compare. Shared pieces:

_WS = (
    r"'[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"
)

_CLIENT = (
    r"CASE WHEN source IS NULL THEN 'Unknown' "
    r"WHEN regexp_matches(source, '>([^\n]*?)</a>') "
    r"THEN regexp_extract(source, '>([^\n]*?)</a>', 1) ELSE source END"
)

_STOP_V2 = "('with','http','https','this','that','have','your','here','will','from')"

_WORD_RUNS = rf"""
words AS (
    SELECT lang, w AS word
    FROM sel, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]+')) AS u(w)
    WHERE length(w) > 3 AND w NOT IN {_STOP_V2} AND NOT regexp_matches(w, '^\p{{Nd}}+$')
)
"""

_TOKENS_V1 = rf"""
tokens AS (
    SELECT t FROM sel, unnest(regexp_split_to_array(lower(text), {_WS})) AS u(t)
    WHERE length(t) > 3 AND t NOT IN ('with','http','https','this','that')
      AND NOT starts_with(t, '#') AND NOT starts_with(t, '@')
),
words AS (SELECT trim(t, '.,!?:;') AS word FROM tokens)
"""

_TAGS = """
tags AS (
    SELECT date_only, h AS hashtag FROM sel, unnest(hashtags) AS u(h) WHERE h IS NOT NULL
)
"""

def _int(c: str) -> str:
    return f"""CASE WHEN regexp_matches("{c}", '^[+-]?[0-9]+$') THEN TRY_CAST("{c}" AS INTEGER) END"""

_MATCH_COLUMNS = (
    '"Date", "Stage", "Home", "Away", "Home_goals", "Away_goals", "Home_shots", '
    '"Home_shots_on_target", "Home_possession", "Home_fouls", "Home_yellow", "Home_red", '
    '"Home_offsides", "Home_corners", "Away_shots", "Away_shots_on_target", "Away_possession", '
    '"Away_fouls", "Away_yellow", "Away_red", "Away_offsides", "Away_corners", "Extra_time", '
    '"Home_extra_goals", "Away_extra_goals", "Penalties", "Home_PK_taken", "Home_PK_made", '
    '"Away_PK_taken", "Away_PK_made"'
)

_COUNT_COLUMNS = [
    c.strip().strip('"')
    for c in _MATCH_COLUMNS.split(",")
    if c.strip().strip('"') not in ("Date", "Stage", "Home", "Away", "Extra_time", "Penalties")
]

_ROLES = f"""
dm AS (SELECT DISTINCT * FROM match_results),
scored AS (SELECT * FROM dm WHERE regexp_matches("Home_goals", '^[+-]?[0-9]+$')
                            AND regexp_matches("Away_goals", '^[+-]?[0-9]+$')),
roles AS (
    SELECT "Stage", "Home" AS team, {_int("Home_goals")} AS gf, {_int("Away_goals")} AS ga,
           {_int("Home_shots")} AS shots, {_int("Home_shots_on_target")} AS sot,
           {_int("Home_yellow")} AS yellow, {_int("Home_red")} AS red,
           {_int("Home_possession")} AS possession, TRUE AS scored_row
    FROM dm
    UNION ALL
    SELECT "Stage", "Away", {_int("Away_goals")}, {_int("Home_goals")},
           {_int("Away_shots")}, {_int("Away_shots_on_target")}, {_int("Away_yellow")},
           {_int("Away_red")}, {_int("Away_possession")}, TRUE
    FROM dm
)
"""

_WINNERS = f"""
w AS (
    SELECT "Date", "Home", "Away", "Extra_time",
           {_int("Home_goals")} AS h, {_int("Away_goals")} AS a,
           {_int("Home_PK_made")} AS hp, {_int("Away_PK_made")} AS ap, "Penalties"
    FROM (SELECT DISTINCT * FROM match_results)
    WHERE regexp_matches("Home_goals", '^[+-]?[0-9]+$') AND regexp_matches("Away_goals", '^[+-]?[0-9]+$')
),
winners AS (
    SELECT "Date", "Home", "Away",
           CASE WHEN h > a THEN "Home" WHEN h < a THEN "Away"
                WHEN "Penalties" = 'Y' AND hp > ap THEN "Home"
                WHEN "Penalties" = 'Y' AND hp < ap THEN "Away" END AS winner,
           h, a, "Extra_time"
    FROM w
)
"""


# --- curation and selection -----------------------------------------------------


def tweets_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir)


TWEETS_CURATED_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT tweet_id, created_at, user_handle, followers, user_location, text, lang, source,
       hashtags, retweet_count, favorite_count, is_retweet_id, timestamp_ms,
       timezone('UTC', ts) AS "timestamp", date_only FROM curated_t"""
)


def tweets_selected(
    spark: SparkSession, tables_dir: str, langs=None, include_retweets: bool = True
) -> DataFrame:
    return select_tweets(curated(spark, tables_dir), langs, include_retweets)


TWEETS_SELECTED_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT user_handle, text, lang, retweet_count, date_only, hashtags, source,
       user_location, is_retweet_id FROM sel"""
)


def raw_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return etl.quarantine_rejected_lines(
        spark, capture_lines(spark, tables_dir), _work_path(spark, "raw_line_rejects")
    )


RAW_LINE_REJECTS_SQL = (
    r"""
       WITH eligible AS (
           SELECT * FROM tweet_lines
           WHERE file_name LIKE '%.json' AND NOT starts_with(file_name, '.')),
       p AS (SELECT file_name, line_no,
                    CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                         THEN line::JSON END AS j FROM eligible)
       SELECT file_name, line_no, CASE
           WHEN j IS NULL THEN 'malformed'
           WHEN json_exists(j, '$.delete') OR json_exists(j, '$.limit') THEN 'notice'
           WHEN j->>'$.text' IS NULL THEN 'no_text'
           ELSE 'language' END AS reason
       FROM p WHERE NOT coalesce(j->>'$.text' IS NOT NULL AND j->>'$.lang' IN ('en','fr','pt'), FALSE)
    """
)


def duplicate_tweet_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(capture_lines(spark, tables_dir))


DUPLICATE_TWEET_DELIVERIES_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT tweet_id, count(*) AS deliveries, count(DISTINCT line) AS distinct_lines,
       count(DISTINCT retweet_count) AS retweet_counts FROM curated_t
       WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) > 1"""
)


# --- headline figures ----------------------------------------------------------


def kpis(spark, tables_dir):
    return tm.headline_figures(selection(spark, tables_dir))


KPIS_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT count(*) AS tweets, count(DISTINCT user_handle) AS users,
       CAST(coalesce(sum(retweet_count), 0) AS BIGINT) AS retweets,
       count(DISTINCT user_location) AS locations,
       format('{:,}', count(*)) AS tweets_label,
       format('{:,}', count(DISTINCT user_handle)) AS users_label,
       format('{:,}', CAST(coalesce(sum(retweet_count), 0) AS BIGINT)) AS retweets_label,
       format('{:,}', count(DISTINCT user_location)) AS locations_label FROM sel"""
)


def kpis_by_language(spark, tables_dir):
    return tm.headline_figures_by_language(selection(spark, tables_dir))


KPIS_BY_LANGUAGE_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT lang, count(*) AS tweets, count(DISTINCT user_handle) AS users,
       CAST(coalesce(sum(retweet_count), 0) AS BIGINT) AS retweets,
       count(DISTINCT user_location) AS locations FROM sel GROUP BY lang"""
)


def daily_kpis(spark, tables_dir):
    return tm.daily_figures(selection(spark, tables_dir))


DAILY_KPIS_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT date_only, count(*) AS tweets, count(*) FILTER (WHERE is_retweet_id IS NULL) AS originals,
       count(DISTINCT user_handle) AS users,
       CAST(coalesce(sum(retweet_count), 0) AS BIGINT) AS retweets,
       count(DISTINCT user_location) AS locations
       FROM sel WHERE date_only IS NOT NULL GROUP BY date_only"""
)


def dominant_language(spark, tables_dir):
    return tm.dominant_language(selection(spark, tables_dir))


DOMINANT_LANGUAGE_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT (SELECT upper(lang) FROM sel GROUP BY lang ORDER BY count(*) DESC, lang LIMIT 1)
       AS lang"""
)


def language_domain(spark, tables_dir):
    return tm.language_domain(curated(spark, tables_dir))


LANGUAGE_DOMAIN_SQL = (
    CURATED_TWEETS_SQL
    + "SELECT DISTINCT lang FROM curated_t WHERE lang IS NOT NULL ORDER BY lang"
)


def language_distribution(spark, tables_dir):
    return tm.language_distribution(selection(spark, tables_dir))


LANGUAGE_DISTRIBUTION_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT lang, count(*) AS tweets,
       count(*) / (SELECT count(*) FROM sel)::DOUBLE * 100 AS pct FROM sel GROUP BY lang"""
)


def daily_volume(spark, tables_dir):
    return tm.daily_volume(selection(spark, tables_dir))


DAILY_VOLUME_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT date_only, count(*) AS tweets FROM sel WHERE date_only IS NOT NULL
       GROUP BY date_only ORDER BY date_only"""
)


def hourly_volume(spark, tables_dir):
    return tm.hourly_volume(selection(spark, tables_dir, ["timestamp"]))


HOURLY_VOLUME_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS tweets
       FROM sel WHERE ts IS NOT NULL GROUP BY 1"""
)


def language_daily_volume(spark, tables_dir):
    return tm.language_daily_volume(selection(spark, tables_dir))


LANGUAGE_DAILY_VOLUME_SQL = (
    CURATED_TWEETS_SQL
    + """, c AS (SELECT date_only, lang, count(*) AS tweets FROM sel
             WHERE date_only IS NOT NULL GROUP BY ALL)
       SELECT date_only, lang, tweets,
              tweets / sum(tweets) OVER (PARTITION BY date_only)::DOUBLE * 100 AS pct_of_day
       FROM c"""
)


# --- hashtags and keywords -----------------------------------------------------


def hashtag_frequency(spark, tables_dir):
    return tm.hashtag_frequency(selection(spark, tables_dir))


HASHTAG_FREQUENCY_SQL = (
    CURATED_TWEETS_SQL
    + ", "
    + _TAGS
    + "SELECT hashtag, count(*) AS occurrences FROM tags GROUP BY hashtag"
)


def hashtag_share(spark, tables_dir):
    return tm.hashtag_share(selection(spark, tables_dir))


HASHTAG_SHARE_SQL = (
    CURATED_TWEETS_SQL
    + ", "
    + _TAGS
    + """, f AS (SELECT hashtag, count(*) AS occurrences FROM tags GROUP BY hashtag
             ORDER BY occurrences DESC, hashtag LIMIT 15),
       p AS (SELECT *, row_number() OVER (ORDER BY occurrences DESC, hashtag) AS position,
                   occurrences / (SELECT count(*) FROM sel)::DOUBLE * 100 AS pct FROM f)
       SELECT CAST(position AS INTEGER) AS position, hashtag, occurrences, pct,
              printf('%.1f', pct) || '%' AS pct_label FROM p"""
)


def hashtag_daily_trend(spark, tables_dir):
    return tm.hashtag_daily_trend(selection(spark, tables_dir))


HASHTAG_DAILY_TREND_SQL = (
    CURATED_TWEETS_SQL
    + ", "
    + _TAGS
    + """, c AS (SELECT date_only, hashtag, count(*) AS occurrences FROM tags
             WHERE date_only IS NOT NULL GROUP BY ALL),
       r AS (SELECT *, row_number() OVER (PARTITION BY date_only
                 ORDER BY occurrences DESC, hashtag) AS position FROM c)
       SELECT date_only, CAST(position AS INTEGER) AS position, hashtag, occurrences
       FROM r WHERE position <= 10"""
)


def hashtag_cooccurrence(spark, tables_dir):
    return tm.hashtag_cooccurrence(selection(spark, tables_dir))


HASHTAG_COOCCURRENCE_SQL = (
    CURATED_TWEETS_SQL
    + """, s AS (SELECT list_sort(list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL))) AS t
             FROM sel),
       pairs AS (SELECT t[i] AS tag_a, t[j] AS tag_b
                 FROM s, range(1, len(t) + 1) AS a(i), range(1, len(t) + 1) AS b(j)
                 WHERE i < j)
       SELECT tag_a, tag_b, count(*) AS tweets FROM pairs GROUP BY ALL"""
)


def keywords_whitespace(spark, tables_dir):
    return tm.keywords_whitespace(selection(spark, tables_dir))


KEYWORDS_WHITESPACE_SQL = (
    CURATED_TWEETS_SQL
    + ", "
    + _TOKENS_V1
    + """, f AS (SELECT word, count(*) AS frequency FROM words GROUP BY word
             ORDER BY frequency DESC, word LIMIT 20)
       SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS INTEGER) AS position,
              word, frequency FROM f"""
)


def keywords_word_runs(spark, tables_dir):
    return tm.keywords_word_runs(selection(spark, tables_dir))


KEYWORDS_WORD_RUNS_SQL = (
    CURATED_TWEETS_SQL
    + ", "
    + _WORD_RUNS
    + """, f AS (SELECT word, count(*) AS frequency FROM words GROUP BY word
             ORDER BY frequency DESC, word LIMIT 20)
       SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS INTEGER) AS position,
              word, frequency FROM f"""
)


def keywords_by_language(spark, tables_dir):
    return tm.keywords_by_language(selection(spark, tables_dir))


KEYWORDS_BY_LANGUAGE_SQL = (
    CURATED_TWEETS_SQL
    + ", "
    + _WORD_RUNS
    + """, c AS (SELECT lang, word, count(*) AS frequency FROM words GROUP BY ALL),
       r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY frequency DESC, word)
             AS position FROM c)
       SELECT lang, CAST(position AS INTEGER) AS position, word, frequency FROM r
       WHERE position <= 20"""
)


# --- clients, top tweets, locations, accounts ----------------------------------


def client_app_frequency(spark, tables_dir):
    return tm.client_app_frequency(selection(spark, tables_dir))


CLIENT_APP_FREQUENCY_SQL = (
    CURATED_TWEETS_SQL
    + f"SELECT {_CLIENT} AS client, count(*) AS tweets FROM sel GROUP BY 1"
)


def client_app_by_language(spark, tables_dir):
    return tm.client_app_by_language(selection(spark, tables_dir))


CLIENT_APP_BY_LANGUAGE_SQL = (
    CURATED_TWEETS_SQL
    + f"SELECT lang, {_CLIENT} AS client, count(*) AS tweets FROM sel GROUP BY 1, 2"
)


def source_share(spark, tables_dir):
    return tm.source_share(selection(spark, tables_dir))


SOURCE_SHARE_SQL = (
    CURATED_TWEETS_SQL
    + f""", c AS (SELECT {_CLIENT} AS client, count(*) AS tweets FROM sel GROUP BY 1
             ORDER BY tweets DESC, client LIMIT 10),
       p AS (SELECT *, row_number() OVER (ORDER BY tweets DESC, client) AS position,
                   tweets / (SELECT count(*) FROM sel)::DOUBLE * 100 AS pct FROM c)
       SELECT CAST(position AS INTEGER) AS position, client, tweets, pct,
              printf('%.1f', pct) || '%' AS pct_label FROM p"""
)


def source_top_share(spark, tables_dir):
    return tm.source_top_share(selection(spark, tables_dir))


SOURCE_TOP_SHARE_SQL = (
    CURATED_TWEETS_SQL
    + f""", c AS (SELECT {_CLIENT} AS client, count(*) AS tweets FROM sel GROUP BY 1
             ORDER BY tweets DESC, client LIMIT 8)
       SELECT CAST(row_number() OVER (ORDER BY tweets DESC, client) AS INTEGER) AS position,
              client, tweets, tweets / (SUM(tweets) OVER ())::DOUBLE * 100 AS pct FROM c"""
)


def top_retweeted(spark, tables_dir):
    return tm.top_retweeted(selection(spark, tables_dir, ["tweet_id"]))


# The ten most retweeted rows of the selection, as a CTE named ``top``.
_TOP_RETWEETED_CTE = f""", top AS (
       SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC NULLS LAST,
                 tweet_id ASC NULLS LAST) AS INTEGER) AS position,
              tweet_id, user_handle, retweet_count, text, date_only, lang, {_CLIENT} AS client
       FROM sel ORDER BY retweet_count DESC NULLS LAST, tweet_id ASC NULLS LAST LIMIT 10)
"""

TOP_RETWEETED_SQL = CURATED_TWEETS_SQL + _TOP_RETWEETED_CTE + "SELECT * FROM top"


def top_tweet_captions(spark, tables_dir):
    return tm.top_tweet_captions(top_retweeted(spark, tables_dir))


TOP_TWEET_CAPTIONS_SQL = (
    CURATED_TWEETS_SQL
    + _TOP_RETWEETED_CTE
    + """SELECT position,
       '\U0001f4e2 ' || coalesce(user_handle, '') || ' - '
           || format('{:,}', coalesce(retweet_count, 0)) || ' Retweets' AS title,
       coalesce(text, '') AS body,
       '\U0001f4c5 Date : ' || coalesce(date_only, '') || ' | \U0001f30d Langue : '
           || upper(coalesce(lang, '')) || ' | \U0001f4f1 Source : ' || coalesce(client, '')
           AS caption
       FROM top"""
)


def retweet_impact(spark, tables_dir):
    return tm.retweet_impact(top_retweeted(spark, tables_dir))


RETWEET_IMPACT_SQL = (
    CURATED_TWEETS_SQL
    + _TOP_RETWEETED_CTE
    + """SELECT user_handle, CAST(coalesce(sum(retweet_count), 0) AS BIGINT) AS retweets
       FROM top GROUP BY user_handle"""
)


def location_frequency(spark, tables_dir):
    return tm.location_frequency(selection(spark, tables_dir))


LOCATION_FREQUENCY_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT user_location AS location, count(*) AS tweets FROM sel
       WHERE user_location IS NOT NULL GROUP BY 1"""
)


def top_locations(spark, tables_dir):
    return tm.top_locations(selection(spark, tables_dir))


TOP_LOCATIONS_SQL = (
    CURATED_TWEETS_SQL
    + """, c AS (SELECT user_location AS location, count(*) AS tweets FROM sel
             WHERE user_location IS NOT NULL GROUP BY 1 ORDER BY tweets DESC, location LIMIT 10)
       SELECT CAST(row_number() OVER (ORDER BY tweets DESC, location) AS INTEGER) AS position,
              location, tweets FROM c"""
)


def leading_location(spark, tables_dir):
    return tm.leading_location(selection(spark, tables_dir))


LEADING_LOCATION_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT user_location AS location, count(*) AS tweets FROM sel
       WHERE user_location IS NOT NULL GROUP BY 1 ORDER BY tweets DESC, location LIMIT 1"""
)


def tweets_by_country(spark, tables_dir):
    return places.tweets_by_country(selection(spark, tables_dir), countries(spark, tables_dir))


# Each location's country.
_PLACED = f"""names AS (SELECT lower("Country") AS folded, min("Country") AS country FROM countries GROUP BY 1),
       parts AS (SELECT user_location, generate_subscripts(p, 1) AS i, unnest(p) AS part
                 FROM (SELECT DISTINCT user_location, string_split(user_location, ',') AS p FROM sel)),
       placed AS (SELECT user_location, arg_max(country, i) AS country FROM parts
                  JOIN names ON folded = lower(regexp_replace(part, '^' || {_WS} || '|' || {_WS} || '$', '', 'g')) GROUP BY 1)"""
TWEETS_BY_COUNTRY_SQL = (
    CURATED_TWEETS_SQL
    + f""", {_PLACED}
       SELECT country, count(*) AS tweets, count(DISTINCT user_handle) AS users,
              count(*) / (SELECT count(*) FROM sel)::DOUBLE * 100 AS pct
       FROM sel LEFT JOIN placed USING (user_location) GROUP BY country"""
)


def location_distinct_users(spark, tables_dir):
    return tm.location_distinct_users(selection(spark, tables_dir))


LOCATION_DISTINCT_USERS_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT user_location AS location, count(*) AS tweets,
       count(DISTINCT user_handle) AS users FROM sel WHERE user_location IS NOT NULL GROUP BY 1"""
)


def top_users_by_tweets(spark, tables_dir):
    return tm.top_users_by_tweets(selection(spark, tables_dir))


TOP_USERS_BY_TWEETS_SQL = (
    CURATED_TWEETS_SQL
    + """, c AS (SELECT user_handle, count(*) AS tweets FROM sel WHERE user_handle IS NOT NULL
             GROUP BY 1 ORDER BY tweets DESC, user_handle LIMIT 20)
       SELECT CAST(row_number() OVER (ORDER BY tweets DESC, user_handle) AS INTEGER) AS position,
              user_handle, tweets, tweets / (SELECT count(*) FROM sel)::DOUBLE * 100 AS pct FROM c"""
)


def top_users_by_followers(spark, tables_dir):
    return tm.top_users_by_followers(curated(spark, tables_dir))


TOP_USERS_BY_FOLLOWERS_SQL = (
    CURATED_TWEETS_SQL
    + """, c AS (SELECT user_handle, max(followers) AS followers, count(*) AS tweets
             FROM curated_t WHERE user_handle IS NOT NULL GROUP BY 1
             HAVING max(followers) IS NOT NULL ORDER BY followers DESC, user_handle LIMIT 20)
       SELECT CAST(row_number() OVER (ORDER BY followers DESC, user_handle) AS INTEGER)
              AS position, user_handle, followers, tweets FROM c"""
)


def user_summary(spark, tables_dir):
    return tm.user_summary(curated(spark, tables_dir))


def retweet_cascades(spark, tables_dir):
    return accounts.retweet_cascades(curated(spark, tables_dir))


RETWEET_CASCADES_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT is_retweet_id AS original_id, count(*) AS retweets,
       count(DISTINCT user_handle) AS retweeters,
       is_retweet_id IN (SELECT tweet_id FROM curated_t WHERE tweet_id IS NOT NULL)
           AS original_present,
       timezone('UTC', min(ts)) AS first_retweet_at
       FROM curated_t WHERE is_retweet_id IS NOT NULL GROUP BY is_retweet_id"""
)


def rumour_propagation(spark, tables_dir):
    return accounts.retweet_propagation(curated(spark, tables_dir))


def bot_account_detection(spark, tables_dir):
    return accounts.bot_accounts(curated(spark, tables_dir))


def account_influence(spark, tables_dir):
    return retweet_network.account_influence(retweeted_authors(capture_lines(spark, tables_dir)))


def coordinated_accounts(spark, tables_dir):
    return retweet_network.coordinated_accounts(curated(spark, tables_dir))


COORDINATED_ACCOUNTS_SQL = (
    CURATED_TWEETS_SQL
    + """, r AS (SELECT DISTINCT user_handle AS u, is_retweet_id AS o, ts FROM curated_t
                 WHERE user_handle IS NOT NULL AND is_retweet_id IS NOT NULL AND ts IS NOT NULL),
       active AS (SELECT u, count(DISTINCT o) AS n FROM r GROUP BY u),
       pairs AS (SELECT a.u AS ua, b.u AS ub, count(DISTINCT a.o) AS n FROM r a JOIN r b
                 ON a.o = b.o AND a.u < b.u AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 60000000
                 GROUP BY a.u, b.u)
       SELECT ua AS account_a, ub AS account_b, pairs.n AS coincidences,
              x.n AS originals_a, y.n AS originals_b
       FROM pairs JOIN active x ON x.u = ua JOIN active y ON y.u = ub WHERE pairs.n >= 2"""
)


def tweets_language_recovery(spark, tables_dir):
    return languages.recover_languages(capture_lines(spark, tables_dir))


def place_sentiment(spark, tables_dir, places=None):
    tweets = selection(spark, tables_dir)
    return mood.place_sentiment(tweets, mood.learn_mood(tweets), places)


def tweet_sentiment(spark, tables_dir):
    tweets = curated(spark, tables_dir)
    return sentiment.tweet_sentiment(
        tweets, countries(spark, tables_dir), match_results(spark, tables_dir), mood.learn_mood(tweets)
    )


def team_sentiment(spark, tables_dir):
    return sentiment.team_sentiment(tweet_sentiment(spark, tables_dir))


# --- approximate ---------------------------------------------------------------


def approx_distinct_users(spark, tables_dir):
    return approx.approx_distinct_users(selection(spark, tables_dir))


def approx_daily_distinct_users(spark, tables_dir):
    return approx.approx_daily_distinct_users(selection(spark, tables_dir))


def approx_top_hashtags(spark, tables_dir):
    return approx.approx_top_hashtags(selection(spark, tables_dir))


def approx_top_keywords(spark, tables_dir):
    return approx.approx_top_keywords(selection(spark, tables_dir))


# --- tweet store jobs ----------------------------------------------------------


def tweets_etl_load(spark, tables_dir):
    return etl.load_tweet_store(
        spark, capture_lines(spark, tables_dir), _work_path(spark, "tweets_etl_load")
    )


TWEETS_ETL_LOAD_SQL = TWEETS_CURATED_SQL


def tweets_etl_capped_load(spark, tables_dir, n: int = etl.DEFAULT_FILE_CAP):
    return etl.capped_load(
        spark, capture_lines(spark, tables_dir), _work_path(spark, "tweets_etl_capped_load"), n
    )


def tweets_store_refresh(spark, tables_dir):
    return etl.refresh_store_twice(
        spark, capture_lines(spark, tables_dir), _work_path(spark, "tweets_store_refresh")
    )


TWEETS_STORE_REFRESH_SQL = TWEETS_SELECTED_SQL


def tweets_store_append(spark, tables_dir):
    batch = stage(curated(spark, tables_dir))
    store = _work_path(spark, "tweets_store_append")
    return etl.append_batches(spark, [batch, batch], store)


TWEETS_STORE_APPEND_SQL = (
    CURATED_TWEETS_SQL
    + """SELECT user_handle, text, lang, retweet_count, date_only, hashtags, source,
       user_location, is_retweet_id FROM curated_t
       UNION ALL
       SELECT user_handle, text, lang, retweet_count, date_only, hashtags, source,
       user_location, is_retweet_id FROM curated_t"""
)


def tweets_store_upsert(spark, tables_dir):
    store = _work_path(spark, "tweets_store_upsert")
    return etl.upsert_tweets(spark, capture_lines(spark, tables_dir), store)


def tweets_store_deletions(spark, tables_dir):
    return deletions.load_and_purge(
        spark, capture_lines(spark, tables_dir), _work_path(spark, "tweets_store_deletions")
    )


TWEETS_STORE_DELETIONS_SQL = (
    CURATED_TWEETS_SQL
    + """, gone AS (SELECT j->>'$.delete.status.id_str' AS id FROM parsed WHERE j->>'$.delete.status.id_str' IS NOT NULL)
       SELECT tweet_id, created_at, user_handle, followers, user_location, text, lang, source, hashtags,
              retweet_count, favorite_count, is_retweet_id, timestamp_ms, timezone('UTC', ts) AS "timestamp", date_only
       FROM curated_t WHERE NOT coalesce(tweet_id IN (FROM gone), FALSE)
                        AND NOT coalesce(is_retweet_id IN (FROM gone), FALSE)"""
)


def dashboard_serving_table(spark, tables_dir):
    work = _work_path(spark, "dashboard_serving_table")
    return serving.refresh_serving_table(spark, capture_lines(spark, tables_dir), f"{work}/store", f"{work}/table")


def dashboard_v1_refresh(spark, tables_dir, langs=None):
    store = _work_path(spark, "dashboard_v1_refresh")
    etl.load_tweet_store(spark, capture_lines(spark, tables_dir), store)
    return dashboard.panels_table(dashboard.dashboard_v1(read_store(spark, store), langs))


def dashboard_v2_refresh(spark, tables_dir, langs=None, include_retweets: bool = True):
    store = _work_path(spark, "dashboard_v2_refresh")
    etl.load_tweet_store(spark, capture_lines(spark, tables_dir), store)
    panels = dashboard.dashboard_v2(read_store(spark, store), langs, include_retweets)
    return dashboard.panels_table(panels)


def tweets_release(spark, tables_dir, key: bytes | None = None):
    """The curated tweets without deleted ones, written under pseudonyms for release.

    Without a ``key`` the one of the setting ``spark.touchline.release.secret`` holds, or a new one
    that nobody keeps, so that these pseudonyms cannot be made again.
    """
    key = key or spark.conf.get("spark.touchline.release.secret", "").encode() or secrets.token_bytes(32)
    lines = capture_lines(spark, tables_dir)
    kept = deletions.without_deleted(curate_tweets(lines), deletion_notices(lines))
    out = _work_path(spark, "tweets_release")
    release.released_tweets(kept, key).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def figures_revised(spark, tables_dir):
    lines = capture_lines(spark, tables_dir)
    return revisions.figures_revised(curate_tweets(lines, with_provenance=True), deletion_times(lines))


FIGURES_REVISED_SQL = (
    CURATED_TWEETS_SQL
    + """, gone AS (SELECT j->>'$.delete.status.id_str' AS id, min(arrived_at) AS t FROM parsed
                WHERE j->>'$.delete.status.id_str' IS NOT NULL GROUP BY 1),
       r AS (SELECT date_only, arrived_at AS t, TRY_CAST(date_only AS DATE) + INTERVAL 48 HOUR AS p, least(a.t, b.t) AS gone
             FROM curated_t LEFT JOIN gone a ON a.id = tweet_id LEFT JOIN gone b ON b.id = is_retweet_id WHERE date_only IS NOT NULL)
       SELECT date_only, count(*) FILTER (t <= p AND (gone IS NULL OR gone > p)) AS published,
              count(*) FILTER (t > p AND gone IS NULL) AS added, count(*) FILTER (t <= p AND gone > p) AS removed,
              count(*) FILTER (gone IS NULL) AS current FROM r GROUP BY 1"""
)


def audience_retention(spark, tables_dir):
    return audience.audience_retention(selection(spark, tables_dir))


AUDIENCE_RETENTION_SQL = (
    CURATED_TWEETS_SQL
    + """, w AS (SELECT DISTINCT user_handle AS u, CAST(date_trunc('week', CAST(date_only AS DATE)) AS DATE) AS week
             FROM sel WHERE user_handle IS NOT NULL AND date_only IS NOT NULL),
       f AS (SELECT u, min(week) AS first_week FROM w GROUP BY u),
       n AS (SELECT first_week, count(*) AS everyone FROM f GROUP BY 1)
       SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS accounts,
              count(*) / any_value(everyone)::DOUBLE * 100 AS pct
       FROM w JOIN f USING (u) JOIN n USING (first_week) GROUP BY ALL"""
)


def team_fans(spark, tables_dir):
    return audience.team_fans(selection(spark, tables_dir), countries(spark, tables_dir))


# --- matches -------------------------------------------------------------------


def match_tables_typed_load(spark, tables_dir):
    return match_job.load_typed_match_tables(
        spark,
        match_results(spark, tables_dir),
        goal_events(spark, tables_dir),
        countries(spark, tables_dir),
        _work_path(spark, "match_tables_typed_load"),
    )


MATCH_TABLES_TYPED_LOAD_SQL = (
    "SELECT "
    + ", ".join(
        [
            """CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               THEN TRY_CAST("Date" AS DATE) END AS "Date" """,
            '"Stage"',
            '"Home"',
            '"Away"',
        ]
        + [
            f'{_int(c)} AS "{c}"' if c in _COUNT_COLUMNS else f'"{c}"'
            for c in [x.strip().strip('"') for x in _MATCH_COLUMNS.split(",")][4:]
        ]
    )
    + " FROM match_results"
)


def match_history_clean(spark, tables_dir):
    return match_job.load_match_history(
        spark,
        match_results(spark, tables_dir),
        goal_events(spark, tables_dir),
        countries(spark, tables_dir),
        _work_path(spark, "match_history_clean"),
    )


def _unify_sql(table, columns):
    """The table with unified team names and without repeated rows."""
    trimmed = {c: f"regexp_replace({c}, '^' || {_WS} || '|' || {_WS} || '$', '', 'g')" for c in columns}
    named = ", ".join(f"coalesce((SELECT s.name FROM spelling s WHERE s.folded = lower({t})), {t}) AS {c}" for c, t in trimmed.items())
    return f"SELECT DISTINCT * REPLACE ({named}) FROM {table}"


MATCH_HISTORY_CLEAN_SQL = f"""
WITH spelling AS (SELECT lower("Country") AS folded, min("Country") AS name FROM countries
                  GROUP BY 1 HAVING count(DISTINCT "Country") = 1),
m AS ({_unify_sql("match_results", ['"Home"', '"Away"'])}),
g AS ({_unify_sql("goal_events", ['"Home"', '"Away"', '"Team_scored"'])}),
clean AS (
    SELECT CASE WHEN regexp_matches("Date", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST("Date" AS DATE) END AS d, "Stage" AS stage, "Home" AS h, "Away" AS a,
           {_int("Home_goals")} AS hg, {_int("Away_goals")} AS ag
    FROM m QUALIFY count(*) OVER (PARTITION BY "Date", "Home", "Away") = 1
       AND d IS NOT NULL AND hg IS NOT NULL AND ag IS NOT NULL
),
numbered AS (SELECT row_number() OVER () AS n, TRY_CAST("Date" AS DATE) AS gd, * FROM g),
near AS (SELECT n, gd, d, clean.h, clean.a, "Team_scored" AS team,
                count(*) FILTER (d = gd) OVER (PARTITION BY n) AS exact, count(*) OVER (PARTITION BY n) AS found
         FROM numbered JOIN clean ON clean.h = "Home" AND clean.a = "Away" AND abs(d - gd) <= 1),
owned AS (SELECT * FROM near WHERE d = gd OR (exact = 0 AND found = 1))
SELECT clean.d AS match_date, stage, clean.h AS home, clean.a AS away, hg AS home_goals, ag AS away_goals,
       count(*) FILTER (team = clean.h) AS home_listed, count(*) FILTER (team = clean.a) AS away_listed,
       count(*) FILTER (gd <> clean.d) AS redated_goals
FROM clean LEFT JOIN owned ON owned.d = clean.d AND owned.h = clean.h AND owned.a = clean.a
GROUP BY ALL
"""


def match_reports(spark, tables_dir):
    return match_job.load_match_reports(
        spark,
        match_results(spark, tables_dir),
        goal_events(spark, tables_dir),
        countries(spark, tables_dir),
        selection(spark, tables_dir),
        _work_path(spark, "match_reports"),
    )


def match_forecast(spark, tables_dir):
    return forecast.match_forecast(match_results(spark, tables_dir))


def match_form_guide(spark, tables_dir):
    return match_history.match_form_guide(match_results(spark, tables_dir))


MATCH_FORM_GUIDE_SQL = f"""
WITH {_WINNERS},
m AS (SELECT "Date" AS d, "Home" AS h, "Away" AS a, winner FROM winners
      WHERE regexp_matches("Date", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST("Date" AS DATE) IS NOT NULL AND "Home" <> "Away"),
r AS (SELECT d, h, a, unnest([h, a]) AS team, winner FROM m),
form AS (
    SELECT m.d, m.h, m.a, t.team,
           array_to_string(list(CASE WHEN r.winner IS NULL THEN 'D' WHEN r.winner = r.team THEN 'W' ELSE 'L' END
                                ORDER BY r.d DESC, r.h DESC, r.a DESC) FILTER (r.team IS NOT NULL)[:5], '') AS letters
    FROM m JOIN r t ON t.d = m.d AND t.h = m.h AND t.a = m.a LEFT JOIN r ON r.team = t.team AND r.d < m.d GROUP BY ALL
),
met AS (SELECT m.d, m.h, m.a, count(p.d) AS meetings, count(*) FILTER (p.winner = m.h) AS hw, count(*) FILTER (p.winner = m.a) AS aw
        FROM m LEFT JOIN m p ON p.d < m.d AND least(p.h, p.a) = least(m.h, m.a) AND greatest(p.h, p.a) = greatest(m.h, m.a) GROUP BY ALL)
SELECT met.d AS "Date", met.h AS "Home", met.a AS "Away", coalesce(x.letters, '') AS home_form, coalesce(y.letters, '') AS away_form,
       meetings, hw AS home_wins, aw AS away_wins
FROM met JOIN form x ON x.d = met.d AND x.h = met.h AND x.a = met.a AND x.team = met.h
         JOIN form y ON y.d = met.d AND y.h = met.h AND y.a = met.a AND y.team = met.a
"""


def match_rows_rejected(spark, tables_dir):
    return match_job.quarantine_match_rows(
        spark, match_results(spark, tables_dir), _work_path(spark, "match_rows_rejected")
    )


MATCH_ROWS_REJECTED_SQL = (
    """WITH d AS (SELECT *, count(*) AS copies FROM match_results GROUP BY ALL),
       k AS (SELECT "Date", "Home", "Away", sum(copies) AS n FROM d GROUP BY ALL),
       r AS (
         SELECT d."Date", d."Home", d."Away", 'bad_date' AS reason, copies FROM d
         WHERE "Date" IS NULL OR NOT regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            OR TRY_CAST("Date" AS DATE) IS NULL
         UNION ALL
         SELECT d."Date", d."Home", d."Away", 'bad_integer', copies FROM d WHERE """
    + " OR ".join(
        f"""("{c}" IS NOT NULL AND NOT regexp_matches("{c}", '^[+-]?[0-9]+$'))"""
        for c in _COUNT_COLUMNS
    )
    + """
         UNION ALL
         SELECT d."Date", d."Home", d."Away", 'duplicate_key', copies FROM d
         JOIN k ON k."Date" = d."Date" AND k."Home" = d."Home" AND k."Away" = d."Away"
         WHERE k.n > 1)
       SELECT * FROM r"""
)


def goals_per_match(spark, tables_dir):
    return mt.goals_per_match(goal_events(spark, tables_dir))


GOALS_PER_MATCH_SQL = "WITH " + NESTED_GOALS_SQL + "SELECT * FROM nested"


def matches_with_goals(spark, tables_dir):
    return mt.matches_with_goals(match_results(spark, tables_dir), goal_events(spark, tables_dir))


MATCHES_WITH_GOALS_SQL = (
    "WITH "
    + NESTED_GOALS_SQL
    + f"SELECT {_MATCH_COLUMNS}, goals_detail FROM match_results "
    + 'LEFT JOIN nested USING ("Date", "Home", "Away")'
)


def top_scorers(spark, tables_dir):
    return mt.top_scorers(goal_events(spark, tables_dir))


TOP_SCORERS_SQL = (
    """SELECT "Player_scored", "Team_scored", count(*) AS goals,
       count(*) FILTER (WHERE "Penalty" = 'Y') AS penalties FROM goal_events
       WHERE "Own_goal" IS DISTINCT FROM 'Y' AND "Player_scored" IS NOT NULL GROUP BY ALL"""
)


def team_goal_tally(spark, tables_dir):
    return mt.team_goal_tally(goal_events(spark, tables_dir))


TEAM_GOAL_TALLY_SQL = (
    """SELECT "Team_scored" AS team, count(*) AS goals,
       count(*) FILTER (WHERE "Own_goal" = 'Y') AS own_goals,
       count(*) FILTER (WHERE "Penalty" = 'Y') AS penalties FROM goal_events GROUP BY 1"""
)


def goal_minute_distribution(spark, tables_dir):
    return mt.goal_minute_distribution(goal_events(spark, tables_dir))


GOAL_MINUTE_DISTRIBUTION_SQL = (
    f"""SELECT CASE
           WHEN ({GOAL_MINUTE_SQL}) BETWEEN 1 AND 120 THEN
               CAST((({GOAL_MINUTE_SQL}) - 1) // 15 * 15 + 1 AS VARCHAR) || '-' ||
               CAST((({GOAL_MINUTE_SQL}) - 1) // 15 * 15 + 15 AS VARCHAR)
           ELSE 'unknown' END AS band,
       count(*) AS goals,
       count(*) FILTER (WHERE regexp_matches("Time", {GOAL_CLOCK_SQL}) AND contains("Time", '+'))
           AS stoppage_goals
       FROM goal_events GROUP BY 1"""
)


def duplicate_goal_rows(spark, tables_dir):
    return mt.duplicate_goal_rows(goal_events(spark, tables_dir))


DUPLICATE_GOAL_ROWS_SQL = (
    """SELECT *, count(*) AS copies FROM goal_events GROUP BY ALL
       HAVING count(*) > 1"""
)


def orphan_goals(spark, tables_dir):
    return mt.orphan_goals(goal_events(spark, tables_dir), match_results(spark, tables_dir))


ORPHAN_GOALS_SQL = (
    """WITH k AS (SELECT DISTINCT "Date", "Home", "Away" FROM match_results),
       o AS (SELECT g.* FROM goal_events g ANTI JOIN k USING ("Date", "Home", "Away")),
       c AS (SELECT o2."Date", o2."Home", o2."Away", min(k."Date") AS candidate_date
             FROM (SELECT DISTINCT "Date", "Home", "Away" FROM o) o2
             JOIN k ON k."Home" = o2."Home" AND k."Away" = o2."Away"
              AND regexp_matches(o2."Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              AND k."Date" IN (strftime(TRY_CAST(o2."Date" AS DATE) - 1, '%Y-%m-%d'),
                               strftime(TRY_CAST(o2."Date" AS DATE) + 1, '%Y-%m-%d'))
             GROUP BY ALL)
       SELECT o.*, c.candidate_date FROM o LEFT JOIN c USING ("Date", "Home", "Away")"""
)


def group_standings(spark, tables_dir):
    return mt.group_standings(match_results(spark, tables_dir), countries(spark, tables_dir))


GROUP_STANDINGS_SQL = (
    "WITH "
    + _ROLES.replace("FROM dm\n", "FROM scored WHERE starts_with(\"Stage\", 'Group-')\n")
    + """SELECT team, c."Group" AS grp, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
       count(*) FILTER (WHERE gf < ga) AS lost, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT)
           AS points
       FROM roles LEFT JOIN countries c ON c."Country" = roles.team GROUP BY team, c."Group" """
)


def team_match_totals(spark, tables_dir):
    return mt.team_match_totals(match_results(spark, tables_dir))


TEAM_MATCH_TOTALS_SQL = (
    "WITH "
    + _ROLES
    + """SELECT team, count(*) AS matches,
       CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
       CAST(coalesce(sum(shots), 0) AS BIGINT) AS shots,
       CAST(coalesce(sum(sot), 0) AS BIGINT) AS shots_on_target,
       CAST(coalesce(sum(yellow), 0) AS BIGINT) AS yellow,
       CAST(coalesce(sum(red), 0) AS BIGINT) AS red,
       avg(possession) AS avg_possession FROM roles GROUP BY team"""
)


def match_winners(spark, tables_dir):
    return mt.match_winners(match_results(spark, tables_dir))


MATCH_WINNERS_SQL = (
    "WITH "
    + _WINNERS
    + """SELECT "Date", "Home", "Away", winner, CASE
           WHEN winner IS NULL THEN 'draw' WHEN h = a THEN 'penalties'
           WHEN "Extra_time" = 'Y' THEN 'extra_time' ELSE 'regular' END AS decided_by
       FROM winners"""
)


def ranking_upsets(spark, tables_dir):
    return mt.ranking_upsets(match_results(spark, tables_dir), countries(spark, tables_dir))


RANKING_UPSETS_SQL = (
    "WITH "
    + _WINNERS
    + """, r AS (SELECT "Country", CASE WHEN regexp_matches("World_ranking", '^[+-]?[0-9]+$')
                 THEN TRY_CAST("World_ranking" AS INTEGER) END AS rk FROM countries),
       d AS (SELECT *, CASE WHEN winner = "Home" THEN "Away" ELSE "Home" END AS loser
             FROM winners WHERE winner IS NOT NULL)
       SELECT d."Date", d."Home", d."Away", d.winner, rw.rk AS winner_rank, rl.rk AS loser_rank,
              rw.rk - rl.rk AS rank_gap
       FROM d JOIN r rw ON rw."Country" = d.winner JOIN r rl ON rl."Country" = d.loser
       WHERE rw.rk IS NOT NULL AND rl.rk IS NOT NULL AND rw.rk > rl.rk"""
)


def match_score_reconciliation(spark, tables_dir):
    return mt.score_reconciliation(match_results(spark, tables_dir), goal_events(spark, tables_dir))


MATCH_SCORE_RECONCILIATION_SQL = (
    f"""WITH s AS (SELECT DISTINCT "Date", "Home", "Away",
           {_int("Home_goals")} AS home_score, {_int("Away_goals")} AS away_score FROM match_results),
       g AS (SELECT "Date", "Home", "Away",
             count(*) FILTER (WHERE "Team_scored" = "Home") AS home_listed,
             count(*) FILTER (WHERE "Team_scored" = "Away") AS away_listed
             FROM goal_events GROUP BY ALL)
       SELECT s.*, coalesce(home_listed, 0) AS home_listed, coalesce(away_listed, 0) AS away_listed,
              coalesce(home_score = coalesce(home_listed, 0)
                       AND away_score = coalesce(away_listed, 0), FALSE) AS consistent
       FROM s LEFT JOIN g USING ("Date", "Home", "Away")"""
)


def unknown_teams(spark, tables_dir):
    return mt.unknown_teams(match_results(spark, tables_dir), countries(spark, tables_dir))


UNKNOWN_TEAMS_SQL = (
    """WITH t AS (
           SELECT "Home" AS team FROM match_results
           UNION ALL SELECT "Away" FROM match_results WHERE "Away" IS DISTINCT FROM "Home")
       SELECT team, count(*) AS matches FROM t WHERE team IS NOT NULL
         AND team NOT IN (SELECT "Country" FROM countries WHERE "Country" IS NOT NULL)
       GROUP BY team"""
)


def match_day_tweet_volume(spark, tables_dir):
    return mt.match_day_tweet_volume(selection(spark, tables_dir), match_results(spark, tables_dir))


MATCH_DAY_TWEET_VOLUME_SQL = (
    CURATED_TWEETS_SQL
    + """, m AS (SELECT "Date" AS date_only, count(*) AS matches FROM
             (SELECT DISTINCT "Date", "Home", "Away" FROM match_results) GROUP BY 1),
       t AS (SELECT date_only, count(*) AS tweets FROM sel WHERE date_only IS NOT NULL GROUP BY 1)
       SELECT date_only, matches, tweets FROM m JOIN t USING (date_only)"""
)


def match_buzz(spark, tables_dir):
    return mentions.match_buzz(selection(spark, tables_dir), match_results(spark, tables_dir))


# A name's borders are only looked at in texts that hold it.
_MENTION = r"""(CASE WHEN contains(lower(t.text), lower(n.team)) THEN
                regexp_matches(lower(t.text), '(^|[^\p{L}\p{N}_])' || regexp_escape(lower(n.team)) || '($|[^\p{L}\p{N}_])') END
                OR coalesce(list_has_any(t.tags, [n.tag, 'go' || n.tag]), FALSE))"""
MATCH_BUZZ_SQL = (
    CURATED_TWEETS_SQL
    + f""", m AS (SELECT DISTINCT "Date" AS d, "Home" AS h, "Away" AS a FROM match_results),
       n AS (SELECT DISTINCT team, regexp_replace(lower(team), {_WS}, '', 'g') AS tag
             FROM (SELECT unnest([h, a]) AS team FROM m) WHERE team <> ''),
       t AS (SELECT row_number() OVER () AS i, date_only AS d, text, list_transform(hashtags, lambda x: lower(x)) AS tags
             FROM sel WHERE date_only IS NOT NULL),
       said AS (SELECT t.i, t.d, n.team FROM t JOIN n ON {_MENTION}),
       days AS (SELECT d, count(*) AS everything FROM t GROUP BY d),
       near AS (SELECT m.d, h, a, everything, said.i, said.d = m.d AS today, team FROM m JOIN days USING (d) LEFT JOIN said
                ON said.team IN (h, a) AND said.d IN (m.d, strftime(TRY_CAST(m.d AS DATE) - 1, '%Y-%m-%d')))
       SELECT d AS "Date", h AS "Home", a AS "Away", count(*) FILTER (today AND team = h) AS home_tweets,
              count(*) FILTER (today AND team = a) AS away_tweets, count(DISTINCT i) FILTER (today) AS match_tweets,
              count(DISTINCT i) FILTER (NOT today) AS day_before,
              count(DISTINCT i) FILTER (today) / everything::DOUBLE * 100 AS pct
       FROM near GROUP BY d, h, a, everything"""
)


TEAM_FANS_SQL = (
    CURATED_TWEETS_SQL
    + f""", n AS (SELECT DISTINCT "Country" AS team, regexp_replace(lower("Country"), {_WS}, '', 'g') AS tag FROM countries WHERE "Country" <> ''),
       t AS (SELECT user_handle AS u, text, list_transform(hashtags, lambda x: lower(x)) AS tags FROM sel WHERE user_handle IS NOT NULL),
       votes AS (SELECT u, team, count(*) AS v FROM t JOIN n ON {_MENTION} GROUP BY ALL),
       fans AS (SELECT u, max_by(team, v) AS team FROM (SELECT *, max(v) OVER (PARTITION BY u) AS top FROM votes) WHERE v = top
                GROUP BY u HAVING count(*) = 1),
       {_PLACED},
       lived AS (SELECT user_handle AS u, country, count(*) AS v FROM sel JOIN placed USING (user_location) GROUP BY ALL),
       homes AS (SELECT u, country FROM lived QUALIFY row_number() OVER (PARTITION BY u ORDER BY v DESC, country) = 1),
       found AS (SELECT team, country, count(*) AS fans FROM fans LEFT JOIN homes USING (u) GROUP BY ALL)
       SELECT *, fans / (sum(fans) OVER (PARTITION BY team))::DOUBLE * 100 AS pct FROM found"""
)


def match_day_hashtags(spark, tables_dir):
    return mt.match_day_hashtags(selection(spark, tables_dir), match_results(spark, tables_dir))
