"""Schemas and column lists shared by the tweet and match operators."""

from pyspark.sql import types as T

# Raw tweet object as captured from the streaming API. Only the fields the pipeline
# reads are declared, so the JSON parser skips everything else.
RAW_TWEET = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("location", T.StringType()),
                    T.StructField("followers_count", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "retweeted_status", T.StructType([T.StructField("id_str", T.StringType())])
        ),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    )
                ]
            ),
        ),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
    ]
)

# The fields that tell who retweeted whom.
_AUTHOR = T.StructType([T.StructField("screen_name", T.StringType())])
RETWEETED_AUTHOR = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", _AUTHOR),
        T.StructField("retweeted_status", T.StructType([T.StructField("user", _AUTHOR)])),
    ]
)

# The fields that tell a tweet's language.
TWEET_LANGUAGE = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweeted_status", T.StructType([T.StructField("id_str", T.StringType())])),
    ]
)

# A notice that a user deleted a tweet.
DELETION_NOTICE = T.StructType(
    [T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id_str", T.StringType())]))]))]
)

# A capture line: one physical line of a JSON Lines capture file.
CAPTURE_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# The curated tweet table, in column order.
CURATED_COLUMNS = [
    "tweet_id",
    "created_at",
    "user_handle",
    "followers",
    "user_location",
    "text",
    "lang",
    "source",
    "hashtags",
    "retweet_count",
    "favorite_count",
    "is_retweet_id",
    "timestamp_ms",
    "timestamp",
    "date_only",
]

CURATED_TWEET = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user_handle", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("user_location", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("is_retweet_id", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date_only", T.StringType()),
    ]
)

# The nine columns the dashboards read from the store.
ANALYSIS_COLUMNS = [
    "user_handle",
    "text",
    "lang",
    "retweet_count",
    "date_only",
    "hashtags",
    "source",
    "user_location",
    "is_retweet_id",
]

# Languages kept by the ingest job.
INGEST_LANGUAGES = ("en", "fr", "pt")

# Match results, one row per match, every column a string as read from CSV.
MATCH_COLUMNS = [
    "Date",
    "Stage",
    "Home",
    "Away",
    "Home_goals",
    "Away_goals",
    "Home_shots",
    "Home_shots_on_target",
    "Home_possession",
    "Home_fouls",
    "Home_yellow",
    "Home_red",
    "Home_offsides",
    "Home_corners",
    "Away_shots",
    "Away_shots_on_target",
    "Away_possession",
    "Away_fouls",
    "Away_yellow",
    "Away_red",
    "Away_offsides",
    "Away_corners",
    "Extra_time",
    "Home_extra_goals",
    "Away_extra_goals",
    "Penalties",
    "Home_PK_taken",
    "Home_PK_made",
    "Away_PK_taken",
    "Away_PK_made",
]

# Match columns that stay strings when the table is typed; the rest are counts.
MATCH_TEXT_COLUMNS = ["Date", "Stage", "Home", "Away", "Extra_time", "Penalties"]
MATCH_COUNT_COLUMNS = [c for c in MATCH_COLUMNS if c not in MATCH_TEXT_COLUMNS]

MATCH_KEY = ["Date", "Home", "Away"]

GOAL_COLUMNS = [
    "Date",
    "Stage",
    "Home",
    "Away",
    "Team_scored",
    "Player_scored",
    "Time",
    "Own_goal",
    "Penalty",
]

COUNTRY_COLUMNS = [
    "Country",
    "World_ranking",
    "Tournament_ranking",
    "Group",
    "Group_score",
    "Group_ranking",
    "Last16",
    "QFinals",
    "SFinals",
    "Finals",
    "Winner",
]

COUNTRY_COUNT_COLUMNS = ["World_ranking", "Tournament_ranking", "Group_score", "Group_ranking"]


def all_strings(columns):
    """A schema of nullable string columns, as a CSV file with a header is read."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


GOAL_DETAIL = T.ArrayType(
    T.StructType(
        [
            T.StructField("Player_scored", T.StringType()),
            T.StructField("Time", T.StringType()),
            T.StructField("Team_scored", T.StringType()),
        ]
    )
)
