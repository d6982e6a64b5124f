"""The dashboards' shared selection of curated tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import ANALYSIS_COLUMNS


def select_tweets(
    curated: DataFrame, langs=None, include_retweets: bool = True, extra_columns=()
) -> DataFrame:
    """Tweets in the chosen languages, optionally without retweets.

    ``langs=None`` keeps every non-null language; an empty list keeps nothing.
    Projects the nine analysis columns, plus ``extra_columns`` when a report needs
    more (for example ``tweet_id`` or ``timestamp``).
    """
    if langs is None:
        keep = F.col("lang").isNotNull()
    elif len(langs) == 0:
        keep = F.lit(False)
    else:
        keep = F.col("lang").isin(*langs)
    if not include_retweets:
        keep = keep & F.col("is_retweet_id").isNull()
    return curated.where(keep).select(*ANALYSIS_COLUMNS, *extra_columns)
