"""Small hand-written inputs. The tweets and matches below are made up for the tests."""

import datetime as dt

# Made-up capture lines covering the curation edge cases: a French tweet, a
# Portuguese tweet whose local time crosses midnight in UTC, an English retweet with
# empty hashtags and no retweet count, an English tweet with an unparsable date, a
# Spanish tweet, a line without text, a delete notice and a truncated line.
EDGE_LINES = [
    '{"id_str":"1","created_at":"Thu Jun 14 15:00:00 +0000 2018","user":{"screen_name":"ana","followers_count":10,"location":"Paris"},"text":"Allez équipe! #Final @bob","lang":"fr","source":"<a href=\\"u\\">Phone</a>","entities":{"hashtags":[{"text":"Final"}]},"retweet_count":5}',
    '{"id_str":"2","created_at":"Thu Jun 14 23:30:00 -0300 2018","user":{"screen_name":"bob","followers_count":20},"text":"Seleção 2018 goal!! goal","lang":"pt","source":"web","entities":{"hashtags":[{"text":"Final"},{"text":"Final"}]},"retweet_count":5}',
    '{"id_str":"3","created_at":"Fri Jun 15 09:00:00 +0000 2018","user":{"screen_name":"ana","followers_count":11,"location":"paris"},"text":"RT that, that ....","lang":"en","entities":{"hashtags":[]},"retweeted_status":{"id_str":"1"}}',
    '{"id_str":"4","created_at":"not a date","user":{"screen_name":"cy","followers_count":30,"location":"Paris"},"text":"goal https://t.co/abcd","lang":"en","source":"<a href=\\"u\\">Phone</a>","entities":{"hashtags":[{"text":"final"}]},"retweet_count":9}',
    '{"id_str":"5","text":"hola mundo","lang":"es"}',
    '{"id_str":"6","lang":"en"}',
    '{"delete":{}}',
    "{broken",
]

ARRIVED = dt.datetime(2018, 6, 16, 0, 0, 0)


def capture_frame(spark, files):
    """A capture-line DataFrame from {file_name: [lines]}."""
    from touchline.schemas import CAPTURE_LINE

    rows = []
    for i, (name, lines) in enumerate(files.items()):
        for n, line in enumerate(lines, start=1):
            rows.append((name, n, line, ARRIVED + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, CAPTURE_LINE)


def edge_lines(spark):
    return capture_frame(spark, {"tweets_1.json": EDGE_LINES})
