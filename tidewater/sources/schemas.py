"""Declared schemas of every input the jobs read.

Reading with a declared schema (never an inferred one) keeps a job's column types fixed
whatever the files hold, and lets a reader reject or set aside what does not fit.
"""

from pyspark.sql import types as T

S = T.StringType()

STOPS = T.StructType([T.StructField(c, S) for c in ("stop_id", "name_stop", "lat", "lon")])

TRIPS = T.StructType(
    [
        T.StructField(c, S)
        for c in ("block_id", "route_id", "trip_headsign", "service_id", "shape_id", "trip_id")
    ]
)

STOPTIMES = T.StructType(
    [
        T.StructField(c, S)
        for c in ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence")
    ]
)

POSTS = T.StructType(
    [
        T.StructField("id_str", S),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", S),
        T.StructField("text", S),
        T.StructField("full_text", S),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", S)])),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", S),
                    T.StructField("location", S),
                ]
            ),
        ),
        T.StructField(
            "coordinates",
            T.StructType(
                [
                    T.StructField("type", S),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
        T.StructField("retweeted_status", T.StructType([T.StructField("id_str", S)])),
        T.StructField("in_reply_to_status_id", S),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
    ]
)

OPINION_RESULTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("opinion", T.FloatType()),
        T.StructField("tweet", S),
    ]
)

STANCE_RAW = T.StructType(
    [T.StructField(c, S) for c in ("tweet", "existence", "existence_confidence")]
)

POLARITY_CORPUS = T.StructType(
    [T.StructField(c, S) for c in ("polarity", "id", "date", "query", "user", "text")]
)

LANG_CORPUS = T.StructType([T.StructField(c, S) for c in ("text", "lang", "corpus")])

LEXICON = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("token", S),
        T.StructField("valence", T.DoubleType()),
        T.StructField("std_dev", T.DoubleType()),
        T.StructField("ratings", T.ArrayType(T.IntegerType())),
    ]
)

PLACE_ALIASES = T.StructType([T.StructField("alias", S), T.StructField("country", S)])

# Prepared stance rows, as the preparation job writes them.
PREPARED_STANCE = T.StructType(
    [
        T.StructField("tweet", S),
        T.StructField("label", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

TABLES = {
    "stops": STOPS,
    "trips": TRIPS,
    "stoptimes": STOPTIMES,
    "posts": POSTS,
    "opinion_results": OPINION_RESULTS,
    "stance_raw": STANCE_RAW,
    "polarity_corpus": POLARITY_CORPUS,
    "lang_corpus": LANG_CORPUS,
    "lexicon": LEXICON,
    "place_aliases": PLACE_ALIASES,
}
