"""Declared schemas of every table and message the engine reads or writes."""

from pyspark.sql import types as T

# Poll configuration of each community.
COMMUNITIES = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("post_limit", T.IntegerType()),
    T.StructField("delay_seconds", T.IntegerType()),
    T.StructField("fetch_interval_seconds", T.IntegerType()),
    T.StructField("added_at", T.TimestampType()),
])

# One row per post per landed poll of a community's newest-first page.
LISTING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The nine fields of a post message on the topic, in message order.
MESSAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_self", T.BooleanType()),
])
MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]

# Records of the message topic as a stream source yields them.
TOPIC_RECORD = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The keyed post table; key (post_date, post_time, post_id).
POST_KEY = ["post_date", "post_time", "post_id"]
STORED_POST = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("post_time", T.TimestampType()),
    T.StructField("prob_fake", T.FloatType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("last_checked", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("is_self", T.BooleanType()),
])
STORED_COLUMNS = [f.name for f in STORED_POST.fields]
# The nine core columns of a stored post, without the kept metadata.
CORE_COLUMNS = STORED_COLUMNS[:9]
SCORE_COLUMNS = ["prob_fake", "prediction", "last_checked"]

# Scores written by classifier passes, keyed by a text time.
SCORE_UPDATE = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("post_time", T.StringType()),
    T.StructField("prob_fake", T.FloatType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("last_checked", T.TimestampType()),
])

# Raw classifier output per post and model version.
MODEL_OUTPUT = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("post_time", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

# Human verdicts on posts.
FACT_CHECK = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("checked_at", T.TimestampType()),
])

# A score row keyed like the post table.
SCORE_ROW = T.StructType([
    T.StructField("post_date", T.DateType()),
    T.StructField("post_time", T.TimestampType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("prob_fake", T.FloatType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("last_checked", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "communities": COMMUNITIES,
    "listings": LISTING,
    "post_stream": TOPIC_RECORD,
    "post_table": STORED_POST,
    "score_updates": SCORE_UPDATE,
    "model_outputs": MODEL_OUTPUT,
    "fact_checks": FACT_CHECK,
}
