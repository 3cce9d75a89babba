"""SQL fragments (DuckDB dialect) shared by the statements that restate jobs."""

# The news domain of a stored row or listing, as in functions.domain_of.
URL_RE = r"'^(?i)https?://([a-z0-9.-]+)(:[0-9]*)?([/?#].*)?$'"
HOST_SQL = f"regexp_replace(lower(regexp_extract(url, {URL_RE}, 1)), '^(www\\.|m\\.)', '')"
URL_DOMAIN_SQL = (f"CASE WHEN url IS NOT NULL AND regexp_matches(url, {URL_RE}) "
                  f"AND {HOST_SQL} <> '' THEN {HOST_SQL} END")
DOMAIN_SQL = f"CASE WHEN coalesce(is_self, false) THEN NULL ELSE {URL_DOMAIN_SQL} END"



def is_nan_sql(col: str) -> str:
    """NaN test by text: DuckDB folds isnan() to false from Parquet column
    statistics, which leave NaN out."""
    return f"(CAST({col} AS VARCHAR) IN ('nan', '-nan'))"


# Scored rows: a probability that is a number of at least 0.
SCORED_SQL = f"(prob_fake IS NOT NULL AND NOT {is_nan_sql('prob_fake')} AND prob_fake >= 0)"
PENDING_SQL = f"(prob_fake IS NULL OR {is_nan_sql('prob_fake')} OR prob_fake = -1.0)"

# Story key of a title.
STORY_KEY_SQL = ("nullif(trim(regexp_replace(lower(title), '[^\\p{L}\\p{N}]+', ' ', 'g')), '')")

# The UTC date of a timestamp column (DuckDB timestamps with time zone).
def utc_date_sql(col: str) -> str:
    """SQL for the UTC date of a timestamp-with-time-zone column."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# Reliability columns over a filtered set of scored rows.
RELIABILITY_AGGS = ("count(*) AS n_posts, count(*) FILTER (WHERE prediction = 'Fake') AS n_fake, "
                    "(count(*) FILTER (WHERE prediction = 'Fake'))::DOUBLE / count(*) AS fake_rate, "
                    "1 - avg(prob_fake::DOUBLE) AS reliability")
