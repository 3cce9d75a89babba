"""Column-level building blocks.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation and works the same
in batch and streaming plans. Time arithmetic is done on epoch seconds, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "EPOCH_UPPER", "FAKE_THRESHOLD", "NONE_AUTHOR", "PENDING_SCORE",
    "URL_PATTERN", "canonical_community", "combined_text", "domain_of",
    "epoch_is_valid", "epoch_to_post_time", "fact_check_kind", "fake_probability",
    "is_pending", "is_real_author", "is_scored", "parse_key_time", "story_key",
    "title_preview", "truncate_to_hour", "utc_date", "utc_period_start", "verdict",
    "logits_usable",
]

# Probabilities strictly above this are labelled Fake.
FAKE_THRESHOLD = 0.85
# prob_fake of a stored post that still waits for a score.
PENDING_SCORE = -1.0
# Text that stands for a deleted author in messages.
NONE_AUTHOR = "None"
# created_utc must lie in [0, EPOCH_UPPER): year 10000 starts at this second.
EPOCH_UPPER = 253402300800

# An absolute http(s) URL: scheme, a host of letters, digits, dots and
# hyphens, an optional port, then nothing or a path, query or fragment.
URL_PATTERN = r"^(?i)https?://([a-z0-9.-]+)(:[0-9]*)?([/?#].*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_community(name) -> Column:
    """Community name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(name), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def epoch_is_valid(epoch) -> Column:
    """True for a finite epoch second in [0, EPOCH_UPPER); NaN compares above all."""
    e = _col(epoch)
    return e.isNotNull() & (e >= F.lit(0.0)) & (e < F.lit(float(EPOCH_UPPER)))


def epoch_to_post_time(epoch) -> Column:
    """Epoch seconds to a timestamp with the fraction truncated; null when invalid."""
    e = _col(epoch)
    return F.when(epoch_is_valid(e), F.timestamp_seconds(F.floor(e).cast("long")))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def truncate_to_hour(ts) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_period_start(ts, grain: str) -> Column:
    """Start of the UTC hour, day, week (from Monday) or month holding ``ts``."""
    grain = grain.lower()
    secs = F.unix_seconds(_col(ts))
    if grain == "hour":
        return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
    days = F.floor(secs / 86400)
    if grain == "day":
        return F.timestamp_seconds(days * 86400)
    if grain == "week":
        # Day 0 of the epoch is a Thursday; (days + 3) mod 7 counts days since Monday.
        return F.timestamp_seconds((days - F.pmod(days + 3, F.lit(7))) * 86400)
    if grain == "month":
        first = F.trunc(F.date_from_unix_date(days.cast("int")), "month")
        return F.timestamp_seconds(F.unix_date(first).cast("long") * 86400)
    raise ValueError(f"grain must be hour, day, week or month, not {grain!r}")


def domain_of(url, is_self=None) -> Column:
    """News domain of a link: lower-cased host without port and one leading
    ``www.`` or ``m.``; null for self posts and for anything but an absolute
    http(s) URL with a valid host."""
    u = _col(url)
    host = F.lower(F.regexp_extract(u, URL_PATTERN, 1))
    domain = F.regexp_replace(host, r"^(www\.|m\.)", "")
    ok = u.isNotNull() & u.rlike(URL_PATTERN) & (domain != F.lit(""))
    if is_self is not None:
        ok = ok & ~F.coalesce(_col(is_self), F.lit(False))
    return F.when(ok, domain)


def story_key(title) -> Column:
    """Title lower-cased, runs of non-letters/digits as one space, trimmed; null if empty."""
    key = F.trim(F.regexp_replace(F.lower(_col(title)), r"[^\p{L}\p{N}]+", " "))
    return F.when(key != F.lit(""), key)


def is_scored(prob) -> Column:
    """A stored probability counts as a score when it is a number of at least 0."""
    p = _col(prob)
    return F.coalesce(p.isNotNull() & ~F.isnan(p) & (p >= F.lit(0.0)), F.lit(False))


def is_pending(prob) -> Column:
    """A post waits for a score while prob_fake is null, NaN or the -1.0 sentinel."""
    p = _col(prob)
    return F.coalesce(p.isNull() | F.isnan(p) | (p == F.lit(PENDING_SCORE)), F.lit(False))


def verdict(prob, threshold: float = FAKE_THRESHOLD) -> Column:
    """'Fake' when the probability, widened to double, exceeds the threshold,
    else 'True'; null for null, NaN and negative (pending) input."""
    p = _col(prob)
    return F.when(is_scored(p),
                  F.when(p.cast("double") > F.lit(float(threshold)), F.lit("Fake"))
                  .otherwise(F.lit("True")))


def combined_text(title, text) -> Column:
    """Classifier input: title, one space, body; a null part counts as empty."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                    F.coalesce(_col(text), F.lit("")))


def title_preview(title, n: int = 50) -> Column:
    """First ``n`` characters of the title followed by '...' (always added)."""
    t = _col(title)
    return F.when(t.isNotNull(), F.concat(F.substring(t, 1, n), F.lit("...")))


KEY_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_key_time(text) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' in UTC; any other text gives null, never an error."""
    s = _col(text)

    def part(i):
        return F.regexp_extract(s, KEY_TIME_PATTERN, i).cast("int")

    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5),
                              part(6).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(s.isNotNull() & s.rlike(KEY_TIME_PATTERN), ts)


def logits_usable(logits) -> Column:
    """Exactly two finite logits."""
    lg = _col(logits)

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    return F.coalesce(lg.isNotNull() & (F.size(lg) == F.lit(2))
                      & F.forall(lg, finite), F.lit(False))


def fake_probability(logits, index: int = 1) -> Column:
    """Softmax probability of class ``index`` of two logits, in double, cast to
    float; null for unusable logits. For two classes the softmax is
    1 / (1 + exp(other - own)): a huge difference gives exp = Infinity and a
    probability of exactly 0, so nothing overflows into NaN."""
    lg = _col(logits)
    a = F.get(lg, 0).cast("double")
    b = F.get(lg, 1).cast("double")
    diff = (a - b) if index == 1 else (b - a)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(diff))
    return F.when(logits_usable(lg), p.cast("float"))


def fact_check_kind(verdict_text) -> Column:
    """'fake' for false/misleading, 'true' for true/mostly true, null otherwise."""
    v = F.lower(F.trim(_col(verdict_text)))
    return (F.when(v.isin("false", "misleading"), F.lit("fake"))
            .when(v.isin("true", "mostly true"), F.lit("true")))


def is_real_author(author) -> Column:
    """Authors other than null and the 'None' placeholder of deleted accounts."""
    a = _col(author)
    return F.coalesce(a.isNotNull() & (a != F.lit(NONE_AUTHOR)), F.lit(False))
