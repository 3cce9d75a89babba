"""Find credentials in texts: known forms by pattern, unknown ones because they look random.

A long token of letters and digits is put through three tests of randomness
over the alphabet that it seems to be encoded in. Generated keys pass them,
names, paths and words don't. How well short tokens can be told apart depends on
their length, so the level that a token must reach is set for each length and
alphabet, such that few of those reported are ordinary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.session import work_dir

# Known forms in the order in which spans at one place are listed: pattern, the group that holds the secret, its fewest characters.
FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# The same forms, but only where they are long enough: tells most texts without any at once.
_LIKELY = {"assign": FORMS["assign"][0], "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# A token is taken to be encoded in the first alphabet that has all its characters.
ALPHABETS = [_DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
             _DIGITS + _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_",
             _UPPER + _LOWER + _DIGITS + "+/-_"]
# Levels that a token's p-value can be asked to reach, in steps of 1 / LEVELS up to a half.
LEVELS = 20


def _sums_before(numbers: str, block: int = 256) -> Column:
    """For each of an array's numbers, the sum of those before it; in blocks, as growing an array copies it."""
    add = lambda xs: F.aggregate(xs, F.array(F.lit(0).cast("long")), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int")), lambda b: F.slice(numbers, b * block + 1, block))
    totals = add(F.transform(blocks, lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda total, x: total + x)))
    shifted = F.zip_with(blocks, F.slice(totals, 1, F.size(totals) - 1),
                         lambda xs, before: F.transform(F.slice(add(xs), 1, F.size(xs)), lambda x: x + before))
    return F.flatten(shifted)


def _once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, whose output the optimizer never computes twice."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _spans(rows: DataFrame, kind: str, pattern: str, likely: str, group: int, fewest: int) -> DataFrame:
    """Add column ``kind``: the start, end and value of all matches whose ``group`` is long enough.

    What stands between the matches tells where they are."""
    nothing = F.array().cast("array<string>")
    rows = _once(rows, found=F.when(F.col("text").rlike(likely), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(nothing))
    rows = _once(rows, gaps=F.when(F.size("found") > 0, F.split("text", pattern, -1)).otherwise(nothing))
    rows = _once(rows, steps=F.zip_with("gaps", "found", lambda gap, own: F.length(gap) + F.coalesce(F.length(own), F.lit(0))))
    rows = _once(rows, before=F.when(F.size("found") > 0, _sums_before("steps")).otherwise(F.array().cast("array<bigint>")))
    placed = F.zip_with(F.arrays_zip("before", "gaps"), "found", lambda at, own: F.struct(
        (at["before"] + F.length(at["gaps"])).alias("start"), (at["before"] + F.length(at["gaps"]) + F.length(own)).alias("end"), own.alias("value")))
    secret = lambda x: F.length(F.regexp_extract(x["value"], pattern, group)) if group else F.length(x["value"])
    return _once(rows, **{kind: F.filter(placed, lambda x: x["value"].isNotNull() & (secret(x) >= fewest))}).drop("found", "gaps", "steps", "before")


def _two_sided(z: Column) -> Column:
    """The chance of a normal deviate at least this far from 0 (logistic approximation)."""
    z = F.abs(z)
    return 2 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def randomness(token: Column, alphabet: Column) -> Column:
    """The p-value of ``token`` being drawn evenly from ``alphabet``.

    Fisher's method combines three tests: chi-squared for even use of all
    characters, the number of runs in the alphabet's lower and upper half, and the
    correlation of each character with the next."""
    n, k = F.length(token).cast("double"), F.length(alphabet).cast("double")
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda total, c: total + F.when(
        c != "", F.pow((F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"), F.lit(2))).otherwise(0.0))
    even = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    middle = (k - 1) / 2
    values = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 1 - middle)
    start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("products"))
    walk = F.aggregate(values, start, lambda a, v: F.struct(
        v.alias("last"), (a["turns"] + F.when(a["last"] * v < 0, 1.0).otherwise(0.0)).alias("turns"),
        (a["products"] + F.coalesce(a["last"] * v, F.lit(0.0))).alias("products")), lambda a: F.struct(
        ((a["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)).alias("runs"),
        (a["products"] / ((k * k - 1) / 12 * F.sqrt(n - 1))).alias("serial")))
    return F.aggregate(F.array(walk), F.lit(0.0), lambda _, w: -(
        F.log(_two_sided(even)) + F.log(_two_sided(w["runs"])) + F.log(_two_sided(w["serial"]))),
        lambda x: F.exp(-x) * (1 + x + x * x / 2))


def _alphabet(token: Column) -> Column:
    """The number of the token's alphabet."""
    fitting = [F.when(token.rlike("^[" + chars.replace("-", r"\-") + "]+$"), i) for i, chars in enumerate(ALPHABETS)]
    return F.coalesce(*fitting)


def _levels(tokens: DataFrame, false_share: float) -> DataFrame:
    """For each class of tokens, the lowest level such that at most ``false_share``
    of the tokens that reach it are not random.

    Random tokens are spread evenly over all p-values and ordinary ones crowd near 0,
    so twice the tokens in the upper half are the random ones. There is one row per
    alphabet, doubling of length and level: a few hundred, however many tokens there are."""
    classes = tokens.groupBy("class").agg(
        F.count_if(F.col("p") >= 0.5).alias("upper"),
        F.array(*[F.struct(F.lit(i / LEVELS).alias("level"), F.count_if(F.col("p") >= i / LEVELS).alias("n")) for i in range(LEVELS // 2 + 1)]).alias("levels"))
    fitting = F.filter("levels", lambda x: 2 * F.col("upper") * (1 - x["level"]) >= (1 - false_share) * x["n"])
    return classes.select("class", fitting[0]["level"].alias("level"))


def _placed(place: int, kind: str):
    """A span with its kind, whose fields sort by start and then by place."""
    return lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("place"), x["end"].alias("end"), F.lit(kind).alias("kind"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """Per row: ``doc_id``, ``spans`` (start, end and kind of all secrets in order)
    and ``known`` (those of them in one of the known ``FORMS``).

    Starts and ends count characters, ends are exclusive. Spans of kind
    ``random`` are tokens of 20 characters or more, with digits or letters of both
    cases, that look generated and don't overlap a known form; about ``false_share`` of them may be ordinary. Null and empty
    texts have no spans; rows with null or repeated ids come back one by one."""
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    for kind, (pattern, group, fewest) in FORMS.items():
        rows = _spans(rows, kind, pattern, _LIKELY[kind], group, fewest)
    rows = _spans(rows, "random", TOKEN, TOKEN, 0, 20)
    known = F.concat(*[F.transform(kind, _placed(place, kind)) for place, kind in enumerate(FORMS)])
    rows = _once(rows.drop("text"), known=F.array_sort(known))
    alphabets = F.array(*[F.lit(a) for a in ALPHABETS])
    mixed = lambda x: x["value"].rlike("[0-9]|[a-z].*[A-Z]|[A-Z].*[a-z]")
    tested = F.transform(F.filter("random", mixed), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.length(x["value"]).alias("n"),
                                                      _alphabet(x["value"]).alias("alphabet"), x["value"].alias("value")))
    rows = _once(rows, tested=tested)
    judged = F.transform("tested", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        (x["alphabet"] * 100 + F.floor(F.log2(x["n"].cast("double")))).cast("int").alias("class"),
        randomness(x["value"], alphabets[x["alphabet"]]).alias("p")))
    rows = rows.select("doc_id", "known", judged.alias("tokens")).checkpoint()
    levels = _levels(rows.select(F.inline("tokens")), false_share)
    asked = levels.agg(F.map_from_entries(F.collect_list(F.struct("class", "level")))).scalar()
    rows = rows.withColumn("levels", asked)
    overlaps = lambda x: F.exists("known", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    chosen = F.filter("tokens", lambda x: (x["p"] >= F.col("levels")[x["class"]]) & ~overlaps(x))
    spans = F.array_sort(F.concat("known", F.transform(chosen, _placed(len(FORMS), "random"))))
    plain = lambda xs: F.transform(xs, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return rows.select("doc_id", plain(spans).alias("spans"), plain(F.col("known")).alias("known"))
