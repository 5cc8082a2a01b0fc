"""Find credentials in texts with built-in column functions only.

Known forms come first: assignments to names such as ``password``, access key
ids, and long hexadecimal strings.  Other long strings that mix letters and
digits are tested for randomness.  The alphabet they use is inferred, and three
tests ask whether the characters could be uniform draws from it: chi-squared on
the character counts, the number of runs above and below the middle of the
alphabet, and the correlation of neighbours.  Strings that fail are dismissed,
the rest are reported as random.  An equals sign ends a string, so the name before
it isn't tested with the value.  Slashes, underscores and hyphens can belong to a
secret or join it to a path or prefix: the long parts between them are also tested
on their own, and reported if the whole string isn't.

Short strings give weak tests and there are many of them, so p-values are
judged per length class with a Benjamini-Hochberg threshold over the corpus: of
the strings dismissed, at most ``FALSE_DISMISSALS`` are truly random.  P-values
are counted in bins, so the thresholds need a table of fixed size.

Defined cases: a null text counts as empty and has no spans; a match that is
too short is dropped but still consumes its characters; a random string that
overlaps a known form is not reported again; repeated rows are each scanned; an
empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_table, stored

NAMES = ["password", "passwd", "secret", "token", "api_key", "apikey"]
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
LONG_STRING = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# Long parts of such strings: between slashes, and between any signs that join words.
PARTS = [r"[A-Za-z0-9+_-]{20,}={0,2}", r"[A-Za-z0-9+]{20,}={0,2}"]
KINDS = ["assign", "access", "hex", "random"]
LEAST_VALUE = 6
ALPHABETS = {
    "hex": ("^[0-9a-fA-F]+$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base36": ("^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
FALSE_DISMISSALS = 0.05
BINS_PER_DECADE = 20
LAST_BIN = 400


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Places of all matches in code points, as (start, order, end, value) structs.

    The text between the matches gives their places.  ``keep`` tests a match
    given the value of its last group.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if keep else whole
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.greatest(F.size(whole), F.lit(0)))
    order = F.lit(KINDS.index(kind))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        end = start + F.length(x["whole"])
        span = F.array(F.struct(start.alias("start"), order.alias("kind"), end.alias("end"), x["value"].alias("value")))
        kept = F.when(keep(x["value"]), F.concat(state["spans"], span)).otherwise(state["spans"]) if keep else F.concat(state["spans"], span)
        return F.struct(end.alias("at"), kept.alias("spans"))

    rows = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))
    return F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def known_forms(text: Column) -> Column:
    """Spans of assignments, access key ids and hexadecimal strings, by start."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    small = F.lower(text)
    named = small.contains(NAMES[0])
    for name in NAMES[1:]:
        named = named | small.contains(name)
    return F.array_sort(F.concat(
        F.when(named, _spans(text, ASSIGNMENT, "assign", lambda v: F.length(v) >= LEAST_VALUE)).otherwise(none),
        F.when(text.contains("AKIA"), _spans(text, ACCESS_KEY, "access")).otherwise(none),
        F.when(text.rlike(HEXADECIMAL), _spans(text, HEXADECIMAL, "hex")).otherwise(none)))


def with_parts(span: Column) -> Column:
    """A span and those of its long parts."""
    def parts(pattern: str) -> Column:
        return F.transform(_spans(span["value"], pattern, "random"), lambda p: F.struct(
            (span["start"] + p["start"]).alias("start"), p["kind"].alias("kind"), (span["start"] + p["end"]).alias("end"), p["value"].alias("value")))

    whole = F.array(span)
    return F.when(span["value"].rlike("[/_-]"), F.array_distinct(F.concat(whole, *map(parts, PARTS)))).otherwise(whole)


def long_strings(text: Column, known: Column) -> Column:
    """Spans of long strings, and of their long parts, with letters and digits that overlap no known form."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    spans = F.flatten(F.transform(_spans(text, LONG_STRING, "random"), with_parts))
    return F.when(text.rlike(LONG_STRING), F.filter(spans, lambda s: mixed(s) & apart(s))).otherwise(none)


def outermost(spans: Column) -> Column:
    """Spans that lie in no longer one."""
    joined_strings = F.filter(spans, lambda s: s["value"].rlike("[/_-]"))
    inside = lambda s, o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (F.length(s["value"]) < F.length(o["value"]))
    return F.filter(spans, lambda s: ~F.exists(joined_strings, lambda o: inside(s, o)))


def normal_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, within 0.0002 (a logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z))


def randomness(value: str) -> list[Column]:
    """Steps (name, column) that end in ``p``: the chance that uniform draws look as uneven as the string."""
    body = F.rtrim(F.translate(value, "=", " "))
    encoding = F.lit("base64")
    for name in ("base36", "base32", "hex"):
        encoding = F.when(F.col(value).rlike(ALPHABETS[name][0]), name).otherwise(encoding)
    alphabet = F.create_map(*[F.lit(x) for name, (_, letters) in ALPHABETS.items() for x in (name, letters)])
    plain = F.translate(body, "-_", "+/")
    folded = F.when(F.col("_encoding").isin("hex", "base36"), F.lower(plain)).otherwise(plain)
    n, m = F.col("_n"), F.col("_m")
    squares = F.aggregate(F.array_distinct("_places"), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter("_places", lambda x: x == c)), F.lit(2.0)))
    chi = m / n * F.col("_squares") - n
    free = m - 1
    chi_z = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    high = F.aggregate("_places", F.lit(0.0), lambda s, x: s + F.when(x > m / 2, 1.0).otherwise(0.0))
    pairs = F.zip_with(F.slice("_places", F.lit(1), F.size("_places") - 1), F.slice("_places", F.lit(2), F.size("_places") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, F.lit(1.0), lambda s, x: s + F.when((x["a"] > m / 2) != (x["b"] > m / 2), 1.0).otherwise(0.0))
    both = 2 * F.col("_high") * (n - F.col("_high"))
    spread = F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(0.25))
    runs_z = F.abs(F.col("_runs") - both / n - 1) / F.sqrt(spread)
    middle = (m + 1) / 2
    serial = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + (x["a"] - middle) * (x["b"] - middle))
    serial_z = F.abs(serial) / ((m * m - 1) / 12) / F.sqrt(n - 1)
    tests = F.array(normal_tail(chi_z), 2 * normal_tail(runs_z), 2 * normal_tail(serial_z))
    return [
        ("_encoding", encoding), ("_alphabet", alphabet[F.col("_encoding")]), ("_m", F.length("_alphabet").cast("double")),
        ("_places", F.transform(F.split(folded, ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double"))),
        ("_n", F.size("_places").cast("double")), ("_squares", squares), ("_high", high), ("_runs", changes),
        # The least of three p-values, corrected for taking the least.
        ("p", F.least(F.lit(1.0), 3 * F.array_min(tests))),
    ]


def dismissal_bins(tested: DataFrame) -> DataFrame:
    """Per length class the least bin of p-values that is dismissed; classes that dismiss nothing have no row."""
    counts = tested.groupBy("length_class", "bin").count()
    smaller = Window.partitionBy("length_class").orderBy(F.desc("bin"))  # at most LAST_BIN + 1 rows each
    ranked = counts.withColumn("rank", F.sum("count").over(smaller)).withColumn("all", F.sum("count").over(Window.partitionBy("length_class")))
    highest_p = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE)
    return ranked.where(highest_p <= F.lit(FALSE_DISMISSALS) * F.col("rank") / F.col("all")).groupBy("length_class").agg(F.min("bin").alias("from_bin"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and spans of every document: ``known`` forms and ``random`` strings, each an array by start."""
    body = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    scanned = body.withColumn("known", known_forms(F.col("body"))).withColumn("long", long_strings(F.col("body"), F.col("known")))
    row = F.xxhash64("key", "body")
    spans = stored(scanned.select("key", row.alias("row"), "known", "long"), "secret-spans")

    tested = spans.select("row", F.explode("long").alias("span")).withColumn("value", F.col("span.value"))
    for name, column in randomness("value"):
        tested = tested.withColumn(name, column)
    tested = stored(tested.select(
        "row", "span", F.floor(F.log2(F.length("value"))).cast("int").alias("length_class"),
        F.least(F.lit(LAST_BIN), F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * BINS_PER_DECADE)).cast("int").alias("bin")), "tested-strings")
    random = (
        tested.join(F.broadcast(dismissal_bins(tested)), "length_class", "left")  # one row per length class
        .where(F.col("from_bin").isNull() | (F.col("bin") < F.col("from_bin")))
        .groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("random"))  # one text's spans
        .withColumn("random", outermost(F.col("random")))
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return spans.join(random, "row", "left").select("key", "known", F.coalesce("random", none).alias("random"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(read_table(spark, folder))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        F.col("key").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.array_sort(F.concat("known", "random"))).alias("spans"))
