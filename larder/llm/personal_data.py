"""Personal data in texts: checked formats plus look-alikes chosen by boosted trees.

E-mail addresses, IP addresses, card numbers (Luhn) and phone numbers are found by format
and check.  Two broad generators then propose every string that could be contact data or
a number of that sort.  Boosted trees learn from format and context which proposals tend
to hold a checked find; proposals of the surest kinds are added even where the check itself
fails, such as a card number with a typing error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import table_path
from larder.workspace import materialize

# A match starts where the last one ended or not inside a run of its own characters, and
# repeats possessively: the same matches as the plain patterns, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "contact", "number"]
#: Proposals: anything around an @, and runs of digits with separators.
CONTACT = r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++"
NUMBER = r"\+?[0-9](?:[ ().-]{0,2}[0-9])++"
#: Words before a number or address that announce it.
ANNOUNCED = r"(?i)(?:tel|phone|call|fax|mail|card|visa|contact|ip)[^A-Za-z]*$"
FEATURES = ["generator", "digits", "separators", "plus", "dots", "glued", "announced"]
#: Share of checked finds that a kind of proposal needs before its other members are added.
PRECISION = 0.95
#: Proposals of a kind needed to judge it.
SUPPORT = 20


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Array of (start, past, found, before) for all matches; ``before`` ends at the match.

    Texts in which the character class ``hint`` does not occur are not searched further.
    """
    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), F.substring(gap, -16, 16).alias("before"), found.alias("found")),
    )
    spans = F.array().cast("array<struct<start:int,past:int,found:string,before:string>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        past = start + F.length(m["found"])
        span = F.struct(start.alias("start"), past.alias("past"), m["found"].alias("found"), m["before"].alias("before"))
        return F.struct(past.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), F.struct(F.lit(0).alias("at"), spans.alias("spans")), add)
    return F.when(text.rlike(hint), found["spans"]).otherwise(spans)


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second one from the right counts double."""
    values = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def small_parts(ip: Column) -> Column:
    parts = F.transform(F.split(ip, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def tagged(spans: Column, kind: str) -> Column:
    """The spans as (start, kind number, past), which sort by start and then kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["past"].alias("past")))


def checked_spans(text: Column) -> Column:
    """All finds that pass their format's check."""
    cards = F.filter(matches(text, CARD, "[0-9]"), lambda s: F.length(s["found"]) >= 12)
    return F.sort_array(F.concat(
        tagged(matches(text, EMAIL, "@"), "email"),
        tagged(F.filter(matches(text, IP, r"[0-9]\.[0-9]"), lambda s: small_parts(s["found"])), "ip"),
        tagged(F.filter(cards, lambda s: F.length(digits_of(s["found"])).between(12, 19) & passes_luhn(digits_of(s["found"]))), "card"),
        tagged(F.filter(matches(text, PHONE, r"\+[0-9]"), lambda s: F.length(digits_of(s["found"])).between(9, 15)), "phone"),
    ))


def proposals(text: Column) -> Column:
    """(start, kind, past, features) of everything the broad generators find."""

    def described(spans: Column, kind: str) -> Column:
        def one(s: Column) -> Column:
            found, digits = s["found"], F.length(digits_of(s["found"]))
            separators = F.length(F.regexp_replace(found, "[^ ()-]", ""))
            values = [
                F.lit(KINDS.index(kind)), F.least(digits, F.lit(20)), F.least(separators, F.lit(5)), found.startswith("+").cast("int"),
                F.least(F.length(F.regexp_replace(found, "[^.]", "")), F.lit(4)), s["before"].rlike("[A-Za-z0-9]$").cast("int"),
                s["before"].rlike(ANNOUNCED).cast("int"),
            ]
            return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["past"].alias("past"), F.concat_ws(",", *values).alias("features"))

        return F.transform(spans, one)

    numbers = F.filter(matches(text, NUMBER, "[0-9]"), lambda s: F.length(s["found"]) >= 7)
    return F.concat(described(matches(text, CONTACT, "@"), "contact"), described(numbers, "number"))


def overlaps(spans: Column, other: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < other["past"]) & (other["start"] < s["past"]))


def with_finds(docs: DataFrame) -> DataFrame:
    """Add ``checked`` and ``proposed`` to ``docs``."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("checked", checked_spans(text)).withColumn("proposed", proposals(text))


def sure_kinds(spark: SparkSession, docs: DataFrame) -> list[str]:
    """Feature combinations whose proposals are added, learned from all of ``docs`` (text).

    Proposals are first counted by feature combination, a table bounded by the features'
    ranges whatever the number of documents.  The trees' score is calibrated on the
    counts: from the lowest score on above which ``PRECISION`` of proposals are checked
    finds.  Without both checked and unchecked proposals nothing is added.
    """
    seen = with_finds(docs.select("text")).select("checked", F.explode("proposed").alias("p"))
    cells = materialize(
        seen.groupBy(F.col("p.features").alias("features"))
        .agg(F.count_if(overlaps(F.col("checked"), F.col("p"))).alias("good"), F.count("*").alias("n")),
        spark,
        "personal-data-cells",
    )
    good, n = cells.agg(F.sum("good"), F.sum("n")).first()
    if not good or good == n:
        return []
    values = F.split("features", ",")
    columns = [values[i].cast("double").alias(name) for i, name in enumerate(FEATURES)]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(cells.select("*", *columns))
    examples = rows.select("x", F.lit(1.0).alias("y"), F.col("good").cast("double").alias("w")).union(
        rows.select("x", F.lit(0.0), (F.col("n") - F.col("good")).cast("double"))
    )
    trees = GBTClassifier(featuresCol="x", labelCol="y", weightCol="w", maxIter=8, maxDepth=3, seed=3).fit(examples.where("w > 0").coalesce(1))
    scored = trees.transform(rows).select("features", "good", "n", vector_to_array("probability")[1].alias("score"))
    sure, good, n = [], 0, 0
    for r in sorted(scored.collect(), key=lambda r: (-r["score"], r["features"])):
        good, n = good + r["good"], n + r["n"]
        if good < PRECISION * n:
            break
        if r["n"] >= SUPPORT and r["good"] >= PRECISION * r["n"]:
            sure.append(r["features"])
    return sure


def find_personal_data(docs: DataFrame, sure: list[str]) -> DataFrame:
    """``docs`` with ``checked`` and ``spans`` (checked and added), each (start, kind, past).

    Positions count characters, the end excluded; ``kind`` is a place in ``KINDS``.  All
    columns and rows of ``docs`` stay as they are.  A null or empty text has no spans.
    """
    found = with_finds(docs) if sure else docs.withColumn("checked", checked_spans(F.coalesce("text", F.lit(""))))
    if not sure:
        return found.withColumn("spans", F.col("checked"))
    added = F.filter("proposed", lambda p: p["features"].isin(sure) & ~overlaps(F.col("checked"), p))
    plain = F.transform(added, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["past"].alias("past")))
    return found.withColumn("spans", F.sort_array(F.concat("checked", plain))).drop("proposed")


def redact(found: DataFrame) -> DataFrame:
    """Replace each span of ``text`` by its kind in brackets; overlapping spans give one mark."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, names[s["kind"]])).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["past"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))).drop("spans", "checked")


def is_kind(number: int) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == number


def listed(spans: str) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["past"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the checked
    finds) and spans (all finds).
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_personal_data(docs, sure_kinds(spark, docs))
    counts = [
        F.size(F.filter("checked", is_kind(k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)
    ]
    return found.select("doc_id", *counts, F.sha2(listed("checked").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
