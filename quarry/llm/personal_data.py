"""Personal data in texts, found and redacted with Spark SQL functions alone.

Strict patterns with checks (digit counts, Luhn, octets) find what is certain. Loose generators
propose further, overlapping spans: anything that resembles a mail address or a long number.
Boosted trees learn from the corpus, by a span's format and the words before it, how often such
spans are personal data: certain finds, or the same in another spelling, such as "(at)" for "@" or
a local number after "phone". Spans whose kind nearly always is are redacted too, even where one
mistyped digit fails the check.

Formats are counted before the trees are fitted, so that the training table has one weighted
row for each format and not for each span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import once
from quarry.session import read_table

#: Certain kinds, in the order in which spans of equal start are listed. A match can only begin
#: at the start of a run of its first characters or where the last match ended, which the
#: patterns say so that long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Loose generators.
LOOSE = {
    "mail": r"[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
}
LOOSE_KIND = "likely"
CUES = r"(?i)\b(?:mail|e-mail|contact|phone|tel|call|fax|mobile|card|visa|account|iban|ip|address)\W*$"
PHONE_CUES = r"(?i)\b(?:phone|telephone|tel|call|fax|mobile|cell)(?:\W+(?:me|us|number|no|is|on|at))*\W*$"
#: Other spellings of what the strict patterns find.
SPELLED_AT = r" ?(?:\(at\)|\[at\]) ?"
ADDRESS = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
DATE = r"^(?:(?:19|20)\d\d([-. ]?)[01]\d\1[0-3]\d|[0-3]?\d([-. ])[0-3]?\d\2(?:19|20)\d\d)\b"
FEATURES = ("is_number", "digits", "dots", "spaces", "dashes", "plus", "brackets", "cue")


def _matches(text: Column, pattern: str) -> Column:
    """(start, stop, value) of all matches; each lies behind the text between it and the match before."""
    none = F.expr("named_struct('at', 0, 'found', CAST(array() AS array<struct<start: int, stop: int, value: string>>))")

    def step(done: Column, m: Column) -> Column:
        return once(done["at"] + F.length(m["between"]), lambda p: F.struct(
            (p + F.length(m["value"])).alias("at"), F.array_append(done["found"], F.struct(
                p.alias("start"), (p + F.length(m["value"])).alias("stop"), m["value"].alias("value"))).alias("found")))

    def placed(values: Column) -> Column:
        between = F.when(F.size(values) > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
        pairs = F.zip_with(values, F.slice(between, F.lit(1), F.size(values)), lambda v, t: F.struct(v.alias("value"), t.alias("between")))
        return F.aggregate(pairs, none, step, lambda done: done["found"])

    return once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        return once(F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2), lambda d: total + d - F.when(
            d > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _span(kind: str, rank: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                              s["stop"].alias("stop"))


def _of_kind(text: Column, kind: str, rank: int) -> Column:
    return F.transform(F.filter(_matches(text, PATTERNS[kind]), lambda s: _holds(kind, s["value"])), _span(kind, rank))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def certain_spans(text: Column) -> Column:
    """Spans (start, rank, kind, stop) of the strict patterns, in order; positions are code points."""
    return F.array_sort(F.concat(*(_of_kind(text, kind, rank) for rank, kind in enumerate(PATTERNS))))


def proposed_spans(text: Column) -> Column:
    """Spans of the loose generators with their format: a code that lists the features."""
    def count(value: Column, chars: str, most: int) -> Column:
        return F.least(F.length(value) - F.length(F.translate(value, chars, "")), F.lit(most)).cast("string")

    def described(is_number: int):
        def one(s: Column) -> Column:
            value = s["value"]
            before = F.substring(text, F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20)))
            return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.concat_ws(
                ",", F.lit(str(is_number)), F.least(F.length(_digits(value)), F.lit(20)).cast("string"),
                count(value, ".", 4), count(value, " ", 4), count(value, "-", 4), count(value, "+", 1),
                count(value, "()[]", 2), F.when(before.rlike(PHONE_CUES), "2").when(before.rlike(CUES), "1").otherwise("0"))
                .alias("format"))
        return one

    return F.concat(*(F.transform(_matches(text, p), described(int(k == "number"))) for k, p in LOOSE.items()))


def _spelled_otherwise(value: Column, form: Column) -> Column:
    """Whether a proposed span is an address with its @ spelled out, or a local number after a word for phone."""
    return F.when(form.startswith("0,"), F.regexp_replace(value, SPELLED_AT, "@").rlike(ADDRESS)).otherwise(
        form.endswith(",2") & F.length(_digits(value)).between(7, 15) & ~value.rlike(DATE))


def likely_formats(df: DataFrame, text_col: str = "text", precision: float = 0.95, seed: int = 7) -> list[str]:
    """Formats of proposed spans that the trees rate as personal data.

    A rating counts if at least ``precision`` of the corpus's spans with just this rating are
    certain finds or other spellings of such; better rated spans, however many, do not make up for it. The list is bounded by
    the number of formats, whatever the corpus's size.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    certain = once(certain_spans(text), lambda sure: F.transform(proposed_spans(text), lambda s: F.struct(
        s["format"].alias("format"), (F.exists(sure, lambda c: (c["start"] == s["start"]) & (c["stop"] == s["stop"]))
                                      | _spelled_otherwise(F.substring(text, s["start"] + 1, s["stop"] - s["start"]), s["format"]))
        .cast("double").alias("label"))))
    counted = (df.where(text.rlike("[0-9@]|[(\\[]at[)\\]]")).select(F.inline(certain)).groupBy("format", "label")
               .agg(F.count("*").cast("double").alias("weight")).persist())
    if counted.select("label").distinct().count() < 2:
        return [r["format"] for r in counted.where("label = 1").select("format").collect()]
    parts = F.split("format", ",")
    table = counted.select("*", *(parts[i].cast("double").alias(c) for i, c in enumerate(FEATURES))).coalesce(1)
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    trees = GBTClassifier(weightCol="weight", maxIter=8, maxDepth=4, stepSize=0.3, seed=seed).fit(table)
    rated = (trees.transform(table).select("format", "label", "weight", vector_to_array("probability")[1].alias("p"))
             .groupBy("p").agg((F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("share"),
                               F.collect_set("format").alias("formats")))
    return [f for r in rated.where(F.col("share") >= precision).collect() for f in r["formats"]]


def personal_spans(text: Column, formats: list[str]) -> Column:
    """Certain spans and, where they overlap none, proposed ones of the given formats, in order.

    Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    sure = certain_spans(text)
    if not formats:
        return sure
    accepted = F.array(*map(F.lit, sorted(formats)))
    return F.when(text.rlike("[0-9@]|[(\\[]at[)\\]]"), once(sure, lambda c: F.array_sort(F.concat(c, F.transform(
        F.filter(proposed_spans(text), lambda s: F.array_contains(accepted, s["format"]) & ~F.exists(
            c, lambda o: (o["start"] < s["stop"]) & (s["start"] < o["stop"]))),
        _span(LOOSE_KIND, len(PATTERNS))))))).otherwise(F.expr(
            "CAST(array() AS array<struct<start: int, rank: int, kind: string, stop: int>>)"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the place."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"], F.struct(
            F.concat(done["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"), s["stop"].alias("at"))
        ).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], s["stop"]).alias("at")))

    whole = F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with personal data in their texts redacted; null texts stay null."""
    formats = likely_formats(docs, text_col)
    text = F.col(text_col)
    return docs.withColumn(text_col, once(personal_spans(text, formats), lambda spans: redact(text, spans)))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, counted by certain kind, with all spans and a digest of the certain ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    spans = personal_spans(F.col("text"), likely_formats(docs))

    def listed(s: Column) -> Column:
        return F.array_join(F.transform(s, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")

    row = once(spans, lambda s: F.struct(
        *(_count(s, k).alias(f"n_{k}") for k in PATTERNS),
        F.sha2(listed(F.filter(s, lambda x: x["kind"] != LOOSE_KIND)), 256).alias("base_sha256"), listed(s).alias("spans")))
    return docs.select("doc_id", F.inline(F.array(row)))
