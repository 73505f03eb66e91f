"""Credentials in texts, told apart from copied examples by who owns them.

A credential that works belongs to one owner, while example keys are pasted everywhere. Every
candidate's hash is therefore counted over the whole corpus: by how many distinct repositories
and owners it occurs in. Known formats are always reported, with that verdict; free-form keys
are reported only while few owners share them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quarry.session import read_table

#: Known formats, in the order in which spans of equal start are listed.
FORMATS = ("assign", "access", "hex")
#: Kind of the free-form keys.
FREE_FORM = "key"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Access ids, hex strings and free-form keys all lie within such runs.
_RUN = re.compile(r"[A-Za-z0-9_+/=-]{20,}")
_MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])")

SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("stop", "integer")
                  .add("value", "string"))


def _entropy(s: str) -> float:
    return -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())


def find_candidates(text: str | None, least_entropy: float = 3.5) -> list[tuple[str, int, int, str]]:
    """(kind, start, stop, credential) of one text by start, then kind; positions are code points.

    Free-form keys have 20 or more characters with both cases and digits, and at least
    ``least_entropy`` bits a character; those that overlap a known format are left out.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    free = []
    for run in _RUN.finditer(text):
        within, at = run[0], run.start()
        known = [(kind, at + m.start(), at + m.end(), m[0])
                 for kind, p in (("access", _ACCESS), ("hex", _HEX)) for m in p.finditer(within)]
        found += known
        if not known and _MIXED.match(within) and _entropy(within) >= least_entropy:
            free.append((FREE_FORM, *run.span(), within))
    found += [f for f in free if not any(a < f[2] and f[1] < b for _, a, b, _ in found)]
    order = (*FORMATS, FREE_FORM)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


@F.arrow_udf(SPANS)
def _candidates(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "start": a, "stop": b, "value": hashlib.sha256(v.encode()).hexdigest()}
             for k, a, b, v in find_candidates(t)] for t in texts.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "stop": pa.int32(), "value": pa.string()})))


def scan_secrets(df: DataFrame, text: str = "text", owner: str = "owner", repository: str = "repository",
                 max_owners: int = 2, name: str = "secrets") -> DataFrame:
    """Add the array ``name`` of (kind, start, stop, owners, repositories, live) to every row.

    ``live`` is true where at most ``max_owners`` distinct owners hold the credential; free-form
    keys are listed only then. Values are compared as SHA-256 hashes and never returned. Null
    and empty texts have no spans; a null owner or repository counts as one of its own. Rows
    stay as they are, repeated ones too; an existing column ``name`` is replaced.
    """
    # Row numbers and spans are kept, as the counts and the result both need them.
    rows = df.withColumns({"_row": F.monotonically_increasing_id(), "_found": _candidates(F.col(text))}).persist()
    spans = rows.select("_row", F.struct(F.col(owner)).alias("o"), F.struct(F.col(owner), F.col(repository)).alias("r"),
                        F.inline("_found"))
    per_owner = spans.groupBy("value", "o").agg(F.count_distinct("r").alias("n"))
    held = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = (spans.join(held, "value").withColumn("live", F.col("owners") <= max_owners)
              .where((F.col("kind") != FREE_FORM) | F.col("live")))
    rank = F.array_position(F.array(*map(F.lit, (*FORMATS, FREE_FORM))), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "kind", "stop", "owners", "repositories", "live")
    # The spans of one text: bounded by the text's length.
    listed = judged.groupBy(F.col("_row").alias("_at")).agg(F.array_sort(F.collect_list(span)).alias("_listed"))
    kept = F.transform("_listed", lambda s: F.struct(*(s[c].alias(c) for c in (
        "kind", "start", "stop", "owners", "repositories", "live"))))
    none = F.expr("CAST(array() AS array<struct<kind: string, start: int, stop: int, "
                  "owners: bigint, repositories: bigint, live: boolean>>)")
    return (rows.join(listed, F.col("_row") == F.col("_at"), "left")
            .withColumn(name, F.coalesce(kept, none)).drop("_row", "_at", "_found", "_listed"))


def span_list(spans: Column) -> Column:
    """kind:start:stop of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, counted by format, with all spans and a digest of the known formats.

    A document's source is its owner, and a source's documents in one language are a repository.
    ``n_live`` counts the spans whose credential few owners hold.
    """
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.col("source").alias("owner"), F.col("lang").alias("repository"))
    found = scan_secrets(docs)
    known = F.filter("secrets", lambda s: s["kind"].isin(*FORMATS))
    return found.select(
        "doc_id", *(span_count(F.col("secrets"), k).alias(f"n_{k}") for k in FORMATS),
        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
