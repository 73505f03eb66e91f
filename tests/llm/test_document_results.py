"""What the corpus jobs return for whole tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.personal_data import document_personal_data
from quarry.llm.quality import document_quality
from quarry.llm.secrets import document_secrets
from quarry.llm.sharding import document_shards
from quarry.llm.vector_search import embedding_neighbours


def _luhn(digits: str) -> bool:
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


SECRETS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": ("[0-9]([ -]?[0-9])+", lambda m: 14 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m[0])) <= 15)}


@pytest.mark.parametrize("job, kinds", [(document_secrets, SECRETS), (document_personal_data, PERSONAL)])
def test_certain_spans_of_documents(spark, odd, job, kinds):
    order, wanted = list(kinds), []
    for row in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        spans = sorted((m.start(), order.index(k), m.end()) for k, (pattern, holds) in kinds.items()
                       for m in re.finditer(pattern, row.text or "") if holds(m))
        listed = [f"{order[k]}:{a}:{b}" for a, k, b in spans]
        count = Counter(k for _, k, _ in spans)
        wanted.append((row.doc_id, *(count[k] for k in range(len(order))), hashlib.sha256(",".join(listed).encode()).hexdigest(), listed))
    got = [(r.doc_id, *(r[f"n_{k}"] for k in order), r.base_sha256, [s for s in r.spans.split(",") if s.split(":")[0] in order])
           for r in job(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_shards_of_documents(spark, odd):
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    rows, slots = document_shards(spark, odd).collect(), defaultdict(list)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_of_documents(spark, sf001):
    rows = {r.doc_id: r for r in document_quality(spark, sf001).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
               for i, r in rows.items())
    assert np.mean([r.predicted == labels[i] for i, r in rows.items() if r.held_out and labels.get(i) in (0, 1)]) >= 0.9


def test_neighbours_of_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    usable = [(i, v) for i, v in zip(table["vec_id"], table["embedding"])
              if v is not None and np.isfinite(np.asarray(v, float)).all() and np.any(v)]
    ids, x = np.array([i for i, _ in usable]), np.array([v for _, v in usable], dtype=float)
    got, hits = defaultdict(list), []
    for r in embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(got) == sorted(ids[ids % 20 == 0])
    for query, found in got.items():
        score = x @ x[ids == query][0]
        order = [int(k) for k in np.lexsort((ids, -score)) if ids[k] != query][:20]
        assert [f[0] for f in found] == list(range(1, len(order) + 1))
        assert all(s == pytest.approx(score[ids == i][0], abs=1e-12) for _, i, s in found)
        hits.append(len({f[1] for f in found} & set(ids[order].tolist())) / len(order))
    assert np.mean(hits) >= 0.9
