"""Similar texts and benchmark passages, compared with brute force over small built rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quarry.llm.contamination import drop_contaminated, find_passages
from quarry.llm.groups import connected_groups
from quarry.llm.ngram_join import choose_bands, drop_similar, join_similar

DOCS = "doc_id long, text string, label string, found int"  # the last two clash with names used inside


def words(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def grams(text: str | None) -> set:
    found = re.findall("[a-z0-9]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw, out = random.Random(3), []
    for _ in range(12):
        base = words(draw, draw.randrange(40, 300))
        out.append(" ".join(base))
        for changes in (0, 1, 2, 6):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    out += [None, "", "one two", "One, two!", " ".join(words(draw, 60_000))]
    rows = [(i, t, "x", 1) for i, t in enumerate(out)]
    return rows + rows[:2] + [(None, "a text without an id but with words", None, None)]


def test_links_equal_brute_force(spark, texts):
    sets = [grams(t[1]) for t in texts]
    links = [sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = join_similar(spark.createDataFrame(texts, DOCS)).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in got) == sorted((str(t[0]), n) for t, n in zip(texts, links))


def test_one_row_of_each_class_stays(spark, texts):
    df = spark.createDataFrame(texts, DOCS)
    kept = drop_similar(df)
    classes = join_similar(df).select("class_id").distinct().count()
    assert kept.columns == df.columns and kept.count() == classes
    assert join_similar(kept).where("n_links > 0").isEmpty()


def test_near_copies_whose_rows_all_occur_twice(spark):
    """The similarities lie about the threshold, so that the texts meet in ever other company."""
    draw, rows = random.Random(11), []
    for group in range(12):
        base = words(draw, 100)
        for i in range(8):
            copy = list(base)
            copy[draw.randrange(len(copy))] = f"own{i}"
            rows.append((10 * group + i, " ".join(copy), None, None))
    rows += rows
    sets = [grams(r[1]) for r in rows]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    got = join_similar(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_links) for r in got) == sorted((r[0], n) for r, n in zip(rows, links))


def test_large_group_of_copies(spark):
    """More near copies than one block holds, each with one word of its own."""
    base = words(random.Random(5), 200)
    rows = [(i, " ".join([*base, f"own{i}"]), None, None) for i in range(1100)]
    got = join_similar(spark.createDataFrame(rows, DOCS)).groupBy("class_id", "n_links").count().collect()
    assert [tuple(r) for r in got] == [(0, 1099, 1100)]


def test_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert join_similar(empty).isEmpty() and drop_similar(empty).isEmpty()
    assert find_passages(empty, items).isEmpty() and drop_contaminated(empty, items).isEmpty()


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.9999, hashes=4)


def test_groups_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    labels = dict(map(tuple, connected_groups(edges).collect()))
    assert {labels[i] for i in range(41)} == {0} and labels[101] == 100


def test_passages_are_found_in_place(spark):
    draw = random.Random(7)
    items = [(i, " ".join(words(draw, 40))) for i in range(6)] + [(6, "too short"), (7, None)]
    changed = items[1][1].split()
    changed[20] = "other"
    rows = [(0, f"{' '.join(words(draw, 30))} {items[0][1].upper()}. {' '.join(words(draw, 500))}"),
            (1, f"intro {' '.join(changed)} end"), (2, " ".join(words(draw, 3000))), (3, None), (4, ""),
            (5, " ".join(items[2][1].split()[:15])), (6, items[3][1]), (6, items[3][1])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(docs, benchmark).collect()}
    assert (0, 0) in found and (6, 3) in found and {d for d, _ in found} <= {0, 1, 6}
    assert found[0, 0].start == 30 and found[0, 0].similarity == 1.0
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {0, 1, 2, 3, 4, 5, 6} - {d for d, _ in found}


def _resembles(document: list[str], item: list[str]) -> bool:
    """Whether any window as long as the item shares enough of its n-grams, repeats counted."""
    runs = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    wanted = runs(item)
    for start in range(len(document) - 4):
        grams = runs(document[start:start + len(item)])
        if (common := (grams & wanted).total()) >= 0.8 * (grams.total() + wanted.total() - common):
            return True
    return False


def test_passages_with_words_put_in_equal_brute_force(spark):
    draw = random.Random(11)
    items = [words(draw, 58) for _ in range(12)]
    documents = []
    for item in items:
        for inserted in range(5):
            copy = ["first", *item[1:-1], "last"]
            for _ in range(inserted):
                copy.insert(len(copy) // 2 if inserted < 3 else draw.randrange(5, len(copy)), "new")
            documents.append([*words(draw, 20), *copy, *words(draw, 20)])
    wanted = {(d, i) for d, document in enumerate(documents) for i, item in enumerate(items) if _resembles(document, item)}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(documents)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_passages(docs, benchmark).collect()} == wanted and len(wanted) > 24
