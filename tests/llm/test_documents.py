"""Operators on documents against brute force, on small invented rows."""

import itertools
import random
import re

import pytest

from cardmill.llm import leaks, line_templates, near_copies, toxicity


def words(rng, n):
    return ["".join(rng.choice("aeioklmnrst") for _ in range(5)) for _ in range(n)]


def groups_by_brute_force(rows):
    """Smallest linked id of each document, comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_like_brute_force(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n "), (3, "One two"), (4, "one TWO"), (5, "one two three")]
    for _ in range(12):
        base = words(rng, rng.choice([6, 20, 80, 300]))
        for _ in range(rng.randrange(1, 9)):
            copy = [w if rng.random() > 0.02 else "new" for w in base]
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == groups_by_brute_force(rows)
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_recurring_lines_stay_once(spark):
    rng = random.Random(4)
    own = [" ".join(words(rng, 30)) for _ in range(6)]
    passage = " ".join(words(rng, 60))
    table = " ".join(str(rng.randrange(99)) for _ in range(20))
    notice = "Printed for the reader {} on page {} of the large book about the sea and the wind and rain"
    rows = [(i, "\n".join([own[i], passage, notice.format("Ann" if i % 2 else "Bo", i)]), "kept") for i in range(5)]
    rows += [(5, own[5], "kept"), (8, table, "kept"), (9, table[::-1], "kept"), (10, table[3:] + " 1", "kept"), (6, None, "kept"), (7, "", "kept"), (5, own[5], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    found = line_templates.drop_recurring_lines(docs).collect()
    assert sorted((r.doc_id, r.text or "", r.dropped_lines) for r in found) == sorted(
        [(0, rows[0][1], 0), *((i, own[i], 2) for i in range(1, 5)), (5, own[5], 0), (5, own[5], 0), (6, "", 0), (7, "", 0), (8, table, 0), (9, table[::-1], 0), (10, table[3:] + " 1", 0)]
    )
    assert {r.line for r in found} == {"kept"}


def test_lines_that_only_near_copies_share_stay(spark):
    rng = random.Random(8)
    base = [words(rng, 30) for _ in range(12)]
    passage = " ".join(words(rng, 25))
    # made up: five copies of one text with an edited word each, and three other texts that share a passage with them
    edited = [[[f"edit{i}" if (n, k) == (2 * i, 9) else w for k, w in enumerate(line)] for n, line in enumerate(base)] for i in range(5)]
    copies = ["\n".join([*map(" ".join, lines), passage]) for lines in edited]
    others = [" ".join(words(rng, 40)) for _ in range(3)]
    docs = spark.createDataFrame([*enumerate([f"{others[0]}\n{passage}", *copies, *(f"{o}\n{passage}" for o in others[1:])])], "doc_id long, text string")
    cleaned = line_templates.drop_recurring_lines(docs)
    expected = [f"{others[0]}\n{passage}", *(c.removesuffix(f"\n{passage}") for c in copies), *others[1:]]
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == expected
    assert {r.doc_id for r in near_copies.near_copies(cleaned).where("kept").collect()} == {0, 1, 6, 7}


def test_short_texts_lose_a_long_shared_passage(spark):
    rng = random.Random(9)
    own, passage = [" ".join(words(rng, 8)) for _ in range(4)], " ".join(words(rng, 40))
    docs = spark.createDataFrame([(i, f"{o}\n{passage}") for i, o in enumerate(own)], "doc_id long, text string")
    found = line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in found] == [f"{own[0]}\n{passage}", *own[1:]]


def test_leaks_are_found_and_near_misses_are_not(spark):
    rng = random.Random(5)
    items = [" ".join(words(rng, 25)) + ". " + " ".join(words(rng, 6)) for _ in range(40)]
    other = " ".join(words(rng, 400))
    docs = [(1, f"{other} {items[3].upper()} {other}"), (2, other), (3, None), (4, ""), (5, other + " " + " ".join(items[7].split()[:9])), (6, items[9])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(table, bench).collect()} == {(1, 3), (6, 9)}
    assert leaks.find_leaks(table, bench.limit(0)).count() == 0


def test_leaks_without_the_last_sentence(spark):
    rng = random.Random(7)
    questions, answers = ([" ".join(words(rng, n)) for _ in range(20)] for n in (25, 3))
    docs = spark.createDataFrame([(1, questions[4])], "doc_id long, text string")
    whole = spark.createDataFrame([(i, f"{q}. {a}") for i, (q, a) in enumerate(zip(questions, answers, strict=True))], "item_id long, text string")
    apart = spark.createDataFrame([*zip(range(20), questions, answers, strict=True)], "item_id long, text string, answer string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, whole).collect()] == [(1, 4)]
    assert leaks.find_leaks(docs, apart).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(6)
    # made up: "blorg" and words beginning with "vuxen" stand for insults
    rows = [(i, " ".join(words(rng, 40) + (["blorg" if i % 20 else f"vuxen{i}"] if i % 10 == 0 else [])), int(i % 10 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    held_out = [(y, scores[i] >= 0.5) for i, _, y in rows if i % 3 == 0]
    assert all(y == p for y, p in held_out)
    assert scores[5000] == scores[5001] < 0.5
    assert {r.toxicity for r in toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).collect()} == {0.0}


@pytest.mark.parametrize("similarity", [0.75, 0.9])
def test_signatures_within_the_distance_share_a_key(similarity):
    import numpy as np

    rng, errors = np.random.default_rng(1), near_copies.allowed_errors(similarity)
    left = rng.integers(0, 65536, (300, near_copies.COMPONENTS)).astype(np.uint16)
    right = left.copy()
    for row in right:
        row[rng.choice(len(row), errors, replace=False)] += 1
    assert (near_copies.chunk_keys(left, errors) == near_copies.chunk_keys(right, errors)).any(axis=1).all()
