"""The filter report against applying every order to every document. All texts are made up."""

import itertools
import random
import re

from shiftboard.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, removed string, good int"
LABELS = "doc_id long, quality int, toxic int"


def made_texts(count):
    rng = random.Random(3)
    texts = [None, "", " \n ", "ONE TWO", "word " * 250, "a|b"]
    for _ in range(count - len(texts)):
        if rng.random() < 0.3:
            texts.append(rng.choice(texts))
            continue
        words = [rng.choice(["the", "Cat", "SAT"]) + str(rng.randrange(rng.choice([5, 900]))) for _ in range(rng.choice([20, 240]))]
        texts.append(" ".join(words).lower() + rng.choice(["", "", " $5", " é"]) if rng.random() < 0.7 else "\t".join(words))
    return texts


def failed(rows):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        yield {name for name, fails in checks.items() if fails}


def applied(rows, labels):
    """Every order applied filter by filter."""
    sets, expected, totals = list(failed(rows)), {}, {}
    for part in {lang or "" for _, _, lang, *_ in rows}:
        docs = [(doc[0], fails) for doc, fails in zip(rows, sets) if (doc[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                out = [(i, fails) for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                expected[part, order, step] = (
                    len(left),
                    len(out),
                    sum(name in fails for _, fails in docs) - len(out),
                    sum(fails == {name} for _, fails in docs),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in out),
                    sum(labels.get(i, (0, 0))[1] == 1 for i, _ in out),
                )
                totals[part, name] = totals.get((part, name), 0) + len(out)
    return {(part, order, step): (*counts, totals[part, order[step - 1]]) for (part, order, step), counts in expected.items()}


def test_every_order_of_the_filters(spark, scratch):
    rows = [(i * 7 % 307, text, [None, "", "en", "de"][i % 4], "x", 1) for i, text in enumerate(made_texts(150))]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 307, 2)}
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, *marks) for i, marks in labels.items()], LABELS).write.parquet(f"{scratch}/labels.parquet")
    found = filter_audit.document_filters(spark, scratch).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == applied(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1, None), (1, None, 1), (None, 1, 1)], LABELS)
    assert filter_audit.filter_interactions(spark.createDataFrame([], DOCUMENTS), labels).count() == 0
    rows = [(1, "a", "en", None, None), (1, "a", "en", None, None), (None, "a", "en", None, None), (None, None, "en", None, None)]
    report = filter_audit.filter_interactions(spark.createDataFrame(rows, DOCUMENTS), labels).where("filter_order = 'EABCD'")
    first = report.where("step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (2, 2, 1, 1)


def test_paths_over_the_edges_of_a_filter_add_up_to_all_orders():
    reaching, leaving = filter_audit.path_counts(4)
    assert reaching[15] == leaving[0] == 24
    assert sum(reaching[s] * leaving[s | 4] for s in range(16) if not s & 4) == 24
