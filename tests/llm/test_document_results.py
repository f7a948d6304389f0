"""Results of the corpus jobs over stored tables, against plain searches. All texts, keys and personal data are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd

from shiftboard.llm import (
    boilerplate_lines,
    decontamination,
    personal_data,
    quality_rules,
    secret_scan,
    toxicity,
)

PIECES = [
    *("password", "Token", "API_KEY", "apikey", "secret", "=", ": ", '"', "'", "abc123", "x/y+z==", "AKIA", "ABCDEFGH12345678"),
    *("0123456789abcdef", "deadbeef01", "jo.doe", "@", "mail", ".", "example.org", "-", "10", "255", "256", "1.2.3.4"),
    *("4111 1111 1111 1111", "4111-1111-1111-1112", "+", "+1 (555) 010-9999", "+49 30 1234567", " ", " ", " ", "\n", "\t", "é", "𝄞", "#"),
]
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def stored(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def mixed_texts():
    rng = random.Random(21)
    texts = {i: "".join(rng.choices(PIECES, k=rng.randrange(2, 40))) for i in range(600)}
    return {**texts, 600: None, 601: "", 602: " \n"}


def spans_of(text, searches):
    """``kind:start:end`` of the matches of each (kind, pattern, condition), by start, then kind as listed."""
    found = [
        (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
        for place, (kind, pattern, holds) in enumerate(searches)
        for m in re.finditer(pattern, text or "", re.ASCII)
        if holds(m)
    ]
    return [span for _, _, span in sorted(found)]


def digits(match):
    return [int(c) for c in match[0] if c in "0123456789"]


def passes_luhn(match):
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits(match)))]
    return 14 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


def check_spans(rows, texts, searches):
    kinds = [kind for kind, _, _ in searches]
    assert len(rows) == len(texts)
    seen = Counter()
    for row in rows:
        spans = spans_of(texts[row.doc_id], searches)
        counts = Counter(span.split(":")[0] for span in spans)
        assert {kind: row[f"n_{kind}"] for kind in kinds} == {kind: counts[kind] for kind in kinds}, texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) or not spans
        seen += counts
    assert all(seen[kind] for kind in kinds)


def test_secrets_equal_a_plain_search(spark, scratch):
    texts = mixed_texts()
    folder = stored(spark, scratch, documents=(list(texts.items()), "doc_id long, text string"))
    searches = [
        ("assign", ASSIGN, lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    check_spans(secret_scan.document_secrets(spark, folder).collect(), texts, searches)


def test_personal_data_equals_a_plain_search(spark, scratch):
    texts = mixed_texts()
    folder = stored(spark, scratch, documents=(list(texts.items()), "doc_id long, text string"))
    searches = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    check_spans(personal_data.document_personal_data(spark, folder).collect(), texts, searches)


def test_quality_statistics_equal_plain_counts(spark, scratch):
    rng = random.Random(22)
    texts = mixed_texts()
    for i in range(700, 900):
        texts[i] = "".join(rng.choice(["the", "a", "b#", "ç", "<d>"]) + rng.choice([" ", " ", "\n", "\t"]) for _ in range(rng.randrange(80)))
    folder = stored(spark, scratch, documents=(list(texts.items()), "doc_id long, text string"))
    rows = quality_rules.document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_shared_lines_equal_exact_site_counts(spark, scratch):
    rng = random.Random(23)
    shared = [f"shared line number {i} of the sites" for i in range(40)]
    rows = []
    for i in range(400):
        own = [f"text {i} has a line {j} of its own that no other text has, whatever its site" for j in range(12)]
        some = rng.sample(shared[: 1 + i % 40], k=min(3, 1 + i % 40))
        lines = own + some
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), f"site {rng.randrange(25)}"))
    sites = {line: {source for _, text, source in rows if line in text.split("\n")} for line in shared}
    wide = {line for line in shared if len(sites[line]) >= boilerplate_lines.MIN_SITES}
    assert 0 < len(wide) < len(shared)
    folder = stored(spark, scratch, documents=(rows, "doc_id long, text string, source string"))
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in boilerplate_lines.document_lines(spark, folder).collect()}
    for doc_id, text, _ in rows:
        lines = text.split("\n")
        rest = [line for line in lines if line not in wide]
        assert found[doc_id] == (len(lines), len(lines) - len(rest), "\n".join(rest))


def edits_inside(item, text):
    """The fewest edits that turn ``item`` into some part of ``text``."""
    chars, at = np.frombuffer(text.encode(), np.uint8), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in item.encode():
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (chars != char))
        row = np.minimum.accumulate(step - at) + at
    return int(row.min())


def test_leaks_equal_a_search_of_every_item_in_every_text(spark, scratch):
    rng = random.Random(26)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(400)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    items = {i: words(rng.randrange(15, 45)) for i in range(25)}
    texts = {}
    for i in range(120):
        copy = list(items[i % 25])
        for _ in range(rng.randrange(0, 2 + len(copy) // 5)):
            place = rng.randrange(len(copy))
            copy[place : place + rng.randrange(2)] = words(rng.randrange(1, 3)) if rng.random() < 0.7 else []
        texts[i] = " ".join([*words(rng.randrange(40)), *copy, *words(rng.randrange(40))])
    folder = stored(
        spark, scratch,
        documents=([*texts.items(), (500, None), (501, "")], "doc_id long, text string"),
        benchmark=([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string"),
    )
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.document_leaks(spark, folder).collect()}
    plain = {i: " ".join(item) for i, item in items.items()}
    fewest = {(i, j): edits_inside(item, text) for i, text in texts.items() for j, item in plain.items()}
    leaked = {pair for pair, edits in fewest.items() if edits <= decontamination.MAX_EDITS * len(plain[pair[1]])}
    assert set(found) <= leaked and all(found[pair] >= fewest[pair] for pair in found)
    assert 60 < len(leaked) < 120 and len(found) >= 0.9 * len(leaked)
    assert {pair for pair in leaked if fewest[pair] == 0} <= set(found)


def test_toxicity_never_reads_held_out_labels(spark, scratch):
    rng = random.Random(24)
    words = ["river", "table", "green", "walks", "seven", "paper", "house", "quiet"]
    texts = [(i, " ".join(rng.choices(words, k=20) + (["vilefool"] if i % 4 == 0 else []))) for i in range(200)]
    held_out = {i for i, _ in texts if zlib.crc32(str(i).encode()) % 3 == 1}
    scores = []
    for case, turned in (("as-labelled", set()), ("turned", held_out)):
        labels = [(i, int((i % 4 == 0) != (i in turned)), 1) for i, _ in texts]
        tables = {"documents": (texts, "doc_id long, text string"), "labels": (labels, "doc_id long, toxic long, quality long")}
        rows = toxicity.document_toxicity(spark, stored(spark, f"{scratch}/{case}", **tables)).collect()
        assert {r.doc_id for r in rows if r.held_out} == held_out and len(rows) == len(texts)
        assert all(r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in rows)
        scores.append({r.doc_id: round(r.score, 6) for r in rows})
    assert scores[0] == scores[1]
