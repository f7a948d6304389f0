"""The mix of sources: targets, totals and odds, on documents made here."""

import random

import pytest

from shiftboard.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, target double, words long"


def expected_targets(sizes):
    """Words by weight, handing out again what full sources cannot take."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, rest, left = {}, 1.5 * sum(sizes.values()), set(names)
    while left:
        level = rest / sum(weights[name] for name in left)
        full = {name for name in left if weights[name] * level >= 2 * sizes[name]}
        if not full:
            return targets | {name: weights[name] * level for name in left}
        targets |= {name: 2 * sizes[name] for name in full}
        rest, left = rest - sum(2 * sizes[name] for name in full), left - full
    return targets


def made_documents():
    rng = random.Random(8)
    names = ["hot"] * 5 + ["a", "b", "Z", "é", "\U0001f600", "￮", None]
    rows = [(i, "w " * rng.choice([1, 5, 60, 300]), rng.choice(names), "x", 0.0, 1) for i in range(3000)]
    return rows + [(3000, None, "empty", None, None, None), (3001, "w " * 20_000, "a", None, None, None), (3002, "one", "", None, None, None)]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(made_documents(), SCHEMA)
    return source_mix.mixed_sources(docs).toPandas()


def test_targets_and_totals(mixed):
    rows = made_documents()
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = expected_targets(sizes)
    assert sorted(mixed.doc_id) == list(range(len(rows)))
    assert (mixed.taken <= 2 * mixed["size"]).all() and (mixed.taken >= 0).all()
    for source, group in mixed.groupby(mixed.source.where(mixed.source.notna(), None), dropna=False):
        source = source if isinstance(source, str) else None
        assert (group.source_size == sizes[source]).all()
        assert group.target.iloc[0] == pytest.approx(targets[source])
        assert abs(group.taken.sum() - targets[source]) <= 1
        partly = (group.taken % group["size"].clip(lower=1) != 0).sum()
        assert partly <= 1


def test_odds_do_not_depend_on_length(mixed):
    hot = mixed[mixed.source == "hot"]
    assert len(hot) > 1000
    share = hot.target.iloc[0] / hot.source_size.iloc[0]
    for _, group in hot.groupby("size"):
        assert (group.taken / group["size"]).mean() == pytest.approx(share, abs=0.12)


def test_reruns_agree(spark, scratch, mixed):
    docs = spark.createDataFrame(made_documents(), SCHEMA)
    docs.repartition(5, "size").write.parquet(f"{scratch}/documents.parquet")
    again = source_mix.document_mix(spark, scratch).toPandas()
    assert again.columns.tolist() == ["doc_id", "size", "source_size", "target", "taken"]
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(mixed.doc_id, mixed.taken))


def test_odd_rows(spark):
    assert source_mix.mixed_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    empty = spark.createDataFrame([(1, "", None, None, None, None), (1, None, "a", None, None, None)], SCHEMA)
    assert [r.taken for r in source_mix.mixed_sources(empty).collect()] == [0, 0]
    same = spark.createDataFrame([(None, "a b", "s", None, None, None)] * 7, SCHEMA)
    assert sum(r.taken for r in source_mix.mixed_sources(same).collect()) == 21
