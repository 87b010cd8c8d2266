"""Fitted rates against the targets, and odd rows."""

import pytest
from pyspark.sql import functions as F

from stockroom.llm import jobs, mixing


def test_expected_tokens_meet_the_targets(spark):
    kinds = [([0.9, 0.1, 0.0], 0.7), ([0.1, 0.6, 0.3], 0.4), ([0.1, 0.1, 0.8], 1.2)]  # posteriors, and rates that fit
    rows = [(i, 100 + i % 7 * 50, kinds[i % 3][0]) for i in range(300)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    total = sum(n for _, n, _ in rows)
    targets = [sum(n * p[d] * kinds[i % 3][1] for i, n, p in rows) for d in range(3)]
    found = mixing.fit_rates(members, targets).collect()
    assert all(r.rate >= 0 for r in found)
    for domain, target in enumerate(targets):
        assert sum(r.rate * r.n_tokens * r.posterior[domain] for r in found) == pytest.approx(target, abs=0.002 * total)


def test_unreachable_targets_leave_rates_at_zero(spark):
    members = spark.createDataFrame([(1, 10, [1.0, 0.0]), (2, 10, [0.0, 1.0])], "doc_id long, n_tokens long, posterior array<double>")
    rates = {r.doc_id: r.rate for r in mixing.fit_rates(members, [10.0, 0.0]).collect()}
    assert rates[1] == pytest.approx(1, abs=0.01) and rates[2] == pytest.approx(0, abs=0.01)


def test_odd_rows(spark, odd_docs, odd_texts, no_docs):
    labelled = spark.createDataFrame([("the of and", "a"), ("x*** y***", "b"), (None, "a"), ("z", None)], "text string, domain string")
    rows = mixing.mix(odd_docs, labelled, {"a": 0.7, "b": 0.3}).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts)))
    for row in rows:
        assert row.n_tokens == len([t for t in (odd_texts[row.doc_id] or "").replace("\n", " ").split(" ") if t])
        assert sum(row.posterior.values()) == pytest.approx(1) and row.rate >= 0
    assert {r.rate for r in mixing.mix(odd_docs, labelled.where("false"), {"a": 1.0}).collect()} == {1.0}
    assert mixing.mix(no_docs, labelled, {"a": 1.0}).count() == 0


def test_rates_stay_within_bounds(spark):
    rows = [(i, 100, [1.0, 0.0] if i % 4 else [0.0, 1.0]) for i in range(400)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    found = mixing.fit_rates(members, [30_000.0, 1_000.0], most=1.0).collect()
    assert all(0 <= r.rate <= 1 for r in found)
    assert [sum(r.rate * 100 * r.posterior[d] for r in found) for d in (0, 1)] == pytest.approx([30_000, 1_000], abs=80)


def test_a_text_of_two_domains_counts_as_the_first(spark):
    texts = [(f"word{i} fine text here and some more of it", "clean") for i in range(200)] + [("junk*** " * 9, "poor")] * 20 + [("vile words vile", "toxic")] * 20
    domains = mixing.learn_domains(spark.createDataFrame(texts, "text string, domain string"), ["toxic", "poor"])
    assert domains.names == ["toxic", "poor", "clean"]
    docs = spark.createDataFrame([(1, "vile words " + "junk*** " * 6), (2, "junk*** junk***"), (3, "fine text word3")], "doc_id long, text string")
    found = {r.doc_id: r.posterior for r in mixing.posteriors(docs, domains).collect()}
    assert [max(range(3), key=found[i].__getitem__) for i in (1, 2, 3)] == [0, 1, 2]
    assert all(sum(p) == pytest.approx(1) for p in found.values())


@pytest.fixture(scope="module")
def unseen(spark, data_root):
    """Documents whose labels weren't learned from, with their labels and posteriors."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    domains = mixing.learn_domains(jobs.labelled_domains(docs, labels.where(~held_out)), ["toxic", "poor", "clean"])
    rest = docs.join(labels.where(held_out), "doc_id")
    return mixing.posteriors(rest, domains).join(rest.select("doc_id", "lang", "quality", "toxic"), "doc_id").cache()


def test_held_out_toxic_documents_of_every_language(unseen):
    """About half of the documents that are toxic and poor have lost all words that tell, so fewer of those are recognised."""
    toxic, clean = F.col("posterior")[0] > 0.5, F.col("posterior")[2] > 0.5
    share = lambda hit: F.avg(hit.cast("double"))
    recall = {r.lang: r[1] for r in unseen.where("toxic = 1").groupBy("lang").agg(share(toxic)).collect()}
    assert set(recall) == {"de", "en", "es", "fr"} and min(recall.values()) >= 0.9, recall
    assert unseen.where("toxic = 1 and quality = 0").agg(share(~clean)).first()[0] >= 0.7
    assert unseen.where("toxic = 0 and quality = 1").agg(share(clean)).first()[0] >= 0.99


def test_kept_documents_meet_the_weights(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    found = mixing.mix(docs, jobs.labelled_domains(docs, labels), jobs.DOMAIN_WEIGHTS).cache()
    tokens = found.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[d]) for d in ("clean", "poor", "toxic"))).first()
    assert [t / sum(tokens) for t in tokens] == pytest.approx([0.97, 0.03, 0], abs=0.005)
    kept = found.join(labels.where("quality = 1 and toxic = 0"), "doc_id").agg(F.avg("rate")).first()[0]
    assert kept >= 0.99, kept
