"""The quality classifier, domain scores and the vector index on held-out rows and against brute force."""

import numpy as np

from draftlens.llm import domain_scoring, neighbours, quality
from draftlens.llm.tables import corpus_table


def test_classifier_separates_held_out_texts(spark, data_dir):
    root = str(data_dir / "sf0.01")
    labels = corpus_table(spark, root, "labels").select("doc_id", "quality")
    rows = quality.document_quality(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_classifier_estimates_the_share_of_good_texts(spark):
    draw = np.random.default_rng(8)
    good = [" ".join(draw.choice(["river", "stone", "answer", "walks", "slowly", "home"], 80)) + "." for _ in range(900)]
    bad = [" ".join(draw.choice(["BUY", "NOW!!", "$$$", "77", "click>>"], 80)) for _ in range(180)]
    docs = spark.createDataFrame([*enumerate(good + bad), (None, None), (5, good[5])], "doc_id long, text string")
    # 480 good texts are labelled; 420 good ones, the 180 bad ones and one without an id are not.
    labels = spark.createDataFrame([*((i, 1) for i in range(480)), (None, 0), (7, None)], "doc_id long, quality int")
    rows = quality.training_features(docs, labels)
    assert rows.where("NOT trusted").count() == 601
    model = quality.train(docs, labels)
    assert abs(quality.class_prior(rows, model) - 0.7) < 0.05
    scores = {r.doc_id: r.score for r in quality.score_texts(docs, model).collect()}
    assert min(scores[i] for i in range(900)) > 0.5 > max(scores[i] for i in range(900, 1080))


def test_nothing_is_learnt_without_trusted_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    for some in (docs, docs.limit(0)):
        scores = quality.score_texts(some, quality.train(some, no_labels)).collect()
        assert [r.score for r in scores] == [0.5] * some.count()


def test_domain_scores_tell_the_corpora_apart(spark):
    draw = np.random.default_rng(2)
    rows = [(i, " ".join(f"{'a' if i % 2 else 'b'}{w}" for w in draw.integers(0, 40, 60))) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None), (81, "")], "doc_id long, text string")
    target = docs.where("doc_id % 2 = 1 AND doc_id < 40").select("doc_id")
    scores = {r.doc_id: r.score for r in domain_scoring.score_by_domain(docs, target).collect()}
    assert max(scores[i] for i in range(1, 80, 2)) < min(scores[i] for i in range(0, 80, 2))
    assert scores[80] == scores[81] == 0


def test_every_word_counts_towards_domain_scores(spark):
    # 40,000 words that occur three times each: in two target texts and a third text, or in three others.
    texts = [" ".join(f"{'a' if i % 2 else 'b'}{i // 6}x{w}" for w in range(1000)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = docs.where("doc_id % 2 = 1 AND doc_id % 6 < 5").select("doc_id")
    rows = {r.doc_id: r for r in domain_scoring.score_by_domain(docs, target).collect()}
    assert max(rows[i].score for i in range(5, 120, 6)) < 0 < min(rows[i].score for i in range(0, 120, 2))
    # One text of the third kind by hand: each word follows the one before it in both target texts.
    total, both, distinct = 40_000, 120_000, 40_001
    alone = (2 / total * both + 1) / (both + distinct)
    first = -np.log((2 + 20 * alone) / (80 - 40 + 20))
    rest = -np.log((2 + 20 * alone) / (2 + 20))
    assert np.isclose(rows[5].target_loss, (first + 999 * rest) / 1000)


def test_graph_search_finds_the_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(1500, 16)) + draw.integers(0, 8, (1500, 1)) * 3).astype(np.float32)
    vectors[700:720] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(neighbours.build_index(table), table.where("vec_id % 100 = 0")).toPandas()
    assert set(found.query_id) == set(range(0, 1500, 100))
    hits = 0
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((vectors.astype(np.float64) - vectors[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distances)) if i != query][:10]
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, distances[own.vec_id])
    assert hits >= 0.9 * 150


def test_searches_spread_over_tasks(spark):
    index = spark.range(40).selectExpr("16 AS width", "id AS shard", "id AS vectors", "id AS layers", "id AS ids")
    packed = spark.range(3).selectExpr("16 AS width", "id AS block", "id AS queries")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        met = neighbours.meetings(index, packed).selectExpr("ids", "queries", "spark_partition_id() AS task").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.ids, r.queries) for r in met) == [(i, q) for i in range(40) for q in range(3)]
    assert len({r.task for r in met}) > 2


def test_searches_get_tasks_of_their_own_however_small_the_shards_are(spark):
    """With Spark's own choices, few bytes would become one task, and blocks of queries would be broadcast many times over."""
    index = spark.createDataFrame([(16, i, i, i, i) for i in range(40)], "width int, shard long, vectors long, layers long, ids long")
    packed = spark.createDataFrame([(16, i, i) for i in range(3)], "width int, block long, queries long")
    met = neighbours.meetings(index, packed)
    assert len({r.task for r in met.selectExpr("spark_partition_id() AS task").collect()}) > 8
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
