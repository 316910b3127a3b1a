"""The corpus operators on small tables with odd rows: NULL, empty, repeated, clashing columns and no rows at all."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargeyard.llm.archives import read_archives, write_archives
from chargeyard.llm.decontamination import BenchmarkIndex, drop_leaks, find_leaks, index_benchmark, survey_passages
from chargeyard.llm.encoding import default_tokenizer
from chargeyard.llm.mixing import choose_copies, mix, source_targets, text_sizes
from chargeyard.llm.personal_data import personal_data
from chargeyard.llm.quality import labelled_features, score_quality, train_quality
from chargeyard.llm.similarity import drop_near_duplicates, similar_documents
from chargeyard.llm.token_counts import apply_changes, token_totals
from chargeyard.llm.token_files import read_token_files, write_token_files
from chargeyard.llm.top_k import nearest
from chargeyard.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double, meeting string"
LABELS = "doc_id long, quality int, toxic int"


def _words(seed: int, count: int) -> list[str]:
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 100_000, count)]


def _documents(spark):
    base = _words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, None), (5, ""), (6, "one two"), (7, "One  two"), (8, " ".join(_words(2, 150)))]
    return spark.createDataFrame([(i, text, "en" if i % 2 else None, "a" if i < 6 else None, 0.5, "x") for i, text in rows], SCHEMA)


def _no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents(spark):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark, _documents(spark)).collect()}
    assert found == {1: (196, 1), 2: (196, 1), 3: (196, 1), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (1, 6), 8: (146, 8)}
    kept = drop_near_duplicates(spark, _documents(spark))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 8] and kept.columns == _documents(spark).columns
    assert similar_documents(spark, _no_documents(spark)).count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    documents = spark.createDataFrame([(i, text, "en", "a", 0.5, "x") for i, text in rows], SCHEMA)
    kept = drop_near_duplicates(spark, documents)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1] and kept.columns == documents.columns


def test_links_equal_comparing_all_pairs(spark):
    random_numbers, rows = np.random.default_rng(5), []
    for group in range(12):
        base = _words(group, int(random_numbers.integers(5, 120)))
        for _ in range(12):
            text = list(base)
            for place in random_numbers.integers(0, len(text), random_numbers.integers(0, 1 + len(text) // 15)):
                text[place] = "x"
            rows.append((len(rows), " ".join(text)))
    sets = [{tuple(w[i: i + 5]) for i in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = similar_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), f"s{i % 4}" if i % 4 else None) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit("kept"))
    sizes = text_sizes(documents)
    chosen = choose_copies(sizes, source_targets(sizes)).toPandas()
    assert len(chosen) == 2000 and chosen.copies.max() <= 3
    taken = (chosen["size"] * chosen.copies).groupby(chosen.source.fillna("")).sum()
    target = chosen.groupby(chosen.source.fillna("")).target.first()
    assert (abs(taken - target) <= 40).all() and target.sum() == pytest.approx(chosen["size"].sum())
    assert mix(spark, documents).count() == chosen.copies.sum()
    assert mix(spark, _no_documents(spark)).count() == 0


def test_token_files_hold_every_text(spark, scratch_dir):
    files = write_token_files(_documents(spark), scratch_dir, default_tokenizer())
    rows = read_token_files(spark, files).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(1, 9)) and rows[3].n_tokens == rows[4].n_tokens == 1
    assert [r.start for r in rows[1:]] == np.cumsum([r.n_tokens for r in rows])[:-1].tolist()
    assert read_token_files(spark, write_token_files(_no_documents(spark), f"{scratch_dir}/none", default_tokenizer())).count() == 0


def test_token_totals_follow_changes(spark, scratch_dir):
    documents = _documents(spark)

    def change(batch, changed, deleted):
        apply_changes(spark, f"{scratch_dir}/totals", batch, changed, deleted, default_tokenizer(), "v")
        return {(r.source, r.lang): r.documents for r in token_totals(spark, f"{scratch_dir}/totals").collect()}

    nothing = documents.limit(0)
    assert change(1, documents, nothing) == {("a", "en"): 3, ("a", None): 2, (None, "en"): 1, (None, None): 2}
    moved = documents.where("doc_id = 1").withColumn("source", F.lit("b"))
    expected = {("a", "en"): 2, ("b", "en"): 1, ("a", None): 2, (None, "en"): 1, (None, None): 1}
    assert change(2, moved, documents.where("doc_id = 8")) == expected
    assert change(2, moved, documents.where("doc_id = 8")) == expected
    with pytest.raises(ValueError, match="committed"):
        change(0, documents, nothing)


def test_token_totals_equal_the_tokenizer_for_each_version(spark, scratch_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {1: "One plain text.", 2: "Another, longer plain text!", None: "no id here", 3: ""}
    documents = spark.createDataFrame([(i, text, "en", "a", None, None) for i, text in texts.items()], SCHEMA)
    size = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    nothing = documents.limit(0)
    for batch, changed, deleted, version in (
        (1, documents, nothing, "v"), (2, documents, nothing, "w"), (3, documents.where("doc_id is null"), nothing, "v"), (4, nothing, documents.where("doc_id = 2"), "v"),
        (5, documents.where("doc_id = 2"), nothing, "w"),
    ):
        apply_changes(spark, scratch_dir, batch, changed, deleted, default_tokenizer(), version)
    found = {r.tokenizer: (r.documents, r.tokens) for r in token_totals(spark, scratch_dir).collect()}
    assert found == {"v": (3, sum(size.values()) - size[2]), "w": (4, sum(size.values()))}


def test_archives_refer_to_the_first_equal_page(spark, scratch_dir):
    rows = [(3, "u", "x" * 100), (1, None, "x" * 100), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "ü", "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(spark, write_archives(pages, scratch_dir)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if i == 3} == {3: ("revisit", 1)}
    assert all(found[i].record_type == "response" for i in (1, 2, 4, 5, 6))
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())


def test_nearest_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 9.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [-1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(spark, vectors, vectors.where("vec_id in (1, 4)"), 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 65536), (1, 2, 3, 32768), (1, 3, 7, -65536)]


def test_leaks_and_reworded_passages(spark):
    item = _words(999, 40)
    reworded = [word if i % 6 else "other" for i, word in enumerate(item)]
    texts = [_words(i, 300) for i in range(60)]
    texts[3][100:100] = item
    texts[4][200:200] = reworded
    rows = [(i, " ".join(text), None, None, 0.0, None) for i, text in enumerate(texts)] + [(90, None, None, None, 0.0, None), (91, "", None, None, 0.0, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "What? Nothing")], "item_id long, text string")
    index = index_benchmark(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, index).collect()} == {(3, 1), (4, 1)}
    assert drop_leaks(documents, index).count() == 60
    assert find_leaks(documents, index_benchmark(documents, benchmark.limit(0))).count() == 0


def test_every_passage_of_a_large_benchmark_is_found(spark):
    items = [_words(10_000 + i, 30) for i in range(1100)] + [_words(9_999, 400)]
    texts = [[*_words(i, 40), *item[-40:], *_words(5_000 + i, 40)] for i, item in enumerate(items)]
    texts[-1] = items[-1]
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    index = index_benchmark(documents, benchmark)
    assert len(index.blocks) == 5
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(documents, index).collect()) == [(i, i) for i in range(len(items))]
    assert drop_leaks(documents, index).count() == 0


def test_a_passage_in_a_third_of_all_documents_is_found(spark):
    item = _words(999, 30)
    texts = [[*_words(i, 50 + i % 40), *(item if i % 3 == 0 else []), *_words(1_000 + i, 60)] for i in range(300)]
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    index = index_benchmark(documents, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc_id for r in find_leaks(documents, index).collect()) == list(range(0, 300, 3))


def test_latent_space_finds_a_paraphrase_that_plain_vectors_miss(spark):
    # Made-up topics: each has pairs of synonyms that stand in the same contexts but never together.
    numbers, texts = np.random.default_rng(8), []
    glue = [f"of{n}" for n in range(12)]

    def passage(topic, form):
        return [word for k in numbers.permutation(14) for word in (f"t{topic}{form}{k}", glue[numbers.integers(12)])]

    for i in range(1500):
        topic, text = i % 30, []
        for k in numbers.integers(0, 14, 30):
            text += [f"t{topic}{'ab'[numbers.integers(2)]}{k}", glue[numbers.integers(12)]]
        texts.append(text)
    item = passage(3, "a")
    reworded = [word.replace("t3a", "t3b") if i % 4 in (0, 2) and i % 10 < 8 else word for i, word in enumerate(item)]
    texts.append([*passage(3, "b"), *reworded, *passage(3, "b")])
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    index = index_benchmark(documents, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    plain_only = BenchmarkIndex(np.zeros_like(index.space), index.blocks)
    assert 1500 in {r.doc_id for r in find_leaks(documents, index, least_overlap=0.55).collect()}
    assert 1500 not in {r.doc_id for r in find_leaks(documents, plain_only, least_overlap=0.55).collect()}


def test_every_distinct_passage_shapes_the_latent_space(spark):
    documents = spark.range(40_000).selectExpr("id as doc_id", "concat('w', id % 20000) as text")
    assert survey_passages(documents)[1].count() == 20_000


def test_quality_learns_from_every_labelled_document(spark):
    # Made-up texts: only the last thousand bad ones, in the order of their hashed ids, hold number signs.
    documents = spark.range(12_000).selectExpr("id as doc_id", "id % 2 as quality", "row_number() over (partition by id % 2 order by xxhash64(id)) as place")
    documents = documents.selectExpr("doc_id", "quality", "concat('some text', if(quality = 0 and place > 5000, ' ####', if(quality = 0, ' x', ''))) as text")
    model = train_quality(documents, documents.select("doc_id", "quality"), texts_per_model=3000)
    asked = spark.createDataFrame([(1, "some text"), (2, "some text ####")], "doc_id long, text string")
    good, bad = (row.score for row in score_quality(asked, model).orderBy("doc_id").collect())
    assert good >= 0.3 > bad


def test_quality_features_meet_labels_without_texts(spark):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1, 9)], LABELS)
    rows = labelled_features(_documents(spark), labels)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow"), "texts are described below the join, not above it"
    assert sorted(rows.columns) == ["doc_id", "features", "mark"]


def test_scores_cover_every_document(spark):
    documents = _documents(spark)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1, 9)], LABELS)
    toxicity = train_toxicity(documents, labels)
    assert score_toxicity(documents, toxicity).where("score between 0 and 1 and not rejected").count() == 8
    assert drop_toxic(documents, toxicity).columns == documents.columns
    for known in (labels, labels.limit(0)):
        assert score_quality(documents, train_quality(documents, known)).where("score between 0 and 1").count() == 8


def test_personal_data_spans(spark):
    # Made-up contact data for the test.
    documents = spark.createDataFrame([(1, "é mail a.b@c.example or https://x.example/y"), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data(documents).collect()}
    assert found == {1: [("email", 7, 20), ("url", 24, 43)], 2: [], 3: []}
    assert re.fullmatch("a.b@c.example", "é mail a.b@c.example"[7:20])
