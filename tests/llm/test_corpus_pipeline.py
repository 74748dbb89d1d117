"""The stages of the corpus pipeline on small rows that are made up for the tests."""

import random

import corpus_pipeline
from lendflow.session import new_run_dir

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, keys int"
ITEM = "a farmer keeps seven brown hens that lay four eggs every morning, how many eggs does the farmer sell in a week"


def _prose(seed, words=70):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdeghilmnorst", k=rnd.randint(3, 8))) for _ in range(words))


def test_each_stage_drops_only_what_it_should(spark):
    shared = "This line stands in many documents of the corpus."
    texts = {k: f"{_prose(k)}\n{shared}\n{_prose(100 + k)}" for k in range(1, 8)}  # share a line
    texts |= {20: _prose(20), 21: _prose(20) + " end", 22: _prose(22) + " " + ITEM, 23: "too short", 24: None, 25: ""}
    rows = [(k, "s", "en", len(t or ""), t, 1) for k, t in texts.items()]
    rows += [(None, None, None, None, _prose(30) + " " + ITEM, None), (None, None, None, None, _prose(31), None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    folder = new_run_dir(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, left = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        left[name] = {(r["doc_id"], r["text"]) for r in kept.collect()}
    good = {(r[0], r[4]) for r in rows} - {(23, "too short"), (24, None), (25, "")}
    cut = {(k, t if k in (None, 7) else t.replace(shared + "\n", "")) for k, t in good}
    single = cut - {(21, texts[21])}
    assert left == {"quality rules": good, "line dedup": cut, "near-duplicates": single, "benchmark leaks": {(k, t) for k, t in single if ITEM not in t}}
    ids = corpus_pipeline.run(spark, folder)
    assert ids.count() == len(left["benchmark leaks"]) and ids.where("n_tokens != size(ids) OR n_tokens = 0").count() == 0


def test_no_documents(spark):
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
