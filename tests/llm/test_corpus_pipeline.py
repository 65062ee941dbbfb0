import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def invented_texts(n):
    rng = random.Random(8)
    return [" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(n)]


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_document_of_each_group_stays(spark):
    a, b, c, d, e = invented_texts(5)
    stay = [(1, a), (None, b), (3, c), (3, d), (4, e), (7, ""), (8, None)]
    go = [(1, a), (2, a + " more"), (None, a), (None, b), (5, d + " more"), (None, e), (7, "")]
    docs = spark.createDataFrame([(*r, "en") for r in go + stay], SCHEMA)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == sorted(stay, key=str)


def test_leaks_go_whatever_their_ids(spark, tmp_path):
    item, a, b = invented_texts(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item, "en"), (None, a, "en"), (5, item, "en"), (5, b, "en")], SCHEMA)
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted([(None, a), (5, b)], key=str)


def test_all_stages_on_odd_documents(spark, tmp_path):
    """Made-up texts: an insult, a copy, a benchmark item, a credential and odd rows,
    with columns that the stages could use for themselves."""
    texts = invented_texts(60)
    item, key = texts[0], "token = 0123456789abcdef0123456789abcdef"
    rows = [(i, f"{t} {'grobian' if i % 4 == 0 else 'fine'}") for i, t in enumerate(texts[1:41])]
    rows += [(50, texts[45]), (51, texts[45]), (52, item), (53, f"{texts[46]} {key}"), (54, None), (55, ""), (None, texts[47])]
    columns = "doc_id long, text string, n_chars long, number string, score string, predicted string, secrets string, row string"
    docs = spark.createDataFrame([(*r, 1, *"abcde") for r in rows], columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept_ids = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        assert {tuple(r)[3:] for r in docs.collect()} == {tuple("abcde")}
        kept_ids.append({r["doc_id"] for r in docs.collect()})
    assert kept_ids[0] == {i for i in range(40) if i % 4} | {50, 51, 52, 53, 54, 55, None}
    assert kept_ids[1] == kept_ids[0] - {51} and kept_ids[2] == kept_ids[3] == kept_ids[1] - {52}
    (redacted,) = docs.where("doc_id = 53").collect()
    assert redacted["text"].endswith(" [secret]") and redacted["n_chars"] == len(redacted["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == kept_ids[3]
    assert all(r["offset"] + r["length"] <= 1024 for r in packed)


def test_no_documents(spark, tmp_path):
    for table, schema in (("documents", SCHEMA + ", n_chars long"), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
