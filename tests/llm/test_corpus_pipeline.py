import corpus_pipeline as pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, scratch_dir):
    # Made-up documents of made-up words.
    def prose(seed, n=300):
        spell = str.maketrans("0123456789", "abcdefghij")
        return " ".join(f"{seed}x{i * i % 977}".translate(spell) for i in range(n)) + "."

    item = prose(99, 30)
    texts = {
        1: prose(1) + "\nAll rights reserved", 2: prose(1) + "\nAll rights reserved", 3: prose(3) + "\n" + item, 4: "too short", 5: None,
        6: "buy it now and here " * 40, **{i: prose(i) + "\nAll rights reserved" for i in range(10, 20)},
    }
    schema = "doc_id long, text string, lang string, source string, n_chars long, component_id int"
    docs = [(i, t, None, "s", None, 0) for i, t in texts.items()] + [(None, prose(7), None, None, None, 0)]
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, scratch_dir)
        assert docs.columns == before.columns, name
        assert stage(spark, before.limit(0), scratch_dir).count() == 0, name
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(rows, key=str) == sorted([None, 1, *range(10, 20)], key=str)
    assert all("rights" not in r["text"] and r["n_chars"] == len(r["text"]) for r in rows.values())
    packed = pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(rows)
