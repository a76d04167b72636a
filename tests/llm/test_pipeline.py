import random

import corpus_pipeline


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    pick = random.Random(1)
    letters = "abcdefghijklmnop"
    prose = lambda n: " ".join("".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(n))
    item = prose(20)
    clean = [prose(80) for _ in range(6)]
    secret = prose(80) + " password=abc123def456 " + prose(5)  # made up
    docs = clean + [clean[0], "too short", prose(80) + " " + item, secret, None, "### " * 90]
    spark.createDataFrame([(n, text, "en", "s", len(text or "")) for n, text in enumerate(docs)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tables = str(tmp_path)
    rows = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, rows, tables)
        assert after.columns == rows.columns
        after.write.parquet(f"{tables}/{len(kept)}")
        rows = spark.read.parquet(f"{tables}/{len(kept)}")
        kept.append({r.doc_id for r in rows.collect()})
    assert kept == [{*range(7), 8, 9}, {*range(6), 8, 9}, {*range(6), 9}, {*range(6), 9}]
    blanked = next(r for r in rows.collect() if r.doc_id == 9)
    assert "[secret]" in blanked.text and "abc123" not in blanked.text and blanked.n_chars == len(blanked.text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()} == {*range(6), 9}
