import corpus_pipeline
from agrolake.llm.exact_dedup import drop_duplicates


def test_every_stage_works_on_what_the_last_one_kept(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3]
    assert drop_duplicates(docs).count() <= counts[3]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == \
        {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_stages_take_odd_rows_and_very_long_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    long_text = " ".join(f"word{i * i % 7919}" for i in range(200_000))
    odd = [(None, None, None, None, None), (900_001, "", "en", None, 0), (900_002, long_text, "en", "src1", len(long_text)),
           (900_002, long_text, "en", "src1", len(long_text)), (None, "A text without a number. It is short.", None, "src1", None)]
    docs = docs.limit(100).unionByName(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long")
                                       .select(*docs.columns))
    for table in (docs, docs.limit(0)):
        known = {r.text for r in table.select("text").collect()}
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, sf0001)
            assert out.columns == docs.columns and {r.text for r in out.select("text").collect()} <= known, name
            if name != "quality" and known:
                assert out.filter("doc_id = 900002").select("text").distinct().collect() == [(long_text,)], name
        packed = corpus_pipeline.STAGES[-1][1](spark, table, sf0001)
        assert packed.select("doc_id").distinct().count() == table.select("doc_id").distinct().count()
