import corpus_pipeline
from tests.llm.test_duplicates import plain_exact, plain_near
from tests.llm.test_preparation import check_packing, plain_hits


def test_pipeline_keeps_what_a_plain_version_keeps(spark, data_root):
    folder = f"{data_root}/sf0.001"
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    rows = sorted((i, t) for i, t in read("documents", "doc_id", "text") if t and any(c.isalpha() for c in t))
    exact = plain_exact(rows)
    rows = [r for r in rows if exact[r[0]][2]]
    near = plain_near(rows)
    rows = [r for r in rows if near[r[0]][2]]
    hits = plain_hits(rows, read("benchmark", "item_id", "text"))
    rows = [r for r in rows if not hits[r[0]][4]]
    assert len(rows) > 100
    check_packing(rows, corpus_pipeline.run(spark, folder).collect())
