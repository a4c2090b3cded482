"""All stages over a small folder that the test writes."""

import random

import corpus_pipeline
from tests.llm.helpers import edited, sentence


def test_stages_pass_documents_on(spark, tmp_path):
    rnd = random.Random(9)
    good = [sentence(rnd, 60).capitalize() for _ in range(120)]
    texts = good + [edited(rnd, good[0], 1) for _ in range(10)] + [t.upper().replace(" ", "!! ") for t in good[:40]] + [None, ""]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 130)) for i in range(170)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    step, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path))
        assert step.columns == docs.columns, name
        kept[name] = [r.doc_id for r in step.select("doc_id").collect()]
    first, lines, similar, mixed = kept.values()
    assert set(range(130)) <= set(first) and len(set(first) & set(range(130, 170))) <= 2
    # Near copies of one-line documents lose that line, and with it their row.
    assert set(range(120)) <= set(lines) <= set(first) and not set(range(170, 172)) & set(lines)
    assert 0 in similar and not set(range(121, 130)) & set(similar) - {120}
    assert set(mixed) <= set(similar)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() == len(mixed) and "ids" in out.columns
