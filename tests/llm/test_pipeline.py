"""The corpus pipeline takes out what each of its stages is for, and leaves the rest whole."""

import random

import corpus_pipeline
from blotter.session import stage

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, scratch):
    random.seed(11)
    vocabulary = ["".join(random.choices("abcdefghilmnorstu", k=random.randint(3, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(random.choices(vocabulary, k=n))

    # Made-up documents: 40 clean ones, then one for each stage to act on. The copy has
    # other line breaks, as line dedup would empty it otherwise.
    texts = ["\n".join(prose(30) for _ in range(4)) for _ in range(40)]
    item, line = prose(60), texts[0].split("\n")[1]
    too_short, own = prose(10), [prose(80), prose(80)]
    texts += [too_short, f"{own[0]}\n{line}\n{own[1]}", texts[5].replace("\n", " "), f"{prose(40)}\n{item}\n{prose(40)}", None]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS) \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, scratch), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i: texts[i] for i in range(40)}
    assert kept["quality"] == clean | {i: texts[i] for i in (41, 42, 43)}
    assert line not in kept["line_dedup"][41] and all(part in kept["line_dedup"][41] for part in own)
    assert {i: t for i, t in kept["line_dedup"].items() if i < 40} == clean
    assert set(kept["near_dedup"]) == {*range(40), 41, 43}
    assert set(kept["decontamination"]) == {*range(40), 41}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {*range(40), 41}
