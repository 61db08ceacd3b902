"""The corpus pipeline on small invented documents, with missing and repeated ids among them."""

import random

import corpus_pipeline
from strata.llm import lines, mixing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


def test_every_stage_keeps_what_it_should(spark):
    good = [(i, _text(i)) for i in range(40)]
    unnamed = [(None, _text("a")), (None, _text("b")), (5, _text("another text of document 5"))]
    passage = _text("passage", 15)
    first, second = (50, f"{passage}\n{_text(50)}"), (51, f"{_text(51)}\n{passage}")
    near = (60, _text(7) + " end")
    bad = [(None, "too short"), (5, "short"), (61, None), (62, ""), (63, " ".join(w + "***" for w in _text(63).split()))]
    docs = _documents(spark, good + unnamed + [unnamed[0], good[3], first, second, near] + bad)
    expected = sorted([t for _, t in good + unnamed + [first]] + [_text(51)])
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["text"] for r in docs.collect()) == expected
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")  # one source: every word is taken once
    assert sorted(r["text"].split() for r in mixed.collect()) == sorted(t.split() for t in expected)


def test_quality_verdicts_need_no_join_by_document(spark):
    kept = corpus_pipeline.good_documents(spark, _documents(spark, [(i, _text(i)) for i in range(20)] + [(20, "too short")]), "")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "LeftSemi" not in plan
    assert {r["doc_id"] for r in kept.collect()} == set(range(20))


def test_pipeline_runs_from_a_folder_to_token_ids(spark, tmp_path):
    _documents(spark, [(i, _text(i)) for i in range(20)]).write.parquet(f"{tmp_path}/some/documents.parquet")
    _documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()} == set(range(20))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    passage = _text("passage", 15)
    rows = [(1, f"first\n{passage}"), (2, f"{passage}\nown"), (2, "keep me\nand me"), (None, f"{passage}\nx"), (None, "keep this\ntoo")]
    got = lines.without_repeated_lines(_documents(spark, rows)).collect()
    # Rows without an id come first in order, so theirs is the passage that stays.
    assert {r["text"] for r in got} == {"first", "own", "keep me\nand me", f"{passage}\nx", "keep this\ntoo"}


def test_mix_of_texts_that_share_an_id(spark):
    rows = [(2, _text(1, 300)), (2, _text(2, 5)), (None, _text(3, 40)), (None, _text(4, 90))]
    got = mixing.mixed_documents(_documents(spark, rows)).collect()
    assert sorted(r["text"].split() for r in got) == sorted(t.split() for _, t in rows)
