"""The corpus pipeline as a whole, on small documents made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pyarrow as pa

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns named like those that stages work with.
EXTRA = ", score string, lang_pred int, _cut string, group_id string, word int"


def prose(seed: int, words: int) -> str:
    """Sentences of words that stand for one language."""
    pick, known = random.Random(seed), random.Random(0)
    vocabulary = ["".join(known.choice("bdfgklmnprst") + known.choice("aeiou") for _ in range(known.randint(1, 4))) for _ in range(400)]
    return " ".join(pick.choice(vocabulary) for _ in range(words))


def texts() -> dict[int, str | None]:
    passage, item = prose(900, 80), prose(901, 30)
    plain = {i: prose(i, 120) for i in range(30)}
    return plain | {100: plain[3], 101: plain[4] + " more", 102: f"{prose(102, 60)} {passage}", 103: f"{prose(103, 60)} {passage} {prose(104, 9)}",
                    104: f"{prose(105, 50)} {item} {prose(106, 50)}", 105: None, 106: "", 107: "12 34 ?!", 108: passage}


def test_stages_keep_what_they_should_and_columns_they_do_not_own(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "xx", None, None, "kept", 7, "kept", None, 5) for i, t in texts().items()]
    docs = spark.createDataFrame(rows, SCHEMA + EXTRA)
    spark.createDataFrame([(1, prose(901, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    gone = [{105, 106, 107}, {100, 101}, {108}, {104}]
    for (_, stage), without in zip(corpus_pipeline.STAGES, gone, strict=False):
        before, columns = {r.doc_id for r in docs.collect()}, docs.columns
        docs = stage(spark, docs, folder)
        kept = docs.collect()
        assert docs.columns == columns and {r.doc_id for r in kept} == before - without
        assert {(r.score, r.lang_pred, r["_cut"], r.group_id, r.word) for r in kept} == {("kept", 7, "kept", None, 5)}
    cut = {r.doc_id: r.text for r in docs.collect()}
    assert prose(900, 80) in cut[102] and prose(900, 80) not in cut[103] and cut[103].startswith(prose(103, 60))


def test_one_of_two_texts_that_differ_in_repeats_of_a_line_is_kept(spark):
    rows = [(2 * i + many, f"{prose(200 + i, 20)} " * (300 if many else 2) + prose(300 + i, 60), "xx", None, None)
            for i in range(12) for many in (0, 1)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 24, 2)]


def test_stages_get_few_long_texts_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    docs = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    stage = corpus_pipeline.in_small_batches(lambda _, docs, __: docs.mapInArrow(sizes, "size long"))
    found = [r["size"] for r in stage(spark, docs, "").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000


def test_whole_runs(spark):
    folder, empty = tempfile.mkdtemp(prefix="corpus-"), tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([(i, t, "xx", None, None) for i, t in texts().items()], SCHEMA)
    for target, table in ((folder, docs), (empty, docs.limit(0))):
        table.write.parquet(f"{target}/documents.parquet")
        spark.createDataFrame([(1, prose(901, 30))], "item_id long, text string").write.parquet(f"{target}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(range(30)) | {102, 103}
    assert corpus_pipeline.run(spark, empty).isEmpty()
