"""The stages that prepare a corpus.  All texts and secrets are made up."""

import hashlib

import corpus_pipeline
from clickmart.llm.secret_scan import redact_secrets


def sentence(seed, words=60):
    """Words that no other seed repeats in the same order."""
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:3 + i % 5].translate(str.maketrans("0123456789", "ghijklmnop"))
                    for i in range(words))


def test_each_stage_drops_or_masks_what_it_should(spark, tmp_path):
    insult = "you vile stupid filthy idiot scum"
    rows = [(i, f"{sentence(i)} {insult if i % 4 == 0 else 'what a calm and friendly day'}") for i in range(300)]
    copy, leak = sentence("copy", 200), sentence("item", 30)
    rows += [(1001, copy), (1002, copy + " end"), (1003, f"{sentence('x')} {leak} {sentence('y')}"),
             (1004, f"{sentence('z')} password = hunter2hunter2hunter2"), (1005, None), (1006, "")]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert sorted(kept.columns) == sorted(docs.columns)
        after[name] = {r.doc_id: r.text for r in kept.collect()}
    left = after["toxicity"]
    assert sum(i % 4 == 0 for i in left if i < 300) < 8 and sum(i % 4 > 0 for i in left if i < 300) > 215
    assert {1001, 1002} & set(after["near_duplicates"]) == {1001} and len(after["near_duplicates"]) == len(left) - 1
    assert set(after["near_duplicates"]) - set(after["decontamination"]) == {1003}
    assert "hunter2" not in after["secrets"][1004] and set(after["secrets"]) == set(after["decontamination"])
    assert after["secrets"][1005] is None and after["secrets"][1006] == ""


def test_masking_leaves_other_columns(spark):
    docs = spark.createDataFrame([(1, "password = hunter2hunter2hunter2", "a", 5, 7, 8)],
                                 "doc_id bigint, text string, known string, candidates int, `secrets` int, `a.b` int")
    row = redact_secrets(docs).first()
    assert tuple(row)[2:] == ("a", 5, 7, 8) and "hunter2" not in row.text
