"""The whole corpus pipeline over a small corpus made up for the test."""

import os
import random

import corpus_pipeline
from tillroll.llm.packing import load_encoder
from tillroll.session import materialize


def test_stages_keep_clean_documents_and_pack_each_token(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(n // 12))
    clean = [text(rng.randint(120, 400)) for _ in range(60)]
    item = " ".join(rng.choices(words, k=40))
    # A made-up credential that one source alone holds.
    secret = "password = hunter2hunter2"
    rows = [*clean, clean[3], clean[4] + " and more", "too short", "same words " * 80, None, text(200) + " " + item, text(200) + "\n" + secret]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 5}", len(t or ""), "x") for i, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars int, __spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 64)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == docs.columns, name
    left = {r.doc_id: r.text for r in kept.collect()}
    assert left.keys() >= set(range(60)) and left.keys() <= {*range(60), 66}
    assert all(left[i] == clean[i] for i in range(60)) and "hunter2" not in left.get(66, "")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encode = load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = {i: b"" for i in left}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        ids[r.doc_id] += bytes(r.ids)
    assert ids == {i: encode(t).tobytes() + (1).to_bytes(4, "little") for i, t in left.items()}
