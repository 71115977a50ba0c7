"""All stages of the corpus pipeline on a small made-up table with odd rows."""

import random
import zlib

import numpy as np

import corpus_pipeline


def test_all_stages_on_odd_rows(spark, tmp_path):
    draw = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    text = lambda: " ".join(draw.choices(words, k=80))
    extra = ["mix_target", "_id"]
    toxic = [(k, text() + " grumbo" * 3, "en", "s1", 0) for k in range(200, 230)]  # "grumbo" stands for an insult
    clean = [(k, text(), "en", "s1", 0) for k in range(100)]
    copies = [(300 + k, clean[0][1], "en", "s1", 0) for k in range(5)] + [clean[1]] * 2
    odd = [(400, None, None, None, None), (401, "", "en", "s1", 0), (None, text(), "en", "s1", 0),
           (402, "write to somebody@example.org " + text(), "en", "s1", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in extra)
    docs = spark.createDataFrame([(*r, *extra) for r in toxic + clean + copies + odd], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, 1, int(k >= 200)) for k, *_ in toxic[:25] + clean[2:90]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    # All words come from one source, so the mix takes every document once.
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} >= {*range(1, 100), None, 402}
    assert not {r.doc_id for r in rows} & {*range(200, 230), *range(300, 305)}
    sequences = {}
    for r in rows:
        ids = np.array(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 4096
