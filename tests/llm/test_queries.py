"""What the corpus queries return, on a folder of small tables made up for the test."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeloom.llm import queries

TEXTS = {
    1: "The harbour lay quiet before the first boats came in, and nobody on the long pier spoke a single word until noon.",
    2: "one two three four five six seven eight " * 6,
    3: "Zwölf Boote lagen still. " * 90,
    4: None, 5: "", 6: " \n\t", 7: "short one",
    8: " ".join(f"word{i}" for i in range(700)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "ab"[i % 2]) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in TEXTS], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(queries.tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_token_counts(spark, folder):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.token_counts(spark, folder).collect()}
    assert got == {i: (len((t or "").encode()), len(ids(t)), len(ids(t)) > 512) for i, t in TEXTS.items()}
    assert got[8][2] and not got[1][2]


def test_source_mix(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {1: 22, 2: 48, 3: 360, 4: 0, 5: 0, 6: 0, 7: 2, 8: 700}
    # Half as many words again as the 1132 there are, five sevenths of them from source a.
    assert {(r.source_size, round(r.target, 3)) for r in rows} == {(748, 1212.857), (384, 485.143)}
    assert all(r.taken % r["size"] == 0 and r.taken <= 2 * r["size"] if r["size"] else r.taken == 0 for r in rows)


def test_packed_sequences(spark, folder):
    rows = queries.packed_sequences(spark, folder).collect()
    for i, text in TEXTS.items():
        pieces, every = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece), [*ids(text), queries.END_ID]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert sum(p.length for p in pieces) == len(every)
        assert all(p.ids_crc32 == zlib.crc32(np.array(every[p.start:p.start + p.length], "<u4").tobytes()) for p in pieces)


def test_quality_scores(spark, folder):
    rows = queries.quality_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)


def test_quality_rules(spark, folder):
    rows = {r.doc_id: r for r in queries.quality_rules(spark, folder).collect()}
    assert {i: r.base_failed for i, r in rows.items()} == {
        1: False, 2: True, 3: True, 4: True, 5: True, 6: True, 7: True, 8: False}
    assert not any(r.kept for r in rows.values() if r.base_failed)
    assert (rows[2].n_words, rows[2].n_repeat_words, rows[1].n_repeat_words) == (48, 48, 0)
