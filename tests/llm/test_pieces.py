"""SentencePiece ids against those of its own library, on texts made up for these tests."""

import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece

from dayloom.llm import pieces

PARTS = ["ab", "the in ", "éü ", "日本語", "🙂", "\n\t ", " ▁", "0123456789", "=-_#", "ааб", "́", "tion"]
ODD = [
    None, "", " ", "  ", " a", "a  b ", "\n", "\0", "▁a", "a▁ b", "▁", "<s> </s> <unk> <0x0A>", "ﬁ　É",
    " " * 1000, "a" * 700, "ab" * 400 + "!", "0" * 300, "日本語テキスト" * 60, "word " * 30000,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_and_texts_equal_the_librarys(library):
    r = random.Random(5)
    made = ["".join(r.choice(r.choice(PARTS)) for _ in range(r.randrange(700))) for _ in range(600)]
    encoder = pieces.encoder(pieces.default_model())
    ids = encoder.encode(pa.array(ODD + made))
    expected = library.encode([text or "" for text in ODD + made])
    assert ids.to_pylist() == expected
    assert encoder.decode(ids).to_pylist() == [library.decode(x) for x in expected]
    assert encoder.encode(pa.array(["skipped", *made])[1:]).to_pylist() == expected[len(ODD) :]


def test_any_ids_are_decoded(library):
    r = random.Random(6)
    lists = [[r.choice([r.randrange(300), r.randrange(32000)]) for _ in range(r.randrange(6))] for _ in range(2000)]
    encoder = pieces.encoder(pieces.default_model())
    for part in ([x] for x in lists):
        assert encoder.decode(pa.array(part, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in part]
    assert encoder.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == ["", ""]


def test_a_column_becomes_ids_and_text_again(spark, library):
    rows = [(i, text, "ids") for i, text in enumerate([*ODD, "again", "again"])]
    df = spark.createDataFrame([*rows, rows[0]], "id long, text string, ids string").repartition(3)
    ids = pieces.encode_column(df, "text")
    assert ids.columns == df.columns
    assert sorted((r.id, r.text) for r in ids.collect()) == sorted((i, library.encode(t or "")) for i, t, _ in [*rows, rows[0]])
    texts = pieces.decode_column(ids, "text")
    assert texts.schema == df.schema
    assert {r.id: r.text for r in texts.collect()} == {i: (t or "").replace("▁", " ") for i, t, _ in rows}


def test_documents_are_described_by_digests(spark, library, tmp_path):
    rows = list(enumerate(ODD))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in rows:
        ids = library.encode(text or "")
        expected.append((i, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids))))
    assert sorted(map(tuple, pieces.encoded_documents(spark, str(tmp_path)).collect())) == expected
    assert pieces.encoded_documents(spark, str(tmp_path)).filter("doc_id < 0").count() == 0


def test_other_kinds_of_model_are_refused(monkeypatch):
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "is_byte", lambda self, i: False)
    with pytest.raises(ValueError, match="byte fallback"):
        pieces.PieceEncoder(pieces.default_model())
