"""SentencePiece encoding against the library itself, also with a model that changes characters."""

import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from wardrobe.llm import pieces

TEXTS = ["", " ", "  two  spaces ", "a▁b", "café Ⅳ ｱﾞ ①x", "line\n\nline\t1234 <s> </s>",
         "\U0001f600‍♂ é 한", "\x00nul", "　wide　 space　"]


def model(rule: str | None = None, squeeze: bool = False) -> bytes:
    """The public model, or the same vocabulary with another public normalisation rule."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if rule:
        spec = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec.FromString(spec))
        proto.normalizer_spec.add_dummy_prefix = True
        proto.normalizer_spec.escape_whitespaces = True
        proto.normalizer_spec.remove_extra_whitespaces = squeeze
    return proto.SerializeToString()


@pytest.mark.parametrize("rule, squeeze", [(None, False), ("nfkc", False), ("nmt_nfkc", True), ("nmt_nfkc_cf", True)])
def test_ids_and_spans_equal_the_library(rule, squeeze):
    coder = pieces.PieceEncoder(model(rule, squeeze))

    @settings(max_examples=150, deadline=None)
    @given(st.text(st.sampled_from("aZ ▁\né́ｱﾞⅣ　­ﬁ中\U0001f600x1")))
    def same(text):
        ids, ends = coder.encode(text)
        assert ids.tolist() == coder.library.encode(text)
        # The library counts characters; they are compared where a piece is no single byte.
        spans = coder.library.encode_as_offset_mapping(text)["offsets"]
        for i, end, (_, stop) in zip(ids.tolist(), ends.tolist(), spans):
            assert coder.library.is_byte(i) or end == len(text[:stop].encode())

    same()
    for text in TEXTS:
        assert coder.encode(text)[0].tolist() == coder.library.encode(text), text


def test_parts_do_not_change_ids():
    coder = pieces.PieceEncoder(model())
    for text in ("one two  three中文 " * 300, "ab\n" * 500, "x" * 2000, " " * 700 + "a", "▁ " * 300):
        whole = coder.library.encode(text)
        assert [i for part in coder.parts(coder.normalise(text)[0], 50) for i in coder.merger.encode(part)] == whole
    assert len([*coder.parts("ab\n" * 500, 50)]) > 20


def test_registered_digests(spark, tmp_path):
    rows = [(i, t, "extra") for i, t in enumerate([None, *TEXTS, "long words " * 30_000, *TEXTS[:2]])]
    spark.createDataFrame(rows, "doc_id long, text string, pieces string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=model())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = pieces.document_pieces(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id][1] or ""
        ids = library.encode(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256, r.n_bytes) == (
            len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)), len(text.encode()))


def test_spans_of_a_table_and_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    docs = spark.createDataFrame([(None, "two words"), (None, None)], "doc_id long, text string")
    coded = pieces.encode_pieces(docs, path).collect()
    assert coded[0].pieces.ends == [3, 9] and coded[1].pieces.ids == []
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0
