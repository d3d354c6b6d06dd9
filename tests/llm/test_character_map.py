"""Encoding and counting under a unigram vocabulary with a character map, against the library's own result."""

from __future__ import annotations

import random
import string

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from admitlens.llm.character_map import CharacterMap
from admitlens.llm.piece_transducer import decode_texts, encode_texts
from admitlens.llm.token_counts import token_counts

TEXTS = [
    None, "", "  ", "the cat", " The\tcat\nsat ", "ﬁne ｆｕｌｌ　ｗｉｄｔｈ", "café café", "ạ̈ b", "½ ① ™ …", "​zero width‍", "漢字 ｶﾞ", "🙂 emoji", "the " * 3000, "ﷺ",
]


@pytest.fixture(scope="module", params=["nmt_nfkc", "nfkc_cf"])
def model(request):
    """A made-up unigram vocabulary: single letters, some syllables and words with arbitrary scores, and all bytes."""
    rng = random.Random(6)
    proto = sentencepiece_model_pb2.ModelProto()
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=request.param)
    proto.ParseFromString(normaliser.serialized_model_proto())
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = proto.normalizer_spec.escape_whitespaces = True
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    del proto.pieces[:]
    for name, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        proto.pieces.add(piece=name, score=0, type=kind)
    for value in range(256):
        proto.pieces.add(piece=f"<0x{value:02X}>", score=0, type=6)
    names = ["▁", *string.ascii_letters, "é", "▁the", "▁c", "at", "the", "th", "he", "▁ca", "fé", "full", "wi", "dth", "zero", "▁sat", "字"]
    for name in names:
        proto.pieces.add(piece=name, score=-rng.uniform(1, 9), type=1)
    return proto.SerializeToString()


def test_ids_counts_and_texts_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    found = {r.id: r for r in decode_texts(encode_texts(table, model), model).collect()}
    counted = {r.id: r.n_tokens for r in token_counts(table, model).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert found[i].token_ids == ids, text
        assert counted[i] == len(ids)
        assert found[i].decoded == library.decode(ids)


def test_map_rewrites_like_the_library():
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(normaliser.serialized_model_proto())
    own = CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    rng = random.Random(1)
    letters = [chr(rng.choice([*range(33, 0x250), *range(0x300, 0x370), *range(0x1E00, 0x2100), *range(0x3000, 0x3400), *range(0xF900, 0xFFEF)])) for _ in range(20_000)]
    for at in range(0, len(letters), 40):
        text = "".join(letters[at : at + 40])
        assert own.rewrite(text).replace(" ", "") == normaliser.normalize(text).replace(" ", "").replace("▁", "")
