"""Tests that lattice encoding and decoding match the SentencePiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from gangway.llm import pieces, plans
from gangway.llm.piece_model import load_piece_model, parse_piece_model
from gangway.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path)


def encode(spark, texts, model, **settings):
    rows = pieces.encode(make_documents(spark, texts), model, **settings).collect()
    return [row.piece_ids for row in sorted(rows)]


def make_tiny_model(model_type, extra_piece_type=None) -> bytes:
    """Build a small serialised model that has no byte fallback and removes extra whitespace."""
    proto = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for rank, text in enumerate("ab bc ▁a ca aa abc ▁ab cab aaaa ▁abc a b c ▁".split()):
        proto.pieces.add(piece=text, score=-2 - rank**1.5 / 16 // 2**-10 * 2**-10)
    if extra_piece_type:
        proto.pieces.add(piece="<own>", type=extra_piece_type)
    return proto.SerializeToString()


def test_document_encoding_matches_sentencepiece(spark, small_dir, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    rows = plans.encode_documents(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.piece_ids == library.encode(texts[row.doc_id])
        assert row.round_trip and row.n_pieces == len(row.piece_ids)


@pytest.mark.parametrize("common_words", [0, 300])
def test_encodes_edge_case_and_random_texts(
    spark, many_partitions, model, library, common_words
):
    rng = random.Random(0)
    fragments = [
        *rng.sample(model.pieces["text"].to_pylist(), 400),
        *" \n\r=-.e😀𝔘" * 30,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:7],
        "<s> <0x41>",
        *(" " * count + "a" for count in range(40)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [
        "".join(rng.choices("etaoin", k=length)) for length in (511, 512, 513, 5000)
    ]
    expected = [None if text is None else library.encode(text) for text in texts]
    assert encode(spark, texts, model, common_words=common_words) == expected


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_custom_models_match_sentencepiece(spark, kind):
    rng = random.Random(1)
    model_bytes = make_tiny_model(kind)
    texts = ["".join(rng.choices("aaabbcc  z", k=length % 25)) for length in range(300)]
    texts.append("abcaaaa" * 100)
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert encode(spark, texts, parse_piece_model(model_bytes)) == expected


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="only BPE and unigram"):
        parse_piece_model(make_tiny_model(TrainerSpec.WORD))
    with pytest.raises(ValueError, match="user-defined"):
        parse_piece_model(
            make_tiny_model(TrainerSpec.BPE, ModelProto.SentencePiece.USER_DEFINED)
        )


def test_decodes_valid_and_invalid_ids(spark, model, library):
    rng = random.Random(2)
    candidate_ids = [0, 1, 2, 35, 68] * 40 + rng.sample(range(259, 32_000), 400)
    id_sequences = [rng.choices(candidate_ids, k=length % 9) for length in range(300)]
    edge_cases = [None, [-1, None, 32_000], [3 + 0xC3]]
    ids_df = create_local_df(spark, zip(id_sequences + edge_cases), "ids array<int>")
    decoded = [text for (text,) in ids_df.select(pieces.decode("ids", model)).collect()]
    assert decoded == [*map(library.decode, id_sequences), None, " ⁇ " * 3, "�"]


def test_segmentation_uses_one_shuffle_and_no_python_udfs(spark, model, capsys):
    pieces.segment_words(
        create_local_df(spark, [(" word",)], "word string"), model
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("BroadcastHashJoin") == 1
    )
    assert "Python" not in plan


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark, model, library):
    docs_df = create_local_df(
        spark, [(None, "same text")] * 2, "doc_id bigint, text string"
    )
    rows = pieces.encode(
        with_clashing_columns(docs_df), model, common_words=0
    ).collect()
    expected = (None, "x", library.encode("same text"))
    assert [(row.doc_id, row.key, row.piece_ids) for row in rows] == [expected] * 2
    assert pieces.encode(docs_df.select("text").limit(0), model).collect() == []
