import os
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from ledgerwatch.llm.entropy_coding import FrequencyTable, decode, encode
from ledgerwatch.llm.piece_encoding import MODEL, PieceTransducer, decode_pieces, encode_pieces
from ledgerwatch.llm.token_files import VOCABULARY, WordIds, read_token_files, token_file_report, write_token_files

TEXTS = [None, "", " ", "Hello  world.\n\tnew", "été 漢字😀 x", "<s> a </s>", "a▁b", "ab" * 5000, "<|endoftext|> don't\x1c\x85 STOP!!", "the the the"]


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library_and_come_back(spark, tables_root):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder(), MODEL))
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for row in decode_pieces(encode_pieces(docs)).collect():
        assert row.ids == library.encode(row.text or "") and row.n_ids == len(row.ids)
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_other_models_are_refused(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="byte-pair"):
        PieceTransducer(str(tmp_path / "empty.model"))
    with open(os.path.join(folder(), MODEL), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.pieces.add(piece="<tag>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "tags.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        PieceTransducer(str(tmp_path / "tags.model"))


@pytest.mark.parametrize("size", [0, 1, 511, 513, 300_000])
def test_entropy_coding_round_trip_from_every_checkpoint(size):
    symbols = (np.random.default_rng(1).zipf(1.3, size) % 49_000).astype(np.uint32)
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=3))
    coded = encode(symbols, table)
    assert (decode(coded, table) == symbols).all()
    assert np.concatenate([decode(coded, table, k, k + 1) for k in range(len(coded.places))]).tolist() == symbols.tolist()


def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    rows = [(9 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "again")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(folder(), VOCABULARY))
    expected = sorted((-(2**63) if k is None else k, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for k, t in rows)
    found = token_file_report(spark, str(tmp_path)).orderBy("start").collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == sorted((k, len(ids) // 4, zlib.crc32(ids)) for k, ids in expected)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found] == [k for k, _ in expected]


def test_no_documents_make_no_token_files(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids", os.path.join(folder(), VOCABULARY))
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 0


def test_words_in_joint_calls_equal_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = ["Don't stop-me... NOW!!  ", "é ﬁ​ x, élan; café?!", "\x00 \x01a \u0085b", "漢字, テスト 🙂👍🏽.", "İstanbul ß", "", '"Quoted," she said: (yes).', "x" * 3000 + ","]
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.of(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    # Older words move back to the recent ones when they are needed again.
    words.recent, words.older = {}, words.recent
    assert np.frombuffer(words.of(texts[:1])[0], "<u4").tolist() == tokenizer.encode(texts[0], add_special_tokens=False).ids
