from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from switchboard.llm import tokens
from switchboard.llm.packing import pack, sequences, token_pieces
from switchboard.llm.token_files import matrix_of, read_shards, read_token_files, write_token_files
from switchboard.llm.tokens import END_ID, default_tokenizer, encoder
from switchboard.llm.wavelet import WaveletMatrix
from tests.llm.conftest import prose

# Made-up strings with what tokenizers treat in special ways.
ODD_TEXTS = ["", "  ", "\x01 a\x01b", "ΑΣ ΣΑΣ. Σ", "İI ı", "é, ́x", ",.", "a., it's don't. 'll", "<|endoftext|> a<|startoftext|>b",
             "x\x85y\xa0z w\x1cq", "ﬁ Ⅳ, ½. ٣٤", "漢字. 漢字,", "a\r\nb", "🙂👍🏽, 🙂."]


def whole_ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_words_in_turn_equal_the_whole_text():
    for text, ids in zip(ODD_TEXTS, encoder(default_tokenizer()).encode(ODD_TEXTS, None)):
        assert np.frombuffer(ids, "<u4").tolist() == whole_ids(text), repr(text)


def test_words_met_again_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 60)
    text_encoder = tokens.TextEncoder(default_tokenizer())
    texts = [f"été, naïve 12,5 common words. {prose(i, 40)}" for i in range(12)]
    encoded, encode = [], text_encoder._encode
    monkeypatch.setattr(text_encoder, "_encode", lambda text: encoded.append(text) or encode(text))
    for text in texts:
        assert np.frombuffer(text_encoder.encode([text], None)[0], "<u4").tolist() == whole_ids(text)
    assert sum(text.count("naïve") for text in encoded) == 1
    assert len(text_encoder.known) + len(text_encoder.before) < 250


def test_letters_are_encoded_once_whatever_signs_follow(monkeypatch):
    text_encoder = tokens.TextEncoder(default_tokenizer())
    encoded, encode = [], text_encoder._encode
    monkeypatch.setattr(text_encoder, "_encode", lambda text: encoded.append(text) or encode(text))
    texts = ["größe größe. größe!!! größe,### plain words", None, "größe?.. (größe) größe's größe_x größe... \n", ""]
    for text, ids in zip(texts, text_encoder.encode(texts, None), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole_ids(text)
    assert [word for text in encoded for word in text.split()].count("größe") == 1
    assert not any(tokens.MARK in text for text in encoded if "plain" in text)  # words of letters need none between them


@pytest.mark.parametrize("size", [0, 1, 511, 512, 5000])
def test_wavelet_matrix_answers_like_the_plain_ids(size):
    ids = np.random.default_rng(size).integers(0, 37, size)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all()
    some = np.arange(0, size, 7)
    assert (matrix.access(some) == ids[some]).all()
    for token in (0, 5, 36, 40, 99):
        assert (matrix.find(token) == np.flatnonzero(ids == token)).all()
        assert matrix.count(token, size // 3, size) == (ids[size // 3 :] == token).sum()


def test_token_files_round_trip(spark, odd_documents, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(odd_documents, path, default_tokenizer())
    rows = read_token_files(spark, path).orderBy("start").collect()
    source = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in source]
    at = 0
    for row in rows:
        assert row["start"] == at
        at += row["n_tokens"]
        assert len(row["ids"]) == 4 * row["n_tokens"]
    assert sorted(bytes(r["ids"]) for r in rows) == sorted(np.array([*whole_ids(r["text"]), END_ID], "<u4").tobytes() for r in source)
    ends = sum(matrix_of(s).count(END_ID) for _, s in read_shards(spark, path).toPandas().iterrows())
    assert ends >= len(source)


def test_packed_pieces_cover_every_token_once(odd_documents):
    packed = pack(token_pieces(odd_documents, default_tokenizer(), 256), 256)
    rows = packed.collect()
    assert len(rows) == token_pieces(odd_documents, default_tokenizer(), 256).count()
    by_sequence = {}
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(r["ids"])
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(r["length"] for r in rows)
    assert len(by_sequence) <= 1.03 * tokens / 256 + 2
    assert tokens == sum(len(whole_ids(r["text"])) + 1 for r in odd_documents.collect())
    assert sum(len(s["ids"]) for s in sequences(packed).collect()) == 4 * tokens


def test_narrow_ids_are_the_same_in_half_the_bytes(odd_documents):
    pieces = token_pieces(odd_documents, default_tokenizer(), narrow=True).collect()
    assert len(pieces) > 40
    for r in pieces:
        assert zlib.crc32(np.frombuffer(r["ids"], "<u2").astype("<u4").tobytes()) == r["ids_crc32"]


def test_empty_table(spark, no_documents, tmp_path):
    write_token_files(no_documents, str(tmp_path / "tokens"), default_tokenizer())
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    assert pack(token_pieces(no_documents, default_tokenizer())).collect() == []
