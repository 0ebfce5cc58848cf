"""Token output: ids as the tokenizer gives them, exact round trips."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from closingbell.llm.encoding import WordEncoder
from closingbell.llm.packing import pack, sequences
from closingbell.llm.wavelet import WaveletMatrix, read_tokens, write_tokens

from .corpus import rows, texts

TEXTS = {r[0]: r[1] or "" for r in rows()}


def ids_of(name: str, text: str, end: int) -> list[int]:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text, add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_as_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    odd = ["a  b\n\n c", " \n\t y z", "a b 　 c", "don't we'll 1234,5", "é ́x ΣΑΣ.", "\x1ca\x1fb", "a\r\nb \r\n", "\U0001f600 z"]
    plain, encoder = Tokenizer.from_file(path), WordEncoder(path)
    given = [*texts(), *odd]
    for text, ids in zip(given, encoder.encode(given)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(documents, no_documents):
    assert pack(no_documents).count() == 0
    pieces = pack(documents, length=64).toPandas()
    for doc_id, text in TEXTS.items():
        own = pieces[pieces.doc_id.isna() if doc_id is None else pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == ids_of("byte_bpe_50k.json", text, 0) and set(own.doc_tokens) == {len(ids)}
        assert (own.start == own.length.cumsum() - own.length).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    lengths = ordered.groupby("sequence_id").length.sum()
    assert (lengths.iloc[:-1] == 64).all() and lengths.index.tolist() == list(range(len(lengths)))
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(pack(documents, length=64)).collect()}
    assert sorted(map(len, whole.values()))[1:] == [256] * (len(whole) - 1)


def test_stored_tokens_come_back_in_order(spark, documents, no_documents, tmp_path):
    write_tokens(documents, str(tmp_path / "shards"))
    start = 0
    for row in read_tokens(spark, str(tmp_path / "shards")).orderBy("start").collect():
        ids = ids_of("word_bpe_49k.json", TEXTS[row.doc_id], 2)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    write_tokens(no_documents, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_reads_counts_and_finds(length):
    ids = np.random.default_rng(length).zipf(1.4, length).clip(0, 70_000 if length == 513 else 300).astype("<u4")
    matrix = WaveletMatrix.build(ids)
    assert matrix.decode().tolist() == ids.tolist()
    assert [matrix[i] for i in range(0, length, 97)] == ids[::97].tolist()
    for token in {*ids[:20].tolist(), 299, 80_000}:
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, length // 2) == (places < length // 2).sum()
        assert [matrix.find(token, n) for n in range(min(len(places), 30))] == places[:30].tolist()
        with pytest.raises(IndexError):
            matrix.find(token, len(places))
