"""Token files: ids as the tokenizer gives them, exact round trips, random access."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketpanel.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    parts = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", " ", "a", "B9", "don't", "'s", ",", "...", "?!", "é", "é", "東京", "²", "😀", "<|endoftext|>", "x" * 90, "\x00"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)] + ["word, " * 300]
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = token_files.TokenEncoder(f.read())
    assert encoder.by_piece
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.kind).tolist() == ids_of(tokenizer, text)[:-1], repr(text)


def test_documents_come_back_from_the_files(spark, docs, documents, tokenizer, tmp_path):
    rows = docs.unionByName(docs.where("doc_id < 3")).unionByName(docs.limit(1).selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
    files = token_files.write_token_files(rows, f"file://{tmp_path}/t", TOKENIZER, length=16)
    got = token_files.read_documents(files, lambda ids: ids.tolist(), "array<long>").orderBy("start").collect()
    texts = [(r.doc_id, r.text) for r in rows.collect()]
    texts.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(got, texts, strict=True):
        ids = ids_of(tokenizer, text)
        assert (row.doc_id, row.start, row.n_tokens, row.value) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_sequences_are_read_at_random(tmp_path):
    ids = np.arange(token_files.BATCH * 8 + 13, dtype="<u2")
    writer = token_files.SequenceWriter(f"file://{tmp_path}/s.arrow", ids.dtype, 4)
    for part in np.array_split(ids, 7):
        writer.add(part.tobytes())
    writer.close()
    file = token_files.SequenceFile(f"file://{tmp_path}/s.arrow")
    assert len(file) == token_files.BATCH * 2 + 4
    for number in (0, 1, token_files.BATCH - 1, token_files.BATCH, 2 * token_files.BATCH + 2):
        sequence, mask = file[number]
        assert sequence.tolist() == ids[4 * number : 4 * number + 4].tolist() and mask.to_pylist() == [True] * 4
        assert not sequence.flags.owndata and not sequence.flags.writeable  # a view of the file
    last, mask = file[len(file) - 1]
    assert last.tolist() == [ids[-1], 0, 0, 0] and mask.to_pylist() == [True, False, False, False]
    assert file.ids(3, len(ids)).tolist() == ids[3:].tolist()


def test_report_has_places_and_checksums(spark, docs, documents, no_docs, tokenizer, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_report(spark, str(tmp_path)).collect()}
    start = 0
    for doc_id, text in sorted((r[0], r[1]) for r in documents):
        ids = ids_of(tokenizer, text)
        assert got.pop(doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_files.token_file_report(spark, f"{tmp_path}/none").collect() == []
