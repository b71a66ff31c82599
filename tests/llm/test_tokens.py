"""Token files, counts, BPE and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus_fixtures import make_docs, tokenizer_dir
from odd_texts import ODD_TEXTS
from tokenizers import Tokenizer

from shoplens.llm import pieces
from shoplens.llm.bpe import bpe_round_trip, byte_bpe
from shoplens.llm.packing import Plan, pack_documents, plan_packing, reduce_by_dominance
from shoplens.llm.token_counts import token_counts
from shoplens.llm.token_files import token_file_digests, write_token_files


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def random_texts(n):
    """Made-up texts from parts at which word splitters behave differently."""
    parts = ["a", "B", " ", "  ", "\n", "\t", ".", ",", "'s", "'", "é", "̈", "1", "|", "<|endoftext|>", "日", "🙂", "\x85", " ", "!"]
    rng = random.Random(1)
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(n)]


def test_few_pieces_are_remembered(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 10)
    asked = []
    lengths = pieces.Remembered(lambda new: asked.extend(new) or list(map(len, new)))
    for batch in (["the", "of"], ["x" * n for n in range(25)], ["of", "the", "x" * 24]):
        assert lengths(batch) == list(map(len, batch))
        assert len(lengths.known) <= 10
    assert asked.count("the") == asked.count("of") == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("bits", [3, 19])
def test_token_table_gives_the_library_ids(monkeypatch, tokenizer_dir, name, bits):
    monkeypatch.setattr(pieces, "TABLE_BITS", bits)
    path, asked = f"{tokenizer_dir}/{name}", []
    tokenizer, encode = Tokenizer.from_file(path), pieces._encoder(path)
    table = pieces.TokenTable(lambda new: asked.extend(new) or encode(new))
    texts = ["Été, the ÿÀß×÷ of\0 a\0\0", " the" * 9 + " fifteenletters sixteen-letters.", *random_texts(300), *filter(None, ODD_TEXTS)]
    for text in texts + texts:
        data = np.frombuffer(text.encode(), np.uint8)
        ids, begin = table(data, pieces.piece_starts(data, np.array([0, len(data)])))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
        assert begin[-1] == len(ids)
    assert bits == 3 or asked.count(" the") == 1


def test_words_with_accents_end_before_stops():
    assert pieces.cut(pa.array(["été, été. à×, à"])).distinct == ["été", ",", " été", ".", " à×,", " à"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_hold_the_library_ids_in_order(make_docs, tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    texts = ODD_TEXTS + random_texts(500)
    found = {r.doc_id: r for r in token_file_digests(write_token_files(make_docs(enumerate(texts)), path, end_id=2)).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[doc_id][1:] == (start, len(ids), crc(ids)), text
        start += len(ids)


def test_token_files_of_missing_and_repeated_ids(make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = token_file_digests(write_token_files(make_docs([(None, "a"), (5, "b"), (5, "b"), (5, "c c")]), path, end_id=2)).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in rows)[0] == (0, None, 2)
    assert sorted(r.start + r.n_tokens for r in rows)[:-1] == sorted(r.start for r in rows)[1:]
    assert token_file_digests(write_token_files(make_docs([]), path, end_id=2)).count() == 0


def test_token_counts(make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts(make_docs(enumerate(ODD_TEXTS)), path, limit=1024).collect()}
    for doc_id, text in enumerate(ODD_TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id][1:] == (len((text or "").encode()), n, n > 1024)
    assert token_counts(make_docs([]), path).count() == 0


def test_numpy_bpe_equals_the_library(make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer, bpe = Tokenizer.from_file(path), byte_bpe(path)
    texts = [t or "" for t in ODD_TEXTS] + random_texts(2000) + ["a" * 999 + "b" * 77, "ab" * 500, "=-" * 500]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert bpe.encode(texts) == expected
    assert [bpe.decode(ids) for ids in expected] == tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert bpe.decode(expected[9][:2]) == tokenizer.decode(expected[9][:2])
    for row in bpe_round_trip(make_docs(enumerate(texts)), path).collect():
        ids = expected[row.doc_id]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), texts[row.doc_id])]
        assert row[1:] == (len(ids), *digests)


def fewest_sequences(lengths, capacity):
    """By trying everything."""
    best = len(lengths)

    def place(k, filled):
        nonlocal best
        if len(filled) >= best:
            return
        if k == len(lengths):
            best = len(filled)
            return
        for at in range(len(filled)):
            if filled[at] + lengths[k] <= capacity and filled[at] not in filled[:at]:
                place(k + 1, [*filled[:at], filled[at] + lengths[k], *filled[at + 1 :]])
        place(k + 1, [*filled, lengths[k]])

    place(0, [])
    return best


def test_dominance_reduction_loses_nothing():
    rng, total, fewest = random.Random(4), 0, 0
    for _ in range(400):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 8))), reverse=True)
        counts = {length: lengths.count(length) for length in lengths}
        plan = Plan(counts)
        reduce_by_dominance(plan, 20)
        rest = sorted((length for length, n in plan.left.items() for _ in range(n)), reverse=True)
        assert plan.sequences + fewest_sequences(rest, 20) == fewest_sequences(lengths, 20)
        total, fewest = total + plan_packing(counts, 20).sequences, fewest + fewest_sequences(lengths, 20)
    assert total <= 1.01 * fewest


def test_packing(make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer, texts = Tokenizer.from_file(path), ODD_TEXTS + random_texts(300)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(make_docs(enumerate(texts)), path, end_id=2, capacity=64).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for number, row in enumerate(sorted(pieces[doc_id], key=lambda row: row.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (number, at, crc(ids[at : at + row.length]))
            assert number == 0 or row.length == 64
            at += row.length
        assert at == len(ids)
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(places)] and ends[-1] <= 64
    assert pack_documents(make_docs([]), path, end_id=2).count() == 0
