"""Alignment of two tokenizers against whole-text encoding and plain loops, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paylens.llm import token_alignment

SIGNS = [" ", "  ", "\n", "\n\n", "\t", "\r", "a", "b", "'s", " the", "ing", "1", "23", ".", "▁", "é", "　", "\x1c", "\x85", "日本", "😀", "<s>", "<|endoftext|>", "<0x41>", "\0", "=="]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/{token_alignment.BYTE_BPE}", f"{folder}/{token_alignment.PIECE_BPE}"


@pytest.fixture(scope="module")
def groups_by_hand(files):
    """Groups of a text as pairs of id lists, with the bytes read off the tokenizers' own tables."""
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    # Each byte's letter, as the tokenizer itself shows it; bytes that never occur in UTF-8 are not needed.
    letter = {}
    for char in map(chr, range(0x800)):
        shown = "".join(a_model.id_to_token(i) for i in a_model.encode(char, add_special_tokens=False).ids)
        letter.update(zip(shown, char.encode(), strict=True))
    for char in "က 　䀀倀怀瀀耀退ꀀ뀀쀀\U00010000\U00040000\U00100000":
        shown = "".join(a_model.id_to_token(i) for i in a_model.encode(char, add_special_tokens=False).ids)
        letter.update(zip(shown, char.encode(), strict=True))

    def groups(text):
        if not text:
            return []
        a, b, raw = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text), (" " + text).encode()
        a_bytes = [bytes(letter[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            return []
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]), np.cumsum([len(t) for t in b_bytes])
        found, start = [], 0
        for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
            found.append(([i for i, e in zip(a, a_ends, strict=True) if start < e <= end], [i for i, e in zip(b, b_ends, strict=True) if start < e <= end]))
            start = end
        return found

    return groups


def texts():
    rng = random.Random(2)
    odd = [None, "", " ", "\n", "a", "  two", "é", "▁", "x" * 3000, "word " * 2000, "<|endoftext|> <s>"]
    return odd + ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(1, 25))) for _ in range(700)] * 2


def test_documents_equal_whole_text_alignment(docs_of, files, groups_by_hand):
    rows = texts()
    groups = [groups_by_hand(t) for t in rows]
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = {r.doc_id: r for r in token_alignment.align_documents(docs_of(rows), *files).collect()}
    assert len(got) == len(rows)
    for i, own in enumerate(groups):
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        links = [counts[a[-1], b[-1]] for a, b in own]
        expected = (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(counts[a[-1], b[-1]] == best[b[-1]] for a, b in own), sum(links),
            hashlib.sha256(listed.encode()).hexdigest() if own else "", sum(len(a) * len(b) for a, b in own),
        )
        assert tuple(got[i])[1:] == expected, rows[i]


def test_links_equal_all_pairs_of_tokens(docs_of, files, groups_by_hand):
    rows = texts()[:120]
    got = {}
    for r in token_alignment.token_links(docs_of(rows), *files).collect():
        got.setdefault(r.doc_id, []).append((r.a, r.b, r.a_id, r.b_id, r.together))
        assert r.overlap > 0 or not r.together
    for i, text in enumerate(rows):
        expected, a_at, b_at = [], 0, 0
        for a, b in groups_by_hand(text):
            expected += [(a_at + x, b_at + y, p, q, x == len(a) - 1 and y == len(b) - 1) for x, p in enumerate(a) for y, q in enumerate(b)]
            a_at, b_at = a_at + len(a), b_at + len(b)
        assert sorted(got.get(i, [])) == expected


def test_product_equals_dense_product():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 5))

    def rows(dense):
        at = np.nonzero(dense)
        return token_alignment.Rows(np.r_[0, np.cumsum((dense > 0).sum(1))], at[1], dense[at], dense.shape[1])

    found = token_alignment.product(rows(a), rows(b))
    dense = np.zeros((7, 5), int)
    dense[found.row_numbers(), found.columns] = found.values
    assert (dense == a @ b).all()


def test_no_rows_and_null_ids(spark, docs_of, files):
    assert token_alignment.align_documents(docs_of([]), *files).count() == 0
    rows = spark.createDataFrame([(None, "a word"), (1, "a word"), (1, "a word")], "doc_id long, text string")
    got = token_alignment.align_documents(rows, *files).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in got) == [(0, 2, 6), (1, 2, 6), (1, 2, 6)]
