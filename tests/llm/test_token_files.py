"""Token files give back what was written, and the tokenizers library's own ids."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regioncast.llm import token_files
from regioncast.llm.range_coder import SEGMENT, RangeCoder
from regioncast.llm.token_files import read_tokens, read_window, tokenised, write_tokens

# Extra columns have the names that the files use themselves.
SCHEMA = "doc_id long, text string, start long, ids string"
# Made-up texts: none, empty, repeated, special tokens as plain text, characters that normalisation joins, a long one.
TEXTS = [None, "", " \n\t", "It's the same.", "It's the same.", "a<|endoftext|>. <|ENDOFTEXT|>", "Été x̂.", "Iİ ΣΣ  b",
         "word, Word! 12a " * 9000]


@pytest.mark.parametrize("size", [0, 1, SEGMENT, SEGMENT + 1, 5 * SEGMENT - 7])
def test_coded_ids_come_back(size):
    ids = np.random.default_rng(size).zipf(1.4, size) % 999
    coder = RangeCoder(np.bincount(ids, minlength=1000))
    coded = coder.encode(ids)
    assert (coder.decode(coded) == ids).all()
    assert (coder.decode(coded, size // 3, size // 2) == ids[size // 3 : size // 2]).all()


def test_words_have_the_ids_that_they_have_in_a_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = token_files.WordTokenizer(file.read())
    rng = random.Random(1)
    # Made-up words of letters, marks and characters that join or change with their neighbours.
    parts = ["J", "j", "\u030c", "E", "é", "É", "'s", "'S", "'", "12", "a", "don", "...", "$", "<|", "|>", "endoftext", "×", "ß", "ª", "Σ", "K", "\u00a0", "中", "!?"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 6))) for _ in range(20_000)] + ["<|endoftext|>", "a<|startoftext|>."]
    ids, offsets = own.texts(pa.array(texts), 1)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids + [1], text


def test_words_in_use_stay_remembered(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = token_files.WordTokenizer(file.read())
    monkeypatch.setattr(token_files, "REMEMBERED", 4)
    first, _ = own.texts(pa.array(["one two, three"]), 1)
    remembered = own.known["one"]
    again, _ = own.texts(pa.array(["one two, three", "four five"]), 1)
    assert own.known["one"] is remembered and len(own.known) == 6
    assert again[: len(first)].tolist() == first.tolist()


def test_one_id_and_unknown_ids():
    coder = RangeCoder(np.array([0, 7]))
    assert coder.decode(coder.encode(np.ones(9, int))).tolist() == [1] * 9
    with pytest.raises(ValueError):
        coder.encode(np.zeros(1, int))


def test_files_hold_the_ids_of_the_library(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 7 % 10, text, 1, "x") for i, text in enumerate(TEXTS)] + [(None, "none", 1, "x")]
    write_tokens(tokenised(spark.createDataFrame(rows, SCHEMA).repartition(3), file, 1), f"{scratch_dir}/files")
    plain, want, at = Tokenizer.from_file(file), [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    got = sorted(map(tuple, read_tokens(spark, f"{scratch_dir}/files").collect()), key=lambda row: row[1])
    assert [(*row[:3], bytes(row[3])) for row in got] == want
    corpus = b"".join(row[3] for row in want)
    window = read_window(spark, f"{scratch_dir}/files", 13, at - 5).orderBy("start").collect()
    assert b"".join(bytes(row.ids) for row in window) == corpus[13 * 4 : (at - 5) * 4]


def test_no_documents(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(tokenised(spark.createDataFrame([], SCHEMA), file, 1), f"{scratch_dir}/files")
    assert read_tokens(spark, f"{scratch_dir}/files").count() == 0


def test_a_damaged_block_is_noticed():
    coded = RangeCoder(np.ones(4)).encode(np.arange(4).repeat(99))
    row = {"shard": 0, "block": 0, "n_ids": coded.length, "states": coded.states, "ends": coded.ends.tolist()}
    sound = row | {"words": coded.words, "checksum": zlib.crc32(coded.words, zlib.crc32(coded.states))}
    assert token_files._checked(sound).words == coded.words
    with pytest.raises(ValueError):
        token_files._checked(sound | {"words": coded.words[:-1] + b"?"})
