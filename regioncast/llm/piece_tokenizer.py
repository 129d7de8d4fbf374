"""SentencePiece BPE encoding with a merge-type prefix table, and decoding.

A piece sequence is the BPE encoding of its text exactly when each pair of
neighbours is: so every prefix of a text has a unique last piece.  One pass of
an automaton over the vocabulary gives the pieces that end at each position;
the one that is compatible with the last piece of the prefix before it is
stored, and the ids are then read off backwards.

Texts are cut where no piece can cross: before a space and around newlines.
The parts recur a lot, so each worker keeps the ids of those it has seen, up to
a fixed number.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from regioncast.llm.wordhash import sliced

SPACE = "▁"
CACHED_PARTS = 250_000
#: Longer parts, such as whole lines in scripts without spaces, hardly recur.
LONGEST_CACHED = 64
SPACED_PART = re.compile(f"{SPACE}*[^{SPACE}]*")


def read_vocabulary(model_file: str) -> str:
    """The pieces, scores and special ids of a BPE model file as JSON text, to be sent to the workers."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    return json.dumps(
        {
            "pieces": [model.id_to_piece(i) for i in range(n)],
            "scores": [model.get_score(i) for i in range(n)],
            "bytes": [i for i in range(n) if model.is_byte(i)],
            "silent": [i for i in range(n) if model.is_control(i)],
            "unknown": model.unk_id(),
            "end": model.eos_id(),
        }
    )


class Parts(dict):
    """Ids of text parts, filled on first use; when full, only those used again stay."""

    def __init__(self, encode, prefix: str, touching: set[str]):
        super().__init__()
        self.encode, self.prefix, self.touching, self.older = encode, prefix, touching, {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(part)
        if ids is None:
            # Mostly punctuation after a word: no piece holds both, so each has its own ids.
            end = len(part)
            while end > 1 and part[end - 2 : end] not in self.touching:
                end -= 1
            if end < len(part):
                ids = self[part[:end]] + b"".join(array("i", self.encode(x)).tobytes() for x in part[end:])
            else:
                ids = array("i", self.encode(self.prefix + part)).tobytes()
        if len(part) <= LONGEST_CACHED:
            self[part] = ids
        return ids


class PieceTokenizer:
    """Encodes and decodes with a BPE vocabulary that has single bytes for unknown characters."""

    def __init__(self, vocabulary: str):
        known = json.loads(vocabulary)
        self.pieces, self.end = known["pieces"], known["end"]
        special = {*known["bytes"], *known["silent"], known["unknown"]}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.score = {piece: known["scores"][i] for piece, i in self.ids.items()}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in known["bytes"]}
        self.surfaces = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for i in known["silent"]:
            self.surfaces[i] = b""
        for value, i in self.byte_ids.items():
            self.surfaces[i] = bytes([value])
        self.surfaces[known["unknown"]] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if piece.strip(SPACE) and self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.add_word(SPACE, (1, self.ids[SPACE]))
        self.automaton.make_automaton()
        self.lengths = [len(piece) for piece in self.pieces]
        self.touching = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.fitting: dict[int, bool] = {}
        self.spaced, self.plain = (Parts(self.encode_part, x, self.touching) for x in (SPACE, ""))
        self.newline = np.array(self.encode_part("\n"), dtype=np.int32).tobytes()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by joining, again and again, the best-scored pair, leftmost first."""
        parts, score = list(text), self.score
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                own = score.get(parts[i] + parts[i + 1])
                if own is not None and own > best:
                    best, at = own, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when their joint text is encoded."""
        a, b = self.pieces[left], self.pieces[right]
        # Pieces that never touch in any piece can't join, nor can any of their ends.
        return a[-1] + b[0] not in self.touching or (a + b not in self.score and self.merged(a + b) == [a, b])

    def encode_part(self, part: str) -> list[int]:
        """The ids of a part: spaces at its start only, then any other characters."""
        spaces = len(part) - len(part.lstrip(SPACE))
        if spaces > 1:
            # Runs of spaces join after all else, so at most the last of them belongs to the word.
            word = self.encode_part(part[spaces - 1 :])
            alone = word[0] == self.ids[SPACE]
            run = self.merged(SPACE * (spaces if alone else spaces - 1))
            return [self.ids[p] for p in run] + word[alone:]
        last = [-1] * len(part)  # the last piece of each prefix; none if it ends with a character spelt in bytes
        fitting = self.fitting
        for at, (length, piece) in self.automaton.iter(part):
            if last[at] < 0:
                before = last[at - length] if at >= length else -1
                if before >= 0:
                    pair = before << 32 | piece
                    fit = fitting.get(pair)
                    if fit is None:
                        fit = fitting[pair] = self.fits(before, piece)
                    if not fit:
                        continue
                last[at] = piece
        ids, at = [], len(part) - 1
        while at >= 0:
            if (piece := last[at]) < 0:
                ids += [self.byte_ids[b] for b in reversed(part[at].encode())]
                at -= 1
            else:
                ids.append(piece)
                at -= self.lengths[piece]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as 32-bit numbers, with the end id last."""
        found = []
        if text:
            for i, line in enumerate(text.replace(SPACE, " ").split("\n")):
                if i:
                    found.append(self.newline)
                if "  " in line or line[:1] == " " or line[-1:] == " ":
                    whole = (SPACE if not i else "") + line.replace(" ", SPACE)
                    found += [self.plain[part] for part in SPACED_PART.findall(whole) if part]
                elif line or not i:
                    first, *rest = line.split(" ")
                    found.append((self.plain if i else self.spaced)[first])
                    found += map(self.spaced.__getitem__, rest)
        found.append(np.int32(self.end).tobytes())
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space that encoding puts first."""
        text = b"".join(map(self.surfaces.__getitem__, ids))
        if text[:1] == b" ":
            text = text[1:]
        return text.decode(errors="replace")


@lru_cache(maxsize=1)
def tokenizer(vocabulary: str) -> PieceTokenizer:
    """The worker's tokenizer, built once and used by all of its tasks."""
    return PieceTokenizer(vocabulary)


def encoded(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text, the end id included: ``doc_id, ids``.

    A null text is empty and has the end id only.  Other columns are ignored.
    """
    vocabulary = read_vocabulary(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(vocabulary)
        for batch in sliced(batches, 1):
            ids = [own.encode(text or "") for text in batch.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat)], ["doc_id", "ids"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """Add the column ``decoded``, the text of the column ``ids``, to a table of encoded texts."""
    vocabulary = read_vocabulary(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(vocabulary)
        for batch in batches:
            texts = [own.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{fields}, decoded string")
