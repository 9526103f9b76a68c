"""Byte-pair encoding and decoding by forced boundaries.

A merge only ever makes a token of the vocabulary. Where two neighbouring bytes occur
inside no token, no merge can join them, so a text may be cut there: each fragment is
encoded by itself and the ids are put one after the other. White space is such a cut
for nearly every vocabulary, and further cuts fall inside words. Equal fragments recur
through a corpus, so each Python worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tables import read_documents
from tessera.llm.text import byte_letters

#: Pieces that a worker remembers before it starts anew.
REMEMBERED = 400_000


def _class(kind: str) -> str:
    """The characters of a general category, as the inside of a character class."""
    ranges: list[list[int]] = []
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] == kind:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


#: Characters with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_level_words() -> re.Pattern[str]:
    """The split that byte-level vocabularies are made for: contractions, then runs of
    letters, numbers or other characters with one space before them, then white space."""
    letters, numbers = _class("L"), _class("N")
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE}{letters}{numbers}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
    )


#: A space beside other white space or at the end: it may not begin the next token.
AWKWARD = re.compile(rf"[{WHITE}] | [{WHITE}]| \Z")


class Encoder(dict):
    """Maps what follows a space, up to the next one, to its ids as comma-separated
    decimals; ``back`` maps it to the bytes that those ids decode to."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("a byte-level BPE vocabulary is needed")
        self.letters = byte_letters()
        bytes_of = {c: b for b, c in self.letters.items()}
        vocabulary = spec["model"]["vocab"]
        self.inside = {token[i : i + 2] for token in vocabulary for i in range(len(token) - 1)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(bytes_of[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.words = byte_level_words()
        self.model = Tokenizer.from_file(path).model
        self.back: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """The word in byte letters, cut wherever no token holds the two bytes."""
        letters = "".join([self.letters[b] for b in word.encode()])
        cuts = [i for i in range(1, len(letters)) if letters[i - 1 : i + 1] not in self.inside]
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])]

    def ids(self, text: str) -> list[int]:
        return [token.id for word in self.words.findall(text) for fragment in self.fragments(word) for token in self.model.tokenize(fragment)]

    def decoded(self, ids: list[int]) -> bytes:
        return b"".join([self.token_bytes[i] for i in ids])

    def __missing__(self, piece: str) -> str:
        word = piece.rstrip(".,")
        if word != piece and word.isalpha():  # a word and the marks after it are apart
            marks = self.ids(piece[len(word) :])
            found = ",".join([self[word], *map(str, marks)])
            self.back[piece] = self.back[word] + self.decoded(marks)
        else:
            ids = self.ids(f" {piece}")
            found, self.back[piece] = ",".join(map(str, ids)), self.decoded(ids)
        self[piece] = found
        return found

    def encode(self, text: str) -> tuple[str, bytes]:
        """The ids of a text, and the bytes that they decode to."""
        ids, decoded = [], []
        for part in self.specials.split(text) if self.specials else [text]:
            if len(self) > REMEMBERED:
                self.clear()
                self.back.clear()
            if part in self.special:
                first, rest = [self.special[part]], []
            elif AWKWARD.search(part):
                first, rest = self.ids(part), []
            else:
                start, *rest = part.split(" ")
                first = self.ids(start)
            if first:
                ids.append(",".join(map(str, first)))
                decoded.append(self.decoded(first))
            ids += map(self.__getitem__, rest)
            decoded += map(self.back.__getitem__, rest)
        return ",".join(ids), b"".join(decoded)


@functools.cache
def encoder_of(path: str) -> Encoder:
    """A Python worker's encoder, kept from task to task."""
    return Encoder(path)


def encode_decode(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", digest: bool = False) -> DataFrame:
    """Encode every text with a byte-level BPE vocabulary and decode its ids again.

    Returns one row per input row: id, n_tokens, ids (comma-separated decimals) and
    decoded. With ``digest``, ids and decoded are the SHA-256 of these texts in hexadecimal
    digits, which saves sending them. A NULL or empty text has no ids and decodes to an
    empty text. Repeated rows, NULL ids and other columns change nothing. ``vocabulary`` is
    the path of a ``tokenizers`` file that every executor can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                count = [ids.count(",") + (ids != "") for ids, _ in found]
                ids, decoded = [ids for ids, _ in found], [text.decode("utf-8", "replace") for _, text in found]
                if digest:
                    ids, decoded = ([hashlib.sha256(text.encode()).hexdigest() for text in texts] for texts in (ids, decoded))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(count, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["id", "n_tokens", "ids", "decoded"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids string, decoded string")


def run_encode_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and hashes of its ids and of the decoded text."""
    coded = encode_decode(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), digest=True)
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))
