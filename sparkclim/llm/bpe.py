"""Byte-level BPE: texts to token ids and back, with the tokenizers library."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from sparkclim.llm.texts import map_batches

#: How rank files of this kind split a text; merges don't cross the pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Up to here, both regular-expression libraries class every character alike;
#: texts with later characters are split by the tokenizers library itself.
SAME_CLASSES = "՗"

#: Pieces whose ids a worker keeps, and pieces encoded at a time.
KEPT_PIECES = 150_000
NEW_PIECES = 5_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: its own, or the next one free above 255."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token, rank), in order of their rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizers-library BPE that merges as the ranks say: any two tokens whose union is a token, lowest rank first."""
    characters = byte_characters()
    shown = ["".join(characters[b] for b in token) for token in tokens]
    ids = {token: i for i, token in enumerate(shown)}
    merges = []
    for token in shown:
        halves = [(token[:i], token[i:]) for i in range(1, len(token))]
        merges += sorted((h for h in halves if h[0] in ids and h[1] in ids), key=lambda h: (ids[h[0]], ids[h[1]]))
    tokenizer = Tokenizer(models.BPE(vocab=ids, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class Encoder:
    """Encodes texts piece by piece and remembers the pieces, which repeat a lot."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.splitter = pre_tokenizers.Split(Regex(SPLIT), behavior="isolated")
        self.pattern = regex.compile(SPLIT)
        self.later = re.compile(f"[^\0-{SAME_CLASSES}]")
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        if self.later.search(text):
            return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.pieces(t) for t in texts]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = list(set(chain.from_iterable(pieces)) - self.known.keys())
        for at in range(0, len(new), NEW_PIECES):
            part = new[at:at + NEW_PIECES]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[piece] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for each Python worker, kept between tasks."""
    return Encoder(tokenizer)


def encode(docs: DataFrame, ranks_path: str, text_column: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``token_ids`` to the rows of ``docs``: little-endian unsigned 32-bit integers, as training files hold them.

    ``ranks_path`` is read where the job is started and sent to the executors;
    its size is that of the vocabulary. With ``offsets``, ``token_starts`` has
    the character in which each token starts; tokens that share a character
    share its number.

    A null or empty text has no tokens. Special tokens' strings are ordinary
    text. Repeated rows and other columns are kept; a column that already has a
    result's name is replaced. An empty table stays empty.
    """
    tokens = read_ranks(ranks_path)
    sent = docs.sparkSession.sparkContext.broadcast((build_tokenizer(tokens).to_str(), [len(t) for t in tokens]))
    added = {"token_ids": "binary"} | ({"token_starts": "array<int>"} if offsets else {})
    kept = docs.drop(*added)
    columns = kept.columns

    def encoded(batch: pa.RecordBatch) -> dict:
        tokenizer, lengths = sent.value
        texts = [t or "" for t in batch.column(text_column).cast(pa.string()).to_pylist()]
        out = {name: batch.column(name) for name in columns}
        out["token_ids"] = _encoder(tokenizer).encode(texts)
        if offsets:
            out["token_starts"] = [starts(t, ids, np.array(lengths)) for t, ids in zip(texts, out["token_ids"])]
        return out

    schema = kept.schema.toDDL() + "".join(f", {name} {kind}" for name, kind in added.items())
    return map_batches(kept, encoded, schema, text_column, max_bytes=1_000_000)


def starts(text: str, ids: bytes, lengths: np.ndarray) -> np.ndarray:
    """The character that holds the first byte of each token."""
    sizes = lengths[np.frombuffer(ids, "<u4")]
    characters = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    return characters[np.cumsum(sizes) - sizes].astype(np.int32)


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the tokens stand for; null ids give null.

    Bytes are joined before anyone reads characters from them, so a character
    that two tokens share comes out whole; ids that start or end inside a
    character keep its bytes. An id outside the vocabulary is an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = encoded.drop("decoded")
    columns = kept.columns

    def decoded(batch: pa.RecordBatch) -> dict:
        token = sent.value.__getitem__
        ids = batch.column(ids_column).to_pylist()
        joined = [None if i is None else b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in ids]
        return {name: batch.column(name) for name in columns} | {"decoded": joined}

    return map_batches(kept, decoded, kept.schema.toDDL() + ", decoded binary", ids_column)


def digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes of each document."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
