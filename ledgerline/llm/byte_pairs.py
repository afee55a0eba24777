"""Byte-level BPE: texts to token ids and back, from a table of ranked byte strings.

A text is split by a pattern, and each piece starts as single bytes.  The pair of neighbours whose bytes
have the lowest rank merges first, of equal ranks the leftmost.  A segment tree over the byte positions
holds that minimum: its root names the next merge, and a merge changes the leaves of the merged pair and of its
two living neighbours only.  A piece of n bytes thus takes n log n steps, however long it is.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm.text import map_batches

# The split pattern that the ranks were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces whose ids a worker remembers before it starts anew.
REMEMBERED = 500_000
_never = 1 << 62
_docs_a_batch = 500


def read_ranks(table: bytes) -> dict[bytes, int]:
    """The ranks of a table with one line per token: its bytes in base64, and its rank, which is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens that ``piece`` merges into."""
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    # Each living position starts a token, which ends where the next one starts.
    end, before = list(range(1, n + 1)), list(range(-1, n))
    rank_of = ranks.get
    # A leaf holds the rank of its token joined with the next one, then its position.
    tree = [_never] * (2 * size)
    for k in range(n - 1):
        if (rank := rank_of(piece[k : k + 2])) is not None:
            tree[size + k] = rank << 32 | k
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(position: int, rank: int | None) -> None:
        node, value = size + position, _never if rank is None else rank << 32 | position
        while tree[node] != value:
            tree[node] = value
            if node == 1:
                return
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1

    while (least := tree[1]) != _never:
        here = least & 0xFFFFFFFF
        gone = end[here]
        end[here] = after = end[gone]
        before[after] = here
        put(gone, None)
        put(here, rank_of(piece[here : end[after]]) if after < n else None)
        if (left := before[here]) >= 0:
            put(left, rank_of(piece[left:after]))
    tokens, start = [], 0
    while start < n:
        tokens.append(piece[start : end[start]])
        start = end[start]
    return tokens


class PieceIds(dict):
    """The ids of each piece of text, as little-endian unsigned 32-bit integers, found when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        data, ranks = piece.encode(), self.ranks
        tokens = [data] if data in ranks else merge_bytes(data, ranks)
        ids = self[piece] = b"".join([ranks[t].to_bytes(4, "little") for t in tokens])
        return ids


class BytePairCodec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, table: bytes, pattern: str = SPLIT_PATTERN):
        import regex

        self.split = regex.compile(pattern).findall
        ranks = read_ranks(table)
        self.ids = PieceIds(ranks)
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())

    def encode(self, text: str) -> bytes:
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        return b"".join(map(self.ids.__getitem__, self.split(text)))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(ids.flatten())), b"")


@lru_cache(maxsize=1)
def codec(table: bytes, pattern: str) -> BytePairCodec:
    """The worker's codec, which lasts for all its tasks."""
    return BytePairCodec(table, pattern)


def read_table(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of the whole text, one row per document.

    A NULL text is empty and has no tokens.  Strings that look like special tokens are ordinary text.
    Repeated rows each give a row; other columns are left out.
    """
    table = read_table(ranks_file)

    def encode(batch):
        own = codec(table, pattern)
        for lo in range(0, len(batch), _docs_a_batch):
            some = batch.slice(lo, _docs_a_batch)
            ids = [own.encode(t or "") for t in some["text"].to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            yield [some["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))]

    return map_batches(docs.selectExpr("cast(doc_id AS long) doc_id", "text"), encode, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` (see :func:`encode_documents`) with ``decoded``, the bytes that the tokens stand for."""
    table = read_table(ranks_file)

    def decode(batch):
        own = codec(table, pattern)
        for lo in range(0, len(batch), _docs_a_batch):
            some = batch.slice(lo, _docs_a_batch)
            yield [some["doc_id"], some["tokens"], own.decode(some["tokens"])]

    return map_batches(encoded.select("doc_id", "tokens"), decode, "doc_id long, tokens array<int>, decoded binary")


def id_digests(decoded: DataFrame) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of the ids (little-endian unsigned 32-bit) and of the decoded bytes."""
    from hashlib import sha256

    def digest(batch):
        tokens = batch["tokens"]
        values, offsets = tokens.values.to_numpy(zero_copy_only=False).astype("<u4"), tokens.offsets.to_numpy()
        yield [batch["doc_id"], np.diff(offsets).astype(np.int64),
               [sha256(values[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:], strict=False)],
               [sha256(d).hexdigest() for d in batch["decoded"].to_pylist()]]

    return map_batches(decoded, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
