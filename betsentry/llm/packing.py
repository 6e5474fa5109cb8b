"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betsentry.llm.common import saved

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that the next word does not take: text with one is tokenised whole.
LOOSE_SPACE = r" ([\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]|$)"

#: Characters of text tokenised at a time.
SLICE_CHARS = 6_000_000

#: Pieces packed by one task: each such group leaves at most one loose sequence.
GROUP_PIECES = 20_000


class WordTokenizer:
    """Token ids of whole texts from the vocabulary's ranks.

    Words split by single spaces never share a token, so each distinct word of a
    run of texts is merged once and its ids are gathered wherever it stands.
    Texts with an added token, such as an end mark, are left to the vocabulary's JSON file beside the ranks.
    """

    def __init__(self, path: str):
        import tiktoken

        self._json = os.path.splitext(path)[0] + ".json"
        with open(self._json, encoding="utf-8") as vocabulary:
            self._added = [token["content"] for token in json.load(vocabulary)["added_tokens"]]
        self._full = None

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _whole(self, text: str) -> np.ndarray:
        """Ids of one text, added tokens included."""
        if not any(token in text for token in self._added):
            return np.array(self._encode(text), dtype="<u4")
        if self._full is None:
            from tokenizers import Tokenizer

            self._full = Tokenizer.from_file(self._json)
        return np.array(self._full.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the words in a row, and where each word's ids start (and the last ones end)."""
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_py()
        joined = np.array(self._encode(text), dtype="<u4")
        token_ends = np.cumsum(self._bytes[joined])
        return joined, np.concatenate([[0], np.searchsorted(token_ends, word_ends, "left") + 1])

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, in order."""
        loose = pc.or_(pc.match_substring_regex(texts, LOOSE_SPACE), pc.match_substring(texts, "\x00"))
        for token in self._added:
            loose = pc.or_(loose, pc.match_substring(texts, token))
        loose = loose.to_pylist()
        plain = texts.filter(pa.array([not x for x in loose], pa.bool_()))
        if not len(plain):
            return [self._whole(text.as_py()) for text in texts]
        words = pc.split_pattern(pc.replace_substring(plain, " ", "\x00 "), "\x00")
        word_of_text = words.offsets.to_numpy().astype(np.int64)
        first = np.zeros(word_of_text[-1], bool)
        first[word_of_text[:-1]] = True
        flat = words.flatten()
        heads = [np.array(self._encode(head), dtype="<u4") for head in flat.filter(pa.array(first)).to_pylist()]
        coded = flat.filter(pa.array(~first)).dictionary_encode()
        pool, starts = self._distinct(coded.dictionary)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        each = np.diff(starts)[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        tokens = pool[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], each)]
        bounds = ends[word_of_text - np.arange(len(word_of_text))]  # each text before has one first word
        whole = (np.concatenate([head, tokens[a:b]]) for head, a, b in zip(heads, bounds[:-1], bounds[1:]))
        return [self._whole(text.as_py()) if odd else next(whole) for text, odd in zip(texts, loose)]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``SLICE_CHARS`` characters (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_CHARS, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def token_pieces(docs: DataFrame, tokenizer: str, most: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenised documents (doc_id, text), cut only where they exceed ``most`` tokens.

    A document's ids are those of its text (NULL: none), then ``end_id``. The
    cuts leave pieces of ``most`` tokens; the first piece takes the rest. Returns
    per piece: doc_id, piece, start, length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers) and, if ``keep_ids``, the ids as such bytes.
    ``tokenizer`` is the rank file of a byte-level vocabulary, at a path that every executor has, with the
    vocabulary's JSON file of the same name beside it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").fill_null("")
                out: list[tuple] = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.texts(texts)):
                    ids = np.append(ids, np.array([end_id], "<u4"))
                    ends = range((len(ids) - 1) % most + 1, len(ids) + 1, most)
                    for piece, end in enumerate(ends):
                        start = max(0, end - most) if piece else 0
                        own = ids[start:end].tobytes()
                        out.append((doc_id, piece, start, end - start, zlib.crc32(own), own if keep_ids else None))
                columns = list(zip(*out))
                arrays = [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)
    return pieces if keep_ids else pieces.drop("ids")


def best_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, by best-fit decreasing.

    The leaves of a segment tree stand for the remaining capacities 0 to
    ``most``; a node tells whether a bin with such a capacity is open. The
    tightest bin that takes an item is the first open leaf from its length on,
    found in logarithmic time.
    """
    leaves = 1 << most.bit_length()
    tree = bytearray(2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(most + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        room = _first_open(tree, leaves, need)
        if room < 0:
            room, chosen, made = most, made, made + 1
        else:
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                _mark(tree, leaves + room, 0)
        bins[item], offsets[item] = chosen, most - room
        left = room - need
        if left:
            if not open_bins[left]:
                _mark(tree, leaves + left, 1)
            open_bins[left].append(chosen)
    return bins, offsets


def _first_open(tree: bytearray, leaves: int, need: int) -> int:
    """The smallest open capacity of at least ``need``, or -1."""
    node = leaves + need
    while not tree[node]:
        while node & 1:  # a right child: what follows lies beside an ancestor
            node >>= 1
        if not node:
            return -1
        node += 1
    while node < leaves:
        node = 2 * node if tree[2 * node] else 2 * node + 1
    return node - leaves


def _mark(tree: bytearray, node: int, value: int) -> None:
    tree[node] = value
    while node > 1:
        node >>= 1
        tree[node] = tree[2 * node] | tree[2 * node + 1]


def pack_pieces(pieces: DataFrame, most: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset: where each piece (column ``length``, 1 to ``most``) lies.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed
    by best-fit decreasing in one task; a group leaves at most about one loose
    sequence. Every other column is kept.
    """
    rows = saved(pieces)
    groups = max(1, -(-rows.count() // group_pieces))
    columns = [field.name for field in rows.schema]
    dealt = rows.withColumn("dealt_to", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = rows.schema.add("sequence_id", "long").add("offset", "long")

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = best_fit(group.column("length").to_numpy(), most)
        ids = bins * groups + group.column("dealt_to")[0].as_py()
        return group.select(columns).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    return dealt.groupBy("dealt_to").applyInArrow(pack, schema)
