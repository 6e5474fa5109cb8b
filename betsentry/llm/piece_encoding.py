"""Token ids of a sentencepiece BPE model, and texts back from ids, computed for many texts at a time."""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from betsentry.llm.shingles import mixed, text_slices

SPACE = "▁"

#: Rank of two symbols that no piece joins.
NEVER = np.iinfo(np.int64).max

#: Words still open after so many rounds are merged pair by pair, since every round reads the whole word.
ROUNDS = 256

#: Bytes of text encoded at a time (one document at least); the arrays at work take about a hundred times as much.
SLICE_BYTES = 1_000_000

#: The tables that find pairs have two to this power of slots.
SLOT_BITS = 22


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary, with its merges as a table sorted by pair of symbols.

    Symbols are numbered as the pieces are; characters that only occur inside pieces follow.
    """

    symbol_of: np.ndarray  # by code point; -1 for a character in no piece
    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    pair_at: np.ndarray  # place in ``pairs`` by slot; -1 where several pairs share a slot
    neighbours: np.ndarray
    piece_bytes: np.ndarray
    piece_starts: np.ndarray
    spaced: np.ndarray  # whether a piece begins with a space
    byte_ids: np.ndarray
    begin: int
    end: int


@cache
def load_model(path: str) -> PieceModel:
    """Reads a model file. It must be BPE with byte fallback that leaves texts as they are but for a space in front."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    plain = not normalizer.precompiled_charsmap and not normalizer.remove_extra_whitespaces and normalizer.escape_whitespaces
    text_kinds = (kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN)
    if not (
        trainer.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        and trainer.byte_fallback
        and plain
        and normalizer.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix
        and all(piece.type in text_kinds for piece in proto.pieces)
    ):
        raise ValueError(f"{path}: not a BPE model with byte fallback, a space in front and no other changes of the text")

    number = {piece.piece: i for i, piece in enumerate(proto.pieces) if piece.type == kinds.NORMAL}
    inside = sorted({char for piece in number for char in piece} - set(number))
    symbol = number | {char: len(proto.pieces) + i for i, char in enumerate(inside)}
    symbol_of = np.full(0x110000, -1, np.int64)
    for text, i in symbol.items():
        if len(text) == 1:
            symbol_of[ord(text)] = i

    scores = np.array([piece.score for piece in proto.pieces])
    rank_of = np.unique(-scores, return_inverse=True)[1]
    merges = sorted(
        (symbol[piece[:cut]] << 32 | symbol[piece[cut:]], int(rank_of[i]), i)
        for piece, i in number.items()
        for cut in range(1, len(piece))
        if piece[:cut] in symbol and piece[cut:] in symbol
    )
    pairs, ranks, joined = np.array(merges, np.int64).reshape(-1, 3).T.copy()
    pair_at = np.zeros(1 << SLOT_BITS, np.int32)
    slots, first, shared = np.unique(_slot(pairs), return_index=True, return_counts=True)
    pair_at[slots] = np.where(shared == 1, first, -1)
    neighbours = np.zeros(1 << SLOT_BITS, bool)
    neighbours[_slot(np.array([ord(a) << 32 | ord(b) for piece in number for a, b in zip(piece, piece[1:])], np.int64))] = True

    byte_ids = np.array([i for i, piece in enumerate(proto.pieces) if piece.type == kinds.BYTE])
    shown = [piece.piece.replace(SPACE, " ").encode() if piece.type == kinds.NORMAL else b"" for piece in proto.pieces]
    for value, i in enumerate(byte_ids.tolist()):
        shown[i] = bytes([value])
    shown[trainer.unk_id] = trainer.unk_surface.encode()
    return PieceModel(
        symbol_of, pairs, ranks, joined, pair_at, neighbours,
        np.frombuffer(b"".join(shown), np.uint8), np.cumsum([0, *map(len, shown)]),
        np.array([piece.piece.startswith(SPACE) for piece in proto.pieces]), byte_ids, trainer.bos_id, trainer.eos_id,
    )


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every range, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def find_merges(model: PieceModel, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of symbols: the rank of the piece that they form (``NEVER`` if none), and its number."""
    keys = left << 32 | right
    at = model.pair_at[_slot(keys)]
    shared = np.flatnonzero(at < 0)
    at[shared] = np.minimum(np.searchsorted(model.pairs, keys[shared]), len(model.pairs) - 1)
    known = (model.pairs[at] == keys) & (left >= 0) & (right >= 0)
    return np.where(known, model.ranks[at], NEVER), model.joined[at]


def merge_one_by_one(model: PieceModel, symbols: list[int]) -> tuple[list[int], list[int]]:
    """Merges a single word, always the best pair and of equal ones the leftmost; returns symbols and their places."""
    merge_of = lambda a, b: [int(x[0]) for x in find_merges(model, np.array([a]), np.array([b]))]
    known: dict[tuple[int, int], list[int]] = {}
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    queue: list[tuple[int, int, int, int, int]] = []

    def offer(a: int, b: int) -> None:
        pair = symbols[a], symbols[b]
        if pair not in known:
            known[pair] = merge_of(*pair)
        rank, piece = known[pair]
        if rank != NEVER:
            heapq.heappush(queue, (rank, a, b, *pair, piece))

    for a in range(len(symbols) - 1):
        offer(a, a + 1)
    gone = [False] * len(symbols)
    while queue:
        _, a, b, left, right, piece = heapq.heappop(queue)
        if gone[a] or gone[b] or (symbols[a], symbols[b]) != (left, right):
            continue
        symbols[a], gone[b], after[a] = piece, True, after[b]
        if after[a] < len(symbols):
            before[after[a]] = a
            offer(a, after[a])
        if before[a] >= 0:
            offer(before[a], a)
    kept = [i for i, merged in enumerate(gone) if not merged]
    return [symbols[i] for i in kept], kept


def merge_words(model: PieceModel, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges the words that begin at ``starts``; returns symbols and the place of each one's first character.

    In every round each word joins all places of its best pair at once, from
    the left. This equals merging pair by pair as long as no pair that arises
    is as good as the one just joined. Words where that happens (runs of
    spaces, whose pieces all have the same score) are merged pair by pair.
    """
    first = symbols
    lengths = np.diff(np.append(starts, len(symbols)))
    place, word = np.arange(len(symbols)), np.repeat(np.arange(len(starts)), lengths)
    last = np.full(len(starts), -1, np.int64)
    single = np.zeros(len(starts), bool)
    done = []
    for turn in range(ROUNDS + 1):
        if not len(symbols):
            break
        rank, piece = find_merges(model, symbols, np.append(symbols[1:], -1))
        rank[np.append(word[1:] != word[:-1], True)] = NEVER
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(rank, heads)
        names = word[heads]
        single[names] |= (best <= last[names]) | ((best != NEVER) & (turn == ROUNDS))
        last[names] = best
        best = np.repeat(best, np.diff(np.append(heads, len(word))))
        closed = (best == NEVER) & ~single[word]
        done.append((symbols[closed], place[closed]))
        chosen = (rank == best) & (best != NEVER)
        # Of pairs that overlap, every second one is joined, from the left.
        runs = np.flatnonzero(chosen & ~np.append(False, chosen[:-1]))
        at = np.flatnonzero(chosen)
        at = at[(at - runs[np.searchsorted(runs, at, "right") - 1]) % 2 == 0]
        # While the pairs are joined from the left, a joined one shortly stands before the next one's first half.
        close = at[:-1][np.diff(at) == 2]
        passing, _ = find_merges(model, piece[close], symbols[close + 2])
        single[word[close][(passing <= rank[close]) & (word[close] == word[close + 2])]] = True
        symbols = symbols.copy()
        symbols[at] = piece[at]
        stays = ~(closed | single[word])
        stays[at + 1] = False
        symbols, place, word = symbols[stays], place[stays], word[stays]
    for i in np.flatnonzero(single).tolist():
        merged, kept = merge_one_by_one(model, first[starts[i] : starts[i] + lengths[i]].tolist())
        done.append((np.array(merged), starts[i] + np.array(kept)))
    symbols, place = (np.concatenate(parts) for parts in zip(*done))
    order = np.argsort(place)
    return symbols[order], place[order]


def with_bytes(model: PieceModel, symbols: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the symbols, and how many each has: characters without a piece become one id for each UTF-8 byte."""
    spelled = (symbols < 0) | (symbols >= len(model.spaced))
    extra = np.where(spelled, 0 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), 0)
    count = extra + 1
    ids = np.repeat(symbols, count)
    some = np.repeat(spelled, count)
    char, more = np.repeat(chars, count)[some].astype(np.int64), np.repeat(extra, count)[some]
    k = ranges(np.zeros(len(count), np.int64), count)[some]
    lead = np.array([0, 0xC0, 0xE0, 0xF0])[more] | char >> 6 * more
    ids[some] = model.byte_ids[np.where(k == 0, lead, 0x80 | char >> 6 * (more - k) & 0x3F)]
    return ids, count


def encode_texts(model: PieceModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each between the begin and end id, and where each text's ids start (and the last one's end)."""
    filled = np.diff(offsets) > 0
    text_chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    text = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    chars = np.insert(text, text_chars[:-1][filled], 32)
    chars = np.where(chars == 32, np.uint32(ord(SPACE)), chars)
    text_starts = text_chars + np.append(0, np.cumsum(filled))
    if not len(chars):
        ids, counts = np.empty(0, np.int64), np.zeros(len(filled), np.int64)
    else:
        # Between two characters that stand side by side in no piece, nothing is ever merged.
        wide = chars.astype(np.int64)
        cut = np.append(True, ~model.neighbours[_slot(wide[:-1] << 32 | wide[1:])])
        cut[text_starts[:-1][filled]] = True
        firsts = np.flatnonzero(cut)
        lengths = np.diff(np.append(firsts, len(chars)))
        inside = np.arange(len(chars)) - np.repeat(firsts, lengths)
        h = np.add.reduceat(mixed((wide << 32 | inside).view(np.uint64)), firsts)
        known, same = np.unique(h, return_index=True, return_inverse=True)[1:]
        alike = firsts[known[same]]
        if (lengths != lengths[known[same]]).any() or (chars != chars[np.repeat(alike, lengths)[: len(chars)] + inside]).any():
            known = same = np.arange(len(firsts))  # two words share a hash: encode each place anew
        spots = ranges(firsts[known], lengths[known])
        starts = np.cumsum(lengths[known]) - lengths[known]
        symbols, place = merge_words(model, model.symbol_of[chars[spots]], starts)
        ids, count = with_bytes(model, symbols, chars[spots][place])
        word_ids = np.add.reduceat(count, np.searchsorted(place, starts))
        ids = ids[ranges((np.cumsum(word_ids) - word_ids)[same], word_ids[same])]
        ends = np.append(0, np.cumsum(word_ids[same]))
        counts = np.diff(ends[np.searchsorted(firsts, text_starts)])
    limits = np.append(0, np.cumsum(counts + 2))
    out = np.empty(limits[-1], np.uint32)
    out[limits[:-1]], out[limits[1:] - 1] = model.begin, model.end
    out[ranges(limits[:-1] + 1, counts)] = ids
    return out, limits


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Adds ``token_ids`` to each row of ``docs`` (doc_id, text): its whole text's ids as little-endian unsigned 32-bit integers.

    The ids are those of the sentencepiece library with begin and end id and
    without sampling. A NULL text counts as empty and has these two ids only.
    ``model_path`` is read on every executor. Returns doc_id and token_ids;
    repeated rows and rows without a doc_id stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SLICE_BYTES):
                ids, limits = encode_texts(model, data, offsets)
                packed = pa.Array.from_buffers(
                    pa.binary(), len(limits) - 1, [None, pa.py_buffer((4 * limits).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), packed], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids binary")


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a single sequence of ids; bytes that form no character become U+FFFD one by one."""
    lengths = model.piece_starts[ids + 1] - model.piece_starts[ids]
    data = model.piece_bytes[ranges(model.piece_starts[ids], lengths)].tobytes()
    shown = np.flatnonzero(lengths)
    # The space that encoding put in front goes; bytes on two sides of a control id never form one character.
    start = int(len(shown) > 0 and model.spaced[ids[shown[0]]])
    cuts = np.unique(np.append(np.cumsum(lengths)[lengths == 0], [start, len(data)]))
    cuts = cuts[cuts >= start].tolist()
    return "".join(data[a:b].decode("utf-8", "each_byte") for a, b in zip(cuts, cuts[1:]))


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text`` to ``tokens`` (doc_id, token_ids as :func:`encode` gives them); other columns are ignored.

    Rows without ids (NULL or empty) have an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))
        for batch in batches:
            packed = (x.as_buffer() if x.is_valid else b"" for x in batch.column("token_ids"))
            texts = [decode_ids(model, np.frombuffer(x, "<u4").astype(np.int64)) for x in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return tokens.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(run, "doc_id long, token_ids binary, text string")
