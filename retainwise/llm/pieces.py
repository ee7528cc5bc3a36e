"""Varied SentencePiece segmentations by seeded merge-dropout, and their exact decoding.

A text is segmented by merging neighbouring pieces, best-ranked merge first.
With dropout, each candidate merge that comes up is skipped with a given
probability, decided by a keyed hash, so that a word gets different pieces in
different places while the same seed always gives the same result.  The hash takes
the document's key and the word's place in it.  Equal words without a skipped merge
are merged once.  All words of a length are merged side by side, one agenda step at
a time.

Characters without a piece are written as bytes, and so is the character that
stands for a space inside pieces; every segmentation therefore decodes to exactly
the text it came from.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.llm.words import blocks, mix, text_buffers

SPACE = "▁"
NO_MERGE = np.iinfo(np.int32).max
# Marks a symbol that was merged into the one before it.
GONE = -2
# Longer words are merged one by one from a queue, shorter ones side by side.
LONG_WORD = 512
DROPOUT = 0.1
# Text in which equal words are merged once, where no merge is skipped.
BLOCK_BYTES = 1 << 20


SLOT_BITS = 20
# Stands for U+2581 in a text, which must not turn into a space.
_PLAIN_BLOCK = 0x110000


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def _skips(keys: np.ndarray, step: int, dropout: float) -> np.ndarray:
    """Whether each word skips the merge that comes up at this step."""
    return (mix(keys + np.uint64(step)) >> np.uint64(32)) < np.uint64(int(dropout * 2**32))


def _skips_any(keys: np.ndarray, merges: np.ndarray, dropout: float) -> np.ndarray:
    """Whether each word skips one of its first `merges` steps."""
    found, step = np.zeros(len(keys), bool), 1
    live = np.flatnonzero(merges >= step)
    while len(live):
        found[live] = _skips(keys[live], step, dropout)
        step += 1
        live = live[~found[live] & (merges[live] >= step)]
    return found


@dataclass
class Vocabulary:
    """A piece model as lookup tables; built on the driver from the model file."""

    texts: list[bytes]        # what each piece decodes to
    characters: np.ndarray    # piece of each single character, -1 if it has none
    byte_pieces: np.ndarray
    ranks: np.ndarray         # merge order of each piece, best first
    pair_keys: np.ndarray     # sorted left * size + right of every pair that merges
    pair_merged: np.ndarray
    groups: np.ndarray        # row and column of each character in `joined`
    joined: np.ndarray        # whether two characters stand side by side in some piece
    slots: np.ndarray         # hash table over pair_keys: a pair's number, -1 if the slot is free
    shared: np.ndarray        # slots that several pairs fall into


    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
                   for i in range(size)]
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        bytes_by_value = {int(names[i][3:-1], 16): i for i in range(size) if model.is_byte(i)}
        if len(bytes_by_value) < 256:
            raise ValueError("the piece model has no byte pieces, so it cannot encode every text")
        texts = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in bytes_by_value.items():
            texts[i] = bytes([value])
        characters = np.full(0x110000, -1, np.int32)
        pairs, joined = {}, set()
        for name, i in ids.items():
            if len(name) == 1:
                characters[ord(name)] = i
            for k in range(1, len(name)):
                joined.add((ord(name[k - 1]), ord(name[k])))
                if name[:k] in ids and name[k:] in ids:
                    pairs[ids[name[:k]] * size + ids[name[k:]]] = i
        scores = np.array([model.get_score(i) for i in range(size)])
        keys = np.array(sorted(pairs), np.int64)
        reached = np.array(sorted({c for pair in joined for c in pair}))
        groups = np.zeros(_PLAIN_BLOCK + 1, np.int32)
        groups[reached] = np.arange(1, len(reached) + 1)
        beside = np.zeros((len(reached) + 1, len(reached) + 1), bool)
        beside[tuple(groups[np.array(sorted(joined))].T)] = True
        slots = np.full(1 << SLOT_BITS, -1, np.int32)
        slots[_slot(keys)] = np.arange(len(keys))
        return cls(texts, characters, np.array([bytes_by_value[b] for b in range(256)], np.int32),
                   np.unique(-scores, return_inverse=True)[1].astype(np.int32), keys,
                   np.array([pairs[k] for k in keys.tolist()], np.int32), groups, beside,
                   slots, np.bincount(_slot(keys).astype(np.int64), minlength=len(slots)) > 1)

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, -1 if none."""
        keys = left.astype(np.int64) * len(self.texts) + right
        slot = _slot(keys)
        at = self.slots[slot]
        found = (at >= 0) & (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        merged = np.where(found, self.pair_merged[at], -1)
        unsure = self.shared[slot] & ~found & (left >= 0) & (right >= 0)
        if unsure.any():
            wanted = keys[unsure]
            at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
            merged[unsure] = np.where(self.pair_keys[at] == wanted, self.pair_merged[at], -1)
        return merged

    def _ranked(self, merged: np.ndarray) -> np.ndarray:
        return np.where(merged >= 0, self.ranks[merged], NO_MERGE)

    def merge(self, symbols: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """Merge rows of equally many symbols in place; swallowed symbols become GONE."""
        rows, size = symbols.shape
        if size < 2:
            return symbols
        if size > LONG_WORD:
            return np.array([self._merge_long(row, key, dropout) for row, key in zip(symbols, keys, strict=True)])
        merged = np.full((rows, size), -1, np.int32)
        merged[:, :-1] = self.candidates(symbols[:, :-1], symbols[:, 1:])
        agenda = self._ranked(merged)
        following = np.tile(np.arange(1, size + 1), (rows, 1)) + np.arange(0, rows * size, size)[:, None]
        before = following - 2
        flat, merged, ranks, following, before = (x.reshape(-1) for x in (symbols, merged, agenda, following, before))
        step, going = 0, np.arange(rows)
        while len(going):
            first = going * size
            at = first + (agenda if len(going) == rows else agenda[going]).argmin(axis=1)
            some = ranks[at] < NO_MERGE
            going, at, first = going[some], at[some], first[some]
            step += 1
            if dropout:
                skipped = _skips(keys[going], step, dropout)
                ranks[at[skipped]] = NO_MERGE
                at, first = at[~skipped], first[~skipped]
            right = following[at]
            new, after = merged[at], following[right]
            flat[at], flat[right], ranks[right], following[at] = new, GONE, NO_MERGE, after
            inside = after < first + size
            before[after[inside]] = at[inside]
            self._reconsider(flat, merged, ranks, at, np.where(inside, after, -1))
            left = before[at]
            inside = left >= first
            self._reconsider(flat, merged, ranks, left[inside], at[inside])
        return symbols

    def _merge_long(self, symbols: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
        """The same merges for one long word, with its agenda as a priority queue."""
        size, known = len(symbols), {}
        flat, after, before = symbols.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
        # every merge adds at most two entries to the first size - 1
        skips = _skips(key + np.arange(3 * size, dtype=np.uint64), 1, dropout) if dropout else None

        def entry(left: int, right: int) -> tuple | None:
            pair = flat[left], flat[right]
            if pair not in known:
                merged = int(self.candidates(np.array(pair[:1]), np.array(pair[1:]))[0])
                known[pair] = (int(self.ranks[merged]), merged) if merged >= 0 else None
            return known[pair] and (known[pair][0], left, right, *pair, known[pair][1])

        agenda = [found for at in range(size - 1) if (found := entry(at, at + 1))]
        heapify(agenda)
        step = 0
        while agenda:
            _, left, right, first, second, merged = heappop(agenda)
            if flat[left] != first or flat[right] != second or after[left] != right:
                continue
            step += 1
            if skips is not None and skips[step - 1]:
                continue
            flat[left], flat[right], after[left] = merged, GONE, after[right]
            if after[left] < size:
                before[after[left]] = left
            for pair in ((before[left], left), (left, after[left])):
                if pair[0] >= 0 and pair[1] < size and (found := entry(*pair)):
                    heappush(agenda, found)
        return np.array(flat, symbols.dtype)

    def _reconsider(self, symbols, merged, ranks, left: np.ndarray, right: np.ndarray) -> None:
        """Put the pairs of these places on the agenda again; -1 stands for a row's end."""
        merged[left] = found = self.candidates(symbols[left], np.where(right >= 0, symbols[right], -1))
        ranks[left] = self._ranked(found)

    def encode(self, texts: pa.Array, seed: int, dropout: float, documents: np.ndarray | None = None) -> pa.Array:
        """Piece ids of each text; null for null.  Texts with different `documents` keys (int64) vary differently."""
        documents = np.zeros(len(texts), np.int64) if documents is None else documents
        documents = mix(documents.astype(np.int64).view(np.uint64) ^ mix(np.array([seed % 2**64], np.uint64)))
        data, offsets = text_buffers(texts)
        parts, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for rows in blocks(offsets, BLOCK_BYTES):
            ids, sizes = self._encode_block(data, offsets[rows.start:rows.stop + 1], documents[rows], dropout)
            parts.append(ids)
            counts.append(sizes)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)), mask=texts.is_null()) \
            if texts.null_count else pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))

    def _encode_block(self, data: np.ndarray, bounds: np.ndarray, documents: np.ndarray, dropout: float):
        codes, first = _characters(data, bounds)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
        # words begin where no piece can reach across
        group = self.groups[codes]
        begins = np.concatenate([[True], ~self.joined[group[:-1], group[1:]]])
        begins[first[:-1][first[:-1] < len(codes)]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.concatenate([starts, [len(codes)]]))
        text = np.searchsorted(first, starts, side="right") - 1
        keys = mix(documents[text] + (starts - first[text]).astype(np.uint64))
        _, chosen, word = np.unique(_run_hashes(codes, starts, lengths), return_index=True, return_inverse=True)
        ids, sizes, merges = self._encode_words(codes, starts[chosen], lengths[chosen], keys[chosen], 0.0)
        varied = np.flatnonzero(_skips_any(keys, merges[word], dropout)) if dropout else []
        if len(varied):
            own, own_sizes, _ = self._encode_words(codes, starts[varied], lengths[varied], keys[varied], dropout)
            word[varied] = len(sizes) + np.arange(len(varied))
            ids, sizes = np.concatenate([ids, own]), np.concatenate([sizes, own_sizes])
        begin = np.cumsum(sizes) - sizes
        counts = sizes[word]
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin[word], counts)
        per_text = np.bincount(text, counts, minlength=len(bounds) - 1).astype(np.int64)
        return ids[at], per_text

    def _encode_words(self, codes, starts, lengths, keys, dropout: float):
        """Pieces of words, one after the other, the number that each has, and the merges made in each."""
        symbols, owners = [], []
        for length in np.unique(lengths):
            group = np.flatnonzero(lengths == length)
            letters = codes[starts[group][:, None] + np.arange(length)]
            start = self.characters[np.minimum(letters, 0x10FFFF)]
            unknown = start < 0
            start = np.where(unknown, -3 - letters.astype(np.int64), start)
            found = self.merge(start.astype(np.int32), keys[group], dropout)
            kept = found != GONE
            symbols.append(found[kept])
            owners.append(np.repeat(group, kept.sum(axis=1)))
        symbols, owners = map(np.concatenate, (symbols, owners))
        order = np.argsort(owners, kind="stable")
        symbols, owners = symbols[order], owners[order]
        merges = lengths - np.bincount(owners, minlength=len(starts))
        if (symbols < 0).any():
            spelled = {s: self.byte_pieces[list(_character_bytes(-3 - s))]
                       for s in np.unique(symbols[symbols < 0]).tolist()}
            sizes = np.ones(len(symbols), np.int64)
            for symbol, found in spelled.items():
                sizes[symbols == symbol] = len(found)
            whole, owners = np.repeat(symbols, sizes), np.repeat(owners, sizes)
            nth = np.arange(len(whole)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            symbols = whole.copy()
            for symbol, found in spelled.items():
                here = whole == symbol
                symbols[here] = found[nth[here]]
        return symbols.astype(np.int32), np.bincount(owners, minlength=len(starts)), merges

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that the pieces were made from; null for null."""
        sizes = np.array([len(t) for t in self.texts])
        letters, begin = np.frombuffer(b"".join(self.texts), np.uint8), np.cumsum(sizes) - sizes
        found = []
        offsets = np.asarray(ids.offsets)
        values = np.asarray(ids.values)
        for rows in blocks(offsets.astype(np.int64), BLOCK_BYTES // 4):
            own = values[offsets[rows.start]:offsets[rows.stop]]
            ends = np.concatenate([[0], np.cumsum(sizes[own])])
            at = np.arange(ends[-1]) + np.repeat(begin[own] - ends[:-1], sizes[own])
            text, bounds = letters[at], ends[offsets[rows.start:rows.stop + 1] - offsets[rows.start]]
            # each text's leading space was added for encoding
            starts = np.minimum(bounds[:-1] + 1, bounds[1:])
            keep = np.ones(len(text), bool)
            keep[bounds[:-1][bounds[:-1] < bounds[1:]]] = False
            lengths = np.concatenate([[0], np.cumsum(bounds[1:] - starts)]).astype(np.int64)
            found.append(pa.Array.from_buffers(pa.large_string(), len(starts), [
                None, pa.py_buffer(lengths), pa.py_buffer(text[keep])]))
        texts = pa.concat_arrays(found).cast(pa.string()) if found else pa.array([], pa.string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def _character_bytes(code: int) -> bytes:
    return SPACE.encode() if code == _PLAIN_BLOCK else chr(code).encode()


def _characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of texts, each with a leading space, and where each text begins."""
    block = data[bounds[0]:bounds[-1]]
    codes = np.frombuffer(block.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    leads = np.concatenate([[0], np.cumsum((block & 0xC0) != 0x80)])
    first = leads[bounds - bounds[0]]
    codes = np.where(codes == ord(SPACE), np.uint32(_PLAIN_BLOCK), codes)
    codes = np.where(codes == 32, np.uint32(ord(SPACE)), codes)
    some = np.flatnonzero(np.diff(first))
    codes = np.insert(codes, first[some], ord(SPACE))
    return codes, first + np.concatenate([[0], np.cumsum(np.diff(first) > 0)])


def _run_hashes(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    live, k = np.arange(len(starts)), 0
    while len(live):
        total[live] = mix(total[live] * np.uint64(31) + codes[starts[live] + k] + np.uint64(1))
        k += 1
        live = live[lengths[live] > k]
    return total


def encode_pieces(vocabulary: Vocabulary, seed: int = 1, dropout: float = DROPOUT) -> "callable":
    """A column function: document key (bigint, not null) and text to piece ids.

    Null texts stay null, an empty text has no pieces.
    """
    @F.arrow_udf("array<int>")
    def encode(documents: pa.Array, texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts, seed, dropout, np.asarray(documents))
    return encode


def decode_pieces(vocabulary: Vocabulary) -> "callable":
    """A column function: piece ids to text."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)
    return decode


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's pieces under dropout, and whether they decode to its text."""
    frames.ready(spark)
    return encoded(frames.read(spark, data_dir, "documents"), Vocabulary.load(model_file or default_model_file()))


def encoded(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    ids = documents.select("doc_id", "text", encode_pieces(vocabulary)(F.xxhash64("doc_id"), "text").alias("pieces"))
    return ids.select("doc_id", F.size("pieces").alias("n_pieces"),
                      decode_pieces(vocabulary)("pieces").eqNullSafe(F.col("text")).alias("decodes"), "pieces")
