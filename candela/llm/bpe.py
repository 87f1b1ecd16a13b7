"""Byte-pair encoding and decoding by speculation and verification.

A greedy longest match proposes the tokens of every distinct word.  A token
sequence is the true encoding exactly when no merge rule would ever have
joined symbols across one of its boundaries, so one vectorised test of all
adjacent token pairs tells which proposals stand.  Only the words that fail
go through exact merging, itself vectorised over all of them.

The vocabulary is a tokenizer file with byte-level symbols, a word-end mark
and the split pattern of CLIP-style tokenizers; results equal those of the
``tokenizers`` library without special tokens added.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from candela.llm.batches import add_text_columns, binary_array, buffer_of, release_memory, words_of

NEVER = np.int64(1) << 40
#: Below this code point letters are already in composed form, and lower case
#: and letter classes are the same in every Unicode version.
LATIN = 0x240
RULE_SLOT_BITS = 19
#: Pairs whose verdict a worker remembers before it starts afresh.
KNOWN_PAIRS = 4_000_000


def _byte_letters() -> dict[str, int]:
    """Byte-level alphabet: printable bytes stand for themselves, the others for letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BpeCodec:
    """Encodes and decodes Arrow arrays of texts with one tokenizer file's content."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        special_ids = {i: token for token, i in self._special.items()}
        # the library only normalises and splits, so it needs no vocabulary of its own
        bare = spec["model"] | {"vocab": {}, "merges": [], "unk_token": None}
        self._library = Tokenizer.from_str(json.dumps(spec | {"model": bare, "added_tokens": [], "post_processor": None}))
        size = max([*vocab.values(), *special_ids]) + 1
        names = [""] * size
        for token, i in vocab.items():
            names[i] = token
        for i, token in special_ids.items():
            names[i] = token
        self._names = pa.array([n + " " for n in names], pa.string())

        letters = _byte_letters()
        self._symbol = np.zeros(512, np.int32)  # byte, plus 256 for the last byte of a word
        for letter, byte in letters.items():
            self._symbol[byte], self._symbol[byte + 256] = vocab[letter], vocab[letter + end]
        self._left, self._right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self._rank = np.full(size, -1, np.int64)
        rule_keys, made = np.empty(len(merges), np.int64), np.empty(len(merges), np.int64)
        for rank, (a, b) in enumerate(merges):
            whole, x, y = vocab[a + b], vocab[a], vocab[b]
            self._left[whole], self._right[whole], self._rank[whole] = x, y, rank
            rule_keys[rank], made[rank] = x << 20 | y, whole
        self._made = np.append(made, 0)
        self._slots = np.full(1 << RULE_SLOT_BITS, -1, np.int64)
        self._slot_rank = np.full(1 << RULE_SLOT_BITS, NEVER)
        left = np.arange(len(merges))
        slot = self._slot(rule_keys)
        while len(left):  # rules whose slot is taken move on by one
            _, first = np.unique(slot, return_index=True)
            first = first[self._slots[slot[first]] < 0]
            self._slots[slot[first]], self._slot_rank[slot[first]] = rule_keys[left[first]], left[first]
            stay = np.ones(len(left), bool)
            stay[first] = False
            left, slot = left[stay], (slot[stay] + 1) & (len(self._slots) - 1)

        ids = np.array(sorted(vocab.values()))
        spelled = [self._spell(names[i], letters, end) for i in ids]
        self._length = np.zeros(size, np.int64)
        self._length[ids] = [len(s) for s in spelled]
        flat = np.concatenate(spelled)
        starts = np.concatenate(([0], np.cumsum(self._length[ids])))
        _, counts = self._merge(self._symbol[flat], starts)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, s, n in zip(ids.tolist(), spelled, counts.tolist()):
            if n == 1:  # tokens that their own spelling leads to
                self._automaton.add_word((s + 0x100).astype("<u4").tobytes().decode("utf-32-le"), i)
        self._automaton.make_automaton()
        self._pairs, self._verdicts = np.zeros(0, np.int64), np.zeros(0, bool)

        points = [chr(c) for c in range(LATIN)]
        self._class = np.array([1 if c.isalpha() else 2 if c.isnumeric() else 3 for c in points], np.int8)

    @staticmethod
    def _spell(token: str, letters: dict[str, int], end: str) -> np.ndarray:
        last = token.endswith(end) and len(token) > len(end)
        out = np.array([letters[c] for c in (token[: -len(end)] if last else token)], np.int64)
        out[-1] += 256 * last
        return out

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - RULE_SLOT_BITS)).astype(np.int64)

    def _rules(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge rule of each pair, ``NEVER`` without one."""
        keys = a.astype(np.int64) << 20 | b
        slot = self._slot(keys)
        held = self._slots[slot]
        rank = np.where(held == keys, self._slot_rank[slot], NEVER)
        rows = np.flatnonzero((held != keys) & (held >= 0))
        while len(rows):
            slot = (slot[rows] if len(slot) == len(keys) else slot) + 1 & (len(self._slots) - 1)
            held, own = self._slots[slot], keys[rows]
            found = held == own
            rank[rows[found]] = self._slot_rank[slot[found]]
            on = ~found & (held >= 0)
            rows, slot = rows[on], slot[on]
        return rank

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words at once: tokens and their number for each word.

        Every round applies the lowest-ranked rule of each word to all its
        places, from the left, so the rounds are bounded by the rules a word uses.
        """
        counts = np.zeros(len(starts) - 1, np.int64)
        word = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
        place = np.arange(len(symbols), dtype=np.int32)
        done_at, done_token = [place[:0]], [symbols[:0]]
        rank = np.append(self._rules(symbols[:-1], symbols[1:]), NEVER)[: len(symbols)]
        rank[np.flatnonzero(word[1:] != word[:-1])] = NEVER
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            still = lowest < NEVER
            if not still.all():
                counts[word[first]] += np.where(still[first], 0, sizes)
                done_at.append(place[~still]), done_token.append(symbols[~still])
                symbols, word, place, rank, lowest = (v[still] for v in (symbols, word, place, rank, lowest))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # in a run of overlapping hits (one symbol repeated) every other one counts
            index = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) > 1), index, 0))
            hit = hit[(index - run) % 2 == 0]
            symbols[hit] = self._made[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            rank[hit] = rank[hit + 1]  # NEVER at a word's end
            now = np.cumsum(keep)[hit] - 1
            symbols, word, place, rank = symbols[keep], word[keep], place[keep], rank[keep]
            joined = word[1:] == word[:-1]
            right = now[np.append(joined, False)[now]]
            rank[right] = self._rules(symbols[right], symbols[right + 1])
            left = now[np.append(False, joined)[now]] - 1
            rank[left] = self._rules(symbols[left], symbols[left + 1])
        order = np.argsort(np.concatenate(done_at), kind="stable")
        return np.concatenate(done_token)[order], counts

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their joint text is merged.

        Undoes the merges that made both tokens, latest first, and looks at
        each pair of symbols that once met at the boundary: a rule that joins
        them before either went into a larger symbol breaks the pair.
        """
        fine = np.ones(len(a), bool)
        rows, x, y = np.arange(len(a)), a, b
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            rank = self._rules(x, y)
            joined = (rank < x_until) & (rank <= y_until) & (rank < NEVER)
            fine[rows[joined]] = False
            made_x, made_y = self._rank[x], self._rank[y]
            undo_x = made_x > made_y
            go = ~joined & ((made_x >= 0) | (made_y >= 0))
            x_until, y_until = np.where(undo_x, made_x, x_until), np.where(undo_x, y_until, made_y)
            x, y = np.where(undo_x, self._right[x], x), np.where(undo_x, y, self._left[y])
            rows, x, y, x_until, y_until = rows[go], x[go], y[go], x_until[go], y_until[go]
        return fine

    def _pairs_stand(self, keys: np.ndarray) -> np.ndarray:
        """Verdicts for pairs ``a << 20 | b``, remembering those already tested."""
        if len(self._pairs) > KNOWN_PAIRS:
            self._pairs, self._verdicts = np.zeros(0, np.int64), np.zeros(0, bool)
        own, back = np.unique(keys, return_inverse=True)
        new = own[~np.isin(own, self._pairs, assume_unique=True)]
        if len(new):
            pairs = np.concatenate((self._pairs, new))
            verdicts = np.concatenate((self._verdicts, self._compatible(new >> 20, new & 0xFFFFF)))
            order = np.argsort(pairs, kind="stable")
            self._pairs, self._verdicts = pairs[order], verdicts[order]
        return self._verdicts[np.searchsorted(self._pairs, own)][back]

    def _encode_pieces(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of pieces given as bytes (plus 256 on the last one of each), and their number for each piece."""
        if not len(symbols):
            return np.zeros(0, np.int64), np.zeros(len(starts) - 1, np.int64)
        spelled = (symbols + 0x100).astype("<u4").tobytes().decode("utf-32-le")
        tokens = np.array([t for _, t in self._automaton.iter_long(spelled)], np.int64)
        begins = np.cumsum(self._length[tokens]) - self._length[tokens]
        piece = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[begins]
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        stands = self._pairs_stand(tokens[inside] << 20 | tokens[inside + 1])
        failed = np.zeros(len(starts) - 1, bool)
        failed[piece[inside[~stands]]] = True
        counts = np.bincount(piece, minlength=len(starts) - 1)
        if not failed.any():
            return tokens, counts
        sizes = np.diff(starts)
        again, again_counts = self._merge(
            self._symbol[symbols[np.repeat(failed, sizes)]], np.concatenate(([0], np.cumsum(sizes[failed])))
        )
        right = ~failed[piece]
        counts[failed] = again_counts
        out = np.empty(int(counts.sum()), np.int64)
        redone = np.repeat(failed, counts)
        out[redone], out[~redone] = again, tokens[right]
        return out, counts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct words, one after the other, and where each word's tokens start."""
        ends, data = buffer_of(words)
        after = np.append(data[1:], 0)
        odd_byte = (data >= 0xC9) | (data == 0x27)  # beyond Latin; an apostrophe may start a suffix
        odd_byte |= (data == 0xC4) & (after == 0xB0)  # a capital letter that becomes two
        odd_byte |= (data == 0xC2) & ((after == 0x85) | (after == 0xA0))  # white space inside a word
        odd = np.zeros(len(words), bool)
        odd[np.searchsorted(ends, np.flatnonzero(odd_byte), side="right") - 1] = True
        for token in self._special:
            odd |= pc.match_substring(words, token).to_numpy(zero_copy_only=False)

        # plain words: pieces end where the character class changes, and every digit is one
        ends, data = buffer_of(pc.utf8_lower(words.filter(pa.array(~odd))))
        lead = (data & 0xC0) != 0x80
        point = np.where(data < 0x80, data, (data & 0x1F).astype(np.int32) << 6 | np.append(data[1:], 0) & 0x3F)
        at = np.flatnonzero(lead)
        kind = self._class[point[at]]
        new = np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == 2))[: len(at)]
        cut = np.zeros(len(data) + 1, bool)
        cut[at[new]] = cut[ends] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        pieces = binary_array(data, starts, pa.string()).dictionary_encode()
        piece_ends, piece_data = buffer_of(pieces.dictionary)
        symbols = piece_data.astype(np.int32)
        symbols[piece_ends[1:] - 1] += 256
        tokens, counts = self._encode_pieces(symbols, piece_ends)
        by_piece = binary_array(tokens.astype("<u4").view(np.uint8), np.concatenate(([0], np.cumsum(counts) * 4)))
        byte_ends, tokens = buffer_of(by_piece.take(pieces.indices))
        begins = byte_ends[np.searchsorted(starts, ends)] // 4
        tokens = tokens.view("<u4")
        if not odd.any():
            return tokens, begins

        rest = [self._encode_odd(w) for w in words.filter(pa.array(odd)).to_pylist()]
        counts = np.empty(len(words), np.int64)
        counts[~odd], counts[odd] = np.diff(begins), [len(r) for r in rest]
        out = np.empty(int(counts.sum()), np.uint32)
        from_odd = np.repeat(odd, counts)
        out[~from_odd], out[from_odd] = tokens, np.concatenate(rest)
        return out, np.concatenate(([0], np.cumsum(counts)))

    def _encode_odd(self, word: str) -> np.ndarray:
        """Tokens of a word with special tokens, apostrophes or letters beyond Latin.

        The library normalises and splits such words, so letter classes and
        composition are its own; merging is shared with all other words.
        """
        for token in self._special:
            if token in word:
                before, _, after = word.partition(token)
                return np.concatenate((self._encode_odd(before), [self._special[token]], self._encode_odd(after)))
        letters = _letters()
        split = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(word))
        spelled = [np.array([letters[c] for c in piece], np.int64) for piece, _ in split if piece]
        if not spelled:
            return np.zeros(0, np.int64)
        for s in spelled:
            s[-1] += 256
        return self._encode_pieces(np.concatenate(spelled), np.concatenate(([0], np.cumsum([len(s) for s in spelled]))))[0]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text as little-endian unsigned 32-bit integers; null texts have none."""
        starts, codes, words = words_of(texts)
        if not len(words):
            return pa.array([b""] * len(texts), pa.binary())
        tokens, begins = self._encode_words(words)
        by_word = binary_array(tokens.view(np.uint8), begins * 4)
        offsets, data = buffer_of(by_word.take(pa.array(codes)))
        return binary_array(data, offsets[starts])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of every id sequence: the tokens' names with spaces between, as the file names no decoder."""
        offsets, data = buffer_of(ids)
        tokens = data[offsets[0] : offsets[-1]].view("<u4")
        ends, text = buffer_of(self._names.take(pa.array(tokens.astype(np.int32))))
        bounds = ends[(offsets - offsets[0]) // 4]
        joined = binary_array(text, bounds, pa.string())
        return pc.utf8_slice_codeunits(joined, 0, -1)


@lru_cache(1)
def _letters() -> dict[str, int]:
    return _byte_letters()


@lru_cache(2)
def codec(tokenizer_json: str) -> BpeCodec:
    """The codec of a tokenizer file's content, built once in each Python worker."""
    built = BpeCodec(tokenizer_json)
    release_memory()  # the parsed file takes more than the codec
    return built


ENCODED = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
DECODED = T.StructType([T.StructField("decoded", T.StringType())])


def encode_documents(
    docs: DataFrame, tokenizer_json: str, text: str = "text", decode: bool = True, keep_text: bool = True
) -> DataFrame:
    """Documents with their token ids and, with ``decode``, the text those ids decode to.

    ``tokenizer_json`` is the content of a tokenizer file; it travels to the
    executors with the job.  ``token_ids`` holds little-endian unsigned 32-bit
    integers.  A null or empty text has no ids and decodes to an empty text;
    repeated rows are encoded alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = codec(shared.value)
        ids = own.encode(texts)
        counts = pa.array((np.diff(buffer_of(ids)[0]) // 4).astype(np.int64))
        return [ids, counts, own.decode(ids)] if decode else [ids, counts]

    new = T.StructType(ENCODED.fields + (DECODED.fields if decode else []))
    return add_text_columns(docs, text, new, compute, keep_text, slice_bytes=1 << 20)
