"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has one encoding, so one last token.  It is
found among the tokens that end there (an automaton lists them, the longest
first): the one that byte-pair merges would leave beside the last token of
what precedes it.  Following the last tokens back from the end gives the ids.
The work grows in line with the length of a piece, however long it is.  Many
pieces take each step together.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from stockbook.llm.hashing import gathered, mix, slabs

PART_CHARS, PIECES_AT_ONCE = 1 << 18, 1 << 16
HELD_IDS, PAIR_BITS, NEVER = 1 << 19, 20, 1 << 62
ENCODED, DECODED = "doc_id long, ids array<int>", "doc_id long, ids array<int>, text string"


def _byte_letters() -> dict[str, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


def _split_pattern(letter: str = r"\p{L}", digit: str = r"\p{N}", sign: str = r"[^\s\p{L}\p{N}]") -> regex.Pattern:
    """Contractions, words, numbers, signs and white space, as byte-level tokenizers cut texts."""
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{sign}+|\s+(?!\S)|\s+", regex.V1)


def _late_letters() -> list[str]:
    """Letters and digits that the `tokenizers` library takes for signs, as its character table is older than that of `regex`.

    Python's own table is older still, so only characters unknown to it need a look.
    """
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x80, sys.maxunicode + 1))))
    new, cut = [c for c in letters if unicodedata.category(c) == "Cn"], ByteLevel(add_prefix_space=False)
    return [c for c in new if len(cut.pre_tokenize_str(f"!{c}")) == 1]


class Endings:
    """An Aho-Corasick automaton in arrays: the tokens that end at each letter of a text, the longest first."""

    def __init__(self, tokens: dict[bytes, int], size: int) -> None:
        children: dict[int, int] = {}
        final = {}
        for word, token in tokens.items():
            node = 0
            for letter in word:
                node = children.setdefault(node << 8 | letter, len(children) + 1)
            final[node] = token
        ways = np.array([*children.items()], np.int64).reshape(-1, 2)
        parents, letters, nodes = ways[:, 0] >> 8, ways[:, 0] & 255, ways[:, 1]
        #: Where each letter leads from each state; the longest token that ends there; and for each token the next shorter one.
        self.steps = np.zeros((len(nodes) + 1, 256), np.int32)
        self.longest, self.shorter = np.full(len(nodes) + 1, -1, np.int64), np.full(size, -1, np.int64)
        held = np.full(len(nodes) + 1, -1, np.int64)
        held[list(final)] = list(final.values())
        level, fallback = parents == 0, np.zeros(len(nodes) + 1, np.int64)
        while level.any():
            parent, letter, node = parents[level], letters[level], nodes[level]
            back = np.where(parent == 0, 0, self.steps[fallback[parent], letter])
            self.steps[parent, letter] = node
            fallback[node] = back
            is_token = held[node] >= 0
            self.shorter[held[node[is_token]]] = self.longest[back[is_token]]
            self.longest[node] = np.where(is_token, held[node], self.longest[back])
            self.steps[node] = self.steps[back]
            reached = np.zeros(len(nodes) + 1, bool)
            reached[node] = True
            level = reached[parents]


class Tokens:
    """The tokens of one byte-level vocabulary: their letters (one for each byte), merges, and ids to texts."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        model, cut = held["model"], held["pre_tokenizer"] or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        odd = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model["type"] != "BPE" or not plain or held["normalizer"] or any(model.get(k) for k in odd):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if any(t[k] for t in held["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path} has added tokens that match more than their own text")
        letters = str.maketrans(_byte_letters())
        self.specials = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.ids = {word.translate(letters): i for word, i in model["vocab"].items() if word not in self.specials}
        self.merges = [(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.merges = [(a.translate(letters), b.translate(letters)) for a, b in self.merges]
        words = {i: word.encode("latin-1") for word, i in self.ids.items()} | {i: content.encode() for content, i in self.specials.items()}
        held_bytes = [words.get(i, b"") for i in range(max(words) + 1)]
        self.bytes, self.ends = np.frombuffer(b"".join(held_bytes), np.uint8), np.cumsum([len(w) for w in held_bytes], dtype=np.int64)
        self.begins = self.ends - [len(w) for w in held_bytes]

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; bytes that are no UTF-8 become U+FFFD, a null list a null text."""
        offsets = ids.offsets.to_numpy()
        flat, offsets = ids.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]
        data, sizes = gathered(self.bytes, self.begins[flat], self.ends[flat]), np.append(0, np.cumsum((self.ends - self.begins)[flat]))
        ends = pa.py_buffer(sizes[offsets].astype(np.int64))
        held = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, ends, pa.py_buffer(data)])
        try:
            found = held.cast(pa.large_string())
        except pa.ArrowInvalid:
            found = pa.array([t.as_py().decode("utf-8", "replace") for t in held], pa.large_string())
        return (pc.if_else(ids.is_valid(), found, None) if ids.null_count else found).cast(pa.string())


class BytePairs:
    """Which tokens make up a piece of text."""

    def __init__(self, vocabulary: Tokens) -> None:
        ids, self.specials = vocabulary.ids, vocabulary.specials
        rank: dict[tuple[int, int], int] = {}
        #: Per token the rank of the merge that makes it, and its two halves.
        made: dict[int, tuple[int, int, int]] = {}
        for place, (left, right) in enumerate(vocabulary.merges):
            pair, whole = (ids[left], ids[right]), ids[left + right]
            if whole in made:
                raise ValueError(f"token {whole} is made in two ways")
            rank[pair], made[whole] = place, (place, *pair)
        tokens = max(ids.values()) + 1
        self.sizes, self.merges = np.zeros(tokens, np.int64), np.full((tokens, 3), -1, np.int64)
        for word, i in ids.items():
            self.sizes[i], self.merges[i] = len(word), made.get(i, (-1, i, i))
        pairs = np.array([(a << 32 | b, rank) for (a, b), rank in rank.items()] or [(-1, 0)], np.int64)
        self.pairs, self.ranks = pairs[np.argsort(pairs[:, 0])].T
        self.asked, self.fits = np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)
        # A token that merges never leave whole can't be part of an encoding.
        whole = self._stay_apart(self.merges[:, 1], self.merges[:, 2], self.merges[:, 0])
        self.ending = Endings({word.encode("latin-1"): i for word, i in ids.items() if len(word) == 1 or (i in made and whole[i])}, tokens)

    def _stay_apart(self, left: np.ndarray | list[int], right: np.ndarray | list[int], until: int | np.ndarray = NEVER) -> np.ndarray:
        """Which neighbouring tokens stay as they are, as far as merges below rank `until` go?

        Their merges are undone, the latest first.  Whatever then touches at
        the border was there earlier; had it a merge of a lower rank, that
        merge would have come first.  Of equal merges the leftmost comes first.
        """
        left, right = np.array(left, np.int64), np.array(right, np.int64)
        apart, todo, until = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), until, np.int64)
        while len(todo):
            pair = left << 32 | right
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined = (self.pairs[place] == pair) & (self.ranks[place] < until)
            apart[todo[joined]] = False
            of_left, of_right = self.merges[left], self.merges[right]
            go = ~joined & ((of_left[:, 0] >= 0) | (of_right[:, 0] >= 0))
            undo_left = of_left[:, 0] > of_right[:, 0]
            until = np.minimum(until, np.where(undo_left, of_left[:, 0], of_right[:, 0] + 1))[go]
            left, right = np.where(undo_left, of_left[:, 2], left)[go], np.where(undo_left, right, of_right[:, 1])[go]
            todo = todo[go]
        return apart

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs may follow each other in an encoding?  Answers are kept in a table of fixed size."""
        pair = left << 32 | right
        place = (mix(pair.view(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        new = np.flatnonzero(self.asked[place] != pair)
        found = self.fits[place]
        found[new] = self._stay_apart(left[new], right[new])
        # Of pairs that share a place, one must set both the pair and its answer.
        places, first = np.unique(place[new], return_index=True)
        self.asked[places], self.fits[places] = pair[new[first]], found[new[first]]
        return found

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and how many each has.

        The last tokens of all prefixes of one length are found together.
        """
        letters = [piece.encode() for piece in pieces]
        sizes = np.array([len(x) for x in letters], np.int64)
        data, begins = np.frombuffer(b"".join(letters), np.uint8), np.cumsum(np.append(0, sizes + 1))[:-1]
        longest = np.argsort(-sizes, kind="stable")
        first, begin = (np.cumsum(sizes) - sizes)[longest], begins[longest]
        last, state = np.zeros(int((sizes + 1).sum()), np.int64), np.zeros(len(pieces), np.int64)
        reaching = np.searchsorted(-sizes[longest], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        for length, n in enumerate(reaching.tolist(), 1):
            state = self.ending.steps[state[:n], data[first[:n] + (length - 1)]]
            todo, token = begin[:n], self.ending.longest[state]
            while len(todo):
                start = length - self.sizes[token]
                fits = (start == 0) | self._fit(last[todo + start], token)
                last[todo[fits] + length] = token[fits]
                todo, token = todo[~fits], self.ending.shorter[token[~fits]]
        used, at, begin = np.zeros(len(last), bool), (begins + sizes)[sizes > 0], begins[sizes > 0]
        while len(at):
            used[at] = True
            at = at - self.sizes[last[at]]
            at, begin = at[at > begin], begin[at > begin]
        count = np.cumsum(used)
        return last[used].astype(np.int32), count[begins + sizes] - count[begins]

class _Pieces(dict):
    """Numbers of the pieces met so far, and where their ids lie; new pieces are encoded together."""

    def __init__(self, vocabulary: BytePairs) -> None:
        self.vocabulary, self.new = vocabulary, []
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number

    def encode_new(self) -> None:
        specials = self.vocabulary.specials
        ids, sizes = self.vocabulary.encode(["" if piece in specials else piece for piece in self.new])
        for place in (i for i, piece in enumerate(self.new) if piece in specials):
            ids, sizes[place] = np.insert(ids, sizes[:place].sum(), specials[self.new[place]]), 1
        self.ids, self.ends = np.append(self.ids, ids.astype(np.int32)), np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.new.clear()


class Encoder:
    """Whole texts to ids."""

    def __init__(self, vocabulary: BytePairs) -> None:
        self.vocabulary, self.pieces = vocabulary, _Pieces(vocabulary)
        self.late, self.cut = frozenset(_late_letters()), _split_pattern()
        self.gap = regex.compile(r"(?<=\S)(?=\s)")
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts; white space starts a piece, so a cut before it changes none."""
        at = 0
        while len(text) - at > PART_CHARS and (gap := self.gap.search(text, at + PART_CHARS)):
            yield text[at : gap.start()]
            at = gap.start()
        yield text[at:]

    @cached_property
    def cut_late(self) -> regex.Pattern:
        codes = set(map(ord, self.late))
        starts, ends = (sorted(c for c in codes if c + step not in codes) for step in (-1, 1))
        late = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends, strict=True))
        return _split_pattern(rf"[\p{{L}}--[{late}]]", rf"[\p{{N}}--[{late}]]", rf"[[^\s\p{{L}}\p{{N}}][{late}]]")

    def cut_up(self, text: str) -> list[str]:
        """The pieces that are encoded on their own; together they are the text."""
        return (self.cut if text.isascii() or self.late.isdisjoint(text) else self.cut_late).findall(text)

    def _numbers(self, text: str) -> Iterator[np.ndarray]:
        """The numbers of a text's pieces, part by part."""
        for section in self.special.split(text) if self.special else [text]:
            for part in [section] if section in self.vocabulary.specials else self._parts(section):
                pieces = [part] if part in self.vocabulary.specials else self.cut_up(part)
                yield np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces))

    def __call__(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        found, sizes, waiting, amount = [np.zeros(0, np.int32)], [], [], 0

        def flush() -> None:
            nonlocal amount
            self.pieces.encode_new()
            numbers = np.concatenate([np.zeros(0, np.int64), *waiting])
            begins, ends = self.pieces.ends[numbers], self.pieces.ends[numbers + 1]
            found.append(gathered(self.pieces.ids, begins, ends))
            lengths = np.append(0, np.cumsum(ends - begins))
            borders = np.cumsum([0, *map(len, waiting)])
            for text, size in zip(owners, np.diff(lengths[borders]), strict=True):
                sizes[text] += int(size)
            waiting.clear()
            owners.clear()
            amount = 0
            if len(self.pieces.ids) > HELD_IDS:
                self.pieces = _Pieces(self.vocabulary)

        owners: list[int] = []
        for text in texts:
            sizes.append(0)
            for numbers in self._numbers(text):
                waiting.append(numbers)
                owners.append(len(sizes) - 1)
                amount += len(numbers)
                if amount > PIECES_AT_ONCE:
                    flush()
        flush()
        return np.concatenate(found), np.array(sizes, np.int64)


@cache
def vocabulary_of(path: str) -> Tokens:
    return Tokens(path)


@cache
def encoder_of(path: str) -> Encoder:
    return Encoder(BytePairs(vocabulary_of(path)))


def in_slabs(batches: Iterator[pa.RecordBatch], name: str, size: Callable[[pa.Array], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The rows in smaller batches, so that what is made of them takes little memory at a time."""
    for batch in batches:
        for first, last in slabs(np.append(0, np.cumsum(size(batch[name]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)))):
            yield batch.slice(first, last - first)


def encode_texts(docs: DataFrame, tokenizer_path: str, round_trip: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and ids: every whole text in the ids of a byte-level tokenizer file.

    The ids are those of the `tokenizers` library without special tokens
    around them; where a special token's own text turns up, it becomes that
    token.  With `round_trip` a column text holds what the ids decode to.

    A null text counts as empty and has no ids.  Rows keep their number; ids
    may be null or repeated; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_path)
        for batch in in_slabs(batches, "text", pc.binary_length):
            ids, sizes = encoder(text.as_py() or "" for text in batch["text"])
            held = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
            decoded = {"text": vocabulary_of(tokenizer_path).texts(held)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": held} | decoded)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, DECODED if round_trip else ENCODED)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the text that each list of ids stands for, special tokens included; a null list gives a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(tokenizer_path)
        for batch in in_slabs(batches, "ids", pc.list_value_length):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": vocabulary.texts(batch["ids"])})

    return encoded.select("doc_id", "ids").mapInArrow(decode, DECODED)
