"""Byte-level BPE encoding and decoding: propose tokens greedily, verify pairs, merge only where that fails."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this kind split text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for texts that are all ASCII, where it is faster.
ASCII_WORDS = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)
NEVER = np.int64(1 << 31)
#: Stands between words while they are matched; UTF-8 never has this byte.
BORDER = b"\xff"
#: Words up to so many bytes are merged together, longer ones each by a queue.
SHORT_WORD = 48
#: Encoded words are remembered up to this number, then forgotten.
WORDS_REMEMBERED = 50_000
CHARACTERS_AT_ONCE = 1 << 17


def byte_of_character() -> dict[str, int]:
    """The vocabulary's spelling of bytes: printable Latin-1 stands for itself, the rest follows from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class ByteBpe:
    """A vocabulary; ``rank``, ``left`` and ``right`` tell when and from what a token is merged.

    ``rank`` is -1 for single bytes. ``pairs`` are the mergeable pairs as sorted
    numbers, with their ranks in ``pair_ranks`` and results in ``pair_tokens``.
    """
    spelling: list[bytes]
    special: dict[str, int]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pair_tokens: np.ndarray
    merges: dict[tuple[int, int], tuple[int, int]] = field(default_factory=dict)
    token_of: dict[bytes, int] = field(default_factory=dict)
    token_of_byte: np.ndarray | None = None
    rank_order: np.ndarray | None = None
    matcher: ahocorasick.Automaton | None = None
    known: dict[str, bytes] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"merges": {}, "token_of": {}, "matcher": None, "known": {}}

    def prepare(self) -> None:
        """Fill the lookup tables, once in each process that encodes."""
        if self.token_of:
            return
        split = [divmod(int(p), len(self.rank)) for p in self.pairs]
        self.merges = dict(zip(split, zip(self.pair_ranks.tolist(), self.pair_tokens.tolist())))
        whole = self.rank < 0
        merged = np.flatnonzero(self.rank >= 0)
        # A token that its own bytes don't merge into can't occur; it would need a merge after its last one.
        merged = merged[np.argsort(self.rank[merged])]
        sound = self.compatible(self.left[merged], self.right[merged], self.rank[merged])
        for token, ok in zip(merged.tolist(), sound.tolist()):
            whole[token] = ok and whole[self.left[token]] and whole[self.right[token]]
        self.matcher = ahocorasick.Automaton()
        for token in np.flatnonzero(whole).tolist():
            if (word := self.spelling[token]) and token not in self.special.values():
                self.token_of[word] = token
                if word != BORDER:
                    self.matcher.add_word(word.decode("latin-1"), token)
        self.matcher.make_automaton()
        self.token_of_byte = np.array([self.token_of[bytes([b])] for b in range(256)])
        self.rank_order = np.argsort(self.pair_ranks)

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a * len(self.rank) + b
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging leaves the tokens a and b side by side, up to the merge ranked ``before``.

        Goes back in time: the part merged last at the border is taken apart
        again, and at each moment no merge across the border may have come first.
        Of equal pairs, the left one is merged first.
        """
        ok, a, b = np.ones(len(a), bool), a.copy(), b.copy()
        gone_a = np.full(len(a), NEVER) if np.isscalar(before) else before.copy()
        gone_b, open_ = gone_a.copy(), np.arange(len(a))
        if not np.isscalar(before):
            gone_b -= 1  # the pair's own merge at this rank is no conflict
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self.pair_rank(x, y)
            clash = (rank < gone_a[open_]) & (rank <= gone_b[open_]) & (rank != NEVER)
            ok[open_[clash]] = False
            later = self.rank[x] > self.rank[y]
            open_, later = (v[~clash & ((self.rank[x] >= 0) | (self.rank[y] >= 0))] for v in (open_, later))
            one, two = open_[later], open_[~later]
            gone_a[one], a[one] = self.rank[a[one]], self.right[a[one]]
            gone_b[two], b[two] = self.rank[b[two]], self.left[b[two]]
        return ok

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by greedy longest match, and the number of the word each belongs to."""
        found = self.matcher.iter_long((BORDER.join(words) + BORDER).decode("latin-1"))
        last, tokens = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        ends = np.cumsum([len(w) + 1 for w in words])
        return tokens, np.searchsorted(ends, last, side="right")

    def merge_together(self, words: list[bytes]) -> list[bytes]:
        """Packed tokens of short words by exact merging: each round makes the next merge of every word."""
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        tokens = self.token_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.append(np.where(owner[1:] == owner[:-1], self.pair_rank(tokens[:-1], tokens[1:]), NEVER), NEVER)
        done = [b""] * len(words)
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least, at = np.divmod(np.minimum.reduceat(rank * len(tokens) + np.arange(len(tokens)), starts), len(tokens))
            ready = least >= NEVER
            if ready.any():
                ends, packed = np.append(starts[1:], len(tokens)), tokens.astype(np.int32).tobytes()
                for word, a, b in zip(owner[starts[ready]].tolist(), (4 * starts[ready]).tolist(), (4 * ends[ready]).tolist()):
                    done[word] = packed[a:b]
            at = at[~ready]
            tokens[at] = self.pair_tokens[self.rank_order[least[~ready]]]
            keep = np.repeat(~ready, np.diff(np.append(starts, len(tokens))))
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            rank[:-1] = np.where(keep[1:], rank[:-1], NEVER)
            tokens, owner, rank = tokens[keep], owner[keep], rank[keep]
            for i in (at, at[at > 0] - 1):
                inner = i[(i + 1 < len(tokens)) & (owner[i] == owner[np.minimum(i + 1, len(tokens) - 1)])] if len(i) else i
                rank[i] = NEVER
                rank[inner] = self.pair_rank(tokens[inner], tokens[inner + 1])
        return done

    def merge(self, word: bytes) -> list[int]:
        """Tokens by exact merging, the lowest rank first and from left to right."""
        tokens = [self.token_of[word[i:i + 1]] for i in range(len(word))]
        after = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        queue = [(self.merges[pair][0], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(word) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(word) and (found := (tokens[k], tokens[after[k]])) in self.merges:
                    heapq.heappush(queue, (self.merges[found][0], k, found))
        return [t for t in tokens if t >= 0]

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet; only those with an incompatible pair are merged exactly."""
        words = list(words)
        if not words:
            return
        raw = [w.encode() for w in words]
        tokens, owner = self.propose(raw)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, at = np.unique(tokens[inner] * len(self.rank) + tokens[inner + 1], return_inverse=True)
        wrong = np.zeros(len(words), bool)
        wrong[owner[inner[~self.compatible(*np.divmod(pairs, len(self.rank)))[at]]]] = True
        packed, ends = tokens.astype(np.int32).tobytes(), (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        self.known.update(zip(words, [packed[a:b] for a, b in zip([0, *ends], ends)]))
        wrong = np.flatnonzero(wrong).tolist()
        short = [i for i in wrong if len(raw[i]) <= SHORT_WORD]
        self.known.update(zip([words[i] for i in short], self.merge_together([raw[i] for i in short])))
        for i in wrong:
            if len(raw[i]) > SHORT_WORD:
                self.known[words[i]] = np.array(self.merge(raw[i]), np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        self.prepare()
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        split = [(ASCII_WORDS if t.isascii() else WORDS).findall(t) for t in texts]
        self.learn(set().union(*split) - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def encode_with_specials(self, texts: list[str]) -> list[np.ndarray]:
        """As ``encode``, but the strings of special tokens in a text become those tokens."""
        if not self.special or not any(s in t for t in texts for s in self.special):
            return self.encode(texts)
        border = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        parts = [border.split(t) for t in texts]
        plain = iter(self.encode([p for ps in parts for p in ps[::2]]))
        return [np.concatenate([next(plain) if i % 2 == 0 else np.array([self.special[p]], np.int32)
                                for i, p in enumerate(ps)]) for ps in parts]

    def decode(self, tokens: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        known = tokens[(tokens >= 0) & (tokens < len(self.spelling))].tolist()
        return b"".join(map(self.spelling.__getitem__, known)).decode("utf-8", "replace")


def load_byte_bpe(path: str) -> ByteBpe:
    """Read a ``tokenizer.json`` file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, splitter = content["model"], content["pre_tokenizer"]
    if (model["type"], splitter["type"], splitter["add_prefix_space"]) != ("BPE", "ByteLevel", False) \
            or content["normalizer"] or model["dropout"] or model.get("ignore_merges"):
        raise ValueError(f"{path} holds no plain byte-level BPE model")
    byte, vocabulary = byte_of_character(), model["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    size = 1 + max([*vocabulary.values(), *special.values()])
    spelling = [b""] * size
    for word, token in vocabulary.items():
        spelling[token] = bytes(byte[c] for c in word)
    for word, token in special.items():
        spelling[token] = word.encode()
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    left, right, made = (np.array([vocabulary[w] for w in words], np.int64) for words in
                         ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
    if len(set(made.tolist())) != len(made):
        raise ValueError(f"{path} merges several pairs into one token")
    ranks = np.arange(len(merges))
    rank, lefts, rights = (np.full(size, -1, np.int64) for _ in range(3))
    rank[made], lefts[made], rights[made] = ranks, left, right
    for token in special.values():
        spelling[token], rank[token] = spelling[token], -1
    order = np.argsort(left * size + right)
    return ByteBpe(spelling, special, rank, lefts, rights, (left * size + right)[order], ranks[order], made[order])


def encode_text(text: str, bpe: ByteBpe) -> Column:
    """Token ids of a text column; null and empty texts have none."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_encode_in_parts(texts, bpe), dtype=object)
    return encode(F.coalesce(text, F.lit("")))


def decode_tokens(tokens: str, bpe: ByteBpe) -> Column:
    """The text of a column of token ids; null gives null."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else bpe.decode(t) for t in ids], dtype=object)
    return decode(F.col(tokens))


def encode_and_decode(text: str, bpe: ByteBpe) -> Column:
    """struct(ids, decoded): token ids of a text column and the text they give, in one pass."""
    @F.pandas_udf("ids array<int>, decoded string")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        ids = _encode_in_parts(texts, bpe)
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(bpe.decode, ids), dtype=object)})
    return there_and_back(F.coalesce(text, F.lit("")))


def _encode_in_parts(texts: pd.Series, bpe: ByteBpe) -> list[np.ndarray]:
    out, part, size = [], [], 0
    for value in texts:
        part.append(value)
        size += len(value)
        if size >= CHARACTERS_AT_ONCE:
            out += bpe.encode_with_specials(part)
            part, size = [], 0
    return out + bpe.encode_with_specials(part)
