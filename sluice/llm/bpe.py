"""Byte-level BPE: propose by longest match, verify pairs, merge only what fails.

A word's encoding is right exactly when every two neighbouring tokens are what
merging their joined bytes gives.  So each new word is first cut greedily into
the longest tokens; one vectorised check then tests all neighbouring pairs of
all new words; and only words with a failing pair are merged rank by rank.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

#: What a character is: white space, a letter, a number or anything else.
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Words that a worker remembers before it starts afresh (about 15 MB).
MOST_KNOWN = 500_000
#: Characters handled at a time, to bound what a worker holds beside its input.
GROUP_CHARS = 500_000
NEVER = np.int64(1) << 40


@functools.lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    everything = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(everything), OTHER, np.uint8)
    for kind, characters in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(characters, everything):
            kinds[slice(*run.span())] = kind
    return kinds


def word_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words start in joined texts, given the code points and where each text starts.

    A word is a run of one kind of character, with one blank before it if there is
    one.  White space before a word gives up its last character, and the endings
    's, 't, 're, 've, 'm, 'll and 'd are words of their own.
    """
    kind = character_kinds()[points]
    first = np.zeros(len(points) + 3, bool)  # of a text; there is room to look two characters ahead
    first[texts], first[len(points)] = True, True
    start = first.copy()
    start[1:len(points)] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind == SPACE) & start[1:len(points) + 1] & ~first[1:len(points) + 1])
    start[last] = True
    start[last[points[last] == ord(" ")] + 1] = False

    ahead = np.r_[points, np.zeros(3, points.dtype)]
    at = np.flatnonzero(start[:len(points)] & (points == ord("'")))
    at = at[~first[at + 1]]
    one, two = ahead[at + 1], np.where(first[at + 2], 0, ahead[at + 2])
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for a, b in ("re", "ve", "ll"):
        size[(one == ord(a)) & (two == ord(b))] = 2
    at, size = at[size > 0], size[size > 0]
    start[at + 1] = False
    start[at + 1 + size] = True
    return np.flatnonzero(start[:len(points)])


def spread(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of integers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from code point 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """Encodes and decodes as the vocabulary file's own library does."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if (model["type"], before.get("type"), before.get("use_regex", True), before.get("add_prefix_space"),
                spec.get("normalizer")) != ("BPE", "ByteLevel", True, False, None):
            raise ValueError("only byte-level BPE without normalisation or prefix space is supported")
        letters = byte_letters()
        vocab = model["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *added.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.bytes_of[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([vocab[t] for t in side], np.int64)
                             for side in ([a for a, _ in merges], [b for _, b in merges],
                                          [a + b for a, b in merges]))
        if len(set(made.tolist())) < len(made):
            raise ValueError("two merges make the same token")
        order = np.arange(len(merges))
        #: Per token: the rank of the merge that makes it (-1: a byte) and its two parts.
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank[made], self.left[made], self.right[made] = order, left, right
        keys = left * size + right
        self.sorted_order = np.argsort(keys)
        self.sorted_keys = keys[self.sorted_order]
        self.made = made

        whole = made[self.compatible(left, right, order)]  # tokens that their own bytes encode to
        self.add_prefix_tree(np.concatenate([self.byte_ids, whole]))
        self.added = {t: np.uint32(i).tobytes() for t, i in added.items()}
        self.added_pattern = re.compile("(%s)" % "|".join(
            re.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None
        self.forget()

    def forget(self) -> None:
        """Empties the store of known words: their sorted hashes, their numbers, and all their ids in one row."""
        self.known, self.numbers = np.zeros(1, np.uint64), np.full(1, -1)  # the first entry stands for none
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def compatible(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge of a rank below ``limit`` crosses from ``left`` to ``right``.

        Undoes the latest merge at the border, again and again.  At each step the
        two tokens there stood side by side until that merge, so a merge of the
        two with a lower rank would have come first.  Of equal ranks the one
        further left comes first.
        """
        fine = np.ones(len(left), bool)
        rows = np.arange(len(left))
        limit = np.full(len(left), NEVER) if limit is None else limit
        while len(rows):
            crossed = self.joined_rank(left, right) < limit
            fine[rows[crossed]] = False
            rank_left, rank_right = self.rank[left], self.rank[right]
            on_left = rank_left > rank_right
            more = ~crossed & (np.maximum(rank_left, rank_right) >= 0)
            limit = np.where(on_left, rank_left, rank_right + 1)[more]
            left, right = (np.where(on_left, self.right[left], left)[more],
                           np.where(on_left, right, self.left[right])[more])
            rows = rows[more]
        return fine

    def add_prefix_tree(self, tokens: np.ndarray) -> None:
        """The tree of all prefixes of ``tokens``, as sorted (node, byte) keys."""
        child: dict[int, int] = {}
        self.token_at = [-1]
        for i in tokens.tolist():
            node = 0
            for byte in self.bytes_of[i]:
                node = child.setdefault(node * 256 + byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = i
        self.token_at = np.array(self.token_at, np.int64)
        self.branches = np.array(sorted(child), np.int64)
        self.children = np.array([child[k] for k in self.branches.tolist()], np.int64)

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each place from the left, for many words side by side.

        Returns all proposed tokens and the number of the word that each is from,
        word by word.
        """
        data = np.frombuffer(b"".join(words) + b" ", np.uint8).astype(np.int64)
        end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        row = np.arange(len(words))
        at = np.r_[0, end[:-1]]
        node, token, after = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64), at
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(row):
            keys = node * 256 + data[at]
            where = np.minimum(np.searchsorted(self.branches, keys), len(self.branches) - 1)
            on = (self.branches[where] == keys) & (at < end)
            node = np.where(on, self.children[where], 0)
            at = np.where(on, at + 1, after)  # where no token goes on, the next one starts
            longer = on & (self.token_at[node] >= 0)
            found.append((row[~on], token[~on]))
            token, after = np.where(longer, self.token_at[node], token), np.where(longer, at, after)
            more = on | (at < end)
            if not more.all():
                row, at, end, node, token, after = (x[more] for x in (row, at, end, node, token, after))
        rows, tokens = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(rows, kind="stable")
        return tokens[order], rows[order]

    def joined_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of two tokens, ``NEVER`` where there is none."""
        keys = left * len(self.rank) + right
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == keys, self.sorted_order[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words side by side, from their bytes on.

        Each step makes every word's merge of lowest rank, wherever in the word it
        applies.  Merges that a new token takes part in have higher ranks than the
        one that made it, so nothing is merged out of turn.  Returns what ``propose`` does.
        """
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            rank = np.full(len(ids), NEVER)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inside] = self.joined_rank(ids[inside], ids[inside + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ended = lowest == NEVER
            done.append((owner[ended], ids[ended]))
            at = np.flatnonzero((rank == lowest) & ~ended)
            # In a run such as "aaaa" a pair overlaps the next one: take every other, from the left.
            first = np.r_[True, np.diff(at) > 1] if len(at) else np.zeros(0, bool)
            at = at[(at - at[first][np.cumsum(first) - 1]) % 2 == 0]
            ids[at] = self.made[rank[at]]
            keep = ~ended
            keep[at + 1] = False
            ids, owner = ids[keep], owner[keep]
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int),) * 2
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in one row, and how many each word has."""
        ids, owner = self.propose(words)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.zeros(len(words), bool)
        failed[owner[inside[~self.compatible(ids[inside], ids[inside + 1])]]] = True
        merged, merged_owner = self.merge([words[i] for i in np.flatnonzero(failed).tolist()])
        keep = ~failed[owner]
        ids = np.concatenate([ids[keep], merged])
        owner = np.concatenate([owner[keep], np.flatnonzero(failed)[merged_owner]])
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if self.added_pattern and any(t in text for t in self.added for text in texts):
            parts = [self.added_pattern.split(t) for t in texts]
            plain = iter(self.encode_plain([x for p in parts for x in p[::2]]))
            return [b"".join(self.added[x] if i % 2 else next(plain) for i, x in enumerate(p)) for p in parts]
        return self.encode_plain(texts)

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """As ``encode``, for texts without added tokens.

        Each different word is encoded once.  Words are told apart by a 64-bit hash.
        """
        text = "".join(texts)
        if not text:
            return [b""] * len(texts)
        if len(self.known) > MOST_KNOWN:
            self.forget()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *map(len, texts)])
        starts = word_starts(points, bounds)
        sizes = np.diff(starts, append=len(points))
        place = np.arange(len(points)) - np.repeat(starts, sizes)
        hashes = np.add.reduceat(spread(points + (place.astype(np.uint64) + np.uint64(1) << np.uint64(21))), starts)
        which, different = pd.factorize(hashes)
        at = np.minimum(np.searchsorted(self.known, different), len(self.known) - 1)
        number = np.where(self.known[at] == different, self.numbers[at], -1)
        new = np.flatnonzero(number < 0)
        if len(new):
            seen = np.zeros(len(different), np.int64)
            seen[which] = np.arange(len(which))  # some place of each word
            at = seen[new]
            ids, counts = self.encode_words([text[a:b].encode() for a, b in zip(
                starts[at].tolist(), (starts[at] + sizes[at]).tolist())])
            number[new] = np.arange(len(new)) + len(self.ends) - 1
            new = new[np.argsort(different[new])]
            at = np.searchsorted(self.known, different[new], "right")
            self.known = np.insert(self.known, at, different[new])
            self.numbers = np.insert(self.numbers, at, number[new])
            self.ids = np.concatenate([self.ids, ids.astype("<u4")])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        word = number[which]
        counts = self.ends[word + 1] - self.ends[word]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[word] - ends + counts, counts)].tobytes()
        cuts = (4 * np.r_[0, ends][np.searchsorted(starts, bounds)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: bytes) -> str:
        """The text that the tokens' bytes spell; broken UTF-8 becomes U+FFFD."""
        token = self.bytes_of.__getitem__
        return b"".join(map(token, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(definition: bytes) -> BytePairEncoder:
    """The encoder for a vocabulary file's content, made once per process."""
    return BytePairEncoder(definition)


def groups(texts: Iterable[str | None], most: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, about ``most`` characters at a time; null counts as empty."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= most:
            yield group
            group, chars = [], 0
    if group:
        yield group


class Tokenizer:
    """Columns of token ids and decoded texts for one byte-level BPE vocabulary file.

    The file is read on the driver and sent to the executors, which need no copy
    of their own; its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        with open(vocabulary_file, "rb") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """The text's token ids as little-endian unsigned 32-bit integers (null: none).

        Strings of added tokens, such as an end-of-text mark, become that token.
        """
        definition = self.definition

        def encoded(texts: pd.Series) -> pd.Series:
            model = encoder(definition.value)
            return pd.Series([x for g in groups(texts) for x in model.encode(g)], dtype=object)

        return F.pandas_udf(encoded, BinaryType())(text)

    def count(self, text: Column) -> Column:
        """How many tokens the text has; the tokens themselves stay in the worker."""
        definition = self.definition

        def counted(texts: pd.Series) -> pd.Series:
            model = encoder(definition.value)
            return pd.Series([len(x) // 4 for g in groups(texts) for x in model.encode(g)], dtype="int64")

        return F.pandas_udf(counted, "bigint")(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids as ``encode`` returns them (null: empty)."""
        definition = self.definition

        def decoded(rows: pd.Series) -> pd.Series:
            model = encoder(definition.value)
            return pd.Series([model.decode(x or b"") for x in rows], dtype=object)

        return F.pandas_udf(decoded, StringType())(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``token_ids`` and ``decoded``, the text that these ids give back.

        Both come from one pass, as Spark would otherwise encode again to decode.
        """
        definition = self.definition

        def both(texts: pd.Series) -> pd.DataFrame:
            model = encoder(definition.value)
            ids = [x for g in groups(texts) for x in model.encode(g)]
            return pd.DataFrame({"token_ids": ids, "decoded": [model.decode(x) for x in ids]}, dtype=object)

        return F.pandas_udf(both, "token_ids binary, decoded string")(text)


def token_count(ids: Column) -> Column:
    """How many tokens a column of encoded ids holds."""
    return F.shiftright(F.octet_length(ids), 2).cast("long")
