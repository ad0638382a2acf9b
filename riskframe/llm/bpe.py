"""Byte-level BPE encoding by depth-first traversal of a trie of distinct words, and decoding.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix, and a token
sequence is a valid encoding if and only if every adjacent pair is (van Antwerpen and Neubeck, "So
many tokens, so little time", 2024). The only state needed for a prefix is therefore its last token:
the unique token that ends there and is compatible with the last token before it. Traversing a trie
computes that state once per prefix, however many words share it, in time linear in the word length.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from riskframe.llm import pieces
from riskframe.llm.batches import byte_view, sizes_to_offsets, chunk_ranges
from riskframe.llm.frames import sanitize_text
from riskframe.operators.arrays import row_lengths

_N_BYTES = 256
_PAIR_CACHE_SIZE = 1 << 17


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of ``text``.

    The ids match the ``tokenizers`` library with special token insertion, truncation and padding
    disabled; an added token that appears literally in the text maps to its id. Null or empty text
    has no ids, and there is no limit on text or word length. Rows are encoded independently
    without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    encode = _build_encoder(docs.sparkSession, pieces.read_tokenizer(tokenizer_path))
    return docs.withColumn("ids", F.arrow_udf(encode, "array<int>")(sanitize_text()))


def decode_documents(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``.

    Special tokens are included in the output, null and unknown ids are skipped, invalid UTF-8 is
    replaced with U+FFFD, and a null array decodes to an empty string.
    """
    token_bytes = _broadcast_token_bytes(
        df.sparkSession, pieces.read_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, token_bytes.value)

    return df.withColumn("decoded", decode(F.coalesce("ids", F.array())))


def round_trip(spark: SparkSession, tokenizer_path: str | None = None) -> Column:
    """Encode and decode ``text`` in a single UDF, returning a struct of ``ids`` and ``decoded``."""
    spec = pieces.read_tokenizer(tokenizer_path)
    encode = _build_encoder(spark, spec)
    token_bytes = _broadcast_token_bytes(spark, spec)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode(batches):
            fields = [ids, _decode(ids, token_bytes.value)]
            yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return encode_and_decode(sanitize_text())


class WordTrie:
    """A radix trie node. Non-branching paths are compressed into a single ``label``."""

    __slots__ = ("children", "label", "word")

    def __init__(self, label: str = ""):
        self.label = label
        self.children: dict[str, WordTrie] = {}
        self.word: str | None = None

    def insert(self, word: str) -> None:
        node, depth, length = self, 0, len(word)
        while depth < length:
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = WordTrie(word[depth:])
            elif not word.startswith(child.label, depth):
                branch = WordTrie(commonprefix([child.label, word[depth:]]))
                child.label = child.label[len(branch.label) :]
                branch.children[child.label[0]] = child
                child = node.children[word[depth]] = branch
            node, depth = child, depth + len(child.label)
        node.word = word


class MergeRules:
    """A tokenizer's BPE merges. Tokens are indexed by rank: bytes first, then one per merge."""

    def __init__(
        self, tokens: list[str], halves: list[tuple[int, int] | None], ids: list[int]
    ):
        self.tokens = tokens
        self.halves = halves
        self.ids = ids
        self._number = {token: rank for rank, token in enumerate(tokens)}
        self._merged = {pair: rank for rank, pair in enumerate(halves) if pair}
        self._longest = {token[-3:]: len(token) for token in sorted(tokens, key=len)}
        # Pair compatibility cache, keyed by one integer per pair. Memoizing the method would create
        # a reference cycle and keep these rules alive in a reused worker long after the task ends.
        self._verdicts: dict[int, bool] = {}

    @classmethod
    def from_model(cls, model: dict) -> "MergeRules":
        """Build ranked merge rules from a BPE model, skipping unreachable merges."""
        alphabet = list(pieces.byte_alphabet())
        rules = cls(
            alphabet, [None] * _N_BYTES, [model["vocab"][token] for token in alphabet]
        )
        seen_tokens = set(alphabet)
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in seen_tokens
                or right not in seen_tokens
                or left + right in seen_tokens
            ):
                raise ValueError(
                    "each token must come from one merge, after those of its halves"
                )
            seen_tokens.add(left + right)
            pair = (rules._number.get(left), rules._number.get(right))
            rank = len(rules.tokens)
            if None not in pair and rules._stay_apart(*pair, until=rank):
                rules._number[left + right] = rules._merged[pair] = rank
                rules.tokens.append(left + right)
                rules.halves.append(pair)
                rules.ids.append(model["vocab"][left + right])
        return cls(rules.tokens, rules.halves, rules.ids)

    def encode_trie(self, trie: WordTrie) -> dict[str, list[int]]:
        """Return a mapping from each word in the trie to its token ids."""
        get_rank = self._number.get
        get_max_len = self._longest.get
        get_cached = self._verdicts.get
        n_tokens = len(self.tokens)
        encoded: dict[str, list[int]] = {}
        # The last token of each prefix on the current path, indexed by prefix length.
        last_tokens: list[int] = [-1]
        stack = [("", node) for node in trie.children.values()]
        while stack:
            parent_prefix, node = stack.pop()
            prefix = parent_prefix + node.label
            del last_tokens[len(parent_prefix) + 1 :]
            for end in range(len(last_tokens), len(prefix) + 1):
                max_len = get_max_len(prefix[end - 3 : end], 2) if end > 3 else 3
                for start in range(end - max_len if end > max_len else 0, end):
                    token = get_rank(prefix[start:end])
                    if token is None:
                        continue
                    is_valid = start == 0 or get_cached(
                        last_tokens[start] * n_tokens + token
                    )
                    if is_valid or (
                        is_valid is None and self._may_follow(last_tokens[start], token)
                    ):
                        last_tokens.append(token)
                        break
            if node.word is not None:
                encoded[node.word] = self._read_back(last_tokens)
            for child in node.children.values():
                stack.append((prefix, child))
        return encoded

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            token = last_tokens[end]
            ids.append(self.ids[token])
            end -= len(self.tokens[token])
        return ids[::-1]

    def _may_follow(self, left: int, right: int) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_valid = self._verdicts[left * len(self.tokens) + right] = self._stay_apart(
            left, right
        )
        return is_valid

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether no merge ranked below ``until`` applies across the two tokens' boundary.

        Undoes the tokens' own merges in reverse rank order to check every pair that was ever
        adjacent at the boundary. Ties between equal merges go to the leftmost.
        """
        while self._merged.get((left, right), until) >= until:
            if left < _N_BYTES and right < _N_BYTES:
                return True
            if left > right:
                until, left = left, self.halves[left][1]
            else:
                until, right = right + 1, self.halves[right][0]
        return False


class _PieceEncoder:
    """Splits pieces into added tokens and words, and encodes all the words in one trie."""

    def __init__(self, rules: MergeRules, added: dict[str, int]):
        self._rules = rules
        # Pre-tokenized words never contain a raw space, so these keys cannot collide with them.
        self._added = {f" {content}": [id_] for content, id_ in added.items()}
        longest_first = map(re.escape, sorted(added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        word_lists = [
            self._words(text) for text in texts.to_numpy(zero_copy_only=False)
        ]
        words = list(chain.from_iterable(word_lists))
        trie = WordTrie()
        for word in dict.fromkeys(words):
            if word not in self._added:
                trie.insert(word)
        encoded = self._rules.encode_trie(trie) | self._added
        ids = [encoded[word] for word in words]
        offsets = sizes_to_offsets(list(map(len, ids)))[
            sizes_to_offsets(list(map(len, word_lists)))
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), offsets

    def _words(self, text: str) -> list[str]:
        words = []
        for i, segment in enumerate(self._around_added(text)):
            words += (
                [f" {segment}"] if i % 2 else [word for word, _ in self._split(segment)]
            )
        return words


def _build_encoder(spark: SparkSession, spec: dict):
    rules = MergeRules.from_model(spec["model"])
    added_tokens = pieces.added_tokens(spec)
    broadcast_rules = spark.sparkContext.broadcast(
        (rules.tokens, rules.halves, rules.ids)
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_encoder = _PieceEncoder(MergeRules(*broadcast_rules.value), added_tokens)
        return pieces.encode_by_pieces(batches, piece_encoder, added_tokens)

    return encode


def _broadcast_token_bytes(spark: SparkSession, spec: dict):
    """Broadcast the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    token_bytes = pa.concat_arrays([pieces.token_bytes(spec), pa.array([b""])])
    return spark.sparkContext.broadcast(token_bytes)


def _decode(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.StringArray:
    unknown_id = len(token_bytes) - 1
    lengths = row_lengths(ids)
    texts = []
    for start, stop in chunk_ranges(lengths, pieces.SLICE_BYTES):
        flat_ids = ids[start:stop].flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, offsets = byte_view(token_bytes.take(lookup_ids))
        row_buffers = np.split(
            data, offsets[sizes_to_offsets(lengths[start:stop])[1:-1]]
        )
        texts += [buffer.tobytes().decode(errors="replace") for buffer in row_buffers]
    return pa.array(texts, pa.string())
