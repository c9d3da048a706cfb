"""Byte-pair encoding and decoding of whole texts with a stored tokenizer.

A text is cut into words by the tokenizer's rule, each word into its bytes,
and the bytes are merged.  The ranks of a word's adjacent pairs are the leaves
of a segment tree: the root holds the lowest rank and, among equals, the
leftmost pair.  A merge changes three leaves, each repaired on its way to the
root, until the root says that no pair can merge.  The distinct words of a
piece of text are merged together, one tree per row of an array; a word longer
than ``LONG_WORD`` bytes has a tree of its own.

Texts are handled where they are read: nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from wordloom.llm.textarrays import byte_view, pieces, prefix_codes, span_hashes
from wordloom.sources.tables import table_path

LONG_WORD = 64
ROWS_AT_ONCE = 5_000
# Words whose tokens a worker keeps for the texts to come.
KNOWN_WORDS = 1_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
_NO_PAIR = np.int64(2**62)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


class ByteBpe:
    """Merge tables of a byte-level tokenizer file (its JSON text)."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        byte_of = {c: b for b, c in enumerate(_byte_letters())}
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
        self.byte_ids = np.array([vocab[c] for c in _byte_letters()], np.int64)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pair_keys, self.pair_ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        either = np.arange(256)
        self.byte_pair_ranks = self.pair_values(*(self.byte_ids[x.ravel()] for x in np.meshgrid(either, either, indexing="ij")))
        self.byte_pair_ranks = self.byte_pair_ranks.reshape(256, 256)
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.forget()

    def forget(self) -> None:
        """Drop the words encoded so far; the special tokens stay."""
        self.known = np.zeros(0, np.uint64)
        self.known_at = self.known_counts = np.zeros(0, np.int64)
        self.known_tokens = np.array(list(self.special.values()), np.int64)

    @cached_property
    def ranks(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), strict=True))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "ranks"}

    # --- words ---

    def kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """White space, letter, number or other, as the tokenizer's own rule sees each character."""
        kinds = self.kinds[codes]
        if (kinds == UNKNOWN).any():
            rule = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
            for code in np.unique(codes[kinds == UNKNOWN]).tolist():
                char = chr(code)
                joined = [kind for kind, other in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                          if len(rule.pre_tokenize_str(other + char)) == 1]
                self.kinds[code] = joined[0] if joined else SPACE
            kinds = self.kinds[codes]
        return kinds

    def word_starts(self, text: str) -> np.ndarray:
        """Character positions where the words of ``text`` begin.

        Runs of letters, of numbers and of other characters are words, each
        with one blank before it; the rest of a white-space run is a word;
        an apostrophe alone takes a contraction's letters with it.
        """
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int64)
        kinds = self.kinds_of(codes)
        begins = np.ones(len(codes), bool)
        begins[1:] = kinds[1:] != kinds[:-1]
        # The last character of a white-space run before other text stands apart from the run.
        last_space = np.zeros(len(codes), bool)
        last_space[:-1] = (kinds[:-1] == SPACE) & (kinds[1:] != SPACE)
        joined = last_space & (codes == 32)
        begins |= last_space
        begins[1:] &= ~joined[:-1]
        alone = np.flatnonzero((codes == 39) & begins)
        alone = alone[alone + 1 < len(codes)]
        for i in alone[kinds[alone + 1] == LETTER].tolist():
            for letters in _CONTRACTIONS:
                if text.startswith(letters, i + 1):
                    begins[i + 1] = False
                    if i + 1 + len(letters) < len(codes):
                        begins[i + 1 + len(letters)] = True
                    break
        return np.flatnonzero(begins)

    # --- merging ---

    def pair_values(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; ``_NO_PAIR`` if they don't merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_PAIR)

    def merge_rows(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of a byte matrix; unused and merged places hold -1.

        The width is a power of two.  Leaf i of a row's tree holds the rank of
        the pair that starts at i, times the width, plus i.  All arrays are
        flat: cell i of row r stands at r * width + i, node k at r * 2 * width + k.
        """
        n, width = words.shape
        inside = np.arange(width) < lengths[:, None]
        tokens = np.where(inside, self.byte_ids[words], -1).ravel()
        if width == 1:
            return tokens.reshape(n, 1)
        tree = np.full((n, 2 * width), _NO_PAIR)
        pairs = self.byte_pair_ranks[words[:, :-1], words[:, 1:]]
        tree[:, width:-1] = np.where(inside[:, 1:] & (pairs < _NO_PAIR), pairs * width + np.arange(width - 1), _NO_PAIR)
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        after = np.tile(np.arange(1, width + 1), n)
        before = np.tile(np.arange(-1, width - 1), n)
        after[np.arange(n) * width + lengths - 1] = width
        rows = np.flatnonzero(tree[:, 1] < _NO_PAIR)
        root, tree = tree[rows, 1], tree.ravel()
        while len(rows):
            cell, leaf = rows * width, rows * (2 * width) + width
            rank, at = root // width, root % width
            here = cell + at
            gone = after[here]
            following = after[cell + gone]
            tokens[here] = merged = self.merged[rank]
            tokens[cell + gone] = -1
            after[here] = following
            has_right = following < width
            before[(cell + following)[has_right]] = at[has_right]
            previous = before[here]
            has_left = previous >= 0
            tree[leaf + gone] = _NO_PAIR
            right = self.pair_values(merged, tokens[cell + following * has_right])
            tree[leaf + at] = np.where(has_right & (right < _NO_PAIR), right * width + at, _NO_PAIR)
            left = self.pair_values(tokens[cell + previous * has_left], merged)[has_left]
            place = previous[has_left]
            tree[leaf[has_left] + place] = np.where(left < _NO_PAIR, left * width + place, _NO_PAIR)
            top = leaf - width
            for spots in (gone, at, np.where(has_left, previous, at)):
                node = (width + spots) >> 1
                for _ in range(width.bit_length() - 1):
                    below = top + 2 * node
                    tree[top + node] = np.minimum(tree[below], tree[below + 1])
                    node = node >> 1
            root = tree[top + 1]
            more = root < _NO_PAIR
            rows, root = rows[more], root[more]
        return tokens.reshape(n, width)

    def merge_long(self, word: np.ndarray) -> np.ndarray:
        """The same for one long word, with plain lists."""
        tokens = self.byte_ids[word].tolist()
        n, size, none = len(tokens), self.size, int(_NO_PAIR)
        width = 1 << (n - 1).bit_length()
        ranks, merged = self.ranks, self.merged.tolist()
        tree = [none] * (2 * width)
        for i in range(n - 1):
            rank = ranks.get(tokens[i] * size + tokens[i + 1])
            if rank is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int) -> None:
            j = after[i] if tokens[i] >= 0 else n
            rank = ranks.get(tokens[i] * size + tokens[j]) if j < n else None
            node = width + i
            tree[node] = none if rank is None else rank * width + i
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        while tree[1] < none:
            rank, i = divmod(tree[1], width)
            gone = after[i]
            tokens[i], tokens[gone] = merged[rank], -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            put(gone)
            put(i)
            if before[i] >= 0:
                put(before[i])
        return np.array([t for t in tokens if t >= 0], np.int64)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, offsets) of the words data[start:end], merged by length class."""
        lengths = ends - starts
        counts = np.zeros(len(starts), np.int64)
        found = []
        width = 1
        while width <= LONG_WORD:
            chosen = np.flatnonzero((lengths <= width) & (lengths > width // 2))
            for k in range(0, len(chosen), ROWS_AT_ONCE):
                own = chosen[k : k + ROWS_AT_ONCE]
                cells = starts[own][:, None] + np.arange(width)
                tokens = self.merge_rows(data[np.minimum(cells, len(data) - 1)], lengths[own])
                kept = tokens >= 0
                counts[own] = kept.sum(axis=1)
                found.append((own, tokens[kept]))
            width *= 2
        for i in np.flatnonzero(lengths > LONG_WORD).tolist():
            tokens = self.merge_long(data[starts[i] : ends[i]])
            counts[i] = len(tokens)
            found.append((np.array([i]), tokens))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(offsets[-1], np.int64)
        for own, tokens in found:
            out[spread(offsets[own], counts[own])] = tokens
        return out, offsets

    # --- texts ---

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, offsets) of whole texts; a special token's own text becomes that token."""
        data, offsets = byte_view(texts)
        text = data.tobytes().decode("utf-8", "replace")
        if len(text.encode()) != len(data):
            raise ValueError("a text is not valid UTF-8")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64)
        byte_at = np.concatenate([[0], np.cumsum(sizes)])
        cuts = set(np.searchsorted(byte_at, offsets).tolist())
        specials = {}
        for token, i in self.special.items():
            at = text.find(token)
            while at >= 0:
                stop = at + len(token)
                if not any(c in cuts for c in range(at + 1, stop)):
                    specials[at] = i
                    cuts |= {at, stop}
                    at = text.find(token, stop)
                else:
                    at = text.find(token, at + 1)
        cuts = sorted(cuts | {0, len(text)})
        begins = [a + self.word_starts(text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a not in specials]
        begins = np.sort(np.concatenate([*begins, np.fromiter(specials, np.int64, len(specials))]).astype(np.int64))
        starts = byte_at[begins]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        hashes, first, which = np.unique(
            span_hashes(prefix_codes(data), starts, ends), return_index=True, return_inverse=True
        )
        self.learn(hashes, data, starts[first], ends[first])
        word = np.searchsorted(self.known, hashes)[which]
        begin, counts = self.known_at[word], self.known_counts[word]
        order = list(self.special.values())
        for at, i in specials.items():
            place = int(np.searchsorted(begins, at))
            begin[place], counts[place] = order.index(i), 1
        totals = np.concatenate([[0], np.cumsum(counts)])
        return self.known_tokens[spread(begin, counts)], totals[np.searchsorted(starts, offsets)]

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the words not met before and keep them; words are told apart by 64-bit hashes."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        old = place < len(self.known)
        new[old] = self.known[place[old]] != hashes[old]
        tokens, offsets = self.encode_words(data, starts[new], ends[new])
        self.known_at = np.insert(self.known_at, place[new], offsets[:-1] + len(self.known_tokens))
        self.known_counts = np.insert(self.known_counts, place[new], np.diff(offsets))
        self.known = np.insert(self.known, place[new], hashes[new])
        self.known_tokens = np.concatenate([self.known_tokens, tokens])

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of token lists; bytes that are no UTF-8 become U+FFFD."""
        starts = self.token_starts[tokens]
        counts = self.token_starts[tokens + 1] - starts
        data = self.token_bytes[spread(starts, counts)].tobytes()
        at = np.concatenate([[0], np.cumsum(counts)])[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... for each start, ``count`` of them, in one array."""
    total = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(total[-1]) + np.repeat(starts - total[:-1], counts)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def load(path: str) -> ByteBpe:
    """Read a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return ByteBpe(f.read())


def _encoded(
    docs: DataFrame, tokenizer: ByteBpe, id_col: str, text_col: str, results: Callable[[ByteBpe, np.ndarray, np.ndarray], list[pa.Array]], schema: str
) -> DataFrame:
    """(id, results) for each row, in a single pass: one tokenizer for each task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pieces(batch.column(1)):
                tokens, offsets = shared.value.encode(batch.column(1).slice(start, stop - start))
                found = results(shared.value, tokens, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *found], names)

    names = ["id", *(field.split()[0] for field in schema.split(", "))]
    # Bytes that are no UTF-8 become U+FFFD, as in any reader that replaces them.
    columns = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def _lists(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.astype(np.int32)))


def encode(docs: DataFrame, tokenizer: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens array<int>) for each row; other columns are left out.

    A null or empty text has no tokens; repeated rows are encoded each.  Bytes
    that are no UTF-8 count as U+FFFD.
    """
    return _encoded(docs, tokenizer, id_col, text_col, lambda _, *found: [_lists(*found)], "tokens array<int>")


def encode_and_decode(docs: DataFrame, tokenizer: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens, text) for each row, as ``encode`` and then ``decode`` give them."""

    def results(own: ByteBpe, tokens: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [_lists(tokens, offsets), pa.array(own.decode(tokens, offsets), pa.string())]

    return _encoded(docs, tokenizer, id_col, text_col, results, "tokens array<int>, text string")


def decode(encoded: DataFrame, tokenizer: ByteBpe, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """(id, tokens, text) for each row of token lists; null tokens give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                tokens, offsets = list_view(part.column(1))
                texts = pa.array(shared.value.decode(tokens, offsets), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["id", "tokens", "text"])

    columns = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {kind}, tokens array<int>, text string").withColumnRenamed("id", id_col)


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(values, offsets) of an array of integer lists; a null list is empty."""
    lengths = np.asarray(lists.value_lengths().fill_null(0))
    return np.asarray(lists.flatten()).astype(np.int64), np.concatenate([[0], np.cumsum(lengths)])


def token_digests(docs: DataFrame, tokenizer: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) for each row.

    The first hash is over the tokens as little-endian unsigned 32-bit
    integers, the second over the decoded text in UTF-8, both in lower-case hex.
    """

    def results(own: ByteBpe, tokens: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        data, at = tokens.astype("<u4").tobytes(), (4 * offsets).tolist()
        ids = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)]
        texts = [hashlib.sha256(text.encode()).hexdigest() for text in own.decode(tokens, offsets)]
        return [pa.array(np.diff(offsets)), pa.array(ids, pa.string()), pa.array(texts, pa.string())]

    return _encoded(docs, tokenizer, id_col, text_col, results, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    ``tokenizer_path`` defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``.
    """
    tokenizer = load(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return token_digests(docs, tokenizer)
