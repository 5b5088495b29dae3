"""Merge-type sentencepiece vocabularies: encoding, decoding and counting.

Both jobs read the same model file and give exactly what the sentencepiece
library gives for it, without begin or end ids.

Merges join neighbouring symbols only where the joined text is a piece.  So a
text can be cut, with no effect on the result, wherever two neighbouring bytes
never stand side by side in any piece.  The resulting pre-tokens repeat a lot,
and each distinct one of a block of text is worked on once.

* :func:`encode_documents` merges with an agenda: a heap of adjacent symbol pairs
  ordered by score, then position.
* :func:`count_tokens` merges many pre-tokens at once: they lie end to end in
  numpy arrays, and each round joins the lowest-ranked pair of every sequence.

A null text counts as empty and has no tokens.  Characters outside the vocabulary
become one token for each UTF-8 byte.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.arrow_text import flat_text, row_blocks

SPACE_MARK = "▁"  # how pieces write a space
#: Bytes of text worked on at a time, and distinct pre-tokens a worker remembers.
ENCODE_BLOCK, COUNT_BLOCK, REMEMBERED = 4 << 20, 16 << 20, 600_000
_NONE = np.int64(1) << 40  # rank of a pair that is no piece


class Vocabulary:
    """A merge-type vocabulary with byte fallback, from the model file's bytes."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Raw text in, one space put before it, spaces written as marks: what the cuts below rely on.
        if lib.normalize(" ﬁ  Ａ\n") != f"{SPACE_MARK * 2}ﬁ{SPACE_MARK * 2}Ａ\n":
            raise ValueError("only models that leave text as it is and put a space before it are supported")
        ids = range(lib.get_piece_size())
        if any(lib.is_unused(i) for i in ids) or sum(lib.is_byte(i) for i in ids) != 256:
            raise ValueError("only models with all 256 byte pieces and without unused pieces are supported")
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i)}
        self.ids = {lib.id_to_piece(i).replace(SPACE_MARK, " "): i for i in ids if i not in special}
        scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        #: Merge order: the lower, the earlier; equal scores share a rank.
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        texts = [lib.id_to_piece(i).replace(SPACE_MARK, " ").encode() if i not in special else b"" for i in ids]
        for byte, i in enumerate(self.byte_ids):
            texts[i] = bytes([byte])
        self.texts = pa.array(texts, pa.binary())
        self.remembered: dict[str, bytes] = {}  # ids as 32-bit integers
        inside = np.zeros((256, 256), bool)
        for piece in self.ids:
            raw = np.frombuffer(piece.encode(), np.uint8)
            inside[raw[:-1], raw[1:]] = True
        inside[:, 0x80:0xC0] = True  # never cut inside a character
        self.inside = inside.ravel()
        #: Where a text can be cut before a word, for the library to see it in parts.
        self.word_gap = re.compile("|".join(f"(?<={c}) (?=[^ ])" for c in ascii_lowercase if not inside[ord(c), 32]) or "(?!)")

    def pretokens(self, column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pre-tokens of all rows, and the number of each row's first one
        (one more entry than rows)."""
        text, bounds = flat_text(column)
        cut = np.ones(len(text) + 1, bool)
        if len(text):
            cut[1:-1] = ~self.inside[text[:-1].astype(np.uint16) * np.uint16(256) + text[1:]]
        cut[bounds] = True
        offsets = np.flatnonzero(cut)
        if not len(text):
            offsets = offsets[:1]
        spans = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(text)))
        return spans.dictionary_encode(), np.searchsorted(offsets, bounds)

    # Encoding by agenda ------------------------------------------------------

    def encode_pretoken(self, word: str) -> list[int]:
        """Piece ids of one pre-token."""
        rank_of, symbols = self.ranks.get, list(word)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            joined = symbols[i] + symbols[i + 1]
            if (rank := rank_of(joined)) is not None:
                agenda.append((rank, i, i + 1, joined))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            # A pair is out of date once either symbol has been joined to another.
            if symbols[left] is None or symbols[right] is None or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            symbols[left], symbols[right] = joined, None
            after[left] = follower = after[right]
            if follower < n:
                before[follower] = left
                wider = joined + symbols[follower]
                if (rank := rank_of(wider)) is not None:
                    heapq.heappush(agenda, (rank, left, follower, wider))
            if (leader := before[left]) >= 0:
                wider = symbols[leader] + joined
                if (rank := rank_of(wider)) is not None:
                    heapq.heappush(agenda, (rank, leader, left, wider))
        found = []
        for symbol in symbols:
            if symbol is not None:
                piece = self.ids.get(symbol)
                found.extend([piece] if piece is not None else [self.byte_ids[b] for b in symbol.encode()])
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and where each row begins.  Non-empty
        rows must begin with the space that the library puts before a text."""
        coded, first = self.pretokens(column)
        known, packed = self.remembered, []
        for word in coded.dictionary.to_pylist():
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[word] = array("i", self.encode_pretoken(word)).tobytes()
            packed.append(found)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        return ids[np.repeat(begin[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])], ends[first]

    def library_ids(self, text: str) -> list[int]:
        """The library's ids of a text.  It needs hundreds of bytes for each
        character, so a very long text is handed to it in parts."""
        parts, begin = [], 0
        while len(text) - begin > ENCODE_BLOCK and (gap := self.word_gap.search(text, begin + ENCODE_BLOCK // 2)):
            parts.append(text[begin : gap.start()])
            begin = gap.end()  # the library puts a space before each part
        return list(chain.from_iterable(self.library.encode([*parts, text[begin:]], num_threads=1)))

    def first_difference(self, column: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> int | None:
        """Number of the first row whose ``ids`` are not the library's, if any."""
        for row, text in enumerate(column.to_pylist()):
            if array("i", self.library_ids(text[1:])).tobytes() != ids[bounds[row] : bounds[row + 1]].tobytes():
                return row
        return None

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts of rows of ids, without the space put before them."""
        texts = self.texts.take(pa.array(ids))
        data = texts.buffers()[2]
        at = np.frombuffer(texts.buffers()[1], np.int32)[: len(ids) + 1][bounds] if len(ids) else np.zeros(len(bounds), np.int32)
        raw = [data[a + 1 : b].to_pybytes() if b > a else b"" for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        return pa.array([x.decode("utf-8", "replace") for x in raw], pa.string())

    # Counting by rank-synchronous merges --------------------------------------

    @cached_property
    def merges(self):
        """Symbols as numbers: each character's symbol, each symbol's tokens, the
        sorted pair keys with rank and joined symbol, and which symbols never
        lead to an earlier merge than their own."""
        symbols = list(self.ids) + sorted({c for piece in self.ids for c in piece} - self.ids.keys())
        number = {s: i for i, s in enumerate(symbols)}
        pairs = sorted(
            (number[piece[:i]] * len(symbols) + number[piece[i:]], rank, number[piece])
            for piece, rank in self.ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in number and piece[i:] in number
        )
        keys, ranks, joined = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        own = np.array([self.ranks.get(s, -1) for s in symbols])
        earliest = np.full(len(symbols), _NONE)
        np.minimum.at(earliest, keys // len(symbols), ranks)
        np.minimum.at(earliest, keys % len(symbols), ranks)
        character = np.full(0x110000, -1, np.int32)
        for symbol, i in number.items():
            if len(symbol) == 1:
                character[ord(symbol)] = i
        tokens = np.array([1 if s in self.ids else len(s.encode()) for s in symbols], np.int64)
        return character, tokens, keys, ranks, joined.astype(np.int32), earliest > own

    def count_pretokens(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of each pre-token."""
        character, tokens, keys, ranks, joined, settled = self.merges
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy())
        symbol = character[points]
        # A character in no piece joins nothing and costs one token for each byte.
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        total = np.bincount(owner[symbol < 0], width[symbol < 0], len(words)).astype(np.int64)

        def look_up(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            wanted = left.astype(np.int64) * len(tokens) + right
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = (keys[at] == wanted) & (left >= 0) & (right >= 0)
            return np.where(hit, ranks[at], _NONE), joined[at]

        # rank[i], into[i]: of the pair of symbols i and i + 1 of one sequence.
        rank, into = np.full(len(symbol), _NONE), np.zeros(len(symbol), np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner], into[inner] = look_up(symbol[inner], symbol[inner + 1])
        while len(symbol):
            begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(begins, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            done = best == _NONE
            if done.any():
                ended = done & (symbol >= 0)
                total += np.bincount(owner[ended], tokens[symbol[ended]], len(words)).astype(np.int64)
                going = ~done
                symbol, owner, rank, into, best = symbol[going], owner[going], rank[going], into[going], best[going]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == best)
            first = np.concatenate([[True], owner[hits[1:]] != owner[hits[:-1]]])
            # Pairs that share the lowest rank join together if none of them could
            # open an earlier merge; of overlapping ones (aaa) every second joins.
            stretch = np.concatenate([[True], np.diff(hits) > 1]) | first
            place = np.arange(len(hits)) - np.maximum.accumulate(np.where(stretch, np.arange(len(hits)), 0))
            hits = hits[first | (settled[into[hits]] & (place % 2 == 0))]
            symbol[hits] = into[hits]
            stays = np.ones(len(symbol), bool)
            stays[hits + 1] = False
            moved = np.cumsum(stays) - 1
            symbol, owner, rank, into = symbol[stays], owner[stays], rank[stays], into[stays]
            at = moved[hits]
            for left in (at, at[at > 0] - 1):
                rank[left] = _NONE
                left = left[left + 1 < len(symbol)]
                left = left[owner[left] == owner[left + 1]]
                rank[left], into[left] = look_up(symbol[left], symbol[left + 1])
        return total


_loaded: dict[int, Vocabulary] = {}


def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of ``model``, built once in each Python worker."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(model)
    return _loaded[key]


def _prepared(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, the text as the library normalises it, with spaces for marks, and
    the bytes of the text as it came."""
    own = F.coalesce(F.col(text_col), F.lit(""))
    text = F.translate(own, SPACE_MARK, " ")
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.when(text == "", text).otherwise(F.concat(F.lit(" "), text)).alias("text"),
        F.octet_length(own).cast("long").alias("n_bytes"),
    )


def _model(docs: DataFrame, model_file: str):
    """The model file's bytes, for all tasks."""
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids (piece ids) and decoded (the text that
    the ids give back).  Every document is also encoded by the library, and a
    difference fails the job."""
    model = _model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model.value)
        for batch in batches:
            start = 0
            for block in row_blocks(batch.column("text"), ENCODE_BLOCK):
                ids, bounds = pieces.encode(block)
                decoded = pieces.decode(ids, bounds)
                wrong = pieces.first_difference(block, ids, bounds)
                if wrong is not None:
                    raise ValueError(f"encoding differs from the library's for document {batch.column('doc_id')[start + wrong]}")
                rows = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(block)), rows, decoded], names=["doc_id", "ids", "decoded"])
                start += len(block)

    ids = docs.schema[id_col].dataType.simpleString()
    return _prepared(docs, id_col, text_col).mapInArrow(run, f"doc_id {ids}, ids array<int>, decoded string")


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens."""
    model = _model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model.value)
        for batch in batches:
            counts = []
            for block in row_blocks(batch.column("text"), COUNT_BLOCK):
                coded, first = pieces.pretokens(block)
                each = pieces.count_pretokens(coded.dictionary)[coded.indices.to_numpy()]
                counts.append(np.concatenate([[0], np.cumsum(each)])[first])
            found = np.concatenate([np.diff(x) for x in counts]) if counts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    ids = docs.schema[id_col].dataType.simpleString()
    return _prepared(docs, id_col, text_col).mapInArrow(run, f"doc_id {ids}, n_bytes long, n_tokens long")
