"""SentencePiece BPE encoding and decoding of text columns, in vectorised merge rounds.

Texts are cut where no piece of the vocabulary can reach across, which is at least before
every word. Equal words are encoded once. Their symbols lie in one flat array; in each round
every word joins the leftmost of its best-ranked pairs, all words at once, and the array is
compacted. Words that have no pair left drop out, so later rounds are short.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.words import chunks, text_bytes
from dayloom.sources.tables import read_table

#: Stands for a space in the vocabulary.
SPACE = "▁"
#: Runs that nothing cuts and that have more symbols than this join their pairs from a queue,
#: as one round for each pair would take quadratic time.
LONG_RUN = 256
#: The rank of neighbours that no piece joins.
APART = np.iinfo(np.int32).max
#: Ids decoded at once.
CHUNK_IDS = 1 << 20


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _ragged(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths)])


class PieceEncoder:
    """The pieces of a model file and the pairs that they join.

    Takes BPE models with byte fallback that leave texts as they are but for the space put
    before each, as large language models use; any other raises ``ValueError``.
    """

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special and not model.is_byte(i)}
        sample = " ﬁ  É　\t a "
        if (
            len(byte_ids) != 256
            or any(map(model.is_unused, ids))
            or model.normalize(sample) != (" " + sample).replace(" ", SPACE)
            or any(c not in pieces for piece in pieces for c in piece)
        ):
            raise ValueError(f"{path} is no BPE model with byte fallback and unchanged texts")
        self.byte_ids = np.array(byte_ids, np.int32)
        self.symbols = np.full(0x110000, -1, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]

        self.size = len(ids)
        joined = {
            pieces[piece[:cut]] * self.size + pieces[piece[cut:]]: i
            for piece, i in pieces.items()
            for cut in range(1, len(piece))
            if piece[:cut] in pieces and piece[cut:] in pieces
        }
        self.pairs = np.array(sorted(joined) + [np.iinfo(np.int64).max])
        self.joined = np.array([joined[pair] for pair in self.pairs[:-1].tolist()] + [0], np.int32)
        scores = np.array([-model.get_score(i) for i in ids])
        self.ranks = np.unique(scores, return_inverse=True)[1].astype(np.int32)[self.joined]
        self.ranks[-1] = APART
        neighbours = {pieces[a] * self.size + pieces[b] for piece in pieces for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(neighbours) + [np.iinfo(np.int64).max])

        shown = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in enumerate(byte_ids):
            shown[i] = bytes([value])
        shown[model.unk_id()] = " ⁇ ".encode()
        self.shown = pa.array(shown, pa.binary())
        self.plain = np.array([i not in special and not model.is_byte(i) for i in ids])

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where ``pairs`` holds these neighbours; its last place for those that no piece joins."""
        pair = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, at, len(self.pairs) - 1)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The first symbols of all words, and how many each has: characters, or the bytes of unknown ones."""
        data, _ = text_bytes(words)
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        symbols = self.symbols[characters]
        unknown = symbols < 0
        if unknown.any():
            found = characters[unknown]
            size = np.ones(len(symbols), np.int64)
            size[unknown] += (found > 0x7F).astype(int) + (found > 0x7FF) + (found > 0xFFFF)
            values = np.frombuffer(found.tobytes().decode("utf-32-le").encode(), np.uint8)
            symbols = np.repeat(symbols, size)
            symbols[np.repeat(unknown, size)] = self.byte_ids[values]
            lengths = np.diff(_ragged(size)[_ragged(lengths)])
        return symbols, lengths

    def _join_queued(self, symbols: list[int]) -> dict[int, int]:
        """The symbols left of one long run, by their places in it."""
        left_of, right_of = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        left = dict(enumerate(symbols))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(places: list[int]) -> None:
            places = [i for i in places if i >= 0 and right_of[i] >= 0]
            a, b = [left[i] for i in places], [left[right_of[i]] for i in places]
            at = self._find(np.array(a, np.int64), np.array(b, np.int64))
            for item in zip(self.ranks[at].tolist(), places, a, b, self.joined[at].tolist()):
                if item[0] != APART:
                    heapq.heappush(queue, item)

        offer(list(left))
        while queue:
            _, i, a, b, piece = heapq.heappop(queue)
            j = right_of[i]
            if left.get(i) != a or j < 0 or left[j] != b:
                continue
            left[i] = piece
            del left[j]
            right_of[i] = right_of[j]
            if right_of[i] >= 0:
                left_of[right_of[i]] = i
            offer([left_of[i], i])
        return left

    def _join(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        out, word_lengths = self._symbols(words)
        if not len(out):
            return out, word_lengths
        kept = np.ones(len(out), bool)

        # Cut the words wherever no piece holds the two neighbours.
        pair = out[:-1].astype(np.int64) * self.size + out[1:]
        starts = np.ones(len(out), bool)
        starts[1:] = self.neighbours[np.searchsorted(self.neighbours, pair)] != pair
        starts[_ragged(word_lengths)[:-1]] = True
        first = np.flatnonzero(starts)
        length = np.diff(np.append(first, len(out)))
        for run in np.flatnonzero(length > LONG_RUN):
            low, high = first[run], first[run] + length[run]
            left = self._join_queued(out[low:high].tolist())
            places = low + np.fromiter(left, np.int64)
            kept[low:high] = False
            kept[places], out[places] = True, np.fromiter(left.values(), np.int32)

        # From here on each array has one value for each symbol of the runs that still change.
        place = np.flatnonzero(np.repeat((length > 1) & (length <= LONG_RUN), length))
        length = length[(length > 1) & (length <= LONG_RUN)]
        symbol = out[place]
        found = np.full(len(symbol), len(self.pairs) - 1)
        found[:-1] = self._find(symbol[:-1], symbol[1:])
        found[np.cumsum(length) - 1] = len(self.pairs) - 1
        while len(length):
            rank = self.ranks[found]
            best = np.minimum.reduceat(rank, _ragged(length)[:-1])
            going = best != APART
            if not going.all():
                stay = np.repeat(going, length)
                place, symbol, found, rank = place[stay], symbol[stay], found[stay], rank[stay]
                length, best = length[going], best[going]
                if not len(length):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            run = np.searchsorted(np.cumsum(length), at, "right")
            at = at[np.append(True, run[1:] != run[:-1])]

            symbol[at] = out[place[at]] = self.joined[found[at]]
            kept[place[at + 1]] = False
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            place, symbol, found = place[stay], symbol[stay], found[stay]
            length = length - 1
            at = at - np.arange(len(at))
            ends = np.cumsum(length) - 1
            found[ends] = len(self.pairs) - 1
            inner = at[at != ends]
            found[inner] = self._find(symbol[inner], symbol[inner + 1])
            inner = at[at != _ragged(length)[:-1]] - 1
            found[inner] = self._find(symbol[inner], symbol[inner + 1])
        return out[kept], np.diff(_ragged(kept)[_ragged(word_lengths)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null counts as the empty text, which has none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, at = text_bytes(texts)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        space = data == ord(" ")
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(starts)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        ids, lengths = self._join(words.dictionary)
        of_words = pa.ListArray.from_arrays(pa.array(_ragged(lengths).astype(np.int32)), pa.array(ids)).take(words.indices)
        first = of_words.offsets.to_numpy()[np.searchsorted(starts, at)]
        return pa.ListArray.from_arrays(pa.array(first), of_words.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null counts as an empty list."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        flat = ids.flatten()
        at = _ragged(lengths)
        shown = self.shown.take(flat)
        data = np.frombuffer(shown.buffers()[2] or b"", np.uint8)
        at_byte = np.frombuffer(shown.buffers()[1], np.int32)[: len(shown) + 1][at] if len(shown) else at
        full = at_byte[:-1][np.diff(at_byte) > 0]
        begin = flat.to_numpy()[at[:-1][lengths > 0]]
        text = data[: at_byte[-1]].tobytes()
        # Ids that no text was encoded to may begin or end within a character, or begin with a
        # special piece, which keeps its space. The library has rules for these.
        try:
            text.decode()
            usual = self.plain[begin].all() and not ((data[full] & 0xC0) == 0x80).any()
        except UnicodeDecodeError:
            usual = False
        if not usual:
            return pa.array([self.model.decode(x or []) for x in ids.to_pylist()], pa.string())
        texts = pa.Array.from_buffers(
            pa.string(), len(ids), [None, pa.py_buffer(at_byte.astype(np.int32)), pa.py_buffer(text)]
        )
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and model file."""
    return PieceEncoder(path)


def _with_type(df: DataFrame, column: str, kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f.name, kind if f.name == column else f.dataType) for f in df.schema])


def encode_column(df: DataFrame, column: str, model: str | None = None) -> DataFrame:
    """``df`` with the texts of ``column`` replaced by their ids.

    Ids are those of the sentencepiece library without begin and end ids. Null and empty texts
    have no ids, texts of any length are encoded whole, and an empty table gives an empty one.
    Other columns and repeated rows stay as they are.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for chunk in chunks(batch, column):
                yield chunk.set_column(at, column, encoder(path).encode(chunk.column(at)))

    return df.mapInArrow(run, _with_type(df, column, T.ArrayType(T.IntegerType())))


def decode_column(df: DataFrame, column: str, model: str | None = None) -> DataFrame:
    """``df`` with the ids of ``column`` replaced by the text they stand for; null gives the empty text."""
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_numpy())
            i = 0
            while i < batch.num_rows:
                done = ends[i - 1] if i else 0
                j = max(i + 1, int(np.searchsorted(ends, done + CHUNK_IDS, "right")))
                part = batch.slice(i, j - i)
                yield part.set_column(at, column, encoder(path).decode(part.column(at)))
                i = j

    return df.mapInArrow(run, _with_type(df, column, T.StringType()))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its number of ids, and the SHA-256 of the ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = encode_column(docs, "text").select(
        "doc_id",
        F.size("text").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("text").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "text",
    )
    return decode_column(ids, "text").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )
