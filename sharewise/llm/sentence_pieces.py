"""SentencePiece encoding by streaming Viterbi search, and decoding.

A text is cut into pieces of the vocabulary so that the sum of their scores is
greatest.  The search keeps only a window as long as the longest piece.  As soon
as all paths that are still open go through one boundary, everything before it
is final and is given out, so memory does not grow with the text.

Spaces are written as U+2581, with one more in front of the text.  Characters
outside the vocabulary, and real U+2581, become byte pieces, so decoding gives
every text back exactly.  Short words are searched many at a time, by the same rule.  A null text has null ids, an empty one none; other
columns and repeated rows are kept as they are.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.tables import read
from sharewise.llm.word_ids import WordIds

SPACE = "▁"
#: Stands for a U+2581 of the text itself while the text is encoded; no text can hold it.
REAL_SPACE_MARK = "\ud800"
#: Bytes of texts that are cut into words at a time; a longer text is taken alone.
SLICE = 1_000_000
#: Short words that are searched at a time.
TOGETHER = 8192
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceTree:
    """All beginnings of pieces as numbered nodes, to follow many words through at once.

    The node after ``node`` and a letter is ``child[base[node] + letter]``, if ``owner`` has ``node`` there.
    """

    def __init__(self, pieces: Pieces) -> None:
        number = {"": 0} | {begun: i for i, begun in enumerate(pieces.begun, 1)}
        letters = sorted({ord(letter) for piece in pieces.ids for letter in piece})
        self.letter = np.zeros(max(letters, default=0) + 2, np.int64)  # 0 for those that no piece has
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.score = np.array([-math.inf, *pieces.begun.values()])
        self.piece = np.array([pieces.ids.get(begun, -1) for begun in number], np.int32)
        after: dict[int, list[tuple[int, int]]] = {}
        for begun in pieces.begun:
            after.setdefault(number[begun[:-1]], []).append((int(self.letter[ord(begun[-1])]), number[begun]))
        self.base = np.zeros(len(number), np.int64)
        taken: dict[int, tuple[int, int]] = {}
        base = 0
        for node, children in sorted(after.items(), key=lambda x: -len(x[1])):
            while any(base + letter in taken for letter, _ in children):
                base += 1
            self.base[node] = base
            taken.update((base + letter, (node, child)) for letter, child in children)
        self.owner, self.child = np.full((2, base + len(letters) + 1), -1)
        for slot, (node, child) in taken.items():
            self.owner[slot], self.child[slot] = node, child

    def search(self, words: list[str], longest: int, byte_score: float) -> list[list[int] | None]:
        """Ids of the best cut of each word; None where it needs byte pieces."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        width = int(size.max())
        codes = np.array(words, f"<U{width}").view("<u4").reshape(-1, width).T
        letters = self.letter[np.minimum(codes, len(self.letter) - 1)]
        best = np.full((width + 1, len(words)), -math.inf)  # score of the best path to each boundary
        best[0] = 0
        before = np.zeros(best.shape, np.int64)  # the boundary before it
        piece = np.full(best.shape, -1, np.int32)  # and the piece between them
        for start in range(width):
            rows = np.flatnonzero(size > start)
            here, node = best[start].take(rows), np.zeros(len(rows), np.int64)
            won = here + byte_score >= best[start + 1].take(rows)
            at = rows[won]
            best[start + 1][at], before[start + 1][at], piece[start + 1][at] = here[won] + byte_score, start, -1
            for end in range(start + 1, min(start + longest, width) + 1):
                slot = self.base.take(node) + letters[end - 1].take(rows)
                on = np.flatnonzero(self.owner.take(slot) == node)
                if not len(on):
                    break
                rows, here, node = rows.take(on), here.take(on), self.child.take(slot.take(on))
                score = here + self.score.take(node)
                won = np.flatnonzero(score >= best[end].take(rows))
                at = rows.take(won)
                best[end][at], before[end][at], piece[end][at] = score.take(won), start, self.piece.take(node.take(won))
        cut = np.zeros((len(words), width + 1), bool)
        rows, end = np.arange(len(words)), size
        while len(rows):
            cut[rows, end] = True
            end = before[end, rows]
            rows, end = rows[end > 0], end[end > 0]
        ids = piece.T[cut]
        ends = np.cumsum(cut.sum(axis=1)).tolist()
        plain = (~(cut & (piece.T < 0)).any(axis=1)).tolist()
        ids = ids.tolist()
        return [ids[a:b] if whole else None for a, b, whole in zip([0, *ends], ends, plain)]


@dataclass
class Pieces:
    """A vocabulary: ids and scores of pieces, and the ids of the 256 bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    texts: list[bytes] = field(default_factory=list)  # by id, in UTF-8
    byte_score: float = -1e6

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        # Scores of pieces, and minus infinity for what only begins one.
        self.begun = {piece[:end]: -math.inf for piece in self.ids for end in range(1, len(piece))} | self.scores
        self.tree = PieceTree(self)

    def search_words(self, words: list[str]) -> list[list[int]]:
        """Ids of the best cut of each word."""
        found: list[list[int] | None] = [None] * len(words)
        short = [i for i, word in enumerate(words) if 0 < len(word) <= 2 * self.longest]
        for at in range(0, len(short), TOGETHER):
            some = short[at : at + TOGETHER]
            for i, ids in zip(some, self.tree.search([words[i] for i in some], self.longest, self.byte_score)):
                found[i] = ids
        return [list(self.search(word)) if ids is None else ids for word, ids in zip(words, found)]

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best cut of ``text``, given out as soon as they are final."""
        size, begun, byte_score = len(text), self.begun.get, self.byte_score
        begin = 0  # boundary that the first element of both lists belongs to
        best, before = [0.0], [0]  # score of the best path to each boundary, and the boundary before it
        for start in range(size):
            here = best[start - begin]
            if len(best) == start - begin + 1:
                best.append(-math.inf)
                before.append(start)
            if here + byte_score >= best[start + 1 - begin]:
                best[start + 1 - begin], before[start + 1 - begin] = here + byte_score, start
            for end in range(start + 1, size + 1):
                score = begun(text[start:end])
                if score is None:
                    break
                at = end - begin
                if at == len(best):
                    best.append(-math.inf)
                    before.append(start)
                if here + score >= best[at]:
                    best[at], before[at] = here + score, start
            if start - begin >= 2 * self.longest:
                met = self._met(best, before, begin, start + 1)
                if met > begin:
                    yield from self._path(text, before, begin, met)
                    best, before, begin = best[met - begin :], before[met - begin :], met
        yield from self._path(text, before, begin, size)

    def _met(self, best: list[float], before: list[int], begin: int, start: int) -> int:
        """The last boundary that the paths to ``start`` and to all reached beyond it share."""
        open_paths = {at for at in range(start, begin + len(best)) if best[at - begin] > -math.inf}
        while len(open_paths) > 1:
            last = max(open_paths)
            open_paths.remove(last)
            open_paths.add(before[last - begin])
        return open_paths.pop()

    def _path(self, text: str, before: list[int], begin: int, end: int) -> list[int]:
        cuts = [end]
        while cuts[-1] > begin:
            cuts.append(before[cuts[-1] - begin])
        out: list[int] = []
        for start, stop in zip(reversed(cuts), reversed(cuts[:-1])):
            piece = text[start:stop]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.bytes[b] for b in piece.replace(REAL_SPACE_MARK, SPACE).encode("utf-8", "surrogatepass"))
        return out


def load_pieces(path: str) -> Pieces:
    """The vocabulary of a SentencePiece model that has byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    by_byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    texts = [b""] * size
    for piece, i in ids.items():
        texts[i] = piece.replace(SPACE, " ").encode()
    for b, i in enumerate(by_byte):
        texts[i] = bytes([b])
    return Pieces(ids, {piece: model.get_score(i) for piece, i in ids.items()}, by_byte, texts)


def _units(text: str) -> list[str]:
    """The text cut before each run of spaces, where no piece can span."""
    return UNIT.findall(SPACE + text.replace(SPACE, REAL_SPACE_MARK).replace(" ", SPACE))


def encode_pieces(documents: DataFrame, pieces: Pieces, column: str = "piece_ids") -> DataFrame:
    """``documents`` with the ids of their texts in ``column``.

    Where no piece holds a space after another character, all paths meet before
    each run of spaces, so equal words are searched once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces.ids)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordIds(shared.value.search_words)
        for texts in batches:
            found, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for some in _slices(texts):
                units = [_units(text) if text else [] for text in some.to_pylist()]
                if by_word:
                    ids, counts = known.of_texts(units)
                else:
                    lists = [list(shared.value.search("".join(words))) for words in units]
                    ids, counts = np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(map(len, lists), np.int64, len(lists))
                found.append(ids)
                lengths.append(counts)
            ends = pa.array(np.cumsum(np.concatenate(lengths)), pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)), mask=texts.is_null())

    return documents.withColumn(column, encode("text"))


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``SLICE`` bytes, so that the words of a few texts are in memory at a time."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE)) + 1
    for start, end in pairwise([0, *edges.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def decode_pieces(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the texts of its ``ids`` in ``column``."""
    texts = pa.array(pieces.texts, pa.binary())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        parts = pa.ListArray.from_arrays(ends, texts.take(rows.flatten()), mask=rows.is_null())
        return pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)

    return encoded.withColumn(column, decode(ids))


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document of a data folder, and whether they decode to its text."""
    pieces = load_pieces(model_path(tokenizer_dir))
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(documents, pieces), pieces)
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("exact")
    )
