"""SentencePiece encoding and decoding with a parallel scan over long texts.

Merging pairs of symbols in order of score gives the one segmentation in which
any two neighbouring pieces would also be split that way on their own. A text
is therefore encoded by the best path through its possible pieces, where a
step between neighbours weighs 0 if the two fit and minus infinity if not.
Such paths can be cut anywhere:

1. Long texts are split into chunks. The state at a border is the piece that
   reaches it or crosses it. Each chunk yields its transfer matrix: the entry
   states from which each exit state can be reached at weight 0.
2. The matrices of a text are combined (max-plus products are associative),
   which leaves one state at every border.
3. Each chunk is then traced back on its own between its two states.

No piece crosses the start of a word, so all of a chunk but its two ends is
encoded word by word from a cache. Characters that the vocabulary lacks become
byte pieces. So does a literal word mark, which makes decoding exact.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.store import new_location, write_parquet

MARK = "▁"
#: Stands for a word mark in the text itself; no valid text holds a lone surrogate.
LITERAL = "\ud800"
CHUNK = 1 << 16
CACHED_WORDS, SHORT_WORD = 300_000, 64
NEVER = float("-inf")
#: A border state: the piece (or lone character) and how far it reaches past the border.
State = tuple[str, int]


class Words(dict):
    """Ids of the words met so far; a new word is encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> list[int]:
        ids = self.encode(word)
        if len(word) <= SHORT_WORD:
            if len(self) > CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@dataclass
class Pieces:
    """A piece vocabulary with scores, its byte pieces and the fits found so far."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes_from: list[int]
    longest: int = 0
    fits: dict[tuple[str, str], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self.texts = {number: piece for piece, number in self.ids.items()}
        self.byte_values = {number: value for value, number in enumerate(self.bytes_from)}
        #: What each id stands for on its own; bytes of longer characters need their neighbours.
        self.shown = {number: piece.replace(MARK, " ") for number, piece in self.texts.items()}
        self.shown |= {number: chr(value) for number, value in self.byte_values.items() if value < 128}
        self.partial = frozenset(number for number, value in self.byte_values.items() if value >= 128)
        self.words = Words(self.encode_word)
        joined = any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids)
        lines = any("\n" in piece for piece in self.ids)
        #: Parts of a text that no piece crosses; the whole text if the vocabulary joins words.
        self.parts = re.compile(r"(?s).+" if joined else f"{MARK}*[^{MARK}]+|{MARK}+" if lines else f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours first, the left one on ties."""
        parts, score = list(text), self.scores.get
        waiting = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while waiting and (best := max(waiting)) > NEVER:
            i = waiting.index(best)
            parts[i] += parts.pop(i + 1)
            waiting.pop(i)
            if i < len(waiting):
                waiting[i] = score(parts[i] + parts[i + 1], NEVER)
            if i:
                waiting[i - 1] = score(parts[i - 1] + parts[i], NEVER)
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are side by side; ``left`` may be empty."""
        if (known := self.fits.get((left, right))) is None:
            if len(self.fits) > 4 * CACHED_WORDS:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return known

    def last_pieces(self, text: str, start: int, before: str) -> list[str | None]:
        """For each end in ``text`` the last piece of the path from ``start`` on that follows piece ``before``."""
        last: list[str | None] = [None] * (len(text) + 1)
        last[start] = before
        for end in range(start + 1, len(text) + 1):
            for begin in range(max(start, end - self.longest), end):
                piece = text[begin:end]
                if last[begin] is not None and (end - begin == 1 or piece in self.ids) and self.fit(last[begin], piece):
                    last[end] = piece
                    break
        return last

    def path(self, text: str, start: int, before: str) -> list[str] | None:
        """The pieces of ``text`` from ``start`` on, or None if none fit."""
        last, out, end = self.last_pieces(text, start, before), [], len(text)
        while end > start:
            if last[end] is None:
                return None
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def numbers(self, pieces: list[str]) -> list[int]:
        out = []
        for piece in pieces:
            number = self.ids.get(piece)
            if number is not None:
                out.append(number)
            else:
                out += [self.bytes_from[x] for x in piece.replace(LITERAL, MARK).encode()]
        return out

    def encode_word(self, word: str) -> list[int]:
        return self.numbers(self.merged(word) if len(word) <= SHORT_WORD else self.path(word, 0, ""))

    def encode(self, text: str) -> list[int]:
        """Ids of marked text that starts and ends where no piece crosses."""
        return list(chain.from_iterable(map(self.words.__getitem__, self.parts.findall(text))))

    def decode(self, ids: list[int]) -> str:
        """The text of ids that ``encode`` made, with a space for every word mark."""
        if self.partial.isdisjoint(ids):
            return "".join(map(self.shown.__getitem__, ids))
        out, waiting = [], bytearray()
        for number in ids:
            if (value := self.byte_values.get(number)) is not None:
                waiting.append(value)
                continue
            if waiting:
                out.append(waiting.decode(errors="replace"))
                waiting = bytearray()
            out.append(self.shown[number])
        return "".join([*out, waiting.decode(errors="replace")])

    # A chunk is the text between two borders, seen with up to ``longest`` characters on either side.

    def states(self, text: str, border: int) -> list[State]:
        """All pieces that end at or cross ``border``; at either end of the text there is only its edge."""
        if border in (0, len(text)):
            return [("", 0)]
        return [
            (text[begin:end], end - border)
            for end in range(border, min(len(text), border + self.longest - 1) + 1)
            for begin in range(max(0, end - self.longest), border)
            if (end - begin == 1 or text[begin:end] in self.ids) and self.fit("", text[begin:end])
        ]

    def cuts(self, text: str, low: int, high: int) -> tuple[int, int] | None:
        """The first and the last place between two borders that no piece crosses."""
        found = [x.start() for x in self.parts.finditer(text) if low + self.longest <= x.start() <= high - self.longest]
        return (found[0], found[-1]) if found else None

    def _reach(self, text: str, start: int, before: str, high: int, exits: list[State]) -> Iterator[int]:
        last = self.last_pieces(text[: min(len(text), high + self.longest)], start, before)
        for number, (piece, over) in enumerate(exits):
            end = high + over
            if end >= start and (last[end] == piece if piece else last[end] is not None):
                yield number

    def transfer(self, text: str, low: int, high: int) -> list[tuple[int, int]]:
        """The pairs (entry state, exit state) of weight 0 of the chunk between two borders."""
        entries, exits, cut = self.states(text, low), self.states(text, high), self.cuts(text, low, high)
        if cut is None:
            return [(i, j) for i, (piece, over) in enumerate(entries) for j in self._reach(text, low + over, piece, high, exits)]
        # Every path passes both cuts, so the matrix is a column times a row.
        column = [i for i, (piece, over) in enumerate(entries) if self.path(text[: cut[0]], low + over, piece) is not None]
        tail = text[cut[1] :]
        row = list(self._reach(tail, 0, "", high - cut[1], exits))
        return [(i, j) for i in column for j in row]

    def trace(self, text: str, low: int, high: int, entry: int, leave: int) -> tuple[list[int], str]:
        """Ids of the pieces after the entry state up to and with the exit state, and the text they cover."""
        piece, over = self.states(text, low)[entry]
        end, cut = high + self.states(text, high)[leave][1], self.cuts(text, low, high)
        covered = text[low + over : end]
        if cut is None:
            return self.numbers(self.path(text[:end], low + over, piece)), covered
        return [
            *self.numbers(self.path(text[: cut[0]], low + over, piece)), *self.encode(text[cut[0] : cut[1]]),
            *self.numbers(self.path(text[cut[1] : end], 0, "")),
        ], covered


def load_pieces(path: str | None = None) -> Pieces:
    """Read a BPE model file with byte fallback; by default the one in the folder TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    numbers = range(model.get_piece_size())
    plain = [x for x in numbers if not (model.is_byte(x) or model.is_control(x) or model.is_unknown(x) or model.is_unused(x))]
    ids = {model.id_to_piece(x): x for x in plain}
    return Pieces(ids, {model.id_to_piece(x): model.get_score(x) for x in plain}, [x for x in numbers if model.is_byte(x)])


def marked_text(text: str) -> str:
    """Spaces become word marks; a literal mark steps aside."""
    return text.replace(MARK, LITERAL).replace(" ", MARK)


def border_states(matrices: list[list[tuple[int, int]]]) -> list[int]:
    """The state at every border of the one path of weight 0 through all chunks.

    Suffix products of the matrices, from the end on, leave the entry states
    from which the end of the text can be reached; a walk from the start picks them.
    """
    alive: list[dict[int, int]] = [{0: 0}]
    for matrix in reversed(matrices):
        alive.append({entry: leave for entry, leave in matrix if leave in alive[-1]})
    out = [0]
    for step in reversed(alive[1:]):
        out.append(step[out[-1]])
    return out


def encode_documents(docs: DataFrame, pieces: Pieces, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, ids array<int>, exact boolean``: piece ids, and whether decoding them gives the text back.

    As the model asks, a space leads every text that is not empty. Null and
    empty texts have no ids. Texts of more than ``chunk`` characters go through
    the parallel scan. ``doc_id`` must be unique and not null.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((pieces.ids, pieces.scores, pieces.bytes_from))
    held: dict[str, Pieces] = {}

    def ready() -> Pieces:
        if "pieces" not in held:
            held["pieces"] = Pieces(*shared.value)
        return held["pieces"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ready()
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = [f" {x}" if x else "" for x in part.column(1).to_pylist()]
                ids = [own.encode(marked_text(x)) for x in texts]
                exact = [own.decode(x) == text for x, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(exact)], ["doc_id", "ids", "exact"]
                )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = ready().longest
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1), strict=True):
                text = f" {text.as_py()}"
                borders = [*range(0, len(text), chunk), len(text)]
                for part, (low, high) in enumerate(zip(borders, borders[1:], strict=False)):
                    start = max(0, low - around)
                    yield pa.RecordBatch.from_pylist([{
                        "doc_id": number.as_py(), "part": part, "low": low - start, "high": high - start,
                        "text": text[start : high + around],
                    }])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                steps = ready().transfer(marked_text(row["text"]), row["low"], row["high"])
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": row["doc_id"], "part": row["part"], "entry": [x for x, _ in steps], "leave": [x for _, x in steps],
                }])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                borders = border_states([list(zip(x["entry"], x["leave"], strict=True)) for x in row["matrices"]])
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": row["doc_id"], "part": part, "entry": entry, "leave": leave}
                    for part, (entry, leave) in enumerate(zip(borders, borders[1:], strict=False))
                ])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, covered = ready().trace(marked_text(row["text"]), row["low"], row["high"], row["entry"], row["leave"])
                plain = covered.replace(MARK, " ").replace(LITERAL, MARK)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_id"]]), pa.array([row["part"]], pa.int32()), pa.array([ids], pa.list_(pa.int32())),
                    pa.array([ready().decode(ids) == plain]),
                ], ["doc_id", "part", "ids", "exact"])

    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") >= chunk, F.lit(False))
    chunks = write_parquet(
        texts.where(is_long).mapInArrow(split, "doc_id long, part long, low long, high long, text string"),
        new_location(spark, "text-chunks"),
    )
    matrices = chunks.mapInArrow(transfer, "doc_id long, part long, entry array<long>, leave array<long>")
    states = (
        matrices.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("part", "entry", "leave"))).alias("matrices"))
        .mapInArrow(combine, "doc_id long, part long, entry long, leave long")
    )
    traced = (
        chunks.join(states, ["doc_id", "part"]).mapInArrow(trace, "doc_id long, part int, ids array<int>, exact boolean")
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"), F.min("exact").alias("exact"))
        .select("doc_id", F.flatten("parts.ids").alias("ids"), "exact")
    )
    return texts.where(~is_long).mapInArrow(encode, "doc_id long, ids array<int>, exact boolean").union(traced)


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, text``: the texts of ``doc_id, ids``, without the space that leads every encoded text.

    Null and empty lists give an empty text; every row is decoded, repeated ones too.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((pieces.ids, pieces.scores, pieces.bytes_from))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pieces(*shared.value)
        for batch in batches:
            texts = [own.decode(ids)[1:] if ids else "" for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of all documents, with their number and whether they decode to the same text."""
    encoded = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), load_pieces())
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "exact")
