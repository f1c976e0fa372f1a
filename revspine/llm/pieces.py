"""SentencePiece encoding and decoding as a streaming Viterbi search.

The model is a BPE vocabulary with byte fallback. Its encoding of any prefix is
unique, and a sequence of pieces is the encoding of its text exactly when every
two neighbours encode to themselves. So the search keeps one surviving piece per
end position: the one whose left neighbour it may follow. Only a window as long
as the longest piece is retained. Whenever all paths that survive in it run
through one boundary, the ids before that boundary are final and are given out,
so a text of any length takes constant memory.

Every blank after a visible character is such a boundary, and so is every place
that no piece of the vocabulary spans. What lies between two of them is encoded
once per task and remembered.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from revspine.llm.memo import ASCII_LETTER, PUNCTUATION, VISIBLE, IdMemo, encode_column
from revspine.llm.texts import struct, text_udf

BLANK = "▁"
KEPT_PAIRS = 1_000_000
NORMAL_PIECE, BYTE_PIECE = 1, 6


class PieceModel:
    """A SentencePiece BPE model that leaves text as it is and puts a blank in front."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            proto.ParseFromString(file.read())
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("expected a BPE model with byte fallback, a leading blank and no text normalisation")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL_PIECE}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL_PIECE}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE_PIECE}
        # What each id spells; control pieces spell nothing.
        self.spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE_PIECE
                        else p.piece.replace(BLANK, " ").encode() if p.type == NORMAL_PIECE else b"" for p in proto.pieces]
        self.longest = max(map(len, self.ids))
        self.by_end: dict[str, list[int]] = {}
        for piece in self.ids:
            self.by_end.setdefault(piece[-1], []).append(len(piece))
        self.by_end = {end: sorted(set(sizes)) for end, sizes in self.by_end.items()}
        self.follows: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        self.pairs = 0
        # Letters and ASCII marks never share a piece in most vocabularies.
        self.marks_apart = not any(re.search(r"[A-Za-z][!-/:-@\[-`{-~]", piece) for piece in self.ids)
        self.memo = IdMemo(lambda parts: [np.fromiter(
            (i for ids in self.stream([part.decode().replace(" ", BLANK)]) for i in ids), "<u4") for part in parts])

    def merged(self, text: str) -> list[str]:
        """The plain BPE encoding of a few characters: join the best pair until none is left."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def apart(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joined text is encoded; after no piece,
        whether the right one encodes to itself."""
        self.pairs += 1
        if self.pairs > KEPT_PAIRS:
            self.follows, self.pairs = {piece: {} for piece in self.ids}, 0
        return self.merged(left + right) == ([left, right] if left else [right])

    def extend(self, window: str, last: list[str]) -> None:
        """Find the surviving piece for every new end position of the window.

        ``last[i]`` is the last piece in the encoding of the first ``i``
        characters. Characters outside the vocabulary stand alone.
        """
        for end in range(len(last), len(window) + 1):
            survivor = window[end - 1]
            for size in self.by_end.get(survivor, ()):
                piece = window[end - size:end] if size <= end else ""
                after = self.follows.get(piece)
                if after is None:
                    continue
                left = last[end - size]
                fits = after.get(left)
                if fits is None:
                    fits = after[left] = self.apart(left, piece)
                if fits:
                    survivor = piece
                    break
            last.append(survivor)

    def path(self, last: list[str], since: int, until: int) -> list[int]:
        """Ids between two boundaries of the surviving path."""
        out: list[int] = []
        while until > since:
            piece = last[until]
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in reversed(piece.encode())]
            until -= len(piece)
        return out[::-1]

    def stream(self, blocks: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a text that arrives in blocks (blanks as U+2581), given out as soon as they are final."""
        window, last, start = "", [""], 0
        for block in blocks:
            for at in range(0, len(block), self.longest):
                window += block[at:at + self.longest]
                self.extend(window, last)
                if len(window) < 4 * self.longest:
                    continue
                alive = set(range(max(start, len(window) - self.longest), len(window) + 1))
                while len(alive) > 1:  # follow the paths back until they meet
                    end = max(alive)
                    alive.remove(end)
                    alive.add(max(start, end - len(last[end])))
                meet = alive.pop()
                yield self.path(last, start, meet)
                drop = max(0, meet - self.longest)
                # The first kept entry is only ever looked at as a left neighbour.
                window, last, start = window[drop:], last[drop:], meet - drop
        yield self.path(last, start, len(window))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where no piece can span two characters: at a single blank between visible ones, at a mark after a letter."""
        marked = np.zeros(len(data), bool)
        # U+2581 counts as a blank too; 0x81 is its last byte.
        marked[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & (data[:-2] != 0x81) & VISIBLE[data[2:]]
        if self.marks_apart:
            marked[1:] |= PUNCTUATION[data[1:]] & ASCII_LETTER[data[:-1]]
        return marked

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one more at the end)."""
        led = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
        return encode_column(led, self.memo, self.cuts)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the leading blank; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@functools.cache
def piece_model(model_file: str) -> PieceModel:
    """The model as a Python worker keeps it from task to task."""
    return PieceModel(model_file)


def encode(text: str | Column, model_file: str) -> Column:
    """``struct<ids, exact>``: the ids of a text, and whether they decode to it.

    Null and empty texts have no ids. Only a text that holds U+2581, which
    stands for a blank in the vocabulary, does not come back as it was.
    """
    def run(texts: pa.Array) -> pa.Array:
        model = piece_model(model_file)
        ids, bounds = model.encode(texts)
        numbers = ids.tolist()
        exact = [model.decode(numbers[a:b]) == (text or "") for a, b, text in zip(bounds[:-1], bounds[1:], texts.to_pylist())]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view("<i4")))
        return struct({"ids": lists, "exact": pa.array(exact, pa.bool_())})

    return text_udf(run, "struct<ids array<int>, exact boolean>")(text)


def decode(ids: str | Column, model_file: str) -> Column:
    """The text of an array of ids; null stays null."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_file)
        for lists in batches:
            yield pa.array([None if x is None else model.decode(x) for x in lists.to_pylist()], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(ids)
