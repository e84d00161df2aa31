"""SentencePiece encoding by best total score, in parallel within giant documents.

The best way to cut a text into pieces is a path of greatest total score. A long
text is cut into chunks, and a piece may cross the cut. How many characters it
reaches into the next chunk is the state at the boundary. For each chunk a
matrix holds the best score from every state at its start to every state at its
end; such matrices combine like products, with maximum for sum and sum for
product. Runs of neighbouring chunks are combined in parallel. From the combined
matrices the best states at the ends of each run follow, from these the states
at every boundary inside it, and each chunk then finds its own pieces,
independently of all others.

No piece runs across a word start, so inside a chunk words are cut one by one
and remembered. Decoding joins the pieces again. Where a text itself has the
mark that stands for a space in pieces, it is spelled in bytes, so that every
text comes back as it was.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import LETTERS, LONGEST_REMEMBERED, map_rows, map_tasks, written

SPACE = "▁"  # stands for a space inside pieces
CHUNK_CHARS = 1 << 15
RUN_CHUNKS = 64  # neighbouring chunks whose matrices are combined in one piece of work
REMEMBERED_WORDS = 500_000
NEVER = -np.inf
RANK_SHIFT = 300


def swapped(text: str) -> str:
    """The text with marks for its spaces and spaces for its marks. Swapped twice, it is the same again."""
    if SPACE not in text or " " not in text:  # nearly all texts
        return text.replace(" ", SPACE) if SPACE not in text else text.replace(SPACE, " ")
    return SPACE.join(part.replace(SPACE, " ") for part in text.split(" "))


class PieceModel(dict):
    """Ids (as bytes) and score of the best cut by word; a missing word is cut and remembered."""

    def __init__(self, pieces: list[tuple[str, float]], fallback: dict[int, int], first_id: int = 0):
        """``pieces`` are text and score in the order of their ids; ``fallback`` has the ids of single bytes."""
        super().__init__()
        self.ids = {p: n for n, (p, score) in enumerate(pieces, first_id) if score is not None}
        self.scores = {p: score for p, score in pieces if score is not None}
        self.spelled = {n: swapped(p).encode() for p, n in self.ids.items()} | {n: bytes([b]) for b, n in fallback.items()}
        self.fallback = fallback
        self.unknown = min(self.scores.values()) - 10  # for a character that is no piece
        self.longest = max(map(len, self.scores))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores):
            raise ValueError("a piece runs across a word start, so words can't be cut one by one")
        # Starts of pieces that are none themselves; a search ends where no piece goes on.
        self.known = {p[:n]: NEVER for p in self.scores for n in range(1, len(p))} | self.scores
        # Where no piece holds letters beside other signs, these are cut apart: "end," and "end" then share a word.
        apart = not any(re.search(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]", p) for p in self.scores)
        signs = f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}{LETTERS}]+" if apart else f"{SPACE}*[^{SPACE}]+"
        self.words = re.compile(f"{signs}|{SPACE}+").findall

    def path(self, text: str, start: int = 0, end: int | None = None) -> tuple[list[float], list[int]]:
        """Best scores of the ways from ``start`` to each place, and where the last piece of each begins.

        Pieces begin before ``end``, but may reach beyond it. Of equal ways the longest last piece wins.
        """
        end, size, known = len(text) if end is None else end, len(text), self.known.get
        best, back = [NEVER] * (size + 1), [-1] * (size + 1)
        best[start] = 0.0
        for i in range(start, end):
            here = best[i]
            if here == NEVER:
                continue
            for j in range(i + 1, size + 1):
                score = known(text[i:j])
                if score is None and j > i + 1:
                    break
                if j == i + 1 and (score is None or score == NEVER):
                    score = self.unknown
                if here + score > best[j]:
                    best[j], back[j] = here + score, i
        return best, back

    def pieces(self, text: str, start: int = 0, end: int | None = None, stop: int | None = None) -> tuple[bytes, float]:
        """Ids and score of the best way from ``start`` to ``stop``."""
        best, back = self.path(text, start, end)
        at, ids = len(text) if stop is None else stop, []
        total = best[at]
        while at > start:
            piece = text[back[at] : at]
            if (n := self.ids.get(piece)) is not None:
                ids.append(n)
            else:
                ids += [self.fallback[b] for b in reversed(swapped(piece).encode())]
            at = back[at]
        return np.array(ids[::-1], np.int32).tobytes(), total

    def __missing__(self, word: str) -> tuple[bytes, float]:
        found = self.pieces(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def split(self, text: str, size: int) -> tuple[int, int]:
        """The first and the last word start inside a chunk of ``size`` characters; equal ends if there is none."""
        first = re.search(f"(?<=[^{SPACE}]){SPACE}", text[:size])
        if first is None:
            return size, size
        last = size
        while not (text[last - 1] == SPACE and text[last - 2] != SPACE):
            last -= 1
        return first.start(), last - 1

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores of a chunk of ``size`` characters, from each state at its start to each at its end.

        ``text`` goes on after the chunk by as many characters as a piece may reach.
        """
        matrix = np.full((self.longest, self.longest), NEVER)
        reach = range(min(self.longest - 1, len(text) - size) + 1)
        first, last = self.split(text, size)
        if first == size:
            for s in range(min(self.longest - 1, size) + 1):
                best, _ = self.path(text, s, size)
                matrix[s, : len(reach)] = [best[size + t] for t in reach]
            return matrix
        head, middle, tail = text[:first], text[first:last], text[last:]
        inside = sum(self[w][1] for w in self.words(middle))
        best, _ = self.path(tail, 0, size - last)
        ends = np.array([best[size - last + t] for t in reach])
        for s in range(min(self.longest - 1, first) + 1):
            matrix[s, : len(reach)] = self.path(head, s)[0][-1] + inside + ends
        return matrix

    def encode(self, text: str, size: int | None = None, enter: int = 0, leave: int = 0) -> bytes:
        """Ids (little-endian 32-bit) of a chunk of ``size`` characters between two boundary states."""
        size = len(text) if size is None else size
        if enter == leave == 0 and size == len(text):
            return b"".join([self[w][0] for w in self.words(text)])
        first, last = self.split(text, size)
        if first == size:
            return self.pieces(text, enter, size, size + leave)[0]
        middle = b"".join([self[w][0] for w in self.words(text[first:last])])
        return self.pieces(text[:first], enter)[0] + middle + self.pieces(text[last:], 0, size - last, size - last + leave)[0]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, marked as by :func:`marked`."""
        return swapped(b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace"))


def marked(text: str | None) -> str:
    """The text as pieces spell it: it starts like a word, and spaces and marks are swapped."""
    return swapped(f" {text}") if text else ""


def rank_score(score: float) -> float:
    """The log-probability, up to a constant, of a piece with the rank ``-score`` among all merges.

    Pieces merged first are the most frequent ones, and frequencies fall with
    the rank as they do for words (Zipf's law, shifted for the first ranks).
    Rounded to binary fractions, so that sums are exact in any order.
    """
    return -round(1024 * math.log(RANK_SHIFT - score)) / 1024


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """Pieces and scores of a sentencepiece model with byte fallback, one per Python worker.

    The scores of a unigram model are used as they are. Those of a byte-pair
    model only number its pieces from the first merge on, and their sums mean nothing; see :func:`rank_score`.
    """
    from sentencepiece import sentencepiece_model_pb2 as messages

    model = messages.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    kinds = messages.ModelProto.SentencePiece
    score = rank_score if model.trainer_spec.model_type == messages.TrainerSpec.BPE else float
    pieces = [(p.piece, score(p.score) if p.type == kinds.NORMAL else None) for p in model.pieces]
    fallback = {int(p.piece[3:5], 16): n for n, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    return PieceModel(pieces, fallback)


def combined(matrices: list[np.ndarray]) -> np.ndarray:
    """The matrix of neighbouring chunks taken as one."""
    return reduce(lambda a, b: (a[:, :, None] + b).max(axis=1), matrices)


def _best_states(matrices: list[np.ndarray], enter: int = 0, leave: int = 0) -> list[tuple[int, int]]:
    """The states at both ends of each chunk on the best way from state ``enter`` to state ``leave``."""
    reached = [np.where(np.arange(len(matrices[0])) == enter, 0.0, NEVER)]
    for m in matrices:
        reached.append((reached[-1][:, None] + m).max(axis=0))
    states = []
    for before, m in zip(reached[-2::-1], matrices[::-1]):
        enter = int((before + m[:, leave]).argmax())
        states.append((enter, leave))
        leave = enter
    return states[::-1]


def encode_texts(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, row, chunk, ids, n_tokens, restored`` for ``docs`` (doc_id, text): the pieces of each chunk of each text.

    Short texts are one chunk, and their ``row`` is NULL; for others it is a
    number that only the chunks of one text share. The chunks' ids in order are those of the whole
    text, a way of greatest total score. ``restored`` says whether decoding
    them gives the text back. NULL and empty texts have one chunk without ids.
    Rows with a repeated or NULL ``doc_id`` are encoded each for itself. Other
    columns are not read. The model file must have the same path on every machine.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, row long, chunk int, ids array<int>, n_tokens long, restored boolean"

    def encoded(columns, parts):
        """``parts``: text with what follows, size, and both states of each chunk."""
        model = piece_model(model_file)
        ids = [np.frombuffer(model.encode(*p), np.int32) for p in parts]
        same = [model.decode(i.tolist()) == text[enter : size + leave] for i, (text, size, enter, leave) in zip(ids, parts)]
        return {n: columns[n] for n in ("doc_id", "row", "chunk")} | {"ids": ids, "n_tokens": map(len, ids), "restored": same}

    def whole(columns):
        texts = [marked(t) for t in columns["text"]]
        return encoded(columns | {"row": [None] * len(texts), "chunk": [0] * len(texts)}, [(t, len(t), 0, 0) for t in texts])

    long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    short_texts = map_rows(docs.where(~long).select("doc_id", "text"), result, whole)

    def start():
        task, rows = TaskContext.get().partitionId() << 40, iter(range(1 << 40))

        def cut(columns):
            model, out = piece_model(model_file), {n: [] for n in ("row", "doc_id", "chunk", "text", "size")}
            for doc_id, text in zip(columns["doc_id"], columns["text"]):
                row, text = task + next(rows), marked(text)
                for chunk, first in enumerate(range(0, len(text), chunk_chars)):
                    part, size = text[first : first + chunk_chars + model.longest - 1], min(chunk_chars, len(text) - first)
                    for name, value in zip(out, (row, doc_id, chunk, part, size)):
                        out[name].append(value)
            return out

        return cut

    schema = f"row long, doc_id {kind}, chunk int, text string, size int"
    chunks = written(map_tasks(docs.where(long).select("doc_id", "text"), schema, start), "chunks")

    def matrices(columns):
        model = piece_model(model_file)
        flat = [model.transfer(t, n).ravel() for t, n in zip(columns["text"], columns["size"])]
        return {"row": columns["row"], "chunk": columns["chunk"], "matrix": flat}

    def in_order(table: pa.Table, place: str) -> tuple[pa.Table, list[np.ndarray]]:
        table = table.sort_by(place)
        flat = [np.array(m) for m in table["matrix"].to_pylist()]
        return table, [m.reshape(int(len(m) ** 0.5), -1) for m in flat]

    def combine(table: pa.Table) -> pa.Table:
        table, found = in_order(table, "chunk")
        return table.select(["row", "run"]).slice(0, 1).append_column("matrix", pa.array([combined(found).ravel()], pa.list_(pa.float64())))

    def states(place: str):
        """Both states of each ``place``, given those at the ends of them all."""

        def states_of(table: pa.Table) -> pa.Table:
            table, found = in_order(table, place)
            enter, leave = zip(*_best_states(found, table["enter"][0].as_py(), table["leave"][0].as_py()))
            return pa.table({"row": table["row"], place: table[place], "enter": pa.array(enter, pa.int32()), "leave": pa.array(leave, pa.int32())})

        return states_of

    parts = map_rows(chunks.repartition("row", "chunk"), "row long, chunk int, matrix array<double>", matrices)
    parts = written(parts.withColumn("run", F.floor(F.col("chunk") / RUN_CHUNKS).cast("int")), "chunk-matrices")
    runs = parts.groupBy("row", "run").applyInArrow(combine, "row long, run int, matrix array<double>")
    # One small matrix for each run meets the others of its text here.
    ends = runs.withColumns({"enter": F.lit(0), "leave": F.lit(0)}).groupBy("row").applyInArrow(states("run"), "row long, run int, enter int, leave int")
    inside = parts.join(ends, ["row", "run"]).groupBy("row", "run")
    bounds = written(inside.applyInArrow(states("chunk"), "row long, chunk int, enter int, leave int"), "chunk-states")
    long_texts = map_rows(
        chunks.join(bounds, ["row", "chunk"]), result,
        lambda c: encoded(c, list(zip(c["text"], c["size"], c["enter"], c["leave"]))),
    )
    return short_texts.unionByName(long_texts)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` for each text that :func:`encode_texts` made ``encoded`` (doc_id, row, chunk, ids) of.

    Chunks are spelled in parallel and joined in order. NULL texts, which have
    no ids, come back empty. Other columns are not read.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def spelled(columns):
        model = piece_model(model_file)
        texts = [swapped(model.decode(ids)) for ids in columns.pop("ids")]
        return columns | {"text": [t[1:] if chunk == 0 else t for t, chunk in zip(texts, columns["chunk"])]}

    def parts(condition):
        rows = encoded.where(condition).select("doc_id", "row", "chunk", "ids")
        return map_rows(rows, f"doc_id {kind}, row long, chunk int, text string", spelled)

    in_order = F.array_sort(F.collect_list(F.struct("chunk", "text")))
    long_texts = parts("row IS NOT NULL").groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_join(in_order["text"], "").alias("text"))
    return parts("row IS NULL").select("doc_id", "text").unionByName(long_texts.select("doc_id", "text"))
