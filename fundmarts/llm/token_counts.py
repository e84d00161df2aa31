"""Token counts of whole texts under a byte-pair vocabulary.

Byte-pair encoding joins the adjacent pair of symbols with the best rank until
no pair can be joined. Only the number of joins matters for a count, so no
token ids are made: a heap holds the joinable pairs, a linked list the symbols
that are left, and the count is the number of first symbols minus the joins.

Pieces of the vocabulary never run across a word start, so a text is the sum of
its words. Each Python worker remembers the counts of the words it has met.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import LETTERS, LONGEST_REMEMBERED, map_rows

SPACE = "▁"  # stands for a space inside pieces
REMEMBERED_WORDS = 1_000_000  # per Python worker, about 130 MB; long words are not remembered


class PairMerger(dict):
    """Token counts by word; a missing word is merged and remembered."""

    def __init__(self, ranks: dict[str, int], byte_fallback: bool = True, remembered: int = REMEMBERED_WORDS):
        """``ranks`` gives each piece's rank, 0 first, single characters included."""
        super().__init__()
        self.ranks, self.byte_fallback, self.remembered = ranks, byte_fallback, remembered
        longer = [p for p in ranks if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            raise ValueError("a piece runs across a word start, so words can't be counted one by one")
        # Where the vocabulary allows, letters and other signs are counted apart: "end," and "end" then share a unit.
        apart = not any(re.search(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]", p) for p in longer)
        # Line breaks are tokens of their own if no longer piece holds one.
        own = "" if any("\n" in p for p in longer) else "\n"
        signs = f" *[{LETTERS}]+| *[^ {own}{LETTERS}]+" if apart else f" *[^ {own}]+"
        self.units = re.compile(f"{signs}| +|\n").findall

    def __missing__(self, word: str) -> int:
        count = self.merge(word.replace(" ", SPACE))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = count
        return count

    def merge(self, word: str) -> int:
        """Tokens of one word: its characters minus the joins, plus the extra bytes of unknown characters."""
        rank, size = self.ranks.get, len(word)
        # Symbols are named by where they start: end[i] is the next one's start, before[i] the previous one's.
        end, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [r * size + i for i in range(size - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(heap)
        joins = 0
        while heap:
            r, i = divmod(heappop(heap), size)
            j = end[i]
            if not j or j >= size or rank(word[i : (k := end[j])]) != r:
                continue  # one of the two has been joined with another symbol meanwhile
            end[i], end[j], before[k] = k, 0, i
            joins += 1
            if k < size and (r := rank(word[i : end[k]])) is not None:
                heappush(heap, r * size + i)
            if i and (r := rank(word[before[i] : k])) is not None:
                heappush(heap, r * size + before[i])
        if self.byte_fallback and not self.ranks.keys() >= set(word):
            lone = (c for c, e, i in zip(word, end, range(1, size + 1)) if e == i and c not in self.ranks)
            return size - joins + sum(len(c.encode()) - 1 for c in lone)
        return size - joins

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        # A text starts like a word after a space. A literal mark is the same symbol as a space.
        return sum(map(self.__getitem__, self.units(" " + text.replace(SPACE, " "))))


@lru_cache(maxsize=2)
def piece_merger(model_file: str) -> PairMerger:
    """The merger of a sentencepiece BPE model, one per Python worker."""
    from sentencepiece import sentencepiece_model_pb2 as messages

    model = messages.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    if model.trainer_spec.model_type != messages.TrainerSpec.BPE:
        raise ValueError(f"{model_file} is no byte-pair model")
    kinds = messages.ModelProto.SentencePiece
    best_first = sorted((p for p in model.pieces if p.type == kinds.NORMAL), key=lambda p: -p.score)
    ranks: dict[str, int] = {}
    for n, p in enumerate(best_first):  # pieces of equal score share a rank; the leftmost pair then goes first
        ranks[p.piece] = ranks[best_first[n - 1].piece] if n and best_first[n - 1].score == p.score else n
    return PairMerger(ranks, model.trainer_spec.byte_fallback)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (doc_id, text).

    Special tokens are not added, and their names inside a text are ordinary
    text. A NULL or empty text has no bytes and no tokens. Rows with a repeated
    or NULL ``doc_id`` keep a row each. Other columns are not read. The model
    file must have the same path on every machine.
    """

    def rows_of(columns: dict[str, list]) -> dict[str, list]:
        merger = piece_merger(model_file)
        return {
            "doc_id": columns["doc_id"],
            "n_bytes": [len(t.encode()) if t else 0 for t in columns["text"]],
            "n_tokens": [merger.count(t) for t in columns["text"]],
        }

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counts = map_rows(docs.select("doc_id", "text"), schema, rows_of)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
