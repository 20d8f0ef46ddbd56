"""SentencePiece encoding and decoding with one Viterbi search for many words."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from filingstat.llm.runs import read_documents

MARK = "▁"
# Stands for a MARK that the text itself has. Such a half of a pair never occurs in a text.
_OWN_MARK = "\ud800"
# Words whose ids are remembered from one batch to the next.
REMEMBERED_WORDS = 300_000
MODEL_FILE = "piece_bpe_32k.model"


class PieceCodec:
    """Turns text into piece ids and back without loss.

    Every word is marked as preceded by a blank and split into the pieces with the best
    total score. Characters without a piece become one id for each of their bytes.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.written: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.written.append(piece.replace(MARK, " ").encode())
            if model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.written[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
        if all(score == int(score) for score in self.scores.values()):
            # The model ranks merges and has no probabilities. By Zipf's law, the logarithm of
            # a rank stands in for that of a frequency.
            self.scores = {piece: -5 - log(2 - score) for piece, score in self.scores.items()}
        self.tails = {piece[i:] for piece in self.ids for i in range(len(piece))}
        self.no_piece = min(self.scores.values()) * 2 - 10
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: Iterable[str]) -> None:
        """Find the ids of new words, in sorted order.

        That order walks the trie of the words depth first. The best scores up to each
        position depend on the characters before it alone, so they are kept for the
        beginning that a word shares with the one before it.
        """
        ids, scores, tails = self.ids, self.scores, self.tails
        best, origin, before = [0.0], [0], ""
        for word in sorted(words):
            marked = MARK + word.replace(MARK, _OWN_MARK)
            same = 0
            for a, b in zip(before, marked):
                if a != b:
                    break
                same += 1
            del best[same + 1:], origin[same + 1:]
            for end in range(same + 1, len(marked) + 1):
                start = end - 1
                top, at = (best[start] + self.no_piece, start) if marked[start] not in scores else (-np.inf, start)
                while start >= 0 and (piece := marked[start:end]) in tails:
                    if piece in scores and best[start] + scores[piece] > top:
                        top, at = best[start] + scores[piece], start
                    start -= 1
                best.append(top)
                origin.append(at)
            found, end = [], len(marked)
            while end:
                piece = marked[origin[end]:end]
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found += [self.bytes[b] for b in reversed(piece.replace(_OWN_MARK, MARK).encode())]
                end = origin[end]
            self.known[word] = np.array(found[::-1], dtype=np.int32).tobytes()
            before = marked

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """The ids of each text as 32-bit integers in a row; null stays null."""
        words = [text.split(" ") if text else [] for text in texts]
        new = set().union(*words)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {}
        self._encode_words(new - self.known.keys())
        return [None if text is None else b"".join(map(self.known.__getitem__, split))
                for text, split in zip(texts, words)]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.written.__getitem__, ids)).decode()[1:]


def _slices(texts: pa.Array, chars: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about so many characters."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, n_ids, restored) of every document.

    ``restored`` says whether decoding the ids gives the very text back. Null text has null
    ids, empty text none. The model, by default MODEL_FILE in $TOKENIZER_DIR, is read where
    the job starts and sent to the workers; its size is that of the vocabulary.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _slices(batch.column("text")):
                found = codec.value.encode(texts)
                restored = [text is None or codec.value.decode(np.frombuffer(ids, np.int32).tolist()) == text
                            for text, ids in zip(texts, found)]
                sizes = [len(ids or b"") // 4 for ids in found]
                ids = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids or b"" for ids in found), np.int32)),
                    mask=pa.array([text is None for text in texts]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), ids, pa.array(sizes, pa.int64()),
                     pa.array(restored)], ["doc_id", "ids", "n_ids", "restored"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, n_ids long, restored boolean")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The whole documents table as piece ids."""
    return encode_documents(read_documents(spark, base))
