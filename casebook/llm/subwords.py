"""Encoding texts to SentencePiece ids and back, by Viterbi search over shared prefixes.

Spaces become marks (U+2581) and the text is cut before each run of marks; no
piece of the vocabulary spans such a cut, so each marked word is segmented on its
own.  The distinct words of a batch are sorted, which lays them out as the
depth-first walk of their trie: a word keeps the best scores that it shares with the word before
and only its new characters are searched.  Characters that no piece covers
become byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
# Stands for a mark that the text itself holds; it can't occur in valid text and becomes byte pieces.
_OWN_MARK = "\ud800"
_WORD = re.compile(f"{MARK}+[^{MARK}]*")
# Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 3_000_000
# Byte pieces are used only where nothing else covers a character.
_BYTE_SCORE = -1e12


class Vocabulary:
    """Pieces, scores and byte pieces of a serialised SentencePiece model."""

    def __init__(self, serialised: bytes):
        model = SentencePieceProcessor(model_proto=serialised)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte pieces; texts with other characters could not be restored")
        plain = [i for i, p in enumerate(self.pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(MARK in self.pieces[i].lstrip(MARK) for i in plain):
            raise ValueError("the model has pieces that span words")
        #: Every ending of a piece, with the id and score of the piece that it is, if it is one.
        self.endings: dict[str, tuple[int, float] | None] = {self.pieces[i][k:]: None for i in plain for k in range(len(self.pieces[i]))}
        self.endings |= {self.pieces[i]: (i, model.get_score(i)) for i in plain}
        as_bytes = [p.replace(MARK, " ").encode() for p in self.pieces]
        for value, i in self.bytes.items():
            as_bytes[i] = bytes([value])
        self.as_bytes = pa.array(as_bytes, pa.binary())

    def segment(self, words: list[str]) -> list[list[int]]:
        """The ids of the best segmentation of each word; ``words`` are sorted and distinct."""
        endings, out = self.endings, []
        # For each length of the current prefix: its best score, where its last piece begins, and that piece's id.
        best, begin, last, before = [0.0], [0], [-1], ""
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del best[shared + 1 :], begin[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, at, piece = best[end - 1] + _BYTE_SCORE, end - 1, -1
                for start in range(end - 1, -1, -1):
                    found = endings.get(word[start:end], 0)
                    if found == 0:
                        break
                    if found and best[start] + found[1] > top:
                        top, at, piece = best[start] + found[1], start, found[0]
                best.append(top)
                begin.append(at)
                last.append(piece)
            ids, end = [], len(word)
            while end:
                if last[end] < 0:
                    ids.extend(self.bytes[b] for b in reversed(word[end - 1].replace(_OWN_MARK, MARK).encode()))
                else:
                    ids.append(last[end])
                end = begin[end]
            ids.reverse()
            out.append(ids)
            before = word
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the offsets of each text."""
        split = [_WORD.findall(MARK + t.replace(MARK, _OWN_MARK).replace(" ", MARK)) if t else [] for t in texts]
        distinct = sorted(set(chain.from_iterable(split)))
        numbers = {w: i for i, w in enumerate(distinct)}
        found = self.segment(distinct)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        words = np.fromiter((numbers[w] for w in chain.from_iterable(split)), np.int64, sum(map(len, split)))
        lengths = sizes[words]
        ends = np.cumsum(lengths)
        at = np.repeat((np.cumsum(sizes) - sizes)[words] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return ids[at], np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum([len(s) for s in split], dtype=np.int64)])]

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids: pieces joined, marks turned to spaces, the leading one dropped."""
        joined = self.as_bytes.take(lists.flatten())
        ends = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset : joined.offset + len(joined) + 1]
        cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        # The pieces already lie in a row; a text is a longer slice of the same bytes.
        texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[cuts].tobytes()), joined.buffers()[2]])
        try:
            return pc.utf8_slice_codeunits(texts.cast(pa.string()), 1)
        except pa.ArrowInvalid:  # ids that no text has may break a character
            return pa.array([t.decode("utf-8", "replace")[1:] for t in texts.to_pylist()], pa.string())


@cache
def _vocabulary(serialised: bytes) -> Vocabulary:
    return Vocabulary(serialised)


def _encoder(model, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            begin, texts = 0, batch.column(1).to_pylist()
            while begin < len(texts):
                end, chars = begin, 0
                while end < len(texts) and (end == begin or chars + len(texts[end] or "") <= PIECE_CHARS):
                    chars += len(texts[end] or "")
                    end += 1
                ids, offsets = vocabulary.encode([t or "" for t in texts[begin:end]])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                columns = {"id": batch.column(0).slice(begin, end - begin), "token_ids": lists}
                yield pa.RecordBatch.from_pydict(columns | {"decoded": vocabulary.decode(lists)} if with_text else columns)
                begin = end

    return run


def _decoder(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode(batch.column(1))], ["id", "token_ids", "decoded"])

    return run


def _broadcast_model(df: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None, with_text: bool = False
) -> DataFrame:
    """``id_col, token_ids`` for every row: the ids of the segmentation with the largest sum of piece scores.

    ``path`` names a SentencePiece model with byte pieces (by default the one in
    ``TOKENIZER_DIR``).  A null or empty text has no ids.  Repeated rows are encoded one by one, and an empty table gives no rows.
    ``with_text`` adds ``decoded``, the text that the ids stand for, as :func:`decode` gives it, without another pass.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, token_ids array<int>" + (", decoded string" if with_text else "")
    return texts.mapInArrow(_encoder(_broadcast_model(docs, path), with_text), schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids", path: str | None = None) -> DataFrame:
    """``id_col, token_ids, decoded``: the text of every list of ids; null or empty lists give an empty text.

    ``decode(encode(docs))`` gives every text back exactly, except that null becomes empty.
    """
    kind = encoded.schema[id_col].dataType.simpleString()
    lists = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("token_ids"))
    return lists.mapInArrow(
        _decoder(_broadcast_model(encoded, path)), f"id {kind}, token_ids array<int>, decoded string"
    ).withColumnRenamed("id", id_col)
