"""Turning documents into pieces of token ids, with a vocabulary file of the ``tokenizers`` library."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from ledgerwatch.llm.words import (
    BATCH_BYTES,
    SPACED_WORD_PATTERN,
    Words,
    configure_arrow_batch_size,
    slice_by_bytes,
    text_bytes,
)

ID_TYPE = np.dtype("<u4")

_KNOWN_BYTES = 20 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" ^ "
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``, ``length``, and ``ids`` as ``ID_TYPE`` bytes.

    A document is its token ids followed by ``end_id``, so a null or empty text is that one id. Only a document of
    more than ``max_tokens`` is cut, into pieces of that length and a rest. Rows are handled one by one, so null ids
    and repeated rows stay as they are. Other columns are ignored, and an empty table gives an empty one. The file is
    read where the application starts and sent to the executors.
    """
    configure_arrow_batch_size(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    ending = np.array(end_id, ID_TYPE).tobytes()
    piece_bytes = max_tokens * ID_TYPE.itemsize

    def cut(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece, first in enumerate(range(0, len(ids), piece_bytes)):
            held = ids[first : first + piece_bytes]
            yield doc_id, piece, piece * max_tokens, len(held) // ID_TYPE.itemsize, held

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast value between tasks, and with it the words that it has encoded.
        if "encoder" not in shared.value:
            shared.value["encoder"] = _Encoder(shared.value["definition"])
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], BATCH_BYTES)
        ):
            encoded = zip(
                rows["doc_id"].to_pylist(),
                shared.value["encoder"].encode(rows["text"]),
                strict=True,
            )
            pieces = [
                piece for doc_id, ids in encoded for piece in cut(doc_id, ids + ending)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, pa.struct(_CHUNK_SCHEMA))
            )
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("bigint"), text_bytes()).mapInArrow(
        tokenize, from_arrow_schema(_CHUNK_SCHEMA)
    )


class _Encoder:
    """Encodes texts. A vocabulary that marks word ends drops white space, so each distinct word is encoded once."""

    def __init__(self, definition: str) -> None:
        # A task has one core, on which the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if not self._by_word:
            yield from (self._ids(text.as_py()).tobytes() for text in texts)
            return
        split = (
            Words.of(texts[part].to_pylist(), SPACED_WORD_PATTERN)
            for part in slice_by_bytes(texts)
        )
        spellings, all_bounds = zip(
            *((words.spellings(), words.bounds) for words in split), strict=True
        )
        numbered = pc.dictionary_encode(pa.concat_arrays(spellings))
        ids_of_word = self._look_up(numbered.dictionary)
        first = 0
        for bounds in all_bounds:
            ids = ids_of_word.take(numbered.indices[first : first + bounds[-1]])
            cuts = ids.offsets.to_numpy()[bounds[1:-1]]
            yield from (
                part.tobytes()
                for part in np.split(ids.values.to_numpy().astype(ID_TYPE), cuts)
            )
            first += bounds[-1]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. The first ``_KNOWN_BYTES`` of them are remembered; frequent ones come early."""
        places = []
        found = []
        is_new = np.ones(len(words), bool)
        matches = pc.index_in(
            pa.chunked_array([known for known, _ in self._known], words.type), words
        )
        for known, ids in self._known:
            own = matches[: len(known)].combine_chunks()
            matches = matches[len(known) :]
            places.append(own.drop_null().to_numpy())
            found.append(ids.filter(own.is_valid()))
            is_new[places[-1]] = False
        new_words = words.filter(is_new)
        calls = np.array_split(
            new_words.to_numpy(zero_copy_only=False),
            len(new_words) // _WORDS_PER_CALL + 1,
        )
        new_ids = pa.concat_arrays(list(map(self._encode_each, calls)))
        if (
            len(new_words)
            and sum(known.nbytes + ids.nbytes for known, ids in self._known)
            < _KNOWN_BYTES
        ):
            self._known.append((new_words, new_ids))
        return pa.concat_arrays([*found, new_ids]).take(
            np.argsort(np.concatenate([*places, np.flatnonzero(is_new)]))
        )

    def _encode_each(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode words as one text with a divider between them, or one by one if a word yields the divider's id too."""
        ids = self._ids(_WORD_SEPARATOR.join([*words, b""]))
        divider = self._ids(_WORD_SEPARATOR)
        ends = np.flatnonzero(np.isin(ids, divider))
        if len(divider) != 1 or len(ends) != len(words):
            return pa.array(list(map(self._ids, words)), _ID_LIST_TYPE)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)
