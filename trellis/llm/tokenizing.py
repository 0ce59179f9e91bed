"""Encode texts with a trained tokenizer inside tasks, remembering words.

Tokenizers that drop white space give a text the ids of its words, end to end.
For those, each worker encodes a word once and joins the remembered ids; all
others encode whole texts. Which kind a tokenizer is, is found by trying it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trellis.llm.textops import SLICE_BYTES, text_slices

# Words a worker remembers before it starts afresh; about 100 MB.
REMEMBERED_WORDS = 400_000

MARKS = b"!#$%&*,.:;?|"


class Encoder:
    """``encode(texts)`` gives each text's ids as little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.width = 2 if self.vocabulary <= 1 << 16 else 4
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self._ends_word = None
        if suffix:
            tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self.vocabulary)]
            self._ends_word = np.array([t.endswith(suffix) for t in tokens])
        self._known: dict[bytes, bytes] = {}
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [t.content.lower() for t in added]
        one = lambda text: self._whole([text])[0]
        self._by_word = one(" ab  cd,\n\tef ") == one("ab") + one("cd,") + one("ef")
        self._folds = one("Ab") == one("ab")
        self._endings: dict[bytes, bytes | None] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        kind = f"<u{self.width}"
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, kind).tobytes() for e in found]

    def _plain(self, words: list[bytes]) -> list[bytes]:
        """Ids of words made of letters only, encoded many at a time.

        Where the vocabulary marks tokens that end a word, those tell the words
        apart; otherwise, or if they don't add up, words are encoded one by one.
        """
        out = []
        for at in range(0, len(words), 500):
            part = words[at:at + 500]
            ids = np.frombuffer(self._whole([b" ".join(part).decode()])[0], f"<u{self.width}")
            ends = np.flatnonzero(self._ends_word[ids]) + 1 if self._by_word and self._ends_word is not None else []
            if len(ends) == len(part):
                data, cuts = ids.tobytes(), [0, *(ends * self.width).tolist()]
                out += [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            else:
                out += self._whole([w.decode() for w in part])
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return self._whole(texts)
        texts = pa.array(texts, pa.large_string())
        low = pc.ascii_lower(texts)
        whole = np.zeros(len(texts), bool)
        for token in self._added:
            whole |= pc.match_substring(low, token).to_numpy(zero_copy_only=False)
        lists = pc.ascii_split_whitespace(low if self._folds else texts)
        words = lists.flatten().cast(pa.large_binary()).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(different))
        ids = pa.array([self._known[w] for w in different], pa.large_binary()).take(words.indices)
        # The ids of all words lie end to end in the array's buffer, so a text's ids are one slice of it.
        _, offsets, data = ids.buffers()
        cuts = np.frombuffer(offsets, np.int64)[lists.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        return [self._whole([texts[i].as_py()])[0] if w else data[a:b]
                for i, (w, a, b) in enumerate(zip(whole, cuts[:-1], cuts[1:], strict=True))]

    def _ending(self, mark: bytes) -> bytes | None:
        """Ids that ``mark`` adds at the end of a word of letters; None if the two are not encoded apart."""
        if mark not in self._endings:
            word, alone, both = self._whole(["ab", mark.decode(), "ab" + mark.decode()])
            self._endings[mark] = alone if both == word + alone else None
        return self._endings[mark]

    def _learn(self, words: set[bytes]) -> None:
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
            self._endings.clear()
        known = self._known
        new = words.difference(known)
        marked = []
        for word in new:
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem.decode().isalpha() and self._ending(word[len(stem):]) is not None:
                marked.append((word, stem))
        new.difference_update([w for w, _ in marked])
        new.update(stem for _, stem in marked if stem not in known)
        plain = [w for w in new if w.decode().isalpha()]
        known.update(zip(plain, self._plain(plain), strict=True))
        other = list(new.difference(plain))
        known.update(zip(other, self._whole([w.decode() for w in other]), strict=True))
        known.update((w, known[stem] + self._endings[w[len(stem):]]) for w, stem in marked)


_encoders: dict[int, Encoder] = {}


def encoder_for(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def tokenize(docs: DataFrame, key: str, tokenizer_path: str, end_id: int | None = None,
             text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the ids of each whole text, with ``end_id`` appended if given.

    The driver reads the tokenizer file and sends its definition to the workers.
    ``ids`` holds little-endian unsigned integers, of 2 bytes if the vocabulary
    fits and 4 otherwise (``Encoder.width``). A null text is empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([T.StructField("doc_id", docs.schema[key].dataType), T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        end = b"" if end_id is None else end_id.to_bytes(encoder.width, "little")
        for piece in text_slices(batches, max_bytes=2 * SLICE_BYTES):
            texts = [t or "" for t in piece.column("text").to_pylist()]
            ids = pa.array([x + end for x in encoder.encode(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), ids.cast(arrow.field("ids").type)], schema=arrow)

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def id_width(tokenizer_path: str) -> int:
    """Bytes of one id in what ``tokenize`` returns for this tokenizer."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return Encoder(file.read()).width
