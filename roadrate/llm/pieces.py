"""SentencePiece encoding and decoding, using a table of the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if each adjacent pair, encoded on its own,
yields that same pair. So among the tokens that end a prefix, exactly one is compatible with the last token
of the preceding prefix. A single Aho-Corasick pass fills the table, and the ids are recovered by
backtracking from the end. No merges are applied to the text, and the runtime is linear in its length.
"""

import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.llm.frames import with_struct_fields
from roadrate.llm.piece_model import SPACE_MARK, PieceModel
from roadrate.llm.text import BoundedCache, apply_text_udf
from roadrate.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SPACES_AND_WORD_PATTERN = re.compile(" *[^ ]+| +")
_WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_texts(
    docs: DataFrame, model: PieceModel, text: str = "text", decode: bool = False
) -> DataFrame:
    """Add `token_ids`, without BOS or EOS ids. With `decode`, also add `decoded`, the round-tripped text.

    Null and empty texts produce no ids and decode to an empty string. Texts are never truncated. Rows are
    encoded independently, so there is no shuffle. Duplicate rows are kept, and empty input gives empty output.
    """

    def make_encode_fn():
        encoder = PrefixTableEncoder(model)
        decoder = Decoder(model)

        def encode(content: str) -> tuple:
            ids = encoder(content)
            return (ids, decoder(ids)) if decode else (ids,)

        return encode

    return with_struct_fields(
        docs,
        apply_text_udf(
            make_encode_fn,
            text,
            "token_ids array<int>" + (", decoded string" if decode else ""),
        ),
    )


def decode_ids(
    docs: DataFrame, model: PieceModel, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into `decoded`. A null array is treated as empty, and null or out-of-range ids as unknown."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            yield pa.array(
                [
                    decoder(ids.values.to_numpy()) if ids.is_valid else ""
                    for ids in batch
                ],
                pa.string(),
            )

    max_id = len(model.surfaces) - 1
    valid_ids = F.transform(
        token_ids, lambda x: F.when(x.between(0, max_id), x).otherwise(model.unknown_id)
    )
    return docs.withColumn("decoded", F.arrow_udf(decode_batches, "string")(valid_ids))


class PrefixTableEncoder:
    """Encodes a text as token ids. If no piece spans a word boundary, encodings are cached per word."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        spans_words = any(" " in piece.lstrip(" ") for piece in model.ids)
        self.split = (
            _WHOLE_TEXT_PATTERN if spans_words else _SPACES_AND_WORD_PATTERN
        ).findall
        self.histories, self.compatible = BoundedCache(self._history), BoundedCache(
            self._is_compatible
        )
        self.token_ids, self.word_ids = BoundedCache(self._token_ids), BoundedCache(
            self._word_ids
        )

    def __call__(self, text: str) -> np.ndarray:
        words = self.split(
            (" " if text and self.model.adds_prefix else "")
            + text.replace(SPACE_MARK, " ")
        )
        return np.frombuffer(b"".join(map(self.word_ids.__getitem__, words)), np.int32)

    def last_tokens(self, word: str) -> list[str]:
        """Return the last token of each non-empty prefix, or its last character if no longer piece is compatible."""
        table = list(word)
        resolved_end = -1
        compatible = self.compatible
        for end, piece in self.automaton.iter(word) if len(self.automaton) else ():
            prev_end = end - len(piece)
            if (
                end != resolved_end
                and compatible[table[prev_end] if prev_end >= 0 else "", piece]
            ):
                table[end], resolved_end = piece, end
        return table

    def _word_ids(self, word: str) -> bytes:
        table = self.last_tokens(word)
        end = len(word) - 1
        reversed_ids = []
        while end >= 0:
            reversed_ids.append(self.token_ids[table[end]])
            end -= len(table[end])
        return b"".join(reversed(reversed_ids))

    def _token_ids(self, token: str) -> bytes:
        if token in self.model.ids:
            return array("i", [self.model.ids[token]]).tobytes()
        return array(
            "i", [self.model.byte_ids[byte] for byte in token.encode()]
        ).tobytes()

    def _is_compatible(self, pair: tuple[str, str]) -> bool:
        """Return whether two adjacent tokens both form before any merge crosses the boundary between them.

        The left token may be empty. Both merge histories are replayed together, highest score first, left on ties.
        """
        left = self.histories[pair[0]]
        right = self.histories[pair[1]]
        if not left or not right:
            return bool(right)
        left_idx = right_idx = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_score = self.model.scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1

    def _history(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merge history, with one (next merge score, first symbol, last symbol) per step.

        The history is empty if merging the token's characters never produces the token.
        """
        symbols, steps = list(token), []
        while symbols:
            scores = [
                self.model.scores.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            steps.append(
                (best_score := max(scores, default=-inf), symbols[0], symbols[-1])
            )
            if best_score == -inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return steps if len(symbols) == 1 else []


class Decoder:
    """Decodes token ids to text. Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD."""

    def __init__(self, model: PieceModel):
        self.surfaces = np.array(model.surfaces, object)
        self.is_control = self.surfaces == b""
        self.opens_word = {
            piece_id
            for piece, piece_id in model.ids.items()
            if model.adds_prefix and piece[0] == " "
        }

    def __call__(self, ids: Sequence[int]) -> str:
        parts = self.surfaces[ids].tolist()
        first_idx = next((i for i, part in enumerate(parts) if part), None)
        if first_idx is not None and ids[first_idx] in self.opens_word:
            parts[first_idx] = parts[first_idx][1:]
        # A multi-byte character can't span a control id, so decode each segment separately.
        boundaries = [0, *np.flatnonzero(self.is_control[ids]), len(parts)]
        return "".join(
            _decode_utf8(b"".join(parts[start:end]))
            for start, end in pairwise(boundaries)
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
