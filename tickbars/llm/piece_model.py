"""A SentencePiece BPE vocabulary with an exact encoder that backtracks instead of merging.

A piece sequence equals the BPE output if and only if every adjacent pair is compatible, meaning
that running BPE on their concatenation yields the same two pieces. The encoder therefore picks the
longest piece compatible with the previous one, and backtracks when there is none.
"""

import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tickbars.llm.batches import as_binary, from_binary
from tickbars.llm.words import WordCache, Words

_SPACE_MARK = "\u2581"
_MAX_CACHED_PAIRS = 500_000
_PROBE_TEXT = (
    "  Ａ ﬁne\tprobe,  unmistakably antidisestablishmentarian: \U00013000\U00013001 12 "
)


class PieceModel:
    """A SentencePiece-compatible encoder and decoder for lossless BPE models.

    Models must use byte fallback, a leading space and no other normalisation; others are rejected.
    """

    def __init__(self, model_file: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._word_starts = {
            piece_id for piece, piece_id in self._ids.items() if piece[0] == " "
        }
        self._joined = _joinable_byte_pairs(list(self._ids))
        self._matcher = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1 and self._merge(piece) == [piece]:
                self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._agreements: dict[tuple[str, str], bool] = {}
        self._memo = WordCache()
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and plain text"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, without BOS or EOS, and the per-text offsets.

        Texts are first split between bytes that are never adjacent within a piece, since no merge
        can cross those boundaries. Each distinct segment is then encoded once.
        """
        normalised = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalised, ""),
            normalised,
            pc.binary_replace_slice(normalised, 0, 0, " "),
        )
        data, bounds = from_binary(prefixed)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)
        segments = Words.of(
            as_binary(data, split_offsets), np.searchsorted(split_offsets, bounds)
        )
        packed = self._memo.look_up(
            segments.distinct, lambda misses: list(map(self._packed, misses))
        )
        return segments.replace(packed, "i4")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text, replacing every invalid UTF-8 byte with U+FFFD."""
        data, starts = from_binary(self._surfaces.take(ids))
        bounds = starts[offsets]
        first_nonempty = np.searchsorted(starts, bounds[:-1], "right") - 1
        texts = []
        for start, end, first in zip(bounds[:-1], bounds[1:], first_nonempty):
            has_added_space = start < end and ids[first] in self._word_starts
            texts.append(_decode_utf8(data[start + has_added_space : end].tobytes()))
        return texts

    def _packed(self, text: str) -> bytes:
        ids = array("i")
        for piece in self._backtrack(text):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _backtrack(self, text: str) -> list[str]:
        """Split text into pieces using longest-match search with backtracking.

        Only one compatible sequence reaches any position, so each candidate is tried at most once.
        Dead-end positions are recorded in a bitset and never revisited.
        """
        candidates = [[character] for character in text]
        for last_pos, (start_delta, piece) in self._matcher.iter(text):
            candidates[last_pos - start_delta].append(piece)
        failed = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        pos = 0
        while pos < len(text):
            if not candidates[pos]:
                failed[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces.pop())
                continue
            piece = candidates[pos].pop()
            end = pos + len(piece)
            if failed[end >> 3] >> (end & 7) & 1:
                continue
            if not pieces or self._agree(pieces[-1], piece):
                pieces.append(piece)
                pos = end
        return pieces

    def _agree(self, left: str, right: str) -> bool:
        compatible = self._agreements.get((left, right))
        if compatible is None:
            if len(self._agreements) >= _MAX_CACHED_PAIRS:
                self._agreements.clear()
            compatible = self._agreements[left, right] = self._merge(left + right) == [
                left,
                right,
            ]
        return compatible

    def _merge(self, text: str) -> list[str]:
        """Run naive BPE on a short text, merging the top-scoring pair first (leftmost on ties)."""
        symbols, neg_inf = list(text), float("-inf")
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, neg_inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == neg_inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols


def _joinable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask of which of the 65,536 byte pairs can occur within a piece or character."""
    is_joinable = np.zeros((256, 256), bool)
    is_joinable[:, 0x80:0xC0] = True
    pairs = {pair for data in map(str.encode, pieces) for pair in zip(data, data[1:])}
    is_joinable[tuple(zip(*pairs))] = True
    return is_joinable.ravel()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
