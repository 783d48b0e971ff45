"""A unigram subword vocabulary and forward recursions that share the prefixes of sorted words.

The pieces come from an existing SentencePiece model file. Its scores order the pieces
from the most to the least frequent; a Zipf law over that order turns them into log
probabilities. Every single byte is a piece too, so any text can be segmented.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable

START = "▁"
ZIPF_SHIFT = 2.7
BYTE_SHARE = 1e-4


def load_vocabulary(model_file: str | None = None) -> dict[bytes, float]:
    """Natural log probability of each piece, as UTF-8 bytes with ``START`` for a word's beginning.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    # Single characters come last in such models, though they are no rarer than the merges of them.
    single = [i for i in plain if len(model.id_to_piece(i)) == 1]
    merged = [i for i in plain if len(model.id_to_piece(i)) > 1]
    share = {model.id_to_piece(i).encode(): 1 / (rank + ZIPF_SHIFT) for rank, i in enumerate(merged)}
    for rank, i in enumerate(single):
        share[model.id_to_piece(i).encode()] = 1 / (10 * (rank + 1) + ZIPF_SHIFT)
    total = sum(share.values()) / (1 - BYTE_SHARE)
    out = {piece: p / total for piece, p in share.items()}
    for b in range(256):
        out[bytes([b])] = out.get(bytes([b]), 0.0) + BYTE_SHARE / 256
    return {piece: math.log(p) for piece, p in out.items()}


def forward_over_trie(words: Iterable[bytes], first, step: Callable) -> Iterable[tuple[bytes, list]]:
    """Yield each word with the states along it, one for each byte and ``first`` before them.

    Sorted words are a depth-first walk of their trie, and the states are those on the current path, so a prefix
    that several words share is computed once. The list is only valid until the next word.
    ``step(word, end, states)`` gives the state after ``end`` bytes.
    """
    states, before = [first], b""
    for word in sorted(words):
        shared, most = 0, min(len(before), len(word))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del states[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            states.append(step(word, end, states))
        before = word
        yield word, states


def _endings(vocabulary: dict[bytes, float]) -> dict[bytes, float | None]:
    """Every ending of a piece, with its score if it is a piece itself.

    Going back from a place in a word, no piece starts any earlier once what was passed is not among these.
    """
    out: dict[bytes, float | None] = {}
    for piece, p in vocabulary.items():
        for start in range(1, len(piece)):
            out.setdefault(piece[start:])
        out[piece] = p
    return out


def best_segmentation(vocabulary: dict[bytes, float]) -> Callable:
    """A step that keeps the best segmentation as (score, pieces, start of the last piece).

    Of equal scores, the one with fewer pieces wins, then the one with the longer last piece.
    """
    known = _endings(vocabulary)

    def step(word: bytes, end: int, states: list) -> tuple[float, int, int]:
        best, count, last = -math.inf, 0, 0
        for start in range(end - 1, -1, -1):
            part = word[start:end]
            if part not in known:
                break
            p = known[part]
            if p is not None:
                score, n, _ = states[start]
                score += p
                if score > best or score == best and n < count:
                    best, count, last = score, n + 1, start
        return best, count, last
    return step


def all_segmentations(vocabulary: dict[bytes, float]) -> Callable:
    """A step that keeps the log of the summed probability of all segmentations."""
    known, exp, log = _endings(vocabulary), math.exp, math.log

    def step(word: bytes, end: int, states: list) -> float:
        terms = []
        for start in range(end - 1, -1, -1):
            part = word[start:end]
            if part not in known:
                break
            p = known[part]
            if p is not None:
                terms.append(states[start] + p)
        if len(terms) == 1:
            return terms[0]
        top = max(terms)
        return top + log(sum([exp(t - top) for t in terms]))
    return step
