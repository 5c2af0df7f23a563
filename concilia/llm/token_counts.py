"""Token counts of whole texts under a unigram vocabulary.

A word's tokens are the split with the highest sum of piece scores.  Texts repeat words, and words repeat beginnings:
the distinct words of a batch go into a trie, and the best score of each beginning is computed once, from those of
shorter beginnings.  A word's count is read where it ends in the trie.  The few words that are kilobytes long, such as
encoded files, share no beginnings worth looking for; each is worked through on its own, with the same result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from concilia.llm.frames import map_batches, read_corpus
from concilia.llm.shingles import powers, span_hashes, text_bytes, word_bounds

WORD_START = "▁".encode()
#: Score of a byte that no piece covers, below that of any piece.
BYTE_PENALTY = 10.0
_BASE = 0x9E3779B97F4A7C15
#: Words handled in one trie come from about this many bytes of text (whole texts).
TRIE_BYTES = 8 << 20
#: Words of more bytes stay out of the trie, whose cost grows with its depth; they are read in blocks of this many bytes.
LONG_WORD = 2048
LONG_BLOCK = 1 << 18


class Vocabulary:
    """Piece scores by length in bytes, as sorted hashes."""

    def __init__(self, scores: dict[bytes, float]):
        self.lowest = min(scores.values(), default=0.0) - BYTE_PENALTY
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted({len(p) for p in scores if p}):
            own = [p for p in scores if len(p) == size]
            hashes = np.zeros(len(own), dtype=np.uint64)
            for column in np.frombuffer(b"".join(own), np.uint8).reshape(-1, size).T:
                hashes = hashes * np.uint64(_BASE) + column.astype(np.uint64) + np.uint64(1)
            order = np.argsort(hashes)
            self.sizes[size] = hashes[order], np.array([scores[p] for p in own])[order]


def ranked_vocabulary(model_file: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece model with log-probabilities by Zipf's law, since the file only ranks them."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = float(np.sum(1 / np.arange(1, len(pieces) + 1)))
    return {p.encode(): -float(np.log(rank * total)) for rank, p in enumerate(pieces, 1)}


def count_long_word(word: bytes, vocabulary: Vocabulary) -> int:
    """Number of tokens of one word: finds all pieces in a block at once, then the best score of each beginning in turn."""
    widest = max(vocabulary.sizes, default=1)
    scores, tokens, origin = [0.0], [0], 0  # of the beginnings of ``origin`` and more bytes
    for begin in range(0, len(word), LONG_BLOCK):
        scores, tokens, origin = scores[max(0, begin - widest) - origin :], tokens[max(0, begin - widest) - origin :], max(0, begin - widest)
        part = np.frombuffer(word, np.uint8)[origin : begin + LONG_BLOCK].astype(np.uint64) + np.uint64(1)
        pieces: list[list[tuple[int, float]]] = [[] for _ in range(len(part) + 1)]  # by where they end, the shortest first
        hashes = np.zeros(len(part) + 1, dtype=np.uint64)
        for size in range(1, min(widest, len(part)) + 1):
            hashes = hashes[:-1] * np.uint64(_BASE) + part[size - 1 :]
            if size in vocabulary.sizes:
                known, values = vocabulary.sizes[size]
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = np.flatnonzero(known[at] == hashes)
                for start, value in zip(found.tolist(), values[at[found]].tolist(), strict=True):
                    pieces[start + size].append((size, value))
        for end in range(len(scores), len(part) + 1):
            best, count = scores[end - 1] + vocabulary.lowest, tokens[end - 1] + 1
            for size, value in pieces[end]:
                if scores[end - size] + value > best:
                    best, count = scores[end - size] + value, tokens[end - size] + 1
            scores.append(best)
            tokens.append(count)
    return tokens[-1]


def count_words(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Number of tokens of each word (with its word-start mark), over one trie of all but the very long ones."""
    long = {i: word for i, word in enumerate(words) if len(word) > LONG_WORD}
    words = [b"" if i in long else word for i, word in enumerate(words)] if long else words
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")  # the longest first: at each depth the words still going are a prefix
    joined = np.frombuffer(b"".join(words), np.uint8)
    starts = (np.cumsum(sizes) - sizes)[order]
    alive = len(words) - np.searchsorted(sizes[order][::-1], np.arange(1, sizes.max(initial=0) + 2), side="left")
    out = np.zeros(len(words), dtype=np.int64)
    node = np.zeros(len(words), dtype=np.int64)  # the trie node each word has reached
    widest = max(vocabulary.sizes, default=1)
    scores, tokens, hashes = np.zeros((1, 1)), np.zeros((1, 1), np.int64), np.zeros((1, 1), np.uint64)  # per node: itself and its last ancestors
    base = powers(_BASE, widest + 1)
    for depth in range(1, int(sizes.max(initial=0)) + 1):
        n = alive[depth - 1]
        step, first, node = np.unique(node[:n] * 256 + joined[starts[:n] + depth - 1], return_index=True, return_inverse=True)
        parent = step >> 8
        own_hash = hashes[parent, 0] * np.uint64(_BASE) + (step & 255).astype(np.uint64) + np.uint64(1)
        best, count = scores[parent, 0] + vocabulary.lowest, tokens[parent, 0] + 1
        for size, (known, values) in vocabulary.sizes.items():
            if size > depth:
                break
            piece = own_hash - hashes[parent, size - 1] * base[size]
            at = np.minimum(np.searchsorted(known, piece), len(known) - 1)
            score = np.where(known[at] == piece, scores[parent, size - 1] + values[at], -np.inf)
            better = score > best
            best, count = np.where(better, score, best), np.where(better, tokens[parent, size - 1] + 1, count)
        keep = min(widest, depth + 1)
        scores, tokens, hashes = (np.concatenate([own[:, None], before[parent][:, : keep - 1]], axis=1)
                                  for own, before in ((best, scores), (count, tokens), (own_hash, hashes)))
        done = slice(alive[depth] if depth < len(alive) else 0, n)
        out[order[done]] = count[node[done]]
    for i, word in long.items():
        out[i] = count_long_word(word, vocabulary)
    return out


def token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document; null counts as empty text.

    Words end at ASCII white space, which itself costs nothing.  A byte that no piece covers is a token of its own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body, offsets = text_bytes(batch.column("text"))
            words_of, tokens_of, first = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TRIE_BYTES, side="right")) - 1)
                part, own = body[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                starts, ends = word_bounds(part, own)
                _, example, which = np.unique(span_hashes(part, starts, ends), return_index=True, return_inverse=True)
                raw = part.tobytes()
                counts = count_words([WORD_START + raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)], vocabulary)
                text = np.searchsorted(own, starts, side="right") - 1
                words_of[first:last] = np.bincount(text, minlength=last - first)
                tokens_of[first:last] = np.bincount(text, counts[which] if len(which) else None, last - first)
                first = last
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words_of), pa.array(tokens_of)], ["doc_id", "n_words", "n_tokens"])

    return map_batches(docs.select("doc_id", "text"), count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary defaults to the 32k pieces in the TOKENIZER_DIR folder."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_corpus(spark, data_dir, "documents"), Vocabulary(ranked_vocabulary(model_file)))
