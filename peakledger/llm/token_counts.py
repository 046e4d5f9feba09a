"""Token counts under a unigram model, with Viterbi scores memoized in a trie.

A unigram tokenizer splits a pre-token into the pieces with the highest total log probability. The best score at a
position depends only on the prefix up to it, so scores are cached at trie nodes and reused by pre-tokens with a
common prefix. Each worker keeps its own trie, and no text is shuffled.
"""

import math
import os
from array import array
from collections.abc import Mapping

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from peakledger.llm.batches import (
    Columns,
    dictionary_encode_strings,
    offsets,
    parent_indices,
    apply_text_udf,
)

# A trie node takes about 120 bytes.
MAX_TRIE_NODES = 600_000
# Subtracted from the lowest piece score to get the fallback score for a byte that no piece covers.
FALLBACK_PENALTY = 10.0


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the log probability of each non-special SentencePiece piece, replacing the word-start marker with a space.

    BPE models store merge ranks instead of probabilities, so their pieces get Zipf probabilities by vocabulary order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = (
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for piece_id in piece_ids
    )
    return dict(zip(pieces, scores.tolist(), strict=True))


class PrefixTrie:
    """A byte-level trie that caches the best segmentation's score and token count for each pre-token prefix."""

    def __init__(self, scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES):
        piece_scores = {piece.encode(): score for piece, score in scores.items()}
        fallback_score = min(piece_scores.values(), default=0.0) - FALLBACK_PENALTY
        # Include every suffix of every piece, so the backward search can stop at the first lookup miss.
        self._endings = {
            piece[start:]: -math.inf
            for piece in piece_scores
            for start in range(len(piece))
        }
        self._endings |= {
            bytes([byte]): fallback_score for byte in range(256)
        } | piece_scores
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("d", [0.0]), array("q", [0])

    def _insert(self, pre_token: bytes) -> int:
        """Insert a pre-token and return its terminal node. Forward scores are computed only for new prefixes."""
        children = self._children
        suffix_scores = self._endings
        scores = self._scores
        token_counts = self._tokens
        path = [node := 0]
        for end, byte in enumerate(pre_token, 1):
            edge = node << 8 | byte
            if (node := children.get(edge)) is None:
                best_score, backpointer = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    if (piece_score := suffix_scores.get(pre_token[start:end])) is None:
                        break
                    if (score := scores[path[start]] + piece_score) >= best_score:
                        best_score, backpointer = score, path[start]
                node = len(scores)
                # Once the trie is full, new nodes are used only by this pre-token, which may be an entire long text.
                if node <= self._max_nodes:
                    children[edge] = node
                scores.append(best_score)
                token_counts.append(token_counts[backpointer] + 1)
            path.append(node)
        return node

    def count(self, texts: list[bytes]) -> Columns:
        """Insert the distinct pre-tokens of the UTF-8 texts, then sum token counts and log probabilities per text."""
        if len(self) > self._max_nodes:
            self._clear()
        prefixed_texts = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        boundaries = np.append(np.flatnonzero(data == ord(" ")), len(data))
        pre_tokens, pre_token_ids = dictionary_encode_strings(data, boundaries)
        terminals = np.fromiter(
            map(self._insert, pre_tokens), np.int64, len(pre_tokens)
        )[pre_token_ids]
        n_pre_tokens = np.diff(
            np.searchsorted(boundaries, offsets([len(text) for text in prefixed_texts]))
        )
        text_indices = parent_indices(n_pre_tokens)
        return {
            "n_pre_tokens": n_pre_tokens,
            "n_tokens": np.bincount(
                text_indices, np.array(self._tokens)[terminals], len(texts)
            ).astype(np.int64),
            "log_probability": np.bincount(
                text_indices, np.array(self._scores)[terminals], len(texts)
            ),
        }


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and its best segmentation's ``log_probability``.

    ``scores`` maps each piece to its log probability. Each text is prefixed with a space and split into pre-tokens
    before every space. A byte that no piece covers counts as one token. Ties between segmentations are broken in
    favor of the longer last piece. A worker resets its trie once it exceeds ``max_trie_nodes``, which bounds memory
    use without affecting results.

    Texts are not truncated, and null or empty text has no tokens. Duplicate rows and rows with null ids are kept,
    empty input returns no rows, and other columns are ignored.
    """
    trie = docs.sparkSession.sparkContext.broadcast(PrefixTrie(scores, max_trie_nodes))
    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    counts = apply_text_udf("text", lambda texts: trie.value.count(texts), schema)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's most likely segmentation. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    scores = load_piece_scores(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
    )
    return count_tokens(docs, scores)
