"""Byte-pair token ids of text columns, from a public vocabulary file, for use in Spark tasks."""

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
END_MARK = "<|endoftext|>"


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


class Tokenizer:
    """Encodes texts with ``byte_bpe_50k`` of a vocabulary folder.

    The folder defaults to the one TOKENIZER_DIR names. The end mark written out in a text becomes
    its own id, the one after all others.
    """

    def __init__(self, folder: str | None = None):
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_MARK: len(ranks)})
        self.n_bytes = np.array([len(b) for b in [*ranks, END_MARK]], dtype=np.int64)

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more entry for the end).

        A token starts with the space before a word and never spans it, so the texts are cut at
        spaces and each different piece is encoded once. Where a space is followed by more white
        space or ends the text, it may belong to a longer token; such texts are encoded whole.
        Null and empty texts have no ids.
        """
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        pieces = pc.split_pattern(texts, " ")
        per_text = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        first = _starts(per_text)
        coded = pieces.flatten().dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        words = coded.dictionary.to_pylist()
        spaced = np.fromiter((not w or w[0].isspace() for w in words), bool, len(words))

        plain = [w for w, odd in zip(words, spaced, strict=True) if not odd]
        joined = self.ids("".join(" " + w for w in plain))
        ends = np.cumsum(np.where(spaced, 0, pc.binary_length(coded.dictionary).to_numpy(
            zero_copy_only=False).astype(np.int64) + 1))
        count = np.diff(np.searchsorted(np.cumsum(self.n_bytes[joined]), ends, side="right"),
                        prepend=0)

        later_spaced = spaced[code]
        later_spaced[first] = False
        whole = np.add.reduceat(later_spaced, first, dtype=np.int64) > 0
        lead = [self.ids(texts[i].as_py() if entire else words[c]) for i, (entire, c) in
                enumerate(zip(whole.tolist(), code[first].tolist(), strict=True))]
        code[first] = len(words) + np.arange(len(texts))
        count = np.concatenate([count, [len(x) for x in lead]]).astype(np.int64)
        store = np.concatenate([joined, *lead])

        n = count[code]
        skipped = np.repeat(whole, per_text)
        skipped[first] = False
        n[skipped] = 0
        at = np.repeat(_starts(count)[code] - _starts(n), n) + np.arange(n.sum())
        return store[at], np.concatenate([[0], np.cumsum(np.add.reduceat(n, first))])
